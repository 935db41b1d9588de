"""Corpus jobs on small made-up documents, against plain Python."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from surveytab.llm import chat, exact_dedup, fluency, language, main_text, mixing, near_dedup, packing, quality, toxicity
from surveytab.llm.components import components
from surveytab.llm.tables import numbered, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def sentence(rng, n, vocabulary=600):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: near and exact copies, odd white space, empty, null and long texts."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one", "ÉCOLE école", "a\x0bb  c d", "x " * 5000, "1234 5678", "<|endoftext|> end"]
    for _ in range(12):
        base = sentence(rng, rng.randint(60, 120), 10**6).split()
        texts.append(" ".join(base))
        for changes in (0, 1, 3, 6, 9, 12, 20):
            copy = [*base]
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(40)}"
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    return [(i, text, "en" if i % 3 else None, [None, "b", "a", "hot", "hot", "hot"][i % 6], len(text or "")) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, corpus):
    groups = defaultdict(list)
    for key, text, *_ in corpus:
        groups[(text or "").translate(LOWER)].append(key)
    wanted = {key: (max(keys), len(keys), key == max(keys), hashlib.sha256(text.encode()).hexdigest())
              for text, keys in groups.items() for key in keys}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == wanted


def test_small_tables_spill_and_still_find_every_copy():
    records = [(hashlib.sha256(t).hexdigest(), t, i, 1) for i, t in enumerate(b"%d" % (i % 700) * 20 for i in range(3000))]
    found = {digest: (keep, n) for digest, keep, n in exact_dedup.settle(iter(records), memory=2000)}
    wanted = {}
    for digest, _, i, _ in records:
        wanted[digest] = (i, wanted.get(digest, (0, 0))[1] + 1)
    assert found == wanted


def test_rows_that_repeat_an_id_are_copies_too(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "A"), (3, None), (None, "c")]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "b"), (2, "A"), (3, None), (None, "c")], key=str)


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(docs, corpus, size):
    sets = {}
    for key, text, *_ in corpus:
        words = words_of(text)
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    found = near_dedup.near_duplicates(docs, words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        key: (len(sets[key]), component[key], component[key] == key) for key in sets}
    assert len(set(component.values())) < len(component) - 20


def test_a_large_family_of_copies_needs_few_candidates(spark):
    """Copies too far from the first one are still found where they are near to each other."""
    rng = random.Random(2)
    base = sentence(rng, 100, 10**6).split()
    texts = [" ".join(base)]
    for i in range(300):
        copy = [*base]
        for _ in range(rng.randint(2, 9)):
            copy[rng.randrange(100)] = f"new{rng.randrange(30)}"
        texts.append(" ".join(copy))
    sets = [{*zip(t.split(), t.split()[1:])} for t in texts]
    component = [*range(len(sets))]
    for _ in range(4):
        for a in range(len(sets)):
            component[a] = min(component[b] for b in range(len(sets)) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_dedup.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))


def test_links_beside_the_centres_stay_few_in_a_large_family(spark, monkeypatch):
    """Nearly all copies of a text are near its middle, whichever of them has the smallest id."""
    rng = random.Random(5)
    base = [f"word{i}" for i in range(150)]
    texts = []
    for i in range(600):
        copy = [*base]
        for place in rng.sample(range(150), 3 if i < 20 else rng.randint(1, 3)):
            copy[place] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    beside = []

    def across(balls, percent, found=near_dedup.across):
        pairs = found(balls, percent)
        beside.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "across", across)
    found = near_dedup.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert found.where("component_id = 0").count() == 600
    assert beside[0] < 600


def test_long_texts_are_compared_in_small_batches(spark, monkeypatch):
    def slices(batches, sliced=near_dedup._slices):
        for batch in batches:
            assert batch.nbytes < 6 << 20
            yield from sliced([batch])

    monkeypatch.setattr(near_dedup, "_slices", slices)
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(800)), lambda i: F.concat(F.lit("w"), i)), " ")
    texts = spark.range(0, 3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words, "id").alias("text"))
    found = near_dedup.near_duplicates(texts)
    assert found.where("component_id = 0").count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_positions_in_groups(spark):
    rows = [(i % 3 or None, i * 7 % 100) for i in range(100)]
    found = numbered(spark.createDataFrame(rows, "g long, x long"), ["g"], [F.col("x").asc()], "at").collect()
    for group in (None, 1, 2):
        own = sorted((r.x, r["at"]) for r in found if r.g == group)
        assert [at for _, at in own] == list(range(len(own)))


def test_mix_meets_its_targets(docs, corpus):
    plan = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert {key: r["size"] for key, r in plan.items()} == {key: len(words_of(text)) for key, text, *_ in corpus}
    sizes = Counter()
    for key, _, _, source, _ in corpus:
        sizes[source] += plan[key]["size"]
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_sources, left = {}, {*sizes}, sum(sizes.values())
    while over := {s for s in open_sources if left * weights[s] / sum(weights[x] for x in open_sources) > 3 * sizes[s]}:
        targets |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_sources -= over
    targets |= {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
    for source in sizes:
        own = [plan[key] for key, _, _, s, _ in corpus if s == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(targets[source])
        assert abs(sum(r["size"] * r.copies for r in own) - targets[source]) <= 2 * max(r["size"] for r in own)
        assert max(r.copies for r in own) <= 3
    assert plan == {r.doc_id: r for r in mixing.mix(docs.repartition(3)).collect()}


def test_ids_are_those_of_the_tokenizers_library(corpus):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.byte_encoder(file.read())
    reference = Tokenizer.from_file(TOKENIZER)
    texts = [text or "" for _, text, *_ in corpus] + ["  two  spaces\n\n\ttab ", "it's 12,5 €", "日本語 🙂‍ x", "<|endoftext|>", "\r\n \x85"]
    for text in texts:
        assert encoder.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once(docs, corpus):
    pieces = packing.pack(docs, TOKENIZER, size=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, p.length, p.doc_tokens))
    for parts in [*sequences.values(), *([x[:2] for x in parts] for parts in documents.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
    assert all(sum(n for _, n in parts) <= 64 for parts in sequences.values())
    assert all(sum(n for _, n, _ in parts) == parts[0][2] for parts in documents.values())
    assert documents.keys() == {key for key, *_ in corpus}
    assert sum(p.length for p in pieces) > 0.95 * 64 * len(sequences)


def test_counts_of_quality_rules(docs, corpus):
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    for key, text, *_ in corpus:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len({*lines}), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.kept and r.base_failed)


def test_the_order_of_rules_changes_no_verdict(docs):
    backwards = dict(reversed(quality.RULES.items()))
    verdicts = [{r.doc_id: r.kept for r in quality.judged(docs, rules).collect()} for rules in (quality.RULES, backwards)]
    assert verdicts[0] == verdicts[1]


def test_languages_are_learned(spark):
    rng = random.Random(1)
    sounds = {"xx": ["ka", "ti", "mo", "ru"], "yy": ["sch", "ein", "ü", "pf"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(rng.randint(3, 90))), lang)
            for i in range(400) for lang in [["xx", "yy"][i % 2]]]
    known = spark.createDataFrame(rows[:300], "id long, text string, lang string")
    network = language.learn(known)
    asked = [*((i, text) for i, text, _ in rows[300:]), (-1, None), (-2, "12 %"), (-3, "")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string"), network).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[300:]) >= 97
    assert [found[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def check_backoff(found, texts):
    words = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in zip(t, t[1:]))
    total = sum(words.values())
    found = {r.doc_id: r for r in found.collect()}
    for key, text in texts.items():
        wanted = sum((math.log(words[text[0]] / total) if text else 0,
                      *(math.log(pairs[a, b] / words[a] if pairs[a, b] > 1 else 0.4 * words[b] / total) for a, b in zip(text, text[1:]))))
        assert found[key].n_words == len(text) and found[key].log_score == pytest.approx(wanted)


def test_scores_by_backoff(docs, corpus):
    texts = {key: words_of(text) for key, text, *_ in corpus}
    check_backoff(fluency.log_scores(docs), texts)
    # Most words and pairs are looked up in their buckets.
    check_backoff(fluency.log_scores(docs, share=0.01), texts)


def test_rare_words_of_a_large_vocabulary_keep_their_own_counts(spark):
    texts = {i: [f"w{(i * 701 + k) % 70_000}" for k in range(900)] for i in range(100)}
    rows = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    check_backoff(fluency.log_scores(rows), texts)
    check_backoff(fluency.log_scores(rows, share=1e-4), texts)


def test_main_text_leaves_out_what_surrounds_it():
    article = "<h1>Title &amp; more</h1><p>" + "Some   words\nhere. " * 9 + "<br>End<p>Short." + "<script>var t='</p>'</script>"
    page = (f"<html><head><title>T</title></head><body><header><a href=/>Home</a></header><nav><ul><li><a>Menu</a></ul></nav>"
            f"<div class='cookie-notice'>We use cookies to make this site work for you, as all sites do.</div><article>{article}</article>"
            f"<section id=comments><p>{'I agree with this. ' * 20}</p></section><form>Name <input></form><footer>&copy; us</footer>")
    assert main_text.main_text(page) == "Title & more\n\n" + "Some words here. " * 9 + "End\n\nShort."
    assert [main_text.main_text(x) for x in ("", "<", "<![x[", "<!--", "</p></div>")] == ["", "", "", "", ""]


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar comments-open'>{}</body>", "<div class=has-sidebar>{}</div>", "<main><div id=no-sidebar>{}</div></main>"])
def test_names_on_what_holds_the_article_do_not_count_against_it(page):
    text = "Some words here. " * 20
    teaser = f"<aside class=related><article><p>{'Read this too. ' * 20}</p></article></aside>"
    assert main_text.main_text(page.format(f"<nav>Menu</nav><article><p>{text}</p></article>{teaser}")) == text.strip()
    assert main_text.main_text(f"<main><p>{text * 2}</p></main><div class=sidebar><article><p>{text}</p></article></div>") == (text * 2).strip()


def test_the_cut_is_the_cheapest():
    rng = random.Random(3)
    for _ in range(40):
        gains = [rng.uniform(-2, 2) for _ in range(7)]
        ties = [(a, b, rng.random()) for a in range(7) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return sum(abs(g) for g, kept in zip(gains, side) if kept != (g > 0)) + sum(w for a, b, w in ties if side[a] != side[b])

        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert cost(main_text.least_cut(gains, ties)) == pytest.approx(best)


def test_neighbours_are_exact():
    rng = random.Random(4)
    idf = np.array([rng.uniform(1, 5) for _ in range(12)])
    draw = lambda: sorted(rng.sample(range(12), rng.randint(1, 4)))
    examples = [(i, int(rng.random() < 0.3), found, [rng.randint(1, 3) for _ in found]) for i in range(900) for found in [draw()]]
    index = toxicity.build(examples, idf)
    for _ in range(50):
        found = draw()
        query = dict(zip(found, toxicity.weights(idf, found, [1] * len(found))))
        cosines = sorted((sum(query.get(t, 0) * w for t, w in zip(f, toxicity.weights(idf, f, c))) for _, _, f, c in examples), reverse=True)
        near = toxicity.nearest(index, found, [1] * len(found))
        expanded = [c for i, c in near for _ in range(index.examples[i, 0])]
        tied = [c for c in cosines if c >= cosines[14] - 1e-9 and c > 0]
        assert len(expanded) >= min(15, sum(c > 1e-12 for c in cosines))
        assert sorted(expanded, reverse=True) == pytest.approx(tied)


def test_toxicity_is_learned(spark):
    """Insults are made up; every document is held out from its own label's training half."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        toxic = int(i % 5 == 0)
        text = sentence(rng, 40).split() + ["blorkhead", "snarfling", "gruntwad"] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text).replace("w", "word ")))
        labels.append((i, toxic))
    rows += [(1000, None), (1001, "")]
    found = toxicity.scored(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels[:200] + [(1000, None)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in found.collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(200, 400))
    assert scores[1000] == scores[1001] < 0.1


@pytest.mark.parametrize("insult, plain", [("zug", "{} {}"), ("坏蛋", "今天{}天气很好{}我们去公园")])
def test_short_toxic_words_count(spark, insult, plain):
    """The texts are made up; one short word tells toxic ones."""
    rng = random.Random(7)
    rows = [(i, f"{sentence(rng, 20)} {plain.format(insult if i % 5 == 0 else '', '')}") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int")
    found = toxicity.scored(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in found)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        exact_dedup.exact_duplicates(empty), near_dedup.near_duplicates(empty), mixing.mix(empty), packing.pack(empty, TOKENIZER),
        quality.judged(empty), fluency.log_scores(empty), toxicity.scored(empty, labels),
        language.identify(empty, language.learn(empty.withColumnRenamed("doc_id", "id"))),
        main_text.extracted(empty.withColumnRenamed("text", "html"))]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline(spark, docs, tmp_path):
    clashing = docs.selectExpr("*", "1 AS id", "'x' AS size", "'y' AS lang_pred", "'z' AS kept")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert 10 < found.select("doc_id").distinct().count() < docs.count() - 10
    for _, stage in corpus_pipeline.STAGES[:-1]:
        clashing = stored(stage(spark, clashing, str(tmp_path)), "stage")
        assert clashing.columns == [*docs.columns, "id", "size", "lang_pred", "kept"]
    assert clashing.count() > 0


def test_stages_take_long_texts_in_small_batches(spark, monkeypatch):
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(800)), lambda i: F.concat(F.lit("w"), i)), " ")
    docs = spark.range(0, 3000, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", words, "id").alias("text"), F.when(F.col("id") < 9, "en").alias("lang"))

    def checked(batches):
        for batch in batches:
            assert batch.nbytes < 6 << 20
            yield batch

    def mapped(df, run, schema, *args, original=type(docs).mapInArrow, **kwargs):
        return original(df, lambda batches: run(checked(batches)), schema, *args, **kwargs)

    monkeypatch.setattr(type(docs), "mapInArrow", mapped)
    for stage in (corpus_pipeline.known_language, corpus_pipeline.distinct_texts, corpus_pipeline.sequences):
        assert stored(stage(spark, docs, ""), "stage").select("doc_id").distinct().count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "école", None), (3, "12 %", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows[:2]


def test_chats_read_back_as_they_were(spark):
    """Turns are made of the template's control strings and escapes."""
    rng = random.Random(8)
    parts = ["###", " ", "### ", ": ", ":", "</turn>", "\n", "\\", "<", "/turn>", "#", "user", "é🙂", "</turn>\n### assistant: "]
    turns = [(i // 4, i % 4, "".join(rng.choices(parts, k=rng.randint(0, 3))) if i % 5 == 0 else ["user", "assistant"][i % 2],
              "".join(rng.choices(parts, k=rng.randint(0, 7)))) for i in range(1200)]
    found = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in found.select("*", chat.parsed(F.col("formatted")).alias("turns")).collect()}
    for key, r in back.items():
        own = [(role, text) for conv, _, role, text in turns if conv == key]
        assert [tuple(x) for x in r.turns] == own
        assert "".join(s.text for s in r.segments) == r.formatted
        learned = [re.sub(r"\\(.)", r"\1", s.text, flags=re.S) if "\\" in s.text else s.text for s in r.segments if s.loss]
        assert learned == [text for role, text in own if role == "assistant"]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(9)
    nodes = [*range(200)]
    rng.shuffle(nodes)
    edges = [*zip(nodes[:60], nodes[1:61]), *((nodes[70], x) for x in nodes[71:90]), *((rng.choice(nodes[100:]), rng.choice(nodes[100:])) for _ in range(60))]
    component = {x: x for x in nodes}
    for _ in nodes:
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {x: least for x, least in component.items() if x != least}


def test_links_beside_a_common_centre_are_candidates(spark):
    """Copies share some of their changes, so that many are near each other but far from the first one."""
    rng = random.Random(11)
    centre = {*range(100)}
    sets = []
    for family in range(40):
        shared = rng.sample(range(100), rng.randint(6, 14))
        for _ in range(3):
            lost = {*shared, *rng.sample(range(100), rng.randint(0, 5))}
            sets.append((centre - lost) | {1000 * family + x for x in shared} | {10**6 + rng.randrange(300) for _ in range(rng.randint(0, 4))})

    def near(a, b):
        return 100 * len(a & b) >= 80 * len(a | b)

    rows = [(i + 1, 0, len(s), len(centre), near(s, centre), sorted(s ^ centre), 0 if near(s, centre) else i + 1) for i, s in enumerate(sets)]
    balls = spark.createDataFrame(rows, "x long, y long, x_n long, y_n long, linked boolean, differences array<long>, `group` long")
    found = {(r.x, r.y) for r in near_dedup.across(balls, 80).collect()}
    wanted = {(i + 1, j + 1) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if near(a, b) and rows[i][-1] != rows[j][-1]}
    assert len(wanted) > 50 and wanted <= found and len(found) < len(sets) ** 2 / 8
