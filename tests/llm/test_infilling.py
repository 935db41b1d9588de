"""Fill-in-the-middle texts against plain Python, and back."""

import hashlib
import random
import re

import pytest

from surveytab.llm import infilling

SCHEMA = "key long, doc_id long, form string, text string"


def plain_result(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: empty, of one kind of character, with sentinels whole and in parts, and long ones."""
    rng = random.Random(4)
    texts = [None, "", "a", "é", "\n", "ab<P>c", "<S>", "x <M", "<P <S <M", "<<<", "S>P>M>", "日本語 text 𝒳y\U0001F600", "a" * 3000, " " * 3000]
    texts += ["".join(rng.choice("ab é<PSM>\n日") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [(i, None if i == 20 else i // 2 if i > 400 else i, "x", text) for i, text in enumerate(texts)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests(spark, rows, monkeypatch):
    found = infilling.digests(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = []
    for _, key, _, text in rows:
        *about, output = plain_result(key, text)
        wanted.append((key, *about, sha(output), sha(text or "")))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_texts_come_back(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    made = infilling.infilling(docs)
    assert made.columns == ["key", "doc_id", "text", "form"]
    assert {r.key: (r.form, r.text) for r in made.collect()} == {i: plain_result(key, text)[1::3] for i, key, _, text in rows}
    assert {r.key: r.text for r in infilling.original(made).collect()} == {i: text or "" for i, _, _, text in rows}


def test_blocks_of_a_long_text_join(rows, monkeypatch):
    import pyarrow as pa

    wanted = [infilling.arranged(str(i), pa.py_buffer((text or "").encode()), 1, 100, 50) for i, _, _, text in rows]
    monkeypatch.setattr(infilling, "BLOCK_BYTES", 7)
    for (i, _, _, text), old in zip(rows, wanted):
        new = infilling.arranged(str(i), pa.py_buffer((text or "").encode()), 1, 100, 50)
        assert (new.units, new.form, [p[1:] for p in new.output]) == (old.units, old.form, [p[1:] for p in old.output])
        assert [*map(infilling._chars, new.parts)] == [len(p.view().tobytes().decode()) for p in old.parts]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert infilling.digests(none).isEmpty() and infilling.original(infilling.infilling(none)).isEmpty()
