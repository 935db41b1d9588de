"""Texts longer than what a task looks at together, and tables without rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from surveytab.llm import chat, language, near_dedup, packing, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_of_a_long_text_give_the_same_words(monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choice("aB é \n") for _ in range(rng.randint(1, 300))) for _ in range(200)] + ["x" * 500, " " * 500, " " + "y" * 77 + " "]
    whole = [words.word_hashes(*next(words.chunks(pa.array([text])))[1:])[0].tolist() for text in texts]
    monkeypatch.setattr(words, "CHUNK_BYTES", 16)
    assert [words.word_hashes(*next(words.chunks(pa.array([text])))[1:])[0].tolist() for text in texts] == whole
    assert sum(map(len, whole)) == sum(len([w for w in text.replace("\n", " ").split(" ") if w]) for text in texts)


def test_white_space_without_end_is_tokenised():
    with open(TOKENIZER, encoding="utf-8") as file:
        vocabulary = file.read()
    text = "a" + " " * 5_000_000 + "b\n"
    assert packing.encoder(vocabulary)(text).tolist() == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids


def test_the_language_network_against_plain_loops():
    rng = np.random.default_rng(2)
    languages = ["de", "en"]
    windows = rng.integers(0, 256, (6, language.WINDOW), np.uint8)
    network = language.train(windows, [languages[i % 2] for i in range(6)])
    found = language.judge(network, windows)
    for window, scores in zip(windows, found):
        pooled = []
        for width, filters in zip(language.WIDTHS, network[1]):
            for f in range(filters.shape[2]):
                pooled.append(max(sum(float(filters[j, window[i + j], f]) for j in range(width))
                                           for i in range(len(window) - width + 1)))
        raw = [sum(p * float(w) for p, w in zip(pooled, column[:-1])) + float(column[-1]) for column in network[2].T]
        shares = np.exp(np.array(raw) - max(raw))
        assert np.exp(scores) == pytest.approx(shares / shares.sum(), abs=1e-4)


def test_chats_without_turns(spark):
    assert chat.digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_a_large_text_among_near_copies(spark):
    """Made-up texts of 3 MB that differ in one word, and one that doesn't belong to them."""
    rng = random.Random(9)
    long = [f"w{rng.randrange(10**6)}" for _ in range(400_000)]
    other = [*long]
    other[1000] = "changed"
    rows = [(1, " ".join(long)), (2, " ".join(other)), (3, " ".join(long[:100_000]))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
