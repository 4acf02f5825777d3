"""Byte-pair encoding against the tokenizers library, and against merging by definition."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchframe.llm import jobs, prefix_bpe

# made up for the tests: parts of words, marks, and characters that are normalised or unknown
PARTS = """a b in the th e s 's ' aaaa !! !!!! -- é É İ Σ ς 1 ２ ½ <|endoftext|> <|startoftext|> <| I é ́ 漢字 한 ᄀ ᅡ 😀 👍🏽 THE ß ŉ""".split() + [
    " ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "‍",
    "\U00012680",
    "x" * 40,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def model(path):
    return prefix_bpe.load(path)


def ids(data):
    return np.frombuffer(data, np.int32).tolist()


def test_odd_texts_encode_as_the_library_does(model, library):
    deal = random.Random(3)
    texts = ["".join(deal.choices(PARTS, k=deal.randint(0, 14))) for _ in range(3000)]
    texts += ["".join(deal.choices("abehnrst.!", k=deal.randint(0, 40))) for _ in range(3000)]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids(i) for i in model.encode(texts)] == expected


def test_long_texts_are_cut_between_words(model, library, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "PIECE", 10)
    text = "some words, of which averyveryverylongone is cut nowhere\n" * 50 + "x" * 5000
    assert ids(model.encode([text])[0]) == library.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again(model, monkeypatch):
    before = model.encode(["the same words", "and others"])
    monkeypatch.setattr(prefix_bpe, "REMEMBERED", 0)
    for _ in range(3):
        assert model.encode(["the same words", "and others"]) == before


def test_automaton_lists_all_words_that_a_text_ends_with():
    deal = random.Random(5)
    words = sorted({"".join(deal.choices("ab", k=deal.randint(1, 5))) for _ in range(25)})
    automaton = prefix_bpe.SuffixAutomaton(words)
    text = "".join(deal.choices("abc", k=400))
    state, matched = np.zeros((2, 1), np.int32)
    for end in range(1, len(text) + 1):
        state, matched = automaton.step(state, matched, np.array([ord(text[end - 1])]))
        found, at = [], automaton.nearest[state[0]]
        while at:
            if automaton.length[at] <= matched[0]:
                found.append(words[automaton.word[at]])
            at = automaton.shorter[at]
        assert found == sorted((w for w in words if text[:end].endswith(w)), key=len, reverse=True)


def test_whole_table(spark, small, odd, library):
    for folder in (small, odd):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        expected = []
        for doc_id, text in rows:
            found = library.encode(text or "", add_special_tokens=False).ids
            texts = " ".join(map(str, found)), library.decode(found, skip_special_tokens=False)
            expected.append((doc_id, len(found), *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
        key = lambda row: tuple(map(str, row))
        assert sorted(map(tuple, jobs.word_piece_ids(spark, folder).collect()), key=key) == sorted(expected, key=key)


def test_odd_rows(spark, path):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "y"), (None, "a b", None), (3, "word " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = prefix_bpe.encode(docs, path)
    assert sorted(len(r.ids) for r in encoded.collect()) == [0, 0, 0, 2, 50_000]
    decoded = {r.doc_id: r.text for r in prefix_bpe.decode(encoded, path).collect()}
    assert decoded[None] == "a</w> b</w>" and decoded[1] == decoded[2] == ""
    assert prefix_bpe.encode(docs.limit(0), path).collect() == []
    odd_ids = spark.createDataFrame([(None,), ([320, None, -1, 10**9, 321],)], "ids array<int>")
    assert [r.text for r in prefix_bpe.decode(odd_ids, path).collect()] == ["", "a</w> b</w>"]
    assert prefix_bpe.decode(odd_ids.limit(0), path).collect() == []


def test_other_models_are_refused(path):
    with pytest.raises(ValueError):
        prefix_bpe.WordBPE(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
