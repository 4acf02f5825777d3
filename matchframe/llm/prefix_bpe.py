"""Byte-pair encoding and decoding by dynamic programming over a text's prefixes.

The encoding of a word's prefix has one last token, and what comes before it is the
encoding of a shorter prefix.  So the encoder stores one token for every prefix.  A
suffix automaton of the vocabulary lists the tokens that a prefix ends with, and the
one that stays apart from the last token before it is the right one.  Following these
tokens back from the word's end gives its ids, without a single merge.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

REMEMBERED = 24 << 20  # bytes of words and ids after which a task forgets those that it no longer meets
PIECE = 1 << 16  # characters of a text that are split into words at a time
END = 256  # added to the last byte of a word
LETTERS = 2 * END
TESTS = 1 << 20  # results of pair tests that a task keeps


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Lookup:
    """Values of whole-number keys, for whole arrays at once; -1 for others."""

    def __init__(self, pairs: dict[int, int]) -> None:
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.values = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], -1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.values[place], -1)


class SuffixAutomaton:
    """All substrings of the given words; tells which of the words a text ends with.

    A state stands for substrings that end at the same places.  ``length`` is that of
    its longest one, and ``link`` the state of the longest substring that also ends
    elsewhere.
    """

    def __init__(self, words: list[str]) -> None:
        self._next: list[dict[int, int]] = [{}]
        link, length = self._link, self._length = [-1], [0]
        word = {self._add(w): i for i, w in enumerate(words)}  # each word is the longest of its state
        # the longest word that a state ends with is its own or that of its link
        nearest = [0] * len(length)
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            nearest[state] = state if state in word else nearest[link[state]]
        link[0] = 0
        self.link, self.length, self.nearest = (np.array(x, np.int32) for x in (link, length, nearest))
        self.shorter = self.nearest[self.link]  # the next shorter word after a state's own
        self.word = np.full(len(length), -1, np.int32)
        self.word[list(word)] = list(word.values())
        self.next = Lookup({state * LETTERS + c: to for state, step in enumerate(self._next) for c, to in step.items()})
        del self._next, self._link, self._length

    def _add(self, word: str) -> int:
        last = 0
        for letter in map(ord, word):
            last = self._extend(last, letter)
        return last

    def _extend(self, last: int, letter: int) -> int:
        known = self._next[last].get(letter)
        if known is not None:
            return known if self._length[known] == self._length[last] + 1 else self._split(last, known, letter)
        new = self._state({}, self._length[last] + 1, 0)
        while last >= 0 and letter not in self._next[last]:
            self._next[last][letter] = new
            last = self._link[last]
        if last >= 0:
            known = self._next[last][letter]
            whole = self._length[known] == self._length[last] + 1
            self._link[new] = known if whole else self._split(last, known, letter)
        return new

    def _split(self, last: int, known: int, letter: int) -> int:
        """Gives the substrings of ``known`` that follow ``last`` a state of their own."""
        copy = self._state(self._next[known].copy(), self._length[last] + 1, self._link[known])
        self._link[known] = copy
        while last >= 0 and self._next[last].get(letter) == known:
            self._next[last][letter] = copy
            last = self._link[last]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def step(self, state: np.ndarray, matched: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads a letter in each of several texts: the new states, and the lengths of the substrings they end with."""
        after = self.next(state * np.int64(LETTERS) + letter)
        while len(lost := np.flatnonzero((after < 0) & (state > 0))):
            state[lost] = self.link[state[lost]]
            matched[lost] = self.length[state[lost]]
            after[lost] = self.next(state[lost] * np.int64(LETTERS) + letter[lost])
        return np.maximum(after, 0), np.where(after < 0, 0, matched + 1)


class WordBPE:
    """Encodes and decodes like the model in a ``tokenizers`` file.

    It reads byte-level models that split texts into words by a pattern and drop what
    lies between them, and that have no decoder of their own.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, splits = settings["model"], (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        kinds = [s["type"] for s in splits]
        plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
        if model["type"] != "BPE" or not plain or kinds != ["Split", "ByteLevel"] or settings["decoder"]:
            raise ValueError(f"{path} is not a byte-level BPE model of words")
        if splits[0]["behavior"] != "Removed" or not splits[0]["invert"] or splits[1]["add_prefix_space"] or splits[1]["use_regex"]:
            raise ValueError(f"{path} splits texts in another way")
        self.library = Tokenizer.from_file(path)
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])

        self.suffix = model.get("end_of_word_suffix") or ""
        self.letters = _byte_letters()
        vocabulary = model["vocab"]
        self.ids = np.fromiter(vocabulary.values(), np.int32, len(vocabulary))
        self.automaton = SuffixAutomaton([self._spelled(token) for token in vocabulary])
        ranks: dict[int, int] = {}
        self.span = max(vocabulary.values()) + 1
        self.left, self.right = np.full((2, self.span), -1, np.int32)
        self.born = np.full(self.span, -1, np.int32)  # rank of the merge that makes a token
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            ranks[vocabulary[a] * self.span + vocabulary[b]] = rank
            token = vocabulary[a + b]
            if self.born[token] < 0:
                self.left[token], self.right[token], self.born[token] = vocabulary[a], vocabulary[b], rank
        self.rank = Lookup(ranks)
        self.tested, self.result = np.full(TESTS, -1, np.int64), np.zeros(TESTS, bool)

        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.added = {text: array("i", [i]).tobytes() for text, i in added.items()}
        marks = sorted(map(regex.escape, added), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None
        self.space = regex.compile(r"\s")
        self.known, self.older = dict(self.added), {}
        self.size = 0

    def _spelled(self, token: str) -> str:
        """A token's bytes as characters; the last one of a word is moved up by ``END``."""
        last = bool(self.suffix) and token.endswith(self.suffix)
        codes = [self.letters[c] for c in (token[: -len(self.suffix)] if last else token)]
        return "".join(map(chr, codes[:-1])) + chr(codes[-1] + END * last)

    def merging_parts(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the tokens ``a`` and ``b`` as they are when they stand side by side.

        Undoes their merges from the latest to the first, and looks at each two
        neighbours at the border on the way: had they merged before they became part
        of something else, the border would be gone.
        """
        apart = np.ones(len(a), bool)
        which = np.arange(len(a))
        a_until = b_until = np.full(len(a), np.iinfo(np.int32).max)
        while len(which):
            rank = self.rank(a * np.int64(self.span) + b)
            # of overlapping equal pairs the left one merges first
            joined = (rank >= 0) & (rank < a_until) & (rank <= b_until)
            apart[which[joined]] = False
            a_born, b_born = self.born[a], self.born[b]
            undo_a = a_born > b_born
            more = ~joined & (np.maximum(a_born, b_born) >= 0)
            a, a_until = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, a_born, a_until)[more]
            b, b_until = np.where(undo_a, b, self.left[b])[more], np.where(undo_a, b_until, b_born)[more]
            which = which[more]
        return apart

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``merging_parts`` with a memory of earlier tests."""
        pair = a * np.int64(self.span) + b
        slot = (pair * 0x9E3779B1 >> 12) % TESTS
        known = self.tested[slot] == pair
        apart = self.result[slot]
        new = np.flatnonzero(~known)
        if len(new):
            apart[new] = self.merging_parts(a[new], b[new])
            self.tested[slot[new]] = -1  # where several pairs fall into one slot, both writes must agree
            last = np.full(len(new), False)
            last[np.unique(slot[new], return_index=True)[1]] = True
            self.tested[slot[new[last]]], self.result[slot[new[last]]] = pair[new[last]], apart[new[last]]
        return apart

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of several words, as 32-bit numbers."""
        spelled = [w.encode() for w in words]
        sizes = np.fromiter(map(len, spelled), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")  # so that the words still being read come first
        sizes = sizes[order]
        data = np.frombuffer(b"".join([spelled[i] for i in order]), np.uint8).astype(np.int32)
        starts = np.cumsum(sizes) - sizes
        if self.suffix:
            data[starts + sizes - 1] += END
        # of every prefix its last token and that token's length; prefix k of a word is at its start + k - 1
        last, length = np.zeros((2, len(data)), np.int32)
        state, matched = np.zeros((2, len(words)), np.int32)
        automaton = self.automaton
        for k in range(int(sizes[0])):
            reading = int(np.searchsorted(-sizes, -k, "left"))
            state, matched = automaton.step(state[:reading], matched[:reading], data[starts[:reading] + k])
            word, open_ = automaton.nearest[state], np.arange(reading)
            while len(open_):
                size = automaton.length[word]
                token = self.ids[automaton.word[word]]
                before = starts[open_] + k - size
                fits = (size <= matched[open_]) & (word > 0)
                inner = np.flatnonzero(fits & (size <= k))
                fits[inner] = (length[before[inner]] > 0) & self.apart(last[before[inner]], token[inner])
                last[starts[open_[fits]] + k], length[starts[open_[fits]] + k] = token[fits], size[fits]
                going = ~fits & (word > 0)  # none may fit inside of a word that ends with a mark
                open_, word = open_[going], automaton.shorter[word[going]]
        # from the words' ends back to their starts
        at, kept = starts + sizes - 1, np.zeros(len(data), bool)
        open_ = np.arange(len(words))
        while len(open_):
            kept[at[open_]] = True
            at[open_] -= length[at[open_]]
            open_ = open_[at[open_] >= starts[open_]]
        ends = np.concatenate([[0], np.cumsum(kept)])[np.append(starts, len(data))] * 4
        ids = last[kept].tobytes()
        found = [b""] * len(words)
        for i, a, b in zip(order.tolist(), ends[:-1].tolist(), ends[1:].tolist()):
            found[i] = ids[a:b]
        return found

    def learn(self, parts: list[str]) -> None:
        """Makes sure that the ids of all ``parts``, which spaces separate, are known."""
        if self.size > REMEMBERED:
            self.older, self.known, self.size = self.known, dict(self.added), 0
        new = set(parts).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((part, self.older[part]) for part in again)
        self.size += 230 * len(again)
        new = list(new - again)
        words = list(map(self.words, new))
        distinct = list(set(chain.from_iterable(words)))
        ids = dict(zip(distinct, self.encode_words(distinct))) if distinct else {}
        self.known.update((part, b"".join(map(ids.__getitem__, inside))) for part, inside in zip(new, words))
        self.size += 230 * len(new) + 2 * sum(map(len, new))

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return self.pattern.findall(text.lower())
        if text.isprintable():  # and so known to all of these libraries
            return self.pattern.findall(normalize("NFC", text).replace("Σ", "σ").lower())
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(self.letters[c] for c in word).decode() for word, _ in split]

    def pieces(self, text: str) -> Iterator[str]:
        """The text in pieces: marks, and what lies between them, cut before white space, which no word contains."""
        for part in self.marks.split(text) if self.marks else [text]:
            begin = 0
            while begin < len(part):
                space = self.space.search(part, begin + PIECE) if len(part) - begin > PIECE else None
                end = space.start() if space else len(part)
                yield part[begin:end]
                begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def finish() -> None:
            self.learn([part for _, parts in waiting for part in parts])
            for i, parts in waiting:
                found[i].append(b"".join(map(self.known.__getitem__, parts)))
            waiting.clear()

        for i, text in enumerate(texts):
            for piece in self.pieces(text):
                waiting.append((i, [piece] if piece in self.added else piece.replace("\n", " ").split(" ")))
                size += len(piece)
                if size > 16 * PIECE:
                    finish()
                    size = 0
        finish()
        return [b"".join(ids) for ids in found]


@lru_cache(1)
def load(path: str) -> WordBPE:
    return WordBPE(path)


@lru_cache(1)
def token_names(path: str) -> pa.Array:
    """The tokens' letters by id, null for ids that no token has."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    names = {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (``text`` and any other columns) with ``ids``, the tokens of each whole text.

    ``tokenizer`` is the path of a ``tokenizers`` file on every executor.  Marks such as
    ``<|endoftext|>`` within a text become their own ids, as they do in that library;
    none are added.  A null or empty text has no ids.  Equal rows stay and get equal
    ids, an empty table stays empty, and a column ``ids`` is replaced.

    Tasks hold a batch of rows at a time.  A long text is read in pieces and needs
    about 10 times its size; a single word without an end needs about 20 times its own.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = model.encode([text or "" for text in part.column("text").to_pylist()])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "ids"])

    return docs.mapInArrow(run, StructType([*docs.schema]).add("ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``text`` made from ``ids``: the tokens' own letters, joined by spaces.

    That is how the library decodes models without a decoder.  Null ids give an empty
    text, and an unknown or null id is left out.  A column ``text`` is replaced.
    """
    encoded = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = token_names(tokenizer)
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten()
            known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(names)))
            tokens = names.take(pc.if_else(known, ids, None))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            there = np.concatenate([[0], np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))])
            ends = there[np.concatenate([[0], np.cumsum(sizes)])]
            texts = pc.binary_join(pa.LargeListArray.from_arrays(ends, tokens.drop_null()), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema]).add("text", "string"))
