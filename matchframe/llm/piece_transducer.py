"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer reads normalised text and writes pieces.  Its arcs are the model's
pieces, and for characters that no piece holds, their bytes.  Composed with a text
it is a lattice over the text's positions, and the encoding is the lattice's
shortest path in the tropical semiring (weights add up along a path, the least sum
wins).

A unigram model weighs a piece by its negative log-probability.  In a BPE model a
path is an encoding exactly if every two neighbours would also be left apart on
their own.  So there each two neighbours weigh 0 if merging leaves them apart and
infinity otherwise, and one path remains.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

SPACE = "▁"
REMEMBERED = 1 << 20  # segments whose encoding a task keeps, at most
NORMAL, USER, UNUSED, BYTE = 1, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """Numbers and values of the fields of a protocol buffer message."""

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    at = 0
    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        length = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield number, data[at : at + length]
        at += length


class Transducer:
    """Encodes and decodes with the pieces ``(text, score, kind)`` of a model, in the order of their ids."""

    def __init__(self, pieces: list[tuple[str, float, int]], kind: int = BPE, prefix: bool = True) -> None:
        self.kind, self.prefix = kind, prefix
        self.ids = {p: i for i, (p, _, k) in enumerate(pieces) if k in (NORMAL, USER, UNUSED)}
        self.scores = [s for _, s, _ in pieces]
        self.texts = [p for p, _, _ in pieces]
        self.bytes = {int(p[1:-1], 16): i for i, (p, _, k) in enumerate(pieces) if k == BYTE}
        # all beginnings of pieces; -1 where no piece ends
        self.prefixes = {p[:k]: -1 for p in self.ids for k in range(1, len(p))} | self.ids
        self.unknown = 10 - min(self.scores)
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.spelled = [
            values.get(i, p.replace(SPACE, " ").encode() if k in (NORMAL, USER, UNUSED) else b"")
            for i, (p, _, k) in enumerate(pieces)
        ]
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        # no piece goes on after a run of spaces has begun anew, so texts fall into independent segments
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        barrier = "" if any("\n" in p for p in self.ids) else r"\n"
        self.segments = re.compile(r"(?s).+" if joined else f"{SPACE}*[^{SPACE}{barrier}]+|{SPACE}+" + (r"|\n" if barrier else ""))

    @classmethod
    def load(cls, path: str) -> Transducer:
        """Reads a ``.model`` file.  Models that map characters while normalising are refused."""
        with open(path, "rb") as file:
            model = list(_fields(file.read()))
        pieces = []
        for _, piece in (f for f in model if f[0] == 1):
            values = dict(_fields(piece))
            pieces.append((values[1].decode(), struct.unpack("<f", values.get(2, bytes(4)))[0], values.get(3, NORMAL)))
        trainer = dict(_fields(next(v for n, v in model if n == 2)))
        rules = dict(_fields(next(v for n, v in model if n == 3)))
        if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1) or trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models with the identity normaliser are supported")
        return cls(pieces, trainer.get(3, UNIGRAM), bool(rules.get(3, 1)))

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: the best-scored neighbours are merged first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(self.scores[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not pairs:
                return parts
            k = -max(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def weight(self, before: int | None, piece: int) -> float:
        """Of an arc that writes ``piece`` after ``before`` (None: a byte, or the start)."""
        if self.kind == UNIGRAM:
            return -self.scores[piece]
        if before is None:
            return 0.0
        apart = self.apart.get((before, piece))
        if apart is None:
            a, b = self.texts[before], self.texts[piece]
            apart = self.apart[before, piece] = self.merged(a + b) == [a, b]
        return 0.0 if apart else inf

    def shortest_path(self, text: str) -> list[int]:
        """Ids of the lattice's shortest path."""
        n, known, apart, unigram = len(text), self.prefixes, self.apart, self.kind == UNIGRAM
        best, arcs = [0.0] + [inf] * n, [(0, None)] * (n + 1)
        for i in range(n):
            cost, before = best[i], arcs[i][1]
            for j in range(i + 1, n + 1):
                piece = known.get(text[i:j])
                if piece is None:  # no piece starts like this
                    if j == i + 1 and cost + self.unknown < best[j]:
                        best[j], arcs[j] = cost + self.unknown, (i, None)
                    break
                if piece < 0 or best[j] <= cost:  # weights are never negative
                    if piece < 0 and j == i + 1 and cost + self.unknown < best[j]:
                        best[j], arcs[j] = cost + self.unknown, (i, None)
                    continue
                if unigram or before is None or apart.get((before, piece)) is None:
                    total = cost + self.weight(before, piece)
                else:
                    total = cost if apart[before, piece] else inf
                if total < best[j]:
                    best[j], arcs[j] = total, (i, piece)
        out: list[int] = []
        while n:
            i, piece = arcs[n]
            if piece is None:
                out += [self.bytes[b] for b in reversed(text[i:n].encode())]
            else:
                out.append(piece)
            n = i
        return out[::-1]

    def __getitem__(self, segment: str) -> bytes:
        found = self.known.get(segment)
        if found is None:
            found = self.known[segment] = array("i", self.shortest_path(segment)).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        for memory in (self.known, self.apart):
            if len(memory) > REMEMBERED:
                memory.clear()
        text = (SPACE if self.prefix else "") + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.__getitem__, self.segments.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(1)
def load(path: str) -> Transducer:
    return Transducer.load(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` (``text`` and any other columns) with ``ids``, ``n_tokens`` and ``round_trip``.

    ``model`` is the path of a SentencePiece model on every executor.  ``ids`` are
    the text's pieces, without marks for its start or end.  ``round_trip`` tells
    whether decoding them gives the text again.  A null or empty text has no
    pieces.  Columns of these names are replaced.
    """
    names = ["ids", "n_tokens", "round_trip"]
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [tokenizer.encode(t) for t in texts]
                same = [tokenizer.decode(i) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.array(np.diff(ends)), pa.array(same, pa.bool_())], [*part.schema.names, *names]
                )

    schema = StructType([*docs.schema]).add("ids", ArrayType(IntegerType()))
    return docs.mapInArrow(run, schema.add("n_tokens", "integer").add("round_trip", "boolean"))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``text`` made from ``ids``; null ids give an empty text."""
    encoded = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(model)
        for batch in batches:
            texts = [tokenizer.decode(np.array(i or [], np.int32)) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema]).add("text", "string"))
