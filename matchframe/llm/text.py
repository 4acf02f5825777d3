"""UTF-8 text columns as NumPy bytes, and hashes of their words.

Words are runs of characters other than ``\\x20`` and ``\\x09``-``\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"
NEWLINE = 10

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offsets in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slabs(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[tuple]:
    """Runs of rows with about ``size`` bytes of text: (batch, bytes, offsets).

    NumPy needs several times a text's size for a moment; this bounds it.  A
    single longer text makes a run of its own.
    """
    for batch in batches:
        first = 0
        data, offsets = utf8(batch.column(column))
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            part = offsets[first : last + 1]
            yield batch.slice(first, last - first), data[part[0] : part[-1]], part - part[0]
            first = last


def separated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with a newline after each one, so that no run spans two texts."""
    return np.insert(data, offsets[1:], NEWLINE), offsets + np.arange(len(offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words with A-Z lower-cased, and each text's first word (n + 1 bounds)."""
    data, offsets = separated(data, offsets)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    heads = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(heads, lengths)
    factors = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    spread = (_LOWER[data[inside]].astype(np.uint64) + np.uint64(1)) * factors[place]
    return mix(np.add.reduceat(spread, heads) + lengths.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Per text the ascending distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, first = word_hashes(data, offsets)
    chain, chains = words, [words]
    for step in range(1, width):
        chain = mix(chain[: len(words) - step] * np.uint64(0x9E3779B97F4A7C15) + words[step:])
        chains.append(chain)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(chain[a : b - width + 1]))
        else:
            out.append(chains[b - a - 1][a : a + 1] ^ np.uint64(b - a) if b > a else words[:0])
    return out


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The rows of each run of equal ``keys``, which may span several batches."""
    key, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for name in keys:
            codes = batch.column(name).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            changes |= codes[1:] != codes[:-1]
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            now = tuple(batch.column(name)[start].as_py() for name in keys)
            if parts and now != key:
                yield key, pa.Table.from_batches(parts)
                parts = []
            key = now
            parts.append(batch.slice(start, end - start))
    if parts:
        yield key, pa.Table.from_batches(parts)


def joined_digests(rows: DataFrame, keys: list[str], order: list[str], column: str, between: str) -> DataFrame:
    """Per ``keys`` the SHA-256 of all texts in ``column``, joined by ``between`` in the given order.

    Texts are hashed as they come, so a group may be larger than a task's memory.
    Returns ``keys`` and ``sha256``.  Keys and texts must not be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            done = []
            for *now, text in zip(*(batch.column(c).to_pylist() for c in [*keys, column])):
                if now == key:
                    state.update(between.encode())
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = now, sha256()
                state.update(text.encode())
            yield batch_of(done)
        if key:
            yield batch_of([(*key, state.hexdigest())])

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * (len(keys) + 1)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*keys, "sha256"])

    types = [*(to_arrow_type(rows.schema[k].dataType) for k in keys), pa.string()]
    schema = StructType([*(rows.schema[k] for k in keys)]).add("sha256", "string")
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, column).mapInArrow(run, schema)
