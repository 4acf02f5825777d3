"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad.  Its features and those of the lines around it speak
for either, and neighbouring lines tend to agree.  Forward and backward passes
give each line's probability to be good, and a document's quality is the mean over
its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchframe.llm.text import NEWLINE, mix, separated, slabs, word_hashes

SAMPLE = 4000  # labelled documents that a model is fitted on, at most
LONGEST = 100_000  # characters of a document in the sample, at most
STEPS = 200
FEATURES = 8  # of one line

_SYMBOL, _UPPER, _DIGIT = (np.isin(np.arange(256), list(s)) for s in (b"#*$%&|<>", bytes(range(65, 91)), b"0123456789"))


class Model(NamedTuple):
    weights: np.ndarray  # bias, then the features of a line, its predecessor and its successor
    agree: float  # how strongly neighbouring lines agree


def lines_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and each text's first line (n + 1 bounds)."""
    data, offsets = separated(data, offsets)
    ends = np.flatnonzero(data == NEWLINE) + 1
    starts = np.concatenate([[0], ends[:-1]])
    bounds = np.searchsorted(starts, offsets)
    length = ends - starts

    def share(which: np.ndarray) -> np.ndarray:
        return np.add.reduceat(which[data].astype(np.int64), starts)

    words, first = word_hashes(data, np.concatenate([starts, ends[-1:]]))
    count = np.diff(first)
    total = np.maximum(count, 1)
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
    repeated = np.where(count > 1, again[np.maximum(first[1:] - 1, 0)] - again[first[:-1]], 0)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words), dtype=np.uint64)])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    known = mix(sums[first[1:]] - sums[first[:-1]] + mix(text.astype(np.uint64)))
    seen = np.ones(len(starts), bool)
    seen[np.unique(known, return_index=True)[1]] = False
    own = np.column_stack(
        [
            np.minimum(share(_SYMBOL) / total, 2),
            np.minimum(share(np.arange(256) == ord("!")) / total, 2),
            share(_UPPER) / length,
            repeated / total,
            seen & (count > 0),
            share(_DIGIT) / length,
            np.minimum((length - 1) / total, 30) / 10,
            count < 4,
        ]
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]], after[bounds[1:] - 1] = 0, 0
    return np.column_stack([np.ones(len(own)), own, before, after]), length, bounds


def marginals(odds: np.ndarray, bounds: np.ndarray, agree: float) -> tuple[np.ndarray, float]:
    """Each line's probability to be good, and the expected number of agreeing neighbours.

    ``odds`` are the lines' own odds.  All texts advance together, the longest first.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = bounds[:-1][order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")
    same = np.exp(agree)
    forward, good = np.empty(len(odds)), np.full(len(heads), 0.5)
    for t, n in enumerate(live):
        at, g = heads[:n] + t, good[:n]
        up = (g * same + 1 - g) * odds[at] if t else odds[at]
        down = g + (1 - g) * same if t else 1
        forward[at] = good[:n] = up / (up + down)
    out, agreeing, ahead = np.empty(len(odds)), 0.0, np.full(len(heads), 0.5)
    for t in range(len(live) - 1, -1, -1):
        at = heads[: live[t]] + t
        g, b = forward[at], ahead[: live[t]]
        out[at] = g * b / (g * b + (1 - g) * (1 - b))
        if t:
            up, down, past = odds[at] * b, 1 - b, forward[at - 1]
            both = same * (past * up + (1 - past) * down)
            agreeing += (both / (both + past * down + (1 - past) * up)).sum()
            up, down = same * up + down, up + same * down
            ahead[: live[t]] = up / (up + down)
    return out, agreeing


def own_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(features @ weights, -20, 20))


def fit(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> Model:
    """Maximises the likelihood of the texts' labels, which all their lines take."""
    texts = len(bounds) - 1
    labels = np.repeat(good.astype(float), np.diff(bounds))
    pairs = len(features) - texts
    point, mean, square = np.zeros(features.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):  # Adam
        found, agreeing = marginals(own_odds(features, point[:-1]), bounds, point[-1])
        slope = np.append(features.T @ (labels - found), pairs - agreeing) / texts - penalty * point
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        point = point + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(point[:-1], float(point[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    It is fitted on the driver, on at most ``sample`` labelled documents of at most
    ``LONGEST`` characters, in the order of a hash of their ids.  Rows without a
    label or id are left out.  Without any labelled document all texts score 0.5.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", F.col("quality").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slabs(batches, "text"):
            features, _, bounds = lines_of(data, offsets)
            rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())],
                ["doc_id", "quality", "features"],
            )

    texts = docs.select("doc_id", "text").join(chosen, "doc_id").where(F.coalesce(F.char_length("text"), F.lit(0)) <= LONGEST)
    rows = texts.mapInArrow(read, texts.drop("text").schema.add("features", "binary")).collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["features"]))  # sums then agree between runs
    if not rows:
        return Model(np.zeros(1 + 3 * FEATURES), 0.0)
    parts = [np.frombuffer(r["features"], np.float32).reshape(-1, 1 + 3 * FEATURES) for r in rows]
    bounds = np.cumsum([0, *map(len, parts)])
    return fit(np.concatenate(parts).astype(float), bounds, np.array([r["quality"] == 1 for r in rows]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``n_lines`` per row of ``docs`` (``doc_id``, ``text``).

    A null or empty text is one empty line.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slabs(batches, "text"):
            features, length, bounds = lines_of(data, offsets)
            good, _ = marginals(own_odds(features, model.weights), bounds, model.agree)
            means = np.add.reduceat(good * length, bounds[:-1]) / np.add.reduceat(length, bounds[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.clip(means, 0, 1)), pa.array(np.diff(bounds))],
                ["doc_id", "score", "n_lines"],
            )

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(judge, docs.select("doc_id").schema.add("score", "double").add("n_lines", "long"))
