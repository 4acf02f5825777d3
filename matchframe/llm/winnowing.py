"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of every ``WINDOW`` consecutive
hashes the smallest is selected, the rightmost one if several are equal.  Any
passage of ``GRAM + WINDOW - 1`` characters that two texts share therefore puts at
least one common hash in both fingerprints, whatever surrounds it.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

from matchframe.llm.text import mix

GRAM = 8
WINDOW = 16


def select(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and character positions of a text's selected grams, by position.

    A text shorter than ``gram`` has one hash of all its characters, an empty one
    none.  Fewer than ``window`` grams form one window.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(chars):
        return chars, np.zeros(0, np.int64)
    gram = min(gram, len(chars))
    # rolling by doubling: the hash of a run is that of its halves
    hashes, length, base = chars + np.uint64(1), 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    done, power = None, base
    covered = 0
    while True:
        if gram & length:
            if done is None:
                done = hashes
            else:
                done = done[: len(chars) - covered - length + 1] * power + hashes[covered : len(chars) - length + 1]
            covered += length
        if covered == gram:
            break
        hashes = hashes[: len(hashes) - length] * power + hashes[length:]
        power = power * power
        length *= 2
    hashes = mix(done)
    # the smallest (upper hash bits, position from the right) of each window is its rightmost smallest
    place = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - place)
    window, length = min(window, len(hashes)), 1
    while length * 2 <= window:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    if length < window:
        least = np.minimum(least[: length - window], least[window - length :])
    chosen = np.flatnonzero(np.diff(least, prepend=~least[0]))
    places = (np.uint64(0xFFFFFFFF) - (least[chosen] & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return hashes[places], places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def as_text(hashes: np.ndarray, places: np.ndarray) -> str:
    """All hashes in base64, a comma, and all steps from one position to the next in base64.

    Numbers are big-endian: a hash takes 8 bytes, a step as few as the largest one
    needs.  ``from_text`` reads them back.
    """
    if not len(hashes):
        return ""
    steps = np.diff(places, prepend=0)
    steps = steps.astype(np.min_scalar_type(int(steps.max())).newbyteorder(">"))
    return f"{b64encode(hashes.astype('>u8')).decode()},{b64encode(steps).decode()}"


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and positions that ``as_text`` wrote."""
    hashes, _, steps = map(b64decode, fingerprint.partition(","))
    hashes = np.frombuffer(hashes, ">u8").astype(np.uint64)
    width = len(steps) // max(len(hashes), 1) or 1
    return hashes, np.cumsum(np.frombuffer(steps, f">u{width}"), dtype=np.int64)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of the following text."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def in_sequence(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` in descending ``doc_id`` order, dealt to ordered ranges.

    Adds ``range``, and per range the row that follows its last one, with ``ahead``
    1; after the very last row comes the first.  Each text is moved once.  Ranges
    are cut at quantiles of the ids.  A null id comes last; equal ids are ordered by
    text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = docs.select(F.percentile_approx("doc_id", [i / count for i in range(1, count)], 100 * count)).first()[0]
    splits = [-float("inf"), *sorted({float(x) for x in quantiles or ()}), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    cut = Bucketizer(splits=splits, inputCol="number", outputCol="range")
    ranged = lambda rows: cut.transform(rows.withColumn("number", number)).drop("number").withColumn("range", F.col("range").cast("int"))
    # at most one row for each range
    firsts = {r["range"]: r["first"] for r in ranged(docs.select("doc_id")).groupBy("range").agg(F.max("doc_id").alias("first")).collect()}
    order = sorted(firsts, reverse=True)
    after = {firsts[b]: a for a, b in zip(order, order[1:] + order[:1])}
    heads = spark.createDataFrame([*after.items()], "first long, range int")
    heads = docs.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("first"))).drop("first")
    rows = ranged(docs).withColumn("ahead", F.lit(0)).unionByName(heads.withColumn("ahead", F.lit(1)))
    return rows.repartition("range").sortWithinPartitions("range", "ahead", F.desc("doc_id"), "text")


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` its fingerprint, that of its edited text, and likenesses.

    The edited text has its last third replaced by the beginning of the next
    document in descending order of ``doc_id``; after the last comes the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (the next document's
    likeness).  A null text is empty; a table of one row is followed by itself.
    """

    def rows_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = None
        for batch in batches:
            for doc_id, text, part, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "ahead"))):
                row = (doc_id, text or "", part, select(text or "", gram, window))
                if held and held[2] == part:
                    yield held, row
                held = None if ahead else row

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for (doc_id, text, _, own), (_, following, _, near) in rows_with_next(batches):
            changed = edited(text, following)
            new = select(changed, gram, window)
            digest = hashlib.sha256(changed.encode()).hexdigest()
            out.append((doc_id, len(text), digest, as_text(*own), as_text(*new), likeness(own[0], new[0]), likeness(own[0], near[0])))
            size += len(text)
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_sequence(docs).mapInArrow(scan, schema)
