"""Landed JSON feed documents -> one row per match record.

A landed file is one row ``(file_name, league_id, fetched_at, body)``.  The
body is parsed once into a ``VARIANT``; a body that is not JSON, not an
object, or has no ``data`` array yields no records.  At most ``limit`` records
are taken per document, in document order, or all with no limit.  Files landed twice give their
records twice (bag semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

RECORDS_PER_DOCUMENT = 300


def explode_documents(files: DataFrame, limit: int | None = RECORDS_PER_DOCUMENT) -> DataFrame:
    """(file_name, league_id, fetched_at, pos, rec VARIANT) per record; ``limit`` None takes all.

    Where a record repeats a key, its last value counts.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # the parser stops after one value.  In an array before a mark that no body foresees,
    # a body can neither end early nor be followed by anything
    mark = F.xxhash64("body")
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(parsed, "$[1]", "long") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    data = F.when(whole, F.try_variant_get(parsed, "$[0].data", "array<variant>"))
    if limit is not None:
        data = F.slice(data, 1, limit)
    kept = [c for c in ("file_name", "league_id", "fetched_at", "copy") if c in files.columns]
    return files.select(*kept, F.posexplode(data).alias("pos", "rec")).withColumn("pos", F.col("pos").cast("int"))


def number_copies(files: DataFrame) -> DataFrame:
    """``files`` with ``copy``: 1 where a document lands for the first time, 2 for its next copy, and so on.

    On a stream the counts are kept as state, so they go on after a restart.
    """
    if not files.isStreaming:
        return files.withColumn("copy", F.row_number().over(Window.partitionBy("file_name").orderBy("fetched_at")).cast("long"))

    def number(_, frames, state):
        seen = state.get[0] if state.exists else 0
        for frame in frames:
            yield frame.assign(copy=range(seen + 1, seen + len(frame) + 1))
            seen += len(frame)
        state.update((seen,))

    schema = StructType([*files.schema]).add("copy", "long")
    return files.groupBy("file_name").applyInPandasWithState(
        number, schema, "seen long", "append", GroupStateTimeout.NoTimeout
    )


def feed_records(files: DataFrame, limit: int = RECORDS_PER_DOCUMENT) -> DataFrame:
    """Records as JSON text: (file_name, league_id, fetched_at, pos, record)."""
    return explode_documents(files, limit).select(
        "file_name", "league_id", "fetched_at", "pos", F.to_json("rec").alias("record")
    )
