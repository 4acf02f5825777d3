"""Incremental ingest of landed feed files with Structured Streaming.

Files are read as a file stream; each micro-batch is exploded (and optionally
mapped to canonical matches) and appended to a parquet table.  The file
sink's commit log and the checkpoint's source log make the output
exactly-once: a restart resumes after the last committed batch, neither
losing nor repeating a landed row.  ``maxFilesPerTrigger`` bounds a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchframe.session import ensure_utc

FEED_FILE_SCHEMA = "file_name string, league_id bigint, fetched_at timestamp, body string"


def start_feed_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame],
    *,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending ``transform(landed files)`` to the parquet table at ``sink``."""
    ensure_utc(spark)
    reader = spark.readStream.schema(FEED_FILE_SCHEMA)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing)
    writer = (
        transform(landed).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` run has processed every landed file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
