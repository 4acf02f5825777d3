"""Reading the landed tables.

Each table is one parquet dataset ``<folder>/<name>.parquet``.  The match
exports keep every CSV cell as raw text, so nothing is typed at the scan; typing
happens in :mod:`matchframe.operators.canonical`, after the scan has pruned the
columns a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *, spread: bool = True) -> DataFrame:
    """Scan one table.

    A small table may land as a single file with one row group, which would
    leave the text parsing that follows on one core.  ``spread`` then
    round-robins the rows over the cluster's default parallelism; with a large
    input the scan already has at least that many splits and nothing changes.
    """
    ensure_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def has_column(df: DataFrame, name: str) -> bool:
    """Header lookup as Spark resolves names: case-insensitively."""
    return name.lower() in {c.lower() for c in df.columns}


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail early, naming the columns, when a required input column is absent."""
    missing = [c for c in required if not has_column(df, c)]
    if missing:
        raise ValueError(f"{what}: required column(s) missing: {', '.join(missing)}")
