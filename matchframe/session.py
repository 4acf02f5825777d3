"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# The JVM never compiles methods of more than 8000 bytes, so parsing many columns in one
# generated method runs several times slower than in the smaller ones of this limit.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

# Settings the library relies on: UTC wall clock for kickoffs, generated code that the JVM
# compiles, adaptive execution for skewed joins, and Arrow batches for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    METHOD_LIMIT[0]: METHOD_LIMIT[1],
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]", app_name: str = "matchframe", driver_memory: str | None = "8g", **conf: str
) -> SparkSession:
    """Create (or reuse) a local session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Kickoffs are UTC wall-clock times; all parsing assumes a UTC session, and code that the JVM compiles."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    name, limit = METHOD_LIMIT
    if int(spark.conf.get(name)) > int(limit):
        spark.conf.set(name, limit)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder); the
    library never invents a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    current = sc.getCheckpointDir()
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if not configured and current is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return (configured or current).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-stamped folder under the shared folder for one job's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{shared_dir(spark)}/matchframe/{job}/{stamp}_{uuid.uuid4().hex[:8]}"


def cut_lineage(df, name: str = "stage"):
    """Write ``df`` as a parquet table in the shared folder and read it back.

    Used where several branches of a job read the same intermediate result:
    they then scan compressed columns (with pruning and pushdown) instead of
    re-running its lineage, and a lost executor costs a re-read, not a
    recomputation of everything upstream.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)
