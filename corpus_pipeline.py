"""From raw documents to token ids: five stages, each written before the next one reads it.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.llm import mixing, near_duplicates, piece_transducer, quality_rules, secrets
from matchframe.llm.jobs import MODEL
from matchframe.llm.text import WORD
from matchframe.session import cut_lineage


OTHERS = "columns beside"  # what the operators don't read; so their own columns may have any name


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one."""
    return docs.select(*used, F.struct(F.lit(0).alias("no column"), *(f"`{c}`" for c in docs.columns if c not in used)).alias(OTHERS))


def put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` again, and with the number of characters that their texts have now."""

    def column(name: str) -> Column:
        if name == "n_chars":
            return F.char_length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col(f"`{name}`") if name in used else F.col(OTHERS)[name].alias(name)

    used = {name for name in rows.columns if name not in rows.schema[OTHERS].dataType.names}
    return rows.select(*map(column, docs.columns))


def usual_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rows = set_aside(docs, "text", "lang", "source")
    return put_back(quality_rules.apply_quality_rules(rows).where("kept"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, and of rows with equal ids and wordless texts."""
    # ids may repeat, so rows are told apart by a number, which is written to stay the same
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    wordless = rows.where(~F.coalesce(F.col("text").rlike(WORD), F.lit(False)))
    first = wordless.groupBy("doc_id", "text").agg(F.min("_row").alias("_row")).select("_row")
    repeated = wordless.select("_row").join(first, "_row", "left_anti")
    dropped = found.where("NOT kept").select(F.col("doc_id").alias("_row")).unionByName(repeated)
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return put_back(secrets.redact(secrets.scan_secrets(set_aside(docs, "text"))), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source up to its share of words, in copies where it is small."""
    return put_back(mixing.render(mixing.mix(set_aside(docs, "doc_id", "text", "source"))), docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the SentencePiece ids of every text."""
    return piece_transducer.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality rules", usual_quality),
    ("near-duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's table: the mixed documents with ``ids``, ``n_tokens`` and ``round_trip``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
