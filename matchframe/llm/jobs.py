"""The operators as jobs on a table folder: each takes ``(spark, folder)``.

Paths are ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.llm import (
    line_quality,
    mixing,
    near_duplicates as near,
    perspectives,
    piece_transducer,
    prefix_bpe,
    quality_rules,
    secrets,
    url_filter,
    warc,
    winnowing,
)

MODEL = "piece_bpe_32k.model"  # in the folder that TOKENIZER_DIR names
WORD_MODEL = "word_bpe_49k.json"  # beside it


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it is usual for its language and source."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = quality_rules.cut_lineage(quality_rules.measure(docs).drop("text"), "measured")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(measured).select("doc_id", *counts, "base_failed", "kept", "lang", "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 takes."""
    mixed = mixing.mix(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of their edited texts."""
    return winnowing.fingerprints(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets in every document, and a digest of those of the three basic kinds."""
    found = secrets.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(joined(basic), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def line_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document; a fifth of the labels is held out of the fit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = line_quality.train(docs, _table(spark, folder, "labels").where(~held_out))
    return line_quality.score(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "n_lines",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, without their html."""
    return warc.archive_and_read(_table(spark, folder, "pages")).drop("html", "url")


def participant_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return perspectives.rotate(_table(spark, folder, "conversations"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return piece_transducer.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 85 percent."""
    return near.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def word_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL)
    encoded = prefix_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), path)
    return prefix_bpe.decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
