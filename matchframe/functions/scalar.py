"""Small column expressions shared by the grading and feature operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] while keeping NULL as NULL (``least``/``greatest`` would skip it)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
    )


def safe_reciprocal(c: Column) -> Column:
    """1 / c, NULL when c is NULL or exactly 0."""
    return F.try_divide(F.lit(1.0), F.when(c != 0, c))


def is_true(cond: Column) -> Column:
    """A predicate in which NULL counts as failure."""
    return F.coalesce(cond, F.lit(False))


# Confidence label thresholds, highest first.
CONFIDENCE_LABELS = [(75.0, "VERY HIGH"), (60.0, "HIGH"), (45.0, "MEDIUM"), (30.0, "LOW")]


def confidence_label(score: Column) -> Column:
    expr = F.when(score >= CONFIDENCE_LABELS[0][0], CONFIDENCE_LABELS[0][1])
    for bound, label in CONFIDENCE_LABELS[1:]:
        expr = expr.when(score >= bound, label)
    return F.when(score.isNotNull(), expr.otherwise("VERY LOW"))
