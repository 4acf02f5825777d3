"""Row rules of the cleaning stage, the drop ledger and pre-fit summaries.

Strict cleaning charges each line to the *first* rule it fails, in a fixed
order, so every rule is one branch of a single ``CASE`` expression that yields
``reject_reason`` (NULL = kept).  A predicate over NULL counts as a failure.
The ledger is then a plain ``groupBy(reject_reason)``: partial aggregation on
the map side, a handful of rows after the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.scalar import is_true

SIDES = ("home", "away")


def _both(template: str, test) -> Column:
    return test(F.col(template.format("home"))) & test(F.col(template.format("away")))


def _shots_ok() -> Column:
    cond = F.lit(True)
    for s in SIDES:
        shots, on_target = F.col(f"{s}_shots"), F.col(f"{s}_shots_on_target")
        cond = cond & shots.isNotNull() & on_target.isNotNull() & (shots >= 0) & (on_target >= 0) & (on_target <= shots)
    return cond


def _cards_ok() -> Column:
    return _both("{}_yellow_cards", lambda c: c >= 0) & _both("{}_red_cards", lambda c: c >= 0)


def _win_prob_rules() -> list[tuple[str, Column]]:
    rules = []
    for odds in ("odds_ft_home_team_win", "odds_ft_draw", "odds_ft_away_team_win"):
        prob = F.col(f"{odds}_prob")
        rules.append((f"invalid_{odds}_prob", (prob > 0) & (prob < 1)))
    return rules


def strict_rules(layout: str) -> list[tuple[str, Column]]:
    """Ordered (reason, predicate-that-must-hold) pairs of strict cleaning."""
    rules: list[tuple[str, Column]] = [
        ("invalid_dates", F.col("date").isNotNull()),
        ("missing_goals", F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()),
        ("negative_goals", _both("{}_goals", lambda c: c >= 0)),
        ("invalid_xg", _both("pre_{}_xg", lambda c: c > 0)),
    ]
    if layout == "a":
        rules.append(
            ("invalid_market_features", (F.col("avg_goals_market") > 0) & _both("pre_match_{}_ppg", lambda c: c >= 0))
        )
    else:
        rules.append(("invalid_ppg", _both("pre_match_{}_ppg", lambda c: c >= 0)))
    rules += [
        ("invalid_odds", F.col("odds_over25") > 1.01),
        ("invalid_ctmcl", (F.col("CTMCL") > 0) & (F.col("CTMCL") < 10)),
    ]
    if layout == "a":
        pcts = ("btts_pct", "over15_pct", "over25_pct", "over35_pct")
        ok = F.lit(True)
        for p in pcts:
            ok = ok & F.col(p).isNotNull()
        rules.append(("invalid_ou_percentages", ok))
    rules += [
        ("invalid_shots", _shots_ok()),
        ("invalid_corners", _both("{}_corners", lambda c: c >= 0)),
        ("invalid_cards", _cards_ok()),
        *_win_prob_rules(),
        ("missing_team", F.col("home_team").isNotNull() & F.col("away_team").isNotNull()),
    ]
    return rules


def reject_reason(rules: list[tuple[str, Column]]) -> Column:
    """First failed rule as text, NULL when every rule holds."""
    expr = None
    for reason, holds in rules:
        fails = ~is_true(holds)
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def with_reject_reason(df: DataFrame, layout: str, absent: Collection[str] = ()) -> DataFrame:
    """Adds the first failed rule.  Rules on odds that the export doesn't have (``absent``) don't apply."""
    skipped = {f"invalid_{name}_prob" for name in absent}
    if "odds_over25" in absent:
        skipped |= {"invalid_odds", "invalid_ctmcl"}
    return df.withColumn("reject_reason", reject_reason([r for r in strict_rules(layout) if r[0] not in skipped]))


def rule_names(layout: str) -> list[str]:
    return [name for name, _ in strict_rules(layout)]


def cleaning_ledger(judged: DataFrame) -> DataFrame:
    """Lines per first failing rule (zero counts omitted) plus the ``kept`` row.

    ``pct_of_input`` divides by the input line count, taken from the same small
    aggregate with a window over its few rows; it is NULL for an empty table.
    """
    per_reason = judged.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines"))
    kept_row = judged.sparkSession.createDataFrame([("kept",)], "reason string")
    counted = per_reason.select(F.coalesce("reject_reason", F.lit("kept")).alias("reason"), "lines")
    # The 'kept' row exists even when nothing passes.
    ledger = kept_row.join(counted, "reason", "full").select("reason", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
    total = F.sum("lines").over(_whole())
    return ledger.select("reason", "lines", F.try_divide(F.lit(100.0) * F.col("lines"), total).alias("pct_of_input"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def essentials_kept(df_with_market: DataFrame) -> Column:
    """The six-model profile's filter: over-odds checks, then essential fields present and positive."""
    positive = [
        "pre_home_xg", "pre_away_xg", "pre_match_home_ppg", "pre_match_away_ppg", "avg_goals_market",
        "btts_pct", "over15_pct", "over25_pct", "over35_pct",
    ]
    cond = (F.col("odds_over25") > 1.01) & (F.col("CTMCL") > 0) & (F.col("CTMCL") < 10)
    for c in ("date", "home_team", "away_team", "home_goals", "away_goals"):
        cond = cond & F.col(c).isNotNull()
    for c in positive:
        cond = cond & (F.col(c) > 0)
    return is_true(cond)


def target_summary(df: DataFrame) -> DataFrame:
    """Mean and sample deviation of home, away and total goals."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in ("home_goals", "away_goals", "total_goals"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return df.agg(*aggs)


def market_line_summary(df: DataFrame) -> DataFrame:
    """The market line right after the over-odds checks."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("CTMCL").alias("ctmcl_mean"),
        F.stddev_samp("CTMCL").alias("ctmcl_std"),
        F.min("CTMCL").alias("ctmcl_min"),
        F.max("CTMCL").alias("ctmcl_max"),
        F.avg("IP_OVER").alias("ip_over_mean"),
    )


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null count per column and in total, in one pass (``count_if`` + ``unpivot``)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    total = sum((F.col(c) for c in columns), F.lit(0))
    wide = counts.select(
        "_rows", *[F.col(c).cast("long").alias(c) for c in columns], total.cast("long").alias("_all_columns")
    )
    long = wide.unpivot("_rows", columns + ["_all_columns"], "column_name", "nulls")
    is_total = F.col("column_name") == "_all_columns"
    denom = F.when(is_total, F.col("_rows") * F.lit(len(columns))).otherwise(F.col("_rows"))
    return long.select(
        F.when(is_total, F.lit("*")).otherwise(F.col("column_name")).alias("column_name"),
        F.col("nulls").cast("long").alias("nulls"),
        F.try_divide(F.lit(100.0) * F.col("nulls"), denom).alias("null_pct"),
    )
