"""Elo ratings: a sequential fold over matches in kickoff order.

Each update is non-linear in two teams' ratings, so the fold cannot be
expressed as a window or an associative combine.  What *is* independent are
pools of teams that never meet: a match only touches the ratings of teams in
its connected component of the "has played" graph.  The job therefore

1. labels each team with its connected component (iterative minimum-label
   propagation with pointer jumping over the distinct team pairs), unless the caller already knows a pool key;
2. hash-partitions the narrow match rows ``(match_id, date, home, away,
   result)`` by pool and sorts them within partitions by ``(pool, date,
   match_id)``;
3. streams each partition through ``mapInPandas``, which keeps only a
   ``team -> rating`` map: memory is O(teams of the partition) plus one Arrow
   batch, never a whole group.

Ratings start at 1500, ``E = 1 / (1 + 10^((away - home)/400))``, ``S`` is 1 / 0.5
/ 0 for a home win / draw / away win, and the home side gains ``k (S - E)``
that the away side loses.  There is no home advantage, margin or season reset.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import cut_lineage

ELO_SCHEMA = "match_id long, home_elo double, away_elo double, elo_diff double"
ELO_FULL_SCHEMA = ELO_SCHEMA + ", home_elo_after double, away_elo_after double"


def team_pools(matches: DataFrame, *, max_rounds: int = 64, write_every: int = 4) -> DataFrame:
    """(team, pool) where pool is the smallest team name of its connected component.

    Each round takes the smallest label among a team's neighbours, then jumps
    to the label of that label (pointer jumping), so the number of rounds
    grows with the logarithm of the component diameter.  Rounds are kept in
    memory and written to the shared folder every ``write_every`` rounds to cut
    the lineage.
    """
    pairs = matches.select(F.col("home_team").alias("a"), F.col("away_team").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    edges = cut_lineage(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                        "team_edges")
    labels = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("pool")).withColumnRenamed("a", "team")
    labels = cut_lineage(labels, "team_pools")
    held = []
    for i in range(max_rounds):
        cand = (
            edges.join(labels, edges["a"] == labels["team"])
            .groupBy(edges["b"].alias("team"))
            .agg(F.min("pool").alias("cand"))
        )
        step = labels.join(cand, "team", "left").select(
            "team", F.least("pool", F.coalesce("cand", "pool")).alias("pool")
        )
        ref = step.select(F.col("team").alias("_t"), F.col("pool").alias("_p"))
        jumped = step.join(ref, step["pool"] == ref["_t"], "left").select(
            "team", F.least("pool", F.coalesce("_p", "pool")).alias("pool")
        )
        if (i + 1) % write_every == 0:
            nxt = cut_lineage(jumped, "team_pools")
        else:
            nxt = jumped.persist()
            held.append(nxt)
        prev = labels.select(F.col("team").alias("_t"), F.col("pool").alias("_old"))
        changed = nxt.join(prev, nxt["team"] == prev["_t"]).where(F.col("pool") != F.col("_old")).limit(1).count()
        labels = nxt
        if changed == 0:
            final = cut_lineage(labels, "team_pools")
            for df in held:
                df.unpersist()
            return final
    raise RuntimeError("team pools did not converge")


def _fold(k: float, start: float, with_after: bool = False):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, float] = {}
        for pdf in batches:
            n = len(pdf)
            home_elo = [0.0] * n
            away_elo = [0.0] * n
            home_after = [0.0] * n
            away_after = [0.0] * n
            homes = pdf["home_team"].tolist()
            aways = pdf["away_team"].tolist()
            results = pdf["result"].tolist()
            for i in range(n):
                h, a = homes[i], aways[i]
                rh = ratings.get(h, start)
                ra = ratings.get(a, start)
                home_elo[i] = rh
                away_elo[i] = ra
                expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
                delta = k * (results[i] - expected)
                ratings[h] = rh + delta
                ratings[a] = (ratings[a] if a == h else ra) - delta
                home_after[i] = ratings[h]
                away_after[i] = ratings[a]
            out = pd.DataFrame({"match_id": pdf["match_id"], "home_elo": home_elo, "away_elo": away_elo})
            out["elo_diff"] = out["home_elo"] - out["away_elo"]
            if with_after:
                out["home_elo_after"] = home_after
                out["away_elo_after"] = away_after
            yield out

    return run


def elo_ratings(
    matches: DataFrame,
    *,
    k: float = 20.0,
    start: float = 1500.0,
    pool_col: str | None = None,
    partitions: int | None = None,
    with_after: bool = False,
    pool_min_rows: int = 500_000,
) -> DataFrame:
    """Pre-match ``home_elo``, ``away_elo`` and ``elo_diff`` for every match row.

    ``with_after`` also returns each side's rating after the match.  Pools of
    teams are discovered only for inputs of at least ``pool_min_rows`` matches;
    below that one ordered pass over the narrow match rows is cheaper than the
    label propagation rounds.
    """
    result = (
        F.when(F.col("home_goals") > F.col("away_goals"), 1.0)
        .when(F.col("home_goals") == F.col("away_goals"), 0.5)
        .otherwise(0.0)
    )
    games = matches.select("match_id", "date", "home_team", "away_team", result.alias("result"))
    if pool_col is None and matches.count() < pool_min_rows:
        games = games.withColumn("_pool", F.lit(""))
    elif pool_col is None:
        pools = team_pools(matches)
        games = games.join(pools, games["home_team"] == pools["team"], "left").select(
            "match_id", "date", "home_team", "away_team", "result", F.coalesce("pool", "home_team").alias("_pool")
        )
    else:
        games = games.join(matches.select("match_id", F.col(pool_col).alias("_pool")), "match_id")
    n = partitions or int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = games.repartition(n, "_pool").sortWithinPartitions("_pool", "date", "match_id")
    return ordered.mapInPandas(_fold(k, start, with_after), ELO_FULL_SCHEMA if with_after else ELO_SCHEMA)


def current_ratings(matches: DataFrame, **kwargs) -> DataFrame:
    """(team, rating, matches, last_played): each team's rating after its latest match.

    The latest match per team is a ``max_by`` aggregate over the two team rows of
    every match, combined on the map side.
    """
    after = elo_ratings(matches, with_after=True, **kwargs)
    rows = matches.select("match_id", "date", "home_team", "away_team").join(after, "match_id")
    sides = rows.select(
        "match_id", "date",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("home_elo_after").alias("rating")),
            F.struct(F.col("away_team").alias("team"), F.col("away_elo_after").alias("rating")),
        )),
    )
    return sides.groupBy("team").agg(
        F.max_by("rating", F.struct("date", "match_id")).alias("rating"),
        F.count(F.lit(1)).alias("matches"),
        F.max("date").alias("last_played"),
    )
