"""Jockey returns by course, surface and distance without a minimum sample.

Groups are nested: a jockey's rides, those on one course, and so on. The spread of returns
within groups and between them tells how far a group's own mean can be trusted; the rest
of its estimate comes from the group above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.starts import starts

KEYS = ["kishu_code", "course_name", "track_type", "distance_category"]
SUMS = ["rides", "won", "squares"]


def _totals(groups: DataFrame, keys: list[str]) -> DataFrame:
    return groups.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS]).withColumn("roi", F.col("won") / F.col("rides"))


def _spreads(groups: DataFrame, parents: int) -> tuple[float, float]:
    """Variance of returns within the groups, and of the groups' own means around their parents'."""
    n, m = F.col("rides"), F.col("roi")
    s = groups.agg(F.sum(n).alias("n"), F.count("*").alias("groups"), F.sum(F.col("squares") - n * m * m).alias("within"),
                   F.sum(n * (m - F.col("parent_roi")) ** 2).alias("between"), F.sum(n * n / F.col("parent_rides")).alias("shared")).first()
    if not s["n"] or s["n"] == s["groups"] or s["n"] - s["shared"] <= 1e-9 * s["n"]:
        return 0.0, 0.0
    within = s["within"] / (s["n"] - s["groups"])
    return within, max(0.0, (s["between"] - (s["groups"] - parents) * within) / (s["n"] - s["shared"]))


def pooled_course_returns(runs: DataFrame, races: DataFrame) -> DataFrame:
    """One row per group of each ``level``, from all rides (0) down to jockey, course, surface
    and distance (4): its keys (NULL below its level), ``rides``, ``roi`` and ``pooled_roi``.

    Rides are added up per finest group once; everything else works on these sums."""
    returned = F.when((F.col("win") == 1) & F.col("odds").isNotNull(), 100 * F.col("odds")).otherwise(0.0)
    rides = starts(runs, races).dropna(subset=KEYS).withColumn("returned", returned)
    finest = rides.groupBy(*KEYS).agg(F.count("*").alias("rides"), F.sum("returned").alias("won"), F.sum(F.col("returned") ** 2).alias("squares"))
    finest = finest.checkpoint(eager=True)
    level = _totals(finest, []).where("rides > 0").withColumn("pooled_roi", F.col("roi"))
    top = level.first()
    row = lambda groups, depth: groups.select(
        F.lit(depth).alias("level"), *[F.col(k) if i < depth else F.lit(None).cast("string").alias(k) for i, k in enumerate(KEYS)], "rides", "roi", "pooled_roi")
    result, parents = row(level, 0), 1
    if top is None:
        return result
    for depth in range(1, len(KEYS) + 1):
        above = [F.col("rides").alias("parent_rides"), F.col("roi").alias("parent_roi"), F.col("pooled_roi").alias("parent_pooled")]
        groups = _totals(finest, KEYS[:depth])
        if depth == 1:
            groups = groups.withColumns({"parent_rides": F.lit(top["rides"]), "parent_roi": F.lit(top["roi"]), "parent_pooled": F.lit(top["roi"])})
        else:
            groups = groups.join(level.select(*KEYS[: depth - 1], *above), KEYS[: depth - 1])
        within, between = _spreads(groups, parents)
        own = between * F.col("rides")
        pooled = (own * F.col("roi") + within * F.col("parent_pooled")) / (own + within) if between > 0 else F.col("parent_pooled")
        level = groups.withColumn("pooled_roi", pooled).drop("parent_rides", "parent_roi", "parent_pooled").checkpoint(eager=True)
        result, parents = result.unionByName(row(level, depth)), level.count()
    return result
