"""Form features: closing-time rank and wet-track aptitude."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.keys import race_id
from paddock.functions.parse import parse_number

WET_GOINGS = ["2", "3", "4"]
FIRM_GOING = "1"


def last_3f_rank(runs: DataFrame) -> DataFrame:
    """Rank of each runner's final-600-metre time within its race, fastest
    first; ties share a rank and the next rank skips.

    Times that are missing or not above zero get no rank and do not push
    others down. Ranks are worked out over a race's distinct times, each with
    its number of rows, and joined back, so many copies of one run never meet
    in one window.
    """
    t = parse_number("kohan_3f") / 10
    timed = runs.select(
        race_id().alias("race_id"),
        "umaban",
        "ketto_toroku_bango",
        F.when(t > 0, t).alias("last_3f"),
    )
    times = timed.where(F.col("last_3f").isNotNull()).groupBy("race_id", "last_3f").agg(F.count(F.lit(1)).alias("n"))
    faster = Window.partitionBy("race_id").orderBy("last_3f").rowsBetween(Window.unboundedPreceding, -1)
    ranks = times.select(
        F.col("race_id").alias("_race"),
        F.col("last_3f").alias("_time"),
        (F.coalesce(F.sum("n").over(faster), F.lit(0)) + 1).cast("int").alias("last_3f_rank"),
    )
    same = F.col("race_id").eqNullSafe(F.col("_race")) & (F.col("last_3f") == F.col("_time"))
    return timed.join(ranks, same, "left").drop("_race", "_time")


def wet_track_aptitude(typed: DataFrame) -> DataFrame:
    """Per horse: mean relative finish (finish / field size) on firm going minus
    the same on wet going; positive means it runs better in the wet.

    Only runs with a positive finish and field size count. NULL when either
    side has no counted run. One partial aggregate per horse and partition is
    shuffled, never the runs themselves.
    """
    counted = (F.col("finish") > 0) & (F.col("field_size") > 0)
    rel = F.when(counted, F.col("finish") / F.col("field_size"))
    firm = counted & (F.col("baba_jotai") == FIRM_GOING)
    wet = counted & F.col("baba_jotai").isin(WET_GOINGS)
    agg = typed.groupBy("ketto_toroku_bango").agg(
        F.count_if(firm).alias("firm_count"),
        F.count_if(wet).alias("wet_count"),
        F.avg(F.when(firm, rel)).alias("firm_avg"),
        F.avg(F.when(wet, rel)).alias("wet_avg"),
    )
    return agg.select(
        "ketto_toroku_bango",
        "firm_count",
        "wet_count",
        F.when(
            (F.col("firm_count") > 0) & (F.col("wet_count") > 0), F.col("firm_avg") - F.col("wet_avg")
        ).alias("wet_track_aptitude"),
    )
