"""What is known of a horse before a race: its record and its speed so far.

Every figure looks back over earlier dates only, so a race day's results change nothing
in the rows of that day or before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.starts import earlier_days, previous_start, starts

COURSE = ["keibajo_code", "track_type", "distance", "baba_jotai"]


def _if_known(horse_value: Column) -> Column:
    """Starts without a horse id share no record."""
    return F.when(F.col("ketto_toroku_bango").isNotNull(), horse_value)


def form_features(runs: DataFrame, races: DataFrame) -> DataFrame:
    """Per start: the horse's record, rest, changes of distance, weight and jockey, and the
    rank of its last closing time within that race. First starts have counts of 0 and NULLs."""
    in_race = Window.partitionBy("race_id").orderBy(F.asc_nulls_last("closing_time"))
    ranked = starts(runs, races).withColumn("closing_rank", F.when(F.col("closing_time").isNotNull(), F.rank().over(in_race)))
    before = earlier_days()
    carried = ["distance", "body_weight", "kishu_code", "closing_rank"]
    rows = ranked.select(
        "race_id", "umaban", "ketto_toroku_bango", "race_date", "distance", "body_weight", "kishu_code",
        F.count("*").over(before).alias("n"), F.count_if(F.col("finish") == 1).over(before).alias("wins"),
        F.avg("finish").over(before).alias("avg_finish"), previous_start(*carried).alias("last"))
    return rows.select(
        "race_id", "umaban", "ketto_toroku_bango", "race_date",
        F.coalesce(_if_known(F.col("n")), F.lit(0)).cast("long").alias("starts_before"),
        F.coalesce(_if_known(F.col("wins")), F.lit(0)).cast("long").alias("wins_before"),
        _if_known(F.col("avg_finish")).alias("avg_finish_before"),
        _if_known(F.datediff("race_date", "last.race_date")).alias("days_since_last"),
        _if_known(F.col("distance") - F.col("last.distance")).alias("distance_change"),
        _if_known(F.col("body_weight") - F.col("last.body_weight")).alias("weight_change"),
        _if_known(F.col("kishu_code") != F.col("last.kishu_code")).alias("jockey_changed"),
        _if_known(F.col("last.closing_rank")).cast("int").alias("prev_last_3f_rank"))


def race_seconds() -> Column:
    """``soha_time`` (minutes, two digits of seconds, tenths) in seconds; NULL for other
    text, for 0000 and for seconds above 59."""
    part = lambda at, n: F.substring("soha_time", at, n).try_cast("double")
    valid = F.col("soha_time").rlike(r"^[0-9][0-5][0-9]{2}\z") & (F.col("soha_time") != "0000")
    return F.when(valid, part(1, 1) * 60 + part(2, 2) + part(4, 1) / 10)


def speed_figures(runs: DataFrame, races: DataFrame) -> DataFrame:
    """Per start: the mean winning time so far on the same course and going, the start's
    own figure against it, and the horse's previous and best figure.

    Winning times are added up per course and day first. Running totals then pass over
    days, not over starts, and join back on course and day."""
    timed = starts(runs, races).withColumn("seconds", race_seconds())
    won = (F.col("finish") == 1) & F.col("seconds").isNotNull()
    # Tenths as whole numbers: sums are exact in any order.
    days = timed.groupBy(*COURSE, "race_date").agg(
        F.count_if(won).alias("n"), F.sum(F.when(won, F.round(F.col("seconds") * 10).cast("long"))).alias("tenths"))
    so_far = Window.partitionBy(*COURSE).orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    standards = days.select(
        *COURSE, "race_date", F.sum("n").over(so_far).alias("standard_winners"), F.sum("tenths").over(so_far).alias("standard_tenths"))
    rated = timed.join(standards, [*COURSE, "race_date"], "left").withColumn(
        "standard_time", F.when(F.col("standard_winners") > 0, F.col("standard_tenths") / F.col("standard_winners") / 10))
    rated = rated.withColumn("speed_figure", F.col("standard_time") / F.col("seconds") * 100)
    return rated.select(
        "race_id", "umaban", "ketto_toroku_bango", "race_date", F.coalesce("standard_winners", F.lit(0)).cast("long").alias("standard_winners"),
        "standard_time", "speed_figure", _if_known(previous_start("speed_figure")["speed_figure"]).alias("prev_speed_figure"),
        _if_known(F.max("speed_figure").over(earlier_days())).alias("best_speed_before"))
