"""How far luck alone moves the returns of the return tables.

A group's runs are redrawn at random, as many as it has, again and again; the middle nine
tenths of the redrawn returns are its interval. Only how often each payout occurs in a
group matters for that, so runs are counted per group and payout first: a group of any
size becomes one row with at most as many entries as there are different odds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paddock.operators.returns import HORSE_KEYS, JOCKEY_KEYS, SIRE_KEYS, all_known, winning_odds_tenths
from paddock.operators.runs import typed_runs

OUTSIDE = 0.05  # share of redraws below the interval, and above it
REDRAWS = 4000  # puts the true share outside each end within 0.03 of OUTSIDE, by over eight deviations
_CELLS = 1_000_000  # numbers drawn at a time


def redrawn_range(tenths: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """The ends of the middle redraws' sums, for payouts that occur so many times.

    The generator always starts alike: the same payouts give the same range."""
    random, runs = np.random.default_rng(0), int(times.sum())
    rows = max(1, _CELLS // len(times))
    sums = np.sort(np.concatenate([
        random.multinomial(runs, times / runs, size=min(rows, REDRAWS - done)) @ tenths for done in range(0, REDRAWS, rows)]))
    outside = int(REDRAWS * OUTSIDE)
    return float(sums[outside - 1]), float(sums[-outside])


@F.pandas_udf(StructType([StructField("low", DoubleType()), StructField("high", DoubleType())]))
def _range_of_sums(tenths: pd.Series, times: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([redrawn_range(*group) for group in zip(tenths, times)], columns=["low", "high"])


def _payouts_per_group(counted: DataFrame, table_name: str, keys: list[str], least: int) -> DataFrame:
    """Per group of at least ``least`` runs: the runs, their sum and each payout's number."""
    per_payout = counted.where(all_known(keys)).groupBy(*keys, "tenths").agg(F.sum("n").alias("n"))
    groups = per_payout.groupBy(*keys).agg(
        F.sum("n").alias("runs"), F.sum(F.col("n") * F.col("tenths")).alias("total"),
        F.array_sort(F.collect_list(F.struct("tenths", "n"))).alias("payouts"))
    return groups.where(F.col("runs") >= least).select(
        F.lit(table_name).alias("table_name"), F.array(*keys).alias("group_keys"), "runs", "total", "payouts")


def return_intervals(runs: DataFrame, races: DataFrame, pedigree_extract: DataFrame,
                     min_sire_races: int = 20, min_rides: int = 10, min_horse_races: int = 3) -> DataFrame:
    """One row per group of the sire, jockey and horse return tables: its ``roi`` there, and
    ``roi_low`` and ``roi_high``, between which nine tenths of redraws fall.

    Repeated runs count each time. A group that never won has 0 for all three. Empty
    tables give no rows."""
    typed = typed_runs(runs, races).withColumn("tenths", F.coalesce(winning_odds_tenths(), F.lit(0.0)))
    count = lambda keys: typed.groupBy(*keys, "tenths").agg(F.count("*").alias("n"))
    sires = pedigree_extract.select("ketto_toroku_bango", "sire_id", "sire_name")
    by_sire = count(["ketto_toroku_bango", "track_type", "track_condition"]).join(sires, "ketto_toroku_bango")
    groups = _payouts_per_group(by_sire, "sire_track_roi", SIRE_KEYS, min_sire_races)
    groups = groups.union(_payouts_per_group(count(JOCKEY_KEYS), "jockey_course_odds", JOCKEY_KEYS, min_rides))
    groups = groups.union(_payouts_per_group(count(HORSE_KEYS), "horse_course_roi", HORSE_KEYS, min_horse_races))
    percent = lambda tenths: tenths / 10 / F.col("runs") * 100
    row = lambda some, low, high: some.select(
        "table_name", "group_keys", percent(F.col("total")).alias("roi"), percent(low).alias("roi_low"), percent(high).alias("roi_high"))
    drawn = groups.where("total > 0").withColumn("sums", _range_of_sums("payouts.tenths", "payouts.n"))
    return row(drawn, F.col("sums.low"), F.col("sums.high")).union(row(groups.where("total = 0"), F.lit(0.0), F.lit(0.0)))
