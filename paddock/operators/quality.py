"""Data-quality reports and quarantines.

Each report is one pass of joins and grouped aggregations over the stored
text. Groups are pre-aggregated (to distinct values per key) before they are
gathered, so even a key holding a large share of all rows moves only its few
distinct values across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import RACE_KEY, race_date
from paddock.functions.labels import going_of_surface
from paddock.functions.parse import digits, parse_number

# Result fields of a run and the digit width each must have.
RUN_VALUE_FORMS = [
    ("kakutei_chakujun", 2),
    ("tansho_odds", 4),
    ("tansho_ninkijun", 2),
    ("corner_01_tsuka_juni", 2),
    ("corner_04_tsuka_juni", 2),
    ("kohan_3f", 3),
]

VALID_GOINGS = ["0", "1", "2", "3", "4"]


def _named_faults(faults: list[tuple[str, Column]]) -> Column:
    """Array of the names whose fault condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in faults]))


def orphan_runs(runs: DataFrame, races: DataFrame) -> DataFrame:
    """Runs whose race key matches no race row; an inner join would drop them.
    A run with a NULL key part never matches and is reported."""
    return runs.join(races.select(*RACE_KEY), RACE_KEY, "left_anti").select(
        *RACE_KEY, "umaban", "ketto_toroku_bango"
    )


def repeated_race_rows(races: DataFrame) -> DataFrame:
    """Race keys held by two or more rows: ``copies`` rows, ``versions``
    distinct rows. NULL key parts form their own group value."""
    per_version = races.groupBy(*races.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(*RACE_KEY)
        .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def runs_without_pedigree(runs: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Horses that ran but have no pedigree row (exact id match), with their
    number of runs."""
    return (
        runs.where(F.col("ketto_toroku_bango").isNotNull())
        .join(pedigree.select("ketto_toroku_bango"), "ketto_toroku_bango", "left_anti")
        .groupBy("ketto_toroku_bango")
        .agg(F.count(F.lit(1)).alias("run_count"))
    )


def _spelling_variants(df: DataFrame, key: str, name: str) -> DataFrame:
    """Per key: sorted distinct non-NULL names and the key's row count."""
    per_name = df.where(F.col(key).isNotNull()).groupBy(key, name).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy(key)
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.sort_array(F.collect_list(name)).alias("spellings"),
        )
        .withColumn("spelling_count", F.size("spellings").cast("long"))
        .where(F.col("spelling_count") >= 2)
    )


def horse_name_variants(runs: DataFrame) -> DataFrame:
    """Horses whose name appears in more than one exact spelling."""
    return _spelling_variants(runs, "ketto_toroku_bango", "bamei").select(
        "ketto_toroku_bango", "spelling_count", "spellings"
    )


def jockey_name_variants(runs: DataFrame) -> DataFrame:
    """Jockey codes that appear with more than one exact short-name spelling."""
    return _spelling_variants(runs, "kishu_code", "kishumei_ryakusho").select(
        "kishu_code", "spelling_count", "spellings", F.col("rows").alias("ride_count")
    )


def run_value_faults() -> Column:
    """Names of the run result fields that are NULL or not of their digit form."""
    return _named_faults([(c, ~digits(c, w)) for c, w in RUN_VALUE_FORMS])


def invalid_run_values(runs: DataFrame) -> DataFrame:
    """Run rows with at least one malformed result field, with the reasons."""
    return (
        runs.select(*RACE_KEY, "umaban", "ketto_toroku_bango", run_value_faults().alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
    )


def race_value_faults() -> Column:
    """Names of the impossible race values, in report order."""
    distance = parse_number("kyori")
    going = going_of_surface()
    return _named_faults(
        [
            ("race_date", race_date().isNull()),
            ("kyori", ~digits("kyori", 4) | ~F.coalesce((distance >= 1) & (distance <= 10000), F.lit(False))),
            ("track_code", ~digits("track_code", 2)),
            ("baba_jotai", ~F.coalesce(going.isin(VALID_GOINGS), F.lit(False))),
            ("shusso_tosu", ~digits("shusso_tosu", 2) | (F.col("shusso_tosu") == "00")),
        ]
    )


def invalid_race_values(races: DataFrame) -> DataFrame:
    """Race rows with an impossible date, distance, surface, going or field size."""
    return races.select(*RACE_KEY, race_value_faults().alias("bad_columns")).where(F.size("bad_columns") > 0)


def split_valid(df: DataFrame, faults: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``bad_columns``) for a fault expression,
    so valid rows keep flowing while the bad ones are stored with reasons."""
    tagged = df.withColumn("bad_columns", faults)
    return tagged.where(F.size("bad_columns") == 0).drop("bad_columns"), tagged.where(F.size("bad_columns") > 0)


def field_size_check(races: DataFrame, runs: DataFrame) -> DataFrame:
    """Races whose recorded starter count differs from the runners delivered
    less the scratched ones (or is unreadable). One row per distinct race key
    and recorded count."""
    per_runner = (
        runs.groupBy(*RACE_KEY, "umaban").agg(F.max(F.col("ijo_kubun_code") == "1").alias("scratched"))
    )
    per_race = per_runner.groupBy(*RACE_KEY).agg(
        F.count("umaban").alias("runner_count"),
        F.count_if(F.col("umaban").isNotNull() & F.col("scratched")).alias("scratched_count"),
    )
    recorded = races.select(*RACE_KEY, "shusso_tosu").distinct()
    joined = recorded.join(per_race, RACE_KEY, "left").select(
        *RACE_KEY,
        "shusso_tosu",
        F.coalesce("runner_count", F.lit(0)).cast("long").alias("runner_count"),
        F.coalesce("scratched_count", F.lit(0)).cast("long").alias("scratched_count"),
    )
    recorded_n = parse_number("shusso_tosu")
    starters = F.col("runner_count") - F.col("scratched_count")
    return joined.where(recorded_n.isNull() | (recorded_n != starters))
