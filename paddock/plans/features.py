"""Feature tables: the five-table build, the per-run race card and the daily
pace refresh."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.keys import race_date
from paddock.operators import pace, returns
from paddock.operators.runs import COPIES, FEATURE_RUN_COLUMNS, SAME_RACE, typed_runs
from paddock.sources.joins import join_lookup
from paddock.sources.extracts import extract_pedigree
from paddock.sources.store import replace_partitions, replace_table

FEATURE_TABLES = ["sire_track_roi", "jockey_course_odds", "horse_course_roi", "pace_disadvantage", "pace_pattern_scores"]


# Typed-run columns the five feature tables read.
FEATURE_INPUTS = [
    SAME_RACE,
    COPIES,
    "race_id",
    "race_date",
    "ketto_toroku_bango",
    "bamei",
    "kishu_code",
    "kishumei_ryakusho",
    "kakutei_chakujun",
    "tansho_odds",
    "tansho_ninkijun",
    "finish",
    "popularity",
    "odds_tenths",
    "corner_1",
    "corner_4",
    "field_size",
    "win",
    "track_type",
    "track_condition",
    "course_name",
    "distance_category",
]


def feature_tables(runs: DataFrame, races: DataFrame, pedigree: DataFrame) -> dict[str, DataFrame]:
    """The five feature tables with default settings and per-group payouts."""
    return _feature_tables_from(typed_runs(runs.select(*FEATURE_RUN_COLUMNS), races, by_race_id=True), extract_pedigree(pedigree))


def _feature_tables_from(paired: DataFrame, ped: DataFrame, pace_full: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five tables from typed runs joined by race id (``paired``); the
    return tables read the same rows without the cross-key pairs."""
    typed = pace.each_copy(paired.where(F.col(SAME_RACE)).drop(SAME_RACE))
    if pace_full is None:
        pace_full = pace.pace_disadvantage(paired, with_outcomes=True)
    return {
        "sire_track_roi": returns.sire_table(typed, ped),
        "jockey_course_odds": returns.jockey_table(typed),
        "horse_course_roi": returns.horse_table(typed),
        "pace_disadvantage": pace_full.select(*pace.PACE_COLUMNS),
        "pace_pattern_scores": pace.pace_pattern_scores(pace_full),
    }


def build_feature_tables(
    spark: SparkSession, runs: DataFrame, races: DataFrame, pedigree: DataFrame, out_dir: str
) -> DataFrame:
    """Write the five feature tables under ``out_dir/<table>``.

    Runs are joined to races once and the typed rows cached (memory, spilling
    to disk; lost blocks are recomputed from lineage), and so are the pace
    rows with outcomes, which give both the pace table and the pattern
    scores: the five tables cost one race join and one career shuffle instead
    of five and two. Each table is counted and written only when it has rows,
    so a failure stops the build with an error instead of leaving an empty
    table behind. Writes replace earlier output. Returns one row per table
    with the number of rows written.
    """
    level = StorageLevel.MEMORY_AND_DISK
    # Cache only what the five tables read: a cached frame keeps every
    # column it has, whatever later queries select.
    paired = typed_runs(runs.select(*FEATURE_RUN_COLUMNS), races, by_race_id=True).select(*FEATURE_INPUTS).persist(level)
    pace_full = pace.pace_disadvantage(paired, with_outcomes=True).persist(level)
    counts = []
    try:
        for name, table in _feature_tables_from(paired, extract_pedigree(pedigree), pace_full).items():
            cached = table.persist(level)
            try:
                n = cached.count()
                if n == 0:
                    raise RuntimeError(f"feature table {name} came out empty; nothing was written for it")
                replace_table(cached, f"{out_dir.rstrip('/')}/{name}")
            finally:
                cached.unpersist()
            counts.append((name, n))
    finally:
        pace_full.unpersist()
        paired.unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def race_card(runs: DataFrame, races: DataFrame, pedigree: DataFrame) -> DataFrame:
    """The typed runs with pace columns and the matching sire, jockey and horse
    returns (all columns); ``race_card_features`` is its published projection.

    The runs are shuffled twice: by race for the race join and race pace, and
    by horse for the career window. The horse return is a window inside the
    horse partitions; pedigree is joined on the horse id the rows are already
    partitioned by; the sire and jockey returns are aggregated separately and
    joined as size-checked lookups (``join_lookup``).
    """
    typed = typed_runs(runs.select(*FEATURE_RUN_COLUMNS), races, by_race_id=True)
    ped = extract_pedigree(pedigree)
    sires = ped.select("ketto_toroku_bango", "sire_id", "sire_name").dropDuplicates(["ketto_toroku_bango"])
    card = pace.with_previous_start(pace.with_pace_advantage(pace.with_running_style(typed)))
    card = returns.with_group_return(card, returns.HORSE_KEYS, 3, "horse_roi", "_horse_win_rate")
    card = pace.with_previous_pattern(pace.each_copy(card)).join(sires, "ketto_toroku_bango", "left")
    card = card.withColumn("repeater_level", returns.repeater_level("_horse_win_rate")).drop("_horse_win_rate")
    base = typed_runs(runs, races)
    sire = returns.sire_lookup(base, ped, 20)
    jockey = returns.return_lookup(base, returns.JOCKEY_KEYS, 10, "jockey_roi")
    card = join_lookup(card, sire, returns.SIRE_KEYS)
    return join_lookup(card, jockey, returns.JOCKEY_KEYS)


def race_card_features(runs: DataFrame, races: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Per joined run: previous-race pace pattern and the sire, jockey and
    horse returns that apply to it, side by side.

    The pace columns are computed on the same rows (window functions), so the
    run multiplicity is kept without joining the pace table back. The three
    return tables are grouped aggregates, far smaller than the runs; they are
    left-joined on their full keys, so a run matches at most one row of each.
    """
    return race_card(runs, races, pedigree).select(
        "race_id", "ketto_toroku_bango", "umaban", "prev_pattern", "sire_roi", "jockey_roi", "horse_roi", "repeater_level"
    )


def pace_rows_after(runs: DataFrame, races: DataFrame, cutoff) -> DataFrame:
    """Pace rows of the runs dated after ``cutoff``, computed from exactly the
    history they depend on: the horses with new runs, all their runs, and all
    runs of the races those were in (``pace.history_of``)."""
    new = race_date() > F.lit(cutoff).cast("date")
    horses = runs.where(new).select("ketto_toroku_bango").distinct()
    rows = pace.pace_rows_for_horses(runs, races, horses)
    return rows.where(F.col("race_date") > F.lit(cutoff).cast("date")).select(*pace.PACE_COLUMNS)


PACE_TABLE_SCHEMA = (
    "ketto_toroku_bango string, bamei string, race_id string, race_date date, running_style string, "
    "pace_type string, pace_advantage string, prev_pace_advantage string, prev_performance string, "
    "prev_pattern string, race_day string"
)


def read_pace_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored pace table in its declared layout, without the marks of replaced days."""
    return spark.read.schema(PACE_TABLE_SCHEMA).parquet(table_path).where("race_id is not null").select(*pace.PACE_COLUMNS)


def _marks_of_stored_days(spark: SparkSession, table_path: str, cutoff) -> DataFrame:
    """A row with nothing but its ``race_day`` for each stored day after ``cutoff``. Written
    with a refresh, it replaces the old rows of a day whose runs were all withdrawn."""
    try:
        stored = spark.read.schema(PACE_TABLE_SCHEMA).parquet(table_path)
    except AnalysisException:  # nothing is stored yet
        return spark.createDataFrame([], PACE_TABLE_SCHEMA)
    days = stored.where(F.col("race_day").cast("date") > F.lit(cutoff).cast("date")).select("race_day").distinct()
    return days.select(*[F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in pace.PACE_COLUMNS], "race_day").checkpoint(eager=True)


def refresh_pace_table(
    spark: SparkSession, runs: DataFrame, races: DataFrame, table_path: str, state_path: str, cutoff=None
):
    """Add pace rows for races after ``cutoff`` to the stored pace table.

    The table is partitioned by race date; the refresh replaces exactly the
    dates it computes and the stored ones after ``cutoff`` that no longer occur, so
    running it twice, or again after a stop, stores each row once. Without ``cutoff`` the last processed date recorded by the
    previous refresh is used. Returns (cutoff used, last date now processed).
    """
    if cutoff is None:
        cutoff = spark.read.parquet(state_path).first()["last_processed_date"]
    rows = pace_rows_after(runs, races, cutoff).withColumn("race_day", F.date_format("race_date", "yyyy-MM-dd"))
    replace_partitions(rows.unionByName(_marks_of_stored_days(spark, table_path, cutoff)), table_path, ["race_day"])
    stored = read_pace_table(spark, table_path)
    # With no newer race day the cutoff stays, so the next refresh goes on from there.
    last = stored.agg(F.greatest(F.max("race_date"), F.lit(cutoff).cast("date")).alias("last_processed_date"))
    replace_table(last, state_path)
    return cutoff
