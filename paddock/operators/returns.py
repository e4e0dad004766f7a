"""Win-bet return tables: by sire and going, by jockey and course, by horse
and course.

All three are one grouped aggregation over the typed runs (see
``paddock.operators.runs``): Spark aggregates each partition first and only
then shuffles one partial row per group, so a jockey who rides a tenth of
all runs costs no more than any other.

``payout_scope`` chooses what ``win_odds_sum`` means:

* ``"group"`` (default): the winning odds of the group's own runs, which is
  what a return on investment per group has to be.
* ``"global"``: the winning odds of the whole input, the same number in
  every row, for reproducing tables built that way. The total is a
  one-row scalar subquery, evaluated once and inlined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.runs import COPIES, typed_runs

SIRE_KEYS = ["sire_id", "sire_name", "track_type", "track_condition"]
JOCKEY_KEYS = ["kishu_code", "kishumei_ryakusho", "course_name", "track_type", "distance_category"]
HORSE_KEYS = ["ketto_toroku_bango", "bamei", "course_name", "track_type", "distance_category"]

# Repeater tiers by win rate in percent, each closed on the right:
# (-0.1,10] weak, (10,15] average, (15,25] good, (25,100] strong.
REPEATER_TIERS = [
    (-0.1, 10.0, "WEAK_REPEATER"),
    (10.0, 15.0, "AVERAGE_REPEATER"),
    (15.0, 25.0, "GOOD_REPEATER"),
    (25.0, 100.0, "STRONG_REPEATER"),
]

_SCOPES = ("group", "global")


def all_known(keys: list[str]) -> Column:
    """True when every key is non-NULL; written as plain ``isNotNull`` tests so
    the ones on stored columns reach the Parquet scan."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def winning_odds_tenths() -> Column:
    """Stored odds (tenths) of winning runs; NULL for other runs."""
    return F.when((F.col("win") == 1) & F.col("odds_tenths").isNotNull(), F.col("odds_tenths"))


def total_winning_odds(typed: DataFrame) -> Column:
    """Sum of winning odds over the whole input, as a scalar-subquery column."""
    return typed.select((F.coalesce(F.sum(winning_odds_tenths()), F.lit(0.0)) / 10).alias("t")).scalar()


def return_measures(typed: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Grouped sums behind a return table, before thresholds and ratios.

    Rows with a NULL key are left out. Every measure is a plain sum or count
    (or an average Spark keeps as sum and count), so the same expression runs
    as a batch aggregate or as a streaming aggregate with checkpointed state.
    Odds are summed in stored tenths and divided by ten once, so the sum does
    not depend on the order Spark adds partial sums in.
    """
    return (
        typed.where(all_known(keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.sum("win").cast("long").alias("win_count"),
            (F.coalesce(F.sum(winning_odds_tenths()), F.lit(0.0)) / 10).alias("group_odds_sum"),
            F.avg("popularity").alias("avg_popularity"),
        )
    )


def finish_returns(
    measures: DataFrame,
    keys: list[str],
    count_name: str,
    min_count: int,
    odds_sum: Column | None = None,
) -> DataFrame:
    """Threshold, ratios and ranking on top of ``return_measures``.

    ``odds_sum`` replaces the per-group winning odds (the global scope)."""
    n = F.col(count_name)
    total = F.col("group_odds_sum") if odds_sum is None else odds_sum
    return (
        measures.where(n >= min_count)
        .withColumn("win_odds_sum", total.cast("double"))
        .select(
            *keys,
            n,
            "win_count",
            "win_odds_sum",
            "avg_popularity",
            (F.col("win_count") / n * 100).alias("win_rate"),
            (F.col("win_odds_sum") / n * 100).alias("roi"),
            F.when(F.col("win_count") > 0, F.col("win_odds_sum") / F.col("win_count"))
            .otherwise(F.lit(0.0))
            .alias("avg_win_odds"),
        )
        .orderBy(F.desc("roi"), *[F.asc(k) for k in keys])
    )


def return_table(
    typed: DataFrame,
    keys: list[str],
    count_name: str,
    min_count: int,
    payout_scope: str = "group",
) -> DataFrame:
    """Group typed runs by ``keys`` and compute the return measures.

    Measures: ``<count_name>`` rows, ``win_count``, ``win_odds_sum`` (see
    module doc), ``avg_popularity`` (mean of known popularity ranks),
    ``win_rate`` and ``roi`` in percent, ``avg_win_odds`` (0 without wins).
    Groups under ``min_count`` rows are dropped; rows come best return first.
    """
    if payout_scope not in _SCOPES:
        raise ValueError(f"payout_scope must be one of {_SCOPES}, got {payout_scope!r}")
    measures = return_measures(typed, keys, count_name)
    odds_sum = None if payout_scope == "group" else total_winning_odds(typed)
    return finish_returns(measures, keys, count_name, min_count, odds_sum)


def repeater_level(win_rate: str = "win_rate") -> Column:
    r = F.col(win_rate)
    out = None
    for low, high, label in REPEATER_TIERS:
        cond = (r > low) & (r <= high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def sire_track_roi(
    runs: DataFrame,
    races: DataFrame,
    pedigree_extract: DataFrame,
    min_races: int = 20,
    payout_scope: str = "group",
) -> DataFrame:
    """Win-bet return of each sire's offspring by surface and going."""
    return sire_table(typed_runs(runs, races), pedigree_extract, min_races, payout_scope)


def sire_table(
    typed: DataFrame, pedigree_extract: DataFrame, min_races: int = 20, payout_scope: str = "group"
) -> DataFrame:
    """The sire table from typed runs.

    The sire comes from the horse, so the runs are first summed per horse,
    surface and going, and only those partial sums (a few per horse instead
    of one per run) are joined to the pedigree and shuffled to the sire
    groups. A repeated pedigree row repeats the horse's sums, exactly as it
    would repeat each run.
    """
    if payout_scope not in _SCOPES:
        raise ValueError(f"payout_scope must be one of {_SCOPES}, got {payout_scope!r}")
    measures, joined = sire_measures(typed, pedigree_extract)
    odds_sum = None
    if payout_scope == "global":
        odds_sum = joined.select((F.coalesce(F.sum("odds_tenths"), F.lit(0.0)) / 10).alias("t")).scalar()
    return finish_returns(measures, SIRE_KEYS, "race_count", min_races, odds_sum)


def sire_measures(typed: DataFrame, pedigree_extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(grouped sire measures, per-horse sums joined to sires) behind the sire table."""
    per_horse = typed.groupBy("ketto_toroku_bango", "track_type", "track_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("win").alias("wins"),
        F.sum(winning_odds_tenths()).alias("odds_tenths"),
        F.sum("popularity").alias("pop_sum"),
        F.count("popularity").alias("pop_n"),
    )
    sires = pedigree_extract.select("ketto_toroku_bango", "sire_id", "sire_name")
    joined = per_horse.join(sires, "ketto_toroku_bango", "left")
    measures = (
        joined.where(all_known(SIRE_KEYS))
        .groupBy(*SIRE_KEYS)
        .agg(
            F.sum("n").cast("long").alias("race_count"),
            F.sum("wins").cast("long").alias("win_count"),
            (F.coalesce(F.sum("odds_tenths"), F.lit(0.0)) / 10).alias("group_odds_sum"),
            F.try_divide(F.sum("pop_sum"), F.sum("pop_n")).alias("avg_popularity"),
        )
    )
    return measures, joined


def sire_lookup(typed: DataFrame, pedigree_extract: DataFrame, min_races: int = 20) -> DataFrame:
    """Sire keys and ``sire_roi`` of the groups that pass ``min_races``, unsorted."""
    measures, _ = sire_measures(typed, pedigree_extract)
    return measures.where(F.col("race_count") >= min_races).select(
        *SIRE_KEYS, (F.col("group_odds_sum") / F.col("race_count") * 100).alias("sire_roi")
    )


def jockey_course_odds(
    runs: DataFrame,
    races: DataFrame,
    min_rides: int = 10,
    payout_scope: str = "group",
) -> DataFrame:
    """Return and mean winning odds of each jockey by venue, surface and
    distance band. Names are grouped as stored: a padded spelling is its own
    group."""
    return jockey_table(typed_runs(runs, races), min_rides, payout_scope)


def jockey_table(typed: DataFrame, min_rides: int = 10, payout_scope: str = "group") -> DataFrame:
    """The jockey table from typed runs."""
    return return_table(typed, JOCKEY_KEYS, "ride_count", min_rides, payout_scope)


def horse_course_roi(
    runs: DataFrame,
    races: DataFrame,
    min_races: int = 3,
    payout_scope: str = "group",
) -> DataFrame:
    """Return of each horse by venue, surface and distance band, with a
    repeater tier from its win rate."""
    return horse_table(typed_runs(runs, races), min_races, payout_scope)


def horse_table(typed: DataFrame, min_races: int = 3, payout_scope: str = "group") -> DataFrame:
    """The horse table from typed runs."""
    t = return_table(typed, HORSE_KEYS, "race_count", min_races, payout_scope)
    return t.withColumn("repeater_level", repeater_level())


def return_lookup(typed: DataFrame, keys: list[str], min_count: int, roi_name: str) -> DataFrame:
    """Just the keys and ``roi`` of the groups that pass ``min_count``, unsorted:
    the shape a per-run lookup join needs."""
    measures = return_measures(typed, keys, "n")
    return measures.where(F.col("n") >= min_count).select(
        *keys, (F.col("group_odds_sum") / F.col("n") * 100).alias(roi_name)
    )


def with_group_return(rows: DataFrame, keys: list[str], min_count: int, roi_name: str, rate_name: str) -> DataFrame:
    """Add the return of each row's group as window columns (NULL when a key is
    NULL or the group is under ``min_count`` rows), equal to the grouped
    table's ``roi`` and ``win_rate``.

    Rows that stand for several copies (``_copies``) count as many times.
    Meant for groups inside one horse's career: after the career window the
    rows are partitioned by horse, so this window adds no shuffle.
    """
    w = Window.partitionBy(*keys)
    copies = F.col(COPIES) if COPIES in rows.columns else F.lit(1)
    n = F.sum(copies).over(w)
    odds = F.coalesce(F.sum(winning_odds_tenths() * copies).over(w), F.lit(0.0)) / 10
    wins = F.sum(F.col("win") * copies).over(w)
    keep = n >= min_count
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    out = rows.select("*", n.alias("_n"), odds.alias("_odds"), wins.alias("_wins"))
    return out.withColumn(roi_name, F.when(keep, F.col("_odds") / F.col("_n") * 100)).withColumn(
        rate_name, F.when(keep, F.col("_wins") / F.col("_n") * 100)
    ).drop("_n", "_odds", "_wins")


def prior_totals(typed: DataFrame, keys: list[str], prefix: str = "prior") -> DataFrame:
    """Per group and race day: the group's rides, wins and winning odds on
    earlier race days.

    The runs are first summed per group and race day (a jockey with a tenth
    of all rides becomes one row per day), and the running totals are a window
    over those day rows, bounded by the calendar rather than the data. A
    group's first day gets zeros; rows with a NULL key or race date take no
    part.
    """
    known = all_known(keys) & F.col("race_date").isNotNull()
    per_day = (
        typed.where(known)
        .groupBy(*keys, "race_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("win").alias("_wins"),
            F.sum(winning_odds_tenths()).alias("_odds"),
        )
    )
    before = Window.partitionBy(*keys).orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        *keys,
        "race_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias(f"{prefix}_rides"),
        F.coalesce(F.sum("_wins").over(before), F.lit(0)).cast("long").alias(f"{prefix}_wins"),
        (F.coalesce(F.sum("_odds").over(before), F.lit(0.0)) / 10).alias(f"{prefix}_win_odds_sum"),
    )


def attach_prior(rows: DataFrame, totals: DataFrame, keys: list[str], min_count: int, prefix: str = "prior") -> DataFrame:
    """Join ``prior_totals`` to per-run rows on group and race day and add
    ``<prefix>_roi``, NULL below ``min_count`` earlier rides. Rows with a NULL
    key or race date get NULL totals."""
    out = rows.join(totals, [*keys, "race_date"], "left")
    n = F.col(f"{prefix}_rides")
    return out.withColumn(f"{prefix}_roi", F.when(n >= min_count, F.col(f"{prefix}_win_odds_sum") / n * 100))


def prior_returns(typed: DataFrame, keys: list[str], min_count: int, prefix: str = "prior") -> DataFrame:
    """Each typed run with its group's rides, wins, winning odds and return from
    earlier race days only: what was known before the run's race day."""
    return attach_prior(typed, prior_totals(typed, keys, prefix), keys, min_count, prefix)


def jockey_course_odds_prior(typed: DataFrame, min_rides: int = 10) -> DataFrame:
    """Per joined run: the jockey-by-course return from earlier race days only."""
    return prior_returns(typed, JOCKEY_KEYS, min_rides).select(
        "race_id",
        "umaban",
        "ketto_toroku_bango",
        *JOCKEY_KEYS,
        "race_date",
        "prior_rides",
        "prior_wins",
        "prior_win_odds_sum",
        "prior_roi",
    )
