"""Keeping a stored pace table right when run records are corrected or withdrawn.

One changed record can change the pace of its race, so every runner of the race and the
next start of each of them. Only the careers of horses that ran in a changed race are
worked out again. The table is stored as two parts: the rows as first delivered, and
beside them the careers that corrections replaced. Both are replaced as a whole by a
rerun, so a stop at any point leaves nothing behind that the next run does not mend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.keys import race_id
from paddock.operators import pace
from paddock.operators.runs import FEATURE_RUN_COLUMNS, typed_runs
from paddock.plans.runs_table import is_initialised
from paddock.sources.joins import join_lookup
from paddock.sources.store import replace_table

CAREER, RACE = "_career", "_race"


def _career() -> Column:
    """What a run's previous start is looked up by; a run without a horse stands alone."""
    return F.coalesce(F.col("ketto_toroku_bango"), race_id())


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The multiset difference of two tables with the same columns: each row of ``before``
    without an equal in ``after`` as ``removed``, the reverse as ``added``. NULLs are equal."""
    sides = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    surplus = sides.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") < 0, F.lit("removed")).otherwise(F.lit("added"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n")))
    return surplus.select(change.alias("change"), *before.columns, copies.alias("_copy")).drop("_copy")


def _rows_hash(*tables: DataFrame) -> str:
    """Names a state of the tables, whatever the order of their rows."""
    parts = [t.select(F.xxhash64(*t.columns).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first() for t in tables]
    return "_".join(f"{count}.{total or 0}" for count, total in parts)


def _careers_after(runs: DataFrame, races: DataFrame, careers: DataFrame) -> DataFrame:
    """Pace rows of the given careers, from all runs of every race that they hold."""
    keyed = runs.withColumns({CAREER: _career(), RACE: race_id()})
    needed = join_lookup(keyed, careers, [CAREER], "left_semi").select(RACE).distinct()
    rows = join_lookup(keyed, needed, [RACE], "left_semi").select(*FEATURE_RUN_COLUMNS)
    placed = pace.with_pace_advantage(pace.with_running_style(typed_runs(rows, races, by_race_id=True)))
    theirs = placed.withColumn(CAREER, _career()).join(careers, CAREER, "left_semi").drop(CAREER)
    return pace.with_previous_pattern(pace.each_copy(pace.with_previous_start(theirs))).select(*pace.PACE_COLUMNS)


def restate_pace_table(spark: SparkSession, delivered: DataFrame, corrected: DataFrame, races: DataFrame, path: str) -> DataFrame:
    """Bring the pace table under ``path`` from the ``delivered`` runs to the ``corrected``
    ones, and return every row that this removes or adds (see ``row_changes``).

    Repeated rows of runs and races count once. Each state of the delivered tables has a
    folder of its own, so the outcome does not depend on earlier calls.
    """
    delivered, corrected, races = delivered.distinct(), corrected.distinct(), races.distinct()
    folder = f"{path}/delivered={_rows_hash(delivered, races)}"
    before, after = delivered.select(*FEATURE_RUN_COLUMNS), corrected.select(*FEATURE_RUN_COLUMNS)
    if not is_initialised(spark, f"{folder}/first"):
        replace_table(pace.pace_disadvantage(typed_runs(before, races, by_race_id=True)), f"{folder}/first")
    changed = row_changes(before, after).select(race_id().alias(RACE)).where(F.col(RACE).isNotNull()).distinct()
    ran = before.unionByName(after).select(race_id().alias(RACE), _career().alias(CAREER))
    replace_table(join_lookup(ran, changed, [RACE], "left_semi").select(CAREER).distinct(), f"{folder}/careers")
    careers = spark.read.parquet(f"{folder}/careers")
    replace_table(_careers_after(after, races, careers), f"{folder}/replaced")
    first = spark.read.parquet(f"{folder}/first").withColumn(CAREER, F.coalesce("ketto_toroku_bango", "race_id"))
    replaced = join_lookup(first, careers, [CAREER], "left_semi").select(*pace.PACE_COLUMNS)
    return row_changes(replaced, spark.read.parquet(f"{folder}/replaced"))


def read_restated(spark: SparkSession, delivered: DataFrame, races: DataFrame, path: str) -> DataFrame:
    """The pace table as the last ``restate_pace_table`` over the same delivered tables left it."""
    folder = f"{path}/delivered={_rows_hash(delivered.distinct(), races.distinct())}"
    first = spark.read.parquet(f"{folder}/first").withColumn(CAREER, F.coalesce("ketto_toroku_bango", "race_id"))
    kept = first.join(spark.read.parquet(f"{folder}/careers"), CAREER, "left_anti").select(*pace.PACE_COLUMNS)
    return kept.unionByName(spark.read.parquet(f"{folder}/replaced"))
