"""What a horse's relatives did at their first starts, known before its own first start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.starts import starts

ROLES = ["sire", "dam", "broodmare_sire"]
_BLANKS = " 　"  # ASCII and full-width space


def _first_starts(runs: DataFrame, races: DataFrame) -> DataFrame:
    """Per horse: its earliest start and whether it won."""
    ran = starts(runs, races).where("ketto_toroku_bango is not null")
    first = F.min(F.struct("race_date", "race_id", "umaban", F.coalesce(F.col("finish") == 1, F.lit(False)).alias("won")))
    return ran.groupBy("ketto_toroku_bango").agg(first.alias("debut")).select("ketto_toroku_bango", "debut.*")


def _with_relatives(debuts: DataFrame, role: str) -> DataFrame:
    """Debuts with those of earlier dates that share the relative in ``role``.

    Debuts are added up per relative and day, so a sire with very many offspring is a row
    per day in the running totals. These join back on relative and day."""
    parent, so_far = f"{role}_id", Window.partitionBy(f"{role}_id").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    days = debuts.where(F.col(parent).isNotNull()).groupBy(parent, "race_date").agg(
        F.count("*").alias("n"), F.count_if("won").alias("wins"))
    totals = days.select(parent, "race_date", F.sum("n").over(so_far).alias("n"), F.sum("wins").over(so_far).alias("wins"))
    return debuts.join(totals, [parent, "race_date"], "left").withColumns({
        f"{role}_debuts": F.coalesce("n", F.lit(0)).cast("long"), f"{role}_win_rate": F.col("wins") / F.col("n") * 100}).drop("n", "wins")


def debut_features(runs: DataFrame, races: DataFrame, pedigree_extract: DataFrame) -> DataFrame:
    """One row per horse that started: its first start and, for its sire, dam and broodmare
    sire, how many of their other offspring had their first start on earlier dates, and the
    percentage of these that won it.

    Missing and blank ids, and horses without pedigree, have no relatives: 0 and NULL.
    Repeated rows change nothing; empty tables give no rows."""
    ids = [F.when(F.trim(f"{role}_id", F.lit(_BLANKS)) != "", F.col(f"{role}_id")).alias(f"{role}_id") for role in ROLES]
    parents = pedigree_extract.groupBy("ketto_toroku_bango").agg(F.max(F.struct(*ids)).alias("parents"))
    rows = _first_starts(runs, races).join(parents.select("ketto_toroku_bango", "parents.*"), "ketto_toroku_bango", "left")
    rows = rows.checkpoint(eager=True)  # read once per role and once for the result
    for role in ROLES:
        rows = _with_relatives(rows, role)
    return rows.select("ketto_toroku_bango", "race_id", "umaban", "race_date", *[f"{role}_{c}" for role in ROLES for c in ("debuts", "win_rate")])
