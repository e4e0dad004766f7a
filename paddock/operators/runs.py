"""Joined, typed and labelled runs: the one input every feature table reads.

A run row is paired with every race row of the same four-column race key
(an inner equi-join, so NULL key parts never match and a repeated race row
repeats its runs, as in the source database). Numbers are parsed once here,
into new columns; the stored text stays available for outputs that copy it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import RACE_KEY, race_date, race_id
from paddock.functions.labels import course_name, distance_category, going_of_surface, track_condition, track_type
from paddock.functions.parse import parse_number

# Race columns the features need; selecting them before the join keeps the
# shuffled rows narrow and avoids clashing names such as data_kubun.
_RACE_SIDE = RACE_KEY + ["kyori", "track_code", "babajotai_code_shiba", "babajotai_code_dirt", "shusso_tosu"]

ENRICHED_COLUMNS = [
    "race_id",
    "ketto_toroku_bango",
    "bamei",
    "kishu_code",
    "kishumei_ryakusho",
    "kakutei_chakujun",
    "win",
    "tansho_odds",
    "tansho_ninkijun",
    "kyori",
    "track_type",
    "track_condition",
    "course_name",
    "distance_category",
]


SAME_RACE = "_same_race"
COPIES = "_copies"

# Run columns that the pace chain and the return tables read; select them before
# a join by race id, which groups equal rows by every column they have.
FEATURE_RUN_COLUMNS = RACE_KEY + [
    "umaban",
    "ketto_toroku_bango",
    "bamei",
    "kishu_code",
    "kishumei_ryakusho",
    "kakutei_chakujun",
    "tansho_odds",
    "tansho_ninkijun",
    "corner_01_tsuka_juni",
    "corner_04_tsuka_juni",
]


def _with_copies(rows: DataFrame, name: str) -> DataFrame:
    """Equal rows as one row with their number."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name))


def join_races(runs: DataFrame, races: DataFrame, by_race_id: bool = False) -> DataFrame:
    """Runs inner-joined to their races on the four key columns.

    With ``by_race_id=True`` the join key is ``race_id`` alone (the pasted key)
    and each pair carries ``_same_race``, true when all four key columns are
    equal. Pairs where it is false exist only if two different race keys paste
    to the same text. Keeping them until a per-race window has run lets that
    window reuse the join's partitioning by ``race_id`` (Catalyst would
    otherwise fold the key check into the join and partition by five keys);
    ``pace.with_pace_advantage`` ignores such pairs and then drops them.

    Equal pairs are one row here, with their number in ``_copies``, so a run
    delivered very often never fills a join or window task. They are counted
    within each partition first; ``pace.each_copy`` gives the single rows back.
    """
    race_side = races.select(*_RACE_SIDE).withColumnRenamed("shusso_tosu", "shusso_tosu_text")
    if not by_race_id:
        return runs.join(race_side, RACE_KEY, "inner")
    left = _with_copies(runs, COPIES).withColumn("race_id", race_id())
    right = _with_copies(race_side, "_race_copies").select(
        *[F.col(k).alias(f"_race_{k}") for k in RACE_KEY],
        *[c for c in race_side.columns if c not in RACE_KEY],
        "_race_copies",
    )
    right = right.withColumn("_race_id", F.concat(*[F.col(f"_race_{k}") for k in RACE_KEY]))
    joined = left.join(right, left["race_id"] == right["_race_id"], "inner")
    same = None
    for k in RACE_KEY:
        cond = F.col(k) == F.col(f"_race_{k}")
        same = cond if same is None else same & cond
    joined = joined.withColumn(COPIES, F.col(COPIES) * F.col("_race_copies")).drop("_race_copies")
    return joined.withColumn(SAME_RACE, same).drop("_race_id", *[f"_race_{k}" for k in RACE_KEY])


def typed_runs(runs: DataFrame, races: DataFrame, by_race_id: bool = False) -> DataFrame:
    """Every joined run with ids, parsed numbers and labels.

    Columns added to the run's own text columns:

    ``race_id``, ``race_date``; ``finish`` (parsed ``kakutei_chakujun``, so
    ``'1'`` and ``'01'`` are both 1), ``popularity``, ``odds_tenths`` (parsed
    win odds as stored, in tenths), ``win_odds`` (odds / 10), ``corner_1``,
    ``corner_4``, ``field_size`` (parsed ``shusso_tosu``), ``distance``;
    ``win`` (1 when the finish text is exactly ``'01'``); ``baba_jotai`` and
    the labels ``track_type``, ``track_condition``, ``course_name``,
    ``distance_category``.

    ``by_race_id=True`` keeps the ``_same_race`` flag and the ``_copies`` count of
    ``join_races`` for the pace chain; every other consumer wants the default.
    """
    j = join_races(runs, races, by_race_id)
    distance = parse_number("kyori")
    # Reusing the join key's own column (rather than pasting the key again)
    # lets Spark see that the rows are already partitioned by race id.
    extra = [F.col(SAME_RACE), F.col(COPIES), F.col("race_id")] if by_race_id else [race_id().alias("race_id")]
    return j.select(
        *[F.col(c) for c in runs.columns],
        *extra,
        race_date().alias("race_date"),
        parse_number("kakutei_chakujun").alias("finish"),
        parse_number("tansho_ninkijun").alias("popularity"),
        parse_number("tansho_odds").alias("odds_tenths"),
        (parse_number("tansho_odds") / 10).alias("win_odds"),
        parse_number("corner_01_tsuka_juni").alias("corner_1"),
        parse_number("corner_04_tsuka_juni").alias("corner_4"),
        parse_number("shusso_tosu_text").alias("field_size"),
        distance.alias("distance"),
        F.when(F.col("kakutei_chakujun") == "01", 1).otherwise(0).alias("win"),
        going_of_surface().alias("baba_jotai"),
        track_type().alias("track_type"),
        track_condition().alias("track_condition"),
        course_name().alias("course_name"),
        distance_category(distance).alias("distance_category"),
    )


def enriched_runs(runs: DataFrame, races: DataFrame) -> DataFrame:
    """The typed, labelled run rows shared by the return tables."""
    t = typed_runs(runs, races)
    return t.select(
        "race_id",
        "ketto_toroku_bango",
        "bamei",
        "kishu_code",
        "kishumei_ryakusho",
        "kakutei_chakujun",
        F.col("win").cast("int").alias("win"),
        F.col("win_odds").alias("tansho_odds"),
        F.col("popularity").alias("tansho_ninkijun"),
        F.col("distance").alias("kyori"),
        "track_type",
        "track_condition",
        "course_name",
        "distance_category",
    )


def with_sires(typed: DataFrame, pedigree_extract: DataFrame) -> DataFrame:
    """Left-join each typed run to its pedigree rows for ``sire_id`` and the
    trimmed ``sire_name``. A horse without pedigree keeps NULL sires; a
    repeated pedigree row repeats the run."""
    sires = pedigree_extract.select("ketto_toroku_bango", "sire_id", "sire_name")
    return typed.join(sires, "ketto_toroku_bango", "left")
