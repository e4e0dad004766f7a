"""Newest-wins merge of run record revisions.

A run is keyed by race key and runner number. The source delivers later
versions of run records in a feed: preliminary records, corrections,
deletions and stale re-deliveries, in any arrival order. The merge keeps, per
run, the version with the latest record date (NULL oldest), a feed record
over a stored one on the same date, then the greater record type; a winning
deletion (record type ``0``) removes the run.

The winner is picked with a grouped ``max_by`` rather than a window: Spark
reduces each partition to one candidate per run before the shuffle, and the
result does not depend on arrival order, so applying a feed twice, or in
pieces, gives the same table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import RUN_KEY
from paddock.sources.schemas import RUN_COLUMNS

DELETION = "0"
STORED, FEED = 0, 1
# Where a winner came from; a stored table keeps it, as it decides later ties.
SOURCE = "record_source"

# Output column order of a stored runs table.
RUNS_TABLE_COLUMNS = [
    "kaisai_nen",
    "kaisai_tsukihi",
    "keibajo_code",
    "race_bango",
    "wakuban",
    "umaban",
    "ketto_toroku_bango",
    "bamei",
    "seibetsu_code",
    "barei",
    "futan_juryo",
    "bataiju",
    "zogen_fugo",
    "zogen_sa",
    "kishu_code",
    "kishumei_ryakusho",
    "chokyoshi_code",
    "chokyoshimei_ryakusho",
    "ijo_kubun_code",
    "kakutei_chakujun",
    "soha_time",
    "kohan_3f",
    "tansho_odds",
    "tansho_ninkijun",
    "corner_01_tsuka_juni",
    "corner_02_tsuka_juni",
    "corner_03_tsuka_juni",
    "corner_04_tsuka_juni",
    "data_kubun",
    "data_sakusei_nengappi",
]


def merge_revisions(
    stored: DataFrame, feed: DataFrame, as_of: str | None = None, keep_deletions: bool = False
) -> DataFrame:
    """Merge ``feed`` into ``stored`` (both in the run layout).

    With ``as_of`` (YYYYMMDD text) only records made on or before that date
    count, which reproduces the table as it stood then. Identical candidate
    rows count once; the output has one row per surviving run.

    ``keep_deletions=True`` keeps a winning deletion as a row of its own (a
    tombstone). A stored table that is merged again later needs them: without
    the tombstone, a stale re-delivery older than the deletion would bring the
    run back. ``live_runs`` drops them for readers.
    """
    cols = [F.col(c) for c in RUN_COLUMNS]
    source = F.col(SOURCE) if SOURCE in stored.columns else F.lit(STORED)
    candidates = stored.select(*cols, source.alias(SOURCE)).unionByName(feed.select(*cols, F.lit(FEED).alias(SOURCE)))
    if as_of is not None:
        made = F.col("data_sakusei_nengappi")
        candidates = candidates.where(made.isNull() | (made <= F.lit(str(as_of))))
    winners = candidates.groupBy(*RUN_KEY).agg(
        F.max_by(F.struct(*RUN_COLUMNS, SOURCE), preference()).alias("w")
    )
    merged = winners.select(*[F.col(f"w.{c}").alias(c) for c in [*RUNS_TABLE_COLUMNS, SOURCE]])
    return merged if keep_deletions else live_runs(merged)


def preference() -> Column:
    """Which of a run's records counts: the greatest. NULL dates rank lowest."""
    return F.struct(
        F.coalesce(F.col("data_sakusei_nengappi"), F.lit("")).alias("made"),
        F.col(SOURCE),
        F.coalesce(F.col("data_kubun"), F.lit("")).alias("kind"),
    )


def unmerged(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered run rows that the stored table lacks or would lose to."""
    names = [f"stored_{c}" for c in RUN_KEY]
    known = stored.select(*[F.col(c).alias(n) for c, n in zip(RUN_KEY, names)], preference().alias("stored_preference"))
    rows = delivered.select(*RUN_COLUMNS, F.lit(STORED).alias(SOURCE)).withColumn("preference", preference())
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(RUN_KEY, names)])
    better = F.col("stored_preference").isNull() | (F.col("preference") > F.col("stored_preference"))
    return rows.join(known, same, "left").where(better).select(*RUN_COLUMNS, SOURCE)


def live_runs(merged: DataFrame) -> DataFrame:
    """The runs of a merged table without deletion tombstones."""
    kind = F.col("data_kubun")
    return merged.where(kind.isNull() | (kind != DELETION)).select(*RUNS_TABLE_COLUMNS)
