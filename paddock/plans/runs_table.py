"""A stored runs table that revision batches are merged into.

Layout: Parquet partitioned by race month (``race_month``, year and month of
the race key, ``unknown`` when those are not digits). The key columns stay
whole inside the files; the folder column is derived, so odd key text (an
empty string would read back as NULL from a folder name) is never changed.
Revisions follow their race by days, so a batch touches one or two months:
the batch's months are a small, bounded set, the current rows of those
months are merged with the batch, the result is checkpointed to the shared
checkpoint folder (which cuts the lineage back to the files about to be
replaced) and written with dynamic partition overwrite. The number of month
folders grows with the calendar, not with the data, so each stays large.

The table keeps deletion tombstones so later merges stay correct; readers use
``read_live``. Every merge is idempotent, so a batch applied twice (a
restart after a stop) has no further effect.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from paddock.operators.revisions import RUNS_TABLE_COLUMNS, SOURCE, live_runs, merge_revisions, unmerged
from paddock.sources.schemas import RUN_COLUMNS, schema_of
from paddock.sources.store import replace_partitions, replace_table

MONTH = "race_month"
UNKNOWN_MONTH = "unknown"


def race_month():
    """YYYYMM of the race key, or ``unknown`` when year or month-day is not digits."""
    nen, md = F.col("kaisai_nen"), F.col("kaisai_tsukihi")
    ok = F.coalesce(nen.rlike("^[0-9]{4}$") & md.rlike("^[0-9]{4}$"), F.lit(False))
    return F.when(ok, F.concat(nen, F.substring(md, 1, 2))).otherwise(F.lit(UNKNOWN_MONTH))


def _stored_schema():
    return StructType(schema_of("jvd_se").fields + [StructField(SOURCE, IntegerType(), True), StructField(MONTH, StringType(), True)])


def is_initialised(spark: SparkSession, path: str) -> bool:
    """True when a completed write left its ``_SUCCESS`` marker at ``path``."""
    try:
        spark.read.text(f"{path}/_SUCCESS").schema
    except AnalysisException:
        return False
    return True


def initialise(spark: SparkSession, path: str, runs: DataFrame, feed: DataFrame | None = None) -> bool:
    """Store ``runs`` as the starting state, unless a completed table is there.

    With ``feed``, the starting state already has the feed merged in: one
    merge and one write instead of storing the runs and then rewriting every
    month the feed touches. Returns True when it wrote the table.
    """
    if is_initialised(spark, path):
        return False
    start = merge_revisions(runs, feed if feed is not None else runs.limit(0), keep_deletions=True)
    replace_table(start.withColumn(MONTH, race_month()), path, [MONTH])
    return True


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows including tombstones, in the run layout."""
    return _read_stored(spark, path).select(*RUNS_TABLE_COLUMNS)


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    # The declared schema keeps the month folder names as text instead of
    # letting partition discovery read them as numbers.
    return spark.read.schema(_stored_schema()).parquet(path)


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """The current runs: stored rows without deletion tombstones."""
    return live_runs(read_all(spark, path))


def add_delivered(spark: SparkSession, path: str, runs: DataFrame) -> None:
    """Take in delivered runs that the stored table lacks, or that are newer than
    what it holds, so that it equals a merge from scratch."""
    new = unmerged(runs, _read_stored(spark, path)).checkpoint(eager=True)
    _merge(spark, path, new, new.limit(0))


def upsert(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge a batch of run revisions into the stored table at ``path``."""
    batch = batch.select(*RUN_COLUMNS)
    _merge(spark, path, None, batch)


def _merge(spark: SparkSession, path: str, runs: DataFrame | None, batch: DataFrame) -> None:
    """Merge delivered ``runs`` and a revision ``batch`` into the months they touch."""
    # The distinct race months of one batch: a handful of values, bounded by
    # the calendar, never the batch itself.
    months = [r[0] for r in (batch if runs is None else runs).select(race_month().alias("m")).distinct().collect()]
    if not months:
        return
    current = _read_stored(spark, path).where(F.col(MONTH).isin(months)).select(*RUN_COLUMNS, SOURCE)
    current = current if runs is None else current.unionByName(runs)
    merged = merge_revisions(current, batch, keep_deletions=True).withColumn(MONTH, race_month())
    replace_partitions(merged.checkpoint(eager=True), path, [MONTH])
