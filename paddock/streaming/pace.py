"""The per-run pace table kept current as runs stream in.

A run that arrives late changes the pace of its race, hence the pace
advantage of every runner in it, hence the previous-start columns of each of
those horses' later runs. Each micro-batch therefore:

1. stores its raw run rows in the seen-runs table (one folder per batch id,
   replaced on replay, so a restart never stores a row twice);
2. finds the affected horses: every horse that ran in a race the batch
   touched;
3. recomputes the pace rows of those horses from the seen runs, using all runs
   of every race they ran in (narrowed on the raw rows, so the race join and the
   windows see only that history);
4. adds them to the pace table in a folder of the batch's own. Rows of other
   horses are neither read nor written. A replayed batch replaces its folder, and
   its content never depends on the pace table, so a stop during the write is
   repaired by the replay.

Reading takes each horse's rows from the newest batch that holds the horse. A
horse is written again only when one of its races changes, so the table holds
about as many versions of it as it has starts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.operators import pace
from paddock.functions.keys import race_id
from paddock.sources.joins import join_lookup
from paddock.sources.schemas import RUN_COLUMNS, schema_of
from paddock.sources.store import replace_partitions

BATCH = "batch_id"

PACE_TABLE_SCHEMA = (
    "ketto_toroku_bango string, bamei string, race_id string, race_date date, running_style string, "
    "pace_type string, pace_advantage string, prev_pace_advantage string, prev_performance string, "
    "prev_pattern string, batch_id long"
)


def _seen_schema() -> StructType:
    return StructType(schema_of("jvd_se").fields + [StructField(BATCH, LongType(), True)])


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_pace_table(spark: SparkSession, pace_path: str) -> DataFrame:
    """The current pace rows: those of each horse's newest batch."""
    versions = _read_or_empty(spark, pace_path, PACE_TABLE_SCHEMA)
    newest = versions.groupBy("ketto_toroku_bango").agg(F.max(BATCH).alias(BATCH))
    return versions.join(newest, ["ketto_toroku_bango", BATCH], "left_semi").select(*pace.PACE_COLUMNS)


def apply_run_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    races: DataFrame,
    seen_path: str,
    pace_path: str,
) -> None:
    """Fold one batch of run rows into the seen runs and the pace table."""
    rows = batch.select(*RUN_COLUMNS).withColumn(BATCH, F.lit(batch_id).cast("long"))
    replace_partitions(rows, seen_path, [BATCH])
    seen = spark.read.schema(_seen_schema()).parquet(seen_path).select(*RUN_COLUMNS)

    touched = batch.select(race_id().alias("_rid")).distinct()
    ran_there = join_lookup(seen.withColumn("_rid", race_id()), touched, ["_rid"], "left_semi")
    horses = ran_there.select("ketto_toroku_bango").distinct()
    fresh = pace.pace_rows_for_horses(seen, races, horses).select(*pace.PACE_COLUMNS)
    replace_partitions(fresh.withColumn(BATCH, F.lit(batch_id).cast("long")), pace_path, [BATCH])


def start_pace_stream(
    spark: SparkSession,
    runs_path: str,
    races: DataFrame,
    seen_path: str,
    pace_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
):
    reader = spark.readStream.schema(schema_of("jvd_se"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    runs = reader.parquet(runs_path)
    return (
        runs.writeStream.queryName("pace_disadvantage")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(
            lambda batch, epoch: apply_run_batch(batch.sparkSession, batch, epoch, races, seen_path, pace_path)
        )
        .trigger(availableNow=True)
        .start()
    )


def stream_pace_disadvantage(
    spark: SparkSession,
    runs_path: str,
    races: DataFrame,
    seen_path: str,
    pace_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every run file available now and return the stored pace table."""
    query = start_pace_stream(
        spark, runs_path, races, seen_path, pace_path, checkpoint_path, max_files_per_trigger
    )
    query.awaitTermination()
    return read_pace_table(spark, pace_path)
