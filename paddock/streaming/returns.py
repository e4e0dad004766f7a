"""The jockey-by-course return table kept current as runs stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.returns import JOCKEY_KEYS, finish_returns, return_measures
from paddock.operators.runs import typed_runs
from paddock.sources.schemas import schema_of
from paddock.sources.store import replace_table

JOCKEY_TABLE_SCHEMA = (
    "kishu_code string, kishumei_ryakusho string, course_name string, track_type string, "
    "distance_category string, ride_count bigint, win_count bigint, win_odds_sum double, "
    "avg_popularity double, win_rate double, roi double, avg_win_odds double"
)


def start_jockey_stream(
    spark: SparkSession,
    runs_path: str,
    races: DataFrame,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
):
    """Aggregate streamed runs (joined to the static race table) by jockey,
    venue, surface and distance band.

    The grouped sums live in Spark's checkpointed state store; there is no
    watermark, so a run counts whenever it arrives. After each batch the
    whole (small) aggregate is written over the output table.
    """
    reader = spark.readStream.schema(schema_of("jvd_se"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    runs = reader.parquet(runs_path)
    measures = return_measures(typed_runs(runs, races), JOCKEY_KEYS, "ride_count")

    def publish(batch: DataFrame, _epoch: int) -> None:
        replace_table(finish_returns(batch, JOCKEY_KEYS, "ride_count", 0), out_path)

    return (
        measures.writeStream.queryName("jockey_course_odds")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_jockey_table(spark: SparkSession, out_path: str, min_rides: int = 10) -> DataFrame:
    """The groups with at least ``min_rides`` rides; the stored table holds all."""
    table = spark.read.schema(JOCKEY_TABLE_SCHEMA).parquet(out_path).where(F.col("ride_count") >= min_rides)
    return table.orderBy(F.desc("roi"), *JOCKEY_KEYS)


def stream_jockey_course_odds(
    spark: SparkSession,
    runs_path: str,
    races: DataFrame,
    out_path: str,
    checkpoint_path: str,
    min_rides: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every run file available now and return the current table."""
    query = start_jockey_stream(spark, runs_path, races, out_path, checkpoint_path, max_files_per_trigger)
    query.awaitTermination()
    return read_jockey_table(spark, out_path, min_rides)
