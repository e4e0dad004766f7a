"""Applying the run revision feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import runs_table
from paddock.sources.schemas import schema_of


def start_revision_stream(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start merging feed files under ``feed_path`` into the stored runs table.

    Each micro-batch is upserted with ``runs_table.upsert``; the merge is
    newest-wins by record date, so a late row older than the stored version
    never replaces it, and a batch replayed after a restart changes nothing.
    Returns the running ``StreamingQuery``.
    """
    reader = spark.readStream.schema(schema_of("jvd_se_feed"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_path)
    writer = (
        feed.writeStream.queryName("run_revisions")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _epoch: runs_table.upsert(batch.sparkSession, table_path, batch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_run_revisions(
    spark: SparkSession,
    runs: DataFrame,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Store ``runs`` as the starting state (first run only), process every
    feed file available now, and return the current runs."""
    runs_table.initialise(spark, table_path, runs)
    query = start_revision_stream(spark, feed_path, table_path, checkpoint_path, max_files_per_trigger)
    query.awaitTermination()
    return runs_table.read_live(spark, table_path)
