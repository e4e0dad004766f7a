"""A seeded global shuffle of a data set into shards, in two passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

BUCKET_BYTES = 8 << 20
ROW_BYTES = 16


def row_size(text_col: str) -> Column:
    """UTF-8 bytes of the text (NULL: none) plus a fixed amount for the other columns."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 7, text_col: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order: each whole row as ``row``, with its ``shard`` and its
    ``slot`` there.

    The first pass scatters rows evenly, by a seeded hash of where they lie, into
    buckets that fit in memory. The second shuffles each bucket (Fisher-Yates) and
    writes it. Rows are then dealt to the shards in turn, so shard sizes differ by
    one row at most and slots run from 0 without gaps. Equal rows are spread like
    any others. The order is the same for the same seed, files and settings.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    total = docs.agg(F.sum(row_size(text_col))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    place = F.monotonically_increasing_id()
    rows = docs.select(place.alias("place"), F.struct(*docs.columns).alias("row"))
    scattered = rows.select(
        F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).alias("bucket"),
        F.struct(F.xxhash64(F.lit(seed + 1), "place").alias("order"), "place", "row").alias("item"))
    # Sorting first makes the shuffle independent of the order in which rows arrive.
    mixed = scattered.groupBy("bucket").agg(F.shuffle(F.array_sort(F.collect_list("item")), F.lit(seed)).alias("items"))
    written = stored(mixed.select("bucket", F.posexplode("items").alias("at", "item")).select("bucket", "at", "item.row"), "buckets")
    sizes = written.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("at")
    # One small row per bucket: broadcasting them leaves the texts where they are.
    return written.join(F.broadcast(starts), "bucket").select(
        "row", F.pmod(rank, F.lit(shards)).cast("int").alias("shard"), F.floor(rank / shards).cast("long").alias("slot"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the result of ``shuffle_into_shards`` with one folder per shard, rows in slot order."""
    flat = shuffled.repartition("shard").sortWithinPartitions("shard", "slot")
    flat.write.partitionBy("shard").parquet(path)
