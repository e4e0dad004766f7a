"""Joining a per-run table to a lookup table of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows (about
# 100 bytes each after projection, so roughly 50 MB per executor).
BROADCAST_MAX_ROWS = 500_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys``, broadcasting ``lookup`` only
    behind a size check.

    The lookup is computed once into the shared checkpoint folder (which also
    cuts its lineage) and its rows counted. At or under ``max_rows`` it is
    broadcast, so the per-run side is not shuffled and a hot key (a jockey
    with a tenth of all rides) costs nothing extra; above it the join is left
    to the planner, a shuffle join whose skewed partitions adaptive execution
    splits.
    """
    fixed = lookup.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return rows.join(F.broadcast(fixed), keys, how)
    return rows.join(fixed, keys, how)
