"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from paddock.sources.store import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The written files cut the lineage: a lost executor costs a re-read, not a
    recomputation, and every later use sees the same rows.
    """
    path = f"{work_root(df.sparkSession)}/paddock/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
