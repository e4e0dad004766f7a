"""Streaming jobs end at the batch result, in several batches and across a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock.operators import pace, returns, revisions
from paddock.operators.runs import typed_runs
from paddock.plans import runs_table
from paddock.sources.tables import read_table
from paddock.sources.store import replace_partitions
from paddock.streaming import pace as stream_pace
from paddock.streaming import returns as stream_returns
from paddock.streaming import revisions as stream_revisions
from tests.compare import normalise


def _split(src: str, parts: int, shuffle_seed: int | None = None) -> list:
    """Row chunks of a delivered table, optionally in a shuffled order so some
    rows arrive after later ones (late rows)."""
    table = pq.read_table(src)
    if shuffle_seed is not None:
        import numpy as np

        order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
        table = table.take(order)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _deliver(chunks, folder: str, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="paddock-stream-")


def test_revision_stream_survives_restart(spark, odd, scratch):
    chunks = _split(os.path.join(odd, "jvd_se_feed.parquet"), 4)
    src = os.path.join(scratch, "feed")
    table = os.path.join(scratch, "runs")
    ckpt = os.path.join(scratch, "ckpt")
    se = read_table(spark, odd, "jvd_se")
    feed = read_table(spark, odd, "jvd_se_feed")

    _deliver(chunks[:2], src)
    stream_revisions.stream_run_revisions(spark, se, src, table, ckpt, max_files_per_trigger=1)
    _deliver(chunks[2:], src, start=2)
    got = stream_revisions.stream_run_revisions(spark, se, src, table, ckpt, max_files_per_trigger=1)

    expected = revisions.merge_revisions(se, feed)
    assert _rows(got) == _rows(expected)


def test_upsert_is_idempotent_and_order_free(spark, odd, scratch):
    se = read_table(spark, odd, "jvd_se")
    feed = read_table(spark, odd, "jvd_se_feed")
    table = os.path.join(scratch, "runs")
    runs_table.initialise(spark, table, se)
    a, b = feed.randomSplit([0.5, 0.5], seed=7)
    runs_table.upsert(spark, table, b)
    runs_table.upsert(spark, table, a)
    first = _rows(runs_table.read_live(spark, table))
    runs_table.upsert(spark, table, feed)
    assert _rows(runs_table.read_live(spark, table)) == first
    assert first == _rows(revisions.merge_revisions(se, feed))
    # Storing the runs with the feed merged in at once gives the same table.
    once = os.path.join(scratch, "once")
    assert runs_table.initialise(spark, once, se, feed)
    assert not runs_table.initialise(spark, once, se, feed)
    assert _rows(runs_table.read_live(spark, once)) == first


def test_jockey_stream_matches_batch_table(spark, odd, scratch):
    chunks = _split(os.path.join(odd, "jvd_se.parquet"), 3, shuffle_seed=3)
    src = os.path.join(scratch, "runs")
    out = os.path.join(scratch, "table")
    ckpt = os.path.join(scratch, "ckpt")
    ra = read_table(spark, odd, "jvd_ra")
    _deliver(chunks[:2], src)
    stream_returns.stream_jockey_course_odds(spark, src, ra, out, ckpt, max_files_per_trigger=1)
    _deliver(chunks[2:], src, start=2)
    got = stream_returns.stream_jockey_course_odds(spark, src, ra, out, ckpt, max_files_per_trigger=1)
    expected = returns.jockey_course_odds(read_table(spark, odd, "jvd_se"), ra)
    assert _rows(got) == _rows(expected)


def test_pace_stream_corrects_rows_for_late_runs(spark, odd, scratch):
    chunks = _split(os.path.join(odd, "jvd_se.parquet"), 3, shuffle_seed=11)
    src = os.path.join(scratch, "runs")
    ra = read_table(spark, odd, "jvd_ra")
    paths = [os.path.join(scratch, p) for p in ("seen", "pace", "ckpt")]
    _deliver(chunks[:2], src)
    stream_pace.stream_pace_disadvantage(spark, src, ra, *paths, max_files_per_trigger=1)
    _deliver(chunks[2:], src, start=2)
    got = stream_pace.stream_pace_disadvantage(spark, src, ra, *paths, max_files_per_trigger=1)
    expected = pace.pace_disadvantage(typed_runs(read_table(spark, odd, "jvd_se"), ra))
    assert _rows(got) == _rows(expected)


def test_pace_batch_writes_affected_horses_only_and_a_replay_replaces_them(spark, odd, scratch):
    ra, se = read_table(spark, odd, "jvd_ra"), read_table(spark, odd, "jvd_se")
    seen_path, pace_path = (os.path.join(scratch, p) for p in ("seen", "pace"))
    day = F.concat("kaisai_nen", "kaisai_tsukihi")
    last = se.agg(F.max(day)).first()[0]
    stream_pace.apply_run_batch(spark, se.where(day < last), 0, ra, seen_path, pace_path)
    newest = se.where(day == last)
    stream_pace.apply_run_batch(spark, newest, 1, ra, seen_path, pace_path)
    written = spark.read.parquet(os.path.join(pace_path, "batch_id=1")).select("ketto_toroku_bango").distinct()
    assert written.count() > 0 and written.join(newest, "ketto_toroku_bango", "left_anti").isEmpty()
    # A half-written folder, made up for the test, as a stop during the write leaves it.
    part = spark.read.parquet(os.path.join(pace_path, "batch_id=1")).limit(1).collect()
    damaged = spark.createDataFrame([(*r, 1) for r in part], stream_pace.PACE_TABLE_SCHEMA)
    replace_partitions(damaged, pace_path, ["batch_id"])
    stream_pace.apply_run_batch(spark, newest, 1, ra, seen_path, pace_path)
    expected = pace.pace_disadvantage(typed_runs(se, ra))
    assert _rows(stream_pace.read_pace_table(spark, pace_path)) == _rows(expected)
