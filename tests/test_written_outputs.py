"""Jobs that store tables: counts, reruns and failures."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.operators import pace
from paddock.operators.runs import typed_runs
from paddock.plans import extraction, features
from paddock.sources.tables import read_table
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_feature_build_counts_match_queries(spark, odd):
    out = tempfile.mkdtemp(prefix="paddock-features-")
    se, ra, um = (read_table(spark, odd, t) for t in ("jvd_se", "jvd_ra", "jvd_um"))
    counts = {r.table_name: r.row_count for r in features.build_feature_tables(spark, se, ra, um, out).collect()}
    tables = features.feature_tables(se, ra, um)
    assert counts == {name: df.count() for name, df in tables.items()}
    for name, df in tables.items():
        stored = spark.read.parquet(os.path.join(out, name)).select(*df.columns)
        assert _rows(stored) == _rows(df), name
    # A rerun replaces rather than appends.
    features.build_feature_tables(spark, se, ra, um, out)
    assert spark.read.parquet(os.path.join(out, "pace_disadvantage")).count() == counts["pace_disadvantage"]


def test_feature_build_refuses_empty_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="paddock-features-")
    se, ra, um = (read_table(spark, odd, t) for t in ("jvd_se", "jvd_ra", "jvd_um"))
    with pytest.raises(RuntimeError, match="empty"):
        features.build_feature_tables(spark, se.limit(0), ra, um, out)


def test_ingest_reports_repeats_and_rejects_bad_files(spark, odd):
    out = tempfile.mkdtemp(prefix="paddock-ingest-")
    report = {r.table_name: (r.rows_read, r.repeated_rows) for r in extraction.ingest_raw_tables(spark, odd, out).collect()}
    for table in ("jvd_ra", "jvd_se", "jvd_hr"):
        df = read_table(spark, odd, table)
        assert report[table] == (df.count(), df.count() - df.distinct().count())
    # Deliberately broken deliveries, made up for the test: a missing column,
    # then a column of the wrong type.
    bad = tempfile.mkdtemp(prefix="paddock-bad-")
    for table in ("jvd_ra", "jvd_se", "jvd_se_feed", "jvd_um", "jvd_hr"):
        t = pq.read_table(os.path.join(odd, f"{table}.parquet"))
        if table == "jvd_ra":
            t = t.drop(["kyori"])
        pq.write_table(t, os.path.join(bad, f"{table}.parquet"))
    with pytest.raises(ValueError, match="jvd_ra.*kyori"):
        extraction.ingest_raw_tables(spark, bad, tempfile.mkdtemp(prefix="paddock-ingest-"))
    t = pq.read_table(os.path.join(odd, "jvd_ra.parquet"))
    t = t.set_column(t.schema.get_field_index("kyori"), "kyori", pa.array(range(t.num_rows)))
    pq.write_table(t, os.path.join(bad, "jvd_ra.parquet"))
    with pytest.raises(ValueError, match="kyori.*expected string"):
        extraction.ingest_raw_tables(spark, bad, tempfile.mkdtemp(prefix="paddock-ingest-"))


def test_refresh_adds_only_new_dates_and_is_repeatable(spark, odd):
    table = tempfile.mkdtemp(prefix="paddock-pace-") + "/pace"
    state = tempfile.mkdtemp(prefix="paddock-state-") + "/state"
    se, ra = read_table(spark, odd, "jvd_se"), read_table(spark, odd, "jvd_ra")
    full = pace.pace_disadvantage(typed_runs(se, ra))
    features.refresh_pace_table(spark, se, ra, table, state, "2000-12-31")
    features.refresh_pace_table(spark, se, ra, table, state, "2000-12-31")
    stored = features.read_pace_table(spark, table)
    expected = full.where(F.col("race_date") > F.lit("2000-12-31").cast("date"))
    assert _rows(stored) == _rows(expected)
    # Continuing from the recorded date adds nothing new.
    features.refresh_pace_table(spark, se, ra, table, state, None)
    assert _rows(features.read_pace_table(spark, table)) == _rows(expected)


def test_quarantine_keeps_valid_rows_flowing(spark, odd):
    from paddock.operators import quality

    se = read_table(spark, odd, "jvd_se")
    valid, bad = quality.split_valid(se, quality.run_value_faults())
    assert valid.count() + bad.count() == se.count()
    assert _rows(bad.select("umaban", "bad_columns")) == _rows(quality.invalid_run_values(se).select("umaban", "bad_columns"))


def test_quarantine_job_stores_bad_and_valid_rows_in_tables_of_their_own(spark, odd):
    bad = jobs.invalid_race_values(spark, odd)
    files = bad.inputFiles()
    assert files and all("/quarantined/" in f for f in files)
    valid = spark.read.parquet(files[0].rsplit("/", 1)[0].replace("/quarantined/", "/valid/"))
    assert valid.count() + bad.count() == read_table(spark, odd, "jvd_ra").count()
