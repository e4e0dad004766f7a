"""Restated pace tables against full recomputation, and ratings against a dense solution."""

import datetime as dt

import numpy as np
import pytest

from paddock import jobs
from paddock.operators import pace, ratings
from paddock.operators.ratings import horse_jockey_ratings
from paddock.operators.revisions import merge_revisions
from paddock.operators.runs import FEATURE_RUN_COLUMNS, typed_runs
from paddock.plans.restatement import read_restated, restate_pace_table, row_changes
from paddock.sources.store import job_path
from paddock.sources.tables import read_table
from tests.builders import race, rows, run
from tests.compare import normalise, spark_rows


def full_pace(runs, races):
    return pace.pace_disadvantage(typed_runs(runs.distinct().select(*FEATURE_RUN_COLUMNS), races.distinct(), by_race_id=True))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_changes_equal_a_full_recomputation(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    se, feed, ra = (read_table(spark, data_dir, t) for t in ("jvd_se", "jvd_se_feed", "jvd_ra"))
    before, after = (normalise(spark_rows(full_pace(r, ra))) for r in (se, merge_revisions(se, feed)))
    expected = normalise([("removed", *r) for r in (before - after).elements()] + [("added", *r) for r in (after - before).elements()])
    first = normalise(spark_rows(jobs.restate_pace_after_revisions(spark, data_dir)))
    assert first == expected and first
    assert normalise(spark_rows(jobs.restate_pace_after_revisions(spark, data_dir))) == expected
    stored = read_restated(spark, se, ra, job_path(spark, data_dir, "restate_pace_after_revisions"))
    assert normalise(spark_rows(stored)) == after


def test_a_withdrawn_run_changes_its_race_and_next_starts_only(spark, tmp_path):
    """Made-up horses: without the withdrawn run of h2 the first race turns from slow to fast."""
    corners = lambda first, finish: {"corner_01_tsuka_juni": first, "corner_04_tsuka_juni": first, "kakutei_chakujun": finish}
    races = rows(spark, "jvd_ra", [race(md=md, shusso_tosu="04") for md in ("0105", "0202", "0303")])
    runs = [run("h1", "01", md="0105", **corners("01", "02")), run("h2", "02", md="0105", **corners("02", "01")),
            run("h1", "01", md="0202", **corners("01", "01")), run("h2", "02", md="0202", **corners("02", "02")), run("h3", "01", md="0303", **corners("01", "01"))]
    delivered = rows(spark, "jvd_se", runs + runs[:1])
    corrected = rows(spark, "jvd_se", [r for r in runs if (r["ketto_toroku_bango"], r["kaisai_tsukihi"]) != ("h2", "0105")])
    changes = restate_pace_table(spark, delivered, corrected, races, str(tmp_path)).collect()
    assert sorted((r.change, r.ketto_toroku_bango, r.race_date) for r in changes) == [
        ("added", "h1", dt.date(2020, 1, 5)), ("added", "h1", dt.date(2020, 2, 2)), ("added", "h2", dt.date(2020, 2, 2)),
        ("removed", "h1", dt.date(2020, 1, 5)), ("removed", "h1", dt.date(2020, 2, 2)), ("removed", "h2", dt.date(2020, 1, 5)), ("removed", "h2", dt.date(2020, 2, 2))]
    assert restate_pace_table(spark, delivered, delivered, races, str(tmp_path)).count() == 0


def test_row_changes_count_copies_and_compare_nulls(spark):
    frame = lambda data: spark.createDataFrame(data, "a string, b int")
    found = row_changes(frame([("x", None)] * 3 + [("y", 1)]), frame([("x", None), ("z", 2), ("y", 1)]))
    assert sorted(map(tuple, found.collect())) == [("added", "z", 2), ("removed", "x", None), ("removed", "x", None)]


def test_numbers_of_many_ids_are_joined_without_a_broadcast(spark, sf0001, monkeypatch):
    started = spark.createDataFrame([("r1", "h1", "j1"), ("r1", "h2", "j1")], "race_id string, horse string, jockey string")
    numbers = spark.sql("SELECT * FROM VALUES ('horse', 'h1', 1D), ('horse', 'h2', 3D), ('jockey', 'j1', 5D) AS n(role, id, direction)")
    predicted = ratings._predicted(started, numbers, {"horse": False, "jockey": True})
    assert predicted._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == 1
    assert sorted((r.horse, r.predicted) for r in predicted.collect()) == [("h1", -1.0), ("h2", 1.0)]
    tables = [read_table(spark, sf0001, t) for t in ("jvd_se", "jvd_ra")]
    rated = lambda: {(r.role, r.id): r.rating for r in horse_jockey_ratings(*tables).collect()}
    expected = rated()
    monkeypatch.setattr(ratings, "BROADCAST_MAX_IDS", 0)
    assert rated() == pytest.approx(expected) and len(expected) > 10
