"""Stored tables stay right from one call to the next."""

import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.functions.parse import digits, parse_number
from paddock.plans import features, runs_table
from tests.builders import race, rows, run

FIRST = run("2017100001", "01", data_sakusei_nengappi="20200106", data_kubun="7", kakutei_chakujun="03")
CORRECTED = FIRST | {"data_sakusei_nengappi": "20200110", "kakutei_chakujun": "01"}
DELETED = FIRST | {"data_sakusei_nengappi": "20200110", "data_kubun": "0"}


def _finishes(spark, path):
    return sorted((r.umaban, r.kakutei_chakujun) for r in runs_table.read_live(spark, path).collect())


@pytest.mark.parametrize("batches", [[[CORRECTED, DELETED]], *([[a], [b]] for a, b in itertools.permutations([CORRECTED, DELETED]))])
def test_a_correction_beats_a_deletion_of_the_same_date_in_any_batches(spark, batches):
    path = tempfile.mkdtemp() + "/runs"
    runs_table.initialise(spark, path, rows(spark, "jvd_se", [FIRST]))
    for batch in batches:
        runs_table.upsert(spark, path, rows(spark, "jvd_se_feed", batch))
    assert _finishes(spark, path) == [("01", "01")]


def test_runs_delivered_later_reach_the_stored_table(spark):
    path = tempfile.mkdtemp() + "/runs"
    runs_table.initialise(spark, path, rows(spark, "jvd_se", [FIRST]), rows(spark, "jvd_se_feed", [CORRECTED]))
    late = run("2017100002", "02", kakutei_chakujun="02", data_sakusei_nengappi="20200106")
    runs_table.add_delivered(spark, path, rows(spark, "jvd_se", [FIRST, late]))
    assert _finishes(spark, path) == [("01", "01"), ("02", "02")]


def test_a_refresh_without_new_races_keeps_its_place(spark):
    folder = tempfile.mkdtemp()
    table, state = folder + "/pace", folder + "/state"
    old, new = [run("2017100001", "01")], run("2017100001", "01", md="0112")
    races = rows(spark, "jvd_ra", [race(), race(md="0112")])
    features.refresh_pace_table(spark, rows(spark, "jvd_se", old), races, table, state, "2020-01-06")
    features.refresh_pace_table(spark, rows(spark, "jvd_se", [*old, new]), races, table, state)
    assert [str(r.race_date) for r in features.read_pace_table(spark, table).collect()] == ["2020-01-12"]


def test_a_refresh_drops_days_whose_runs_were_all_withdrawn(spark):
    folder = tempfile.mkdtemp()
    table, state = folder + "/pace", folder + "/state"
    runs = [run("2017100001", "01", md=md) for md in ("0105", "0112", "0119")]
    races = rows(spark, "jvd_ra", [race(md=md) for md in ("0105", "0112", "0119")])
    days = lambda: sorted(str(r.race_date) for r in features.read_pace_table(spark, table).collect())
    features.refresh_pace_table(spark, rows(spark, "jvd_se", runs), races, table, state, "2020-01-01")
    assert days() == ["2020-01-05", "2020-01-12", "2020-01-19"]
    for _ in range(2):
        features.refresh_pace_table(spark, rows(spark, "jvd_se", runs[:2]), races, table, state, "2020-01-06")
        assert days() == ["2020-01-05", "2020-01-12"]
    features.refresh_pace_table(spark, rows(spark, "jvd_se", runs), races, table, state, "2020-01-06")
    assert days() == ["2020-01-05", "2020-01-12", "2020-01-19"]


def test_results_stay_readable_after_another_call(spark, sf0001):
    few = jobs.jockey_course_odds(spark, sf0001, min_rides=3)
    before = few.count()
    assert jobs.jockey_course_odds(spark, sf0001, min_rides=1).count() > before == few.count()


def test_a_line_break_after_digits_is_not_part_of_a_number(spark):
    found = spark.createDataFrame([("01\n",), ("01",)], "t string").select(digits("t", 2), parse_number(F.col("t"))).collect()
    assert [tuple(r) for r in found] == [(False, None), (True, 1.0)]
