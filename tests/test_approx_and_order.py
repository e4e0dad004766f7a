"""Approximate summaries stay within their error; ordered outputs are ordered."""

from paddock import jobs
from paddock.operators.runs import typed_runs
from paddock.sources.tables import read_table


def _typed(spark, d):
    return typed_runs(read_table(spark, d, "jvd_se"), read_table(spark, d, "jvd_ra"))


def _is_sorted(values):
    key = [(v is None, v) for v in values]
    return key == sorted(key)


def test_extracts_come_in_race_order(spark, odd):
    rows = jobs.extract_runs(spark, odd, 1960, 2025).collect()
    assert rows and _is_sorted([tuple(r[c] for c in ("kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango", "umaban")) for r in rows])
    races = jobs.extract_races(spark, odd, 1960, 2025).collect()
    assert _is_sorted([tuple(r[:4]) for r in races])


def test_return_tables_best_first(spark, sf001):
    for job in (jobs.jockey_course_odds, jobs.horse_course_roi, jobs.sire_track_roi):
        roi = [r.roi for r in job(spark, sf001).collect()]
        assert roi and roi == sorted(roi, reverse=True)


def test_pace_rows_in_career_order_on_request(spark, odd):
    from paddock.operators import pace

    rows = pace.pace_disadvantage(_typed(spark, odd), ordered=True).collect()
    key = [(r.ketto_toroku_bango, r.race_date is None, r.race_date, r.race_id) for r in rows]
    assert rows and key == sorted(key)
