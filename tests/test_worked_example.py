"""A two-race example whose labels and scores were worked out by hand."""

import pytest

from paddock.operators import pace, returns
from paddock.operators.runs import typed_runs
from tests.builders import race, rows, run

# (horse, corner 1, corner 4, finish, odds, popularity) for race A on 0105
# and race B on 0202; '--' is a corner position that was not recorded.
RACE_A = [
    ("H1", "01", "01", "02", "0020", "01"),
    ("H2", "02", "02", "04", "0035", "02"),
    ("H3", "03", "03", "06", "0050", "03"),
    ("H4", "04", "06", "01", "0080", "04"),
    ("H5", "05", "08", "05", "0120", "05"),
    ("H6", "06", "04", "03", "0200", "06"),
    ("H7", "07", "05", "07", "0300", "07"),
    ("H8", "--", "07", "08", "0500", "08"),
]
RACE_B = [
    ("H1", "03", "03", "07", "0020", "01"),
    ("H2", "02", "02", "02", "0050", "03"),
    ("H3", "01", "01", "01", "0120", "05"),
    ("H4", "04", "06", "03", "0035", "02"),
    ("H5", "05", "04", "04", "0080", "04"),
    ("H6", "06", "05", "05", "0200", "06"),
    ("H7", "07", "08", "06", "0300", "07"),
    ("H8", "08", "07", "08", "0500", "08"),
]

EXPECTED = {
    # (race day, horse): (running_style, pace_advantage, prev_pattern)
    ("0105", "H1"): ("先行", "不利", "中立"),
    ("0105", "H2"): ("先行", "不利", "中立"),
    ("0105", "H3"): ("先行", "不利", "中立"),
    ("0105", "H4"): ("差し", "有利", "中立"),
    ("0105", "H5"): ("差し", "有利", "中立"),
    ("0105", "H6"): ("追込", "中立", "中立"),
    ("0105", "H7"): ("追込", "中立", "中立"),
    ("0105", "H8"): ("不明", "中立", "中立"),
    ("0202", "H1"): ("先行", "有利", "展開不利→好走"),
    ("0202", "H2"): ("先行", "有利", "展開不利→凡走"),
    ("0202", "H3"): ("先行", "有利", "展開不利→大敗"),
    ("0202", "H4"): ("差し", "不利", "展開有利→好走"),
    ("0202", "H5"): ("追込", "中立", "中立"),
    ("0202", "H6"): ("追込", "中立", "中立"),
    ("0202", "H7"): ("差し", "不利", "中立"),
    ("0202", "H8"): ("追込", "中立", "中立"),
}


@pytest.fixture(scope="module")
def example(spark):
    races = rows(spark, "jvd_ra", [race(md="0105"), race(md="0202")])
    recs = []
    for md, field in (("0105", RACE_A), ("0202", RACE_B)):
        for i, (h, c1, c4, fin, odds, pop) in enumerate(field, 1):
            recs.append(
                run(
                    h,
                    f"{i:02d}",
                    md=md,
                    corner_01_tsuka_juni=c1,
                    corner_04_tsuka_juni=c4,
                    kakutei_chakujun=fin,
                    tansho_odds=odds,
                    tansho_ninkijun=pop,
                )
            )
    return rows(spark, "jvd_se", recs), races


def test_labels(example):
    runs, races = example
    got = {
        (r.race_id[4:8], r.ketto_toroku_bango): (r.running_style, r.pace_advantage, r.prev_pattern)
        for r in pace.pace_disadvantage(typed_runs(runs, races)).collect()
    }
    assert got == EXPECTED


def test_pace_types(example):
    runs, races = example
    prof = {r.race_id[4:8]: r.pace_type for r in pace.race_pace_profile(pace.with_running_style(typed_runs(runs, races))).collect()}
    assert prof == {"0105": "ハイ", "0202": "スロー"}


def test_pattern_scores(example):
    runs, races = example
    scores = pace.pace_pattern_scores(pace.pace_disadvantage(typed_runs(runs, races), with_outcomes=True))
    got = {
        r.prev_pattern: (r.race_count, r.win_count, r.top3_count, r.over_popularity_count, r.win_odds_sum, round(r.roi, 3), round(r.score, 3))
        for r in scores.collect()
    }
    assert got == {
        "展開不利→大敗": (1, 1, 1, 1, 12.0, 1200.0, 60.0),
        "展開不利→凡走": (1, 0, 1, 1, 0.0, 0.0, 0.0),
        "展開不利→好走": (1, 0, 0, 0, 0.0, 0.0, -10.0),
        "展開有利→好走": (1, 0, 1, 0, 0.0, 0.0, -10.0),
        "中立": (12, 1, 3, 4, 8.0, 66.667, -3.333),
    }


def test_horse_table_per_group_and_global(example):
    runs, races = example
    table = returns.horse_course_roi(runs, races, min_races=2).collect()
    assert len(table) == 8
    assert {(r.course_name, r.track_type, r.distance_category) for r in table} == {("東京", "芝", "短距離")}
    by_horse = {r.ketto_toroku_bango: r for r in table}
    assert by_horse["H3"].roi == 600.0 and by_horse["H3"].repeater_level == "STRONG_REPEATER"
    assert by_horse["H4"].roi == 400.0 and by_horse["H4"].repeater_level == "STRONG_REPEATER"
    assert all(by_horse[h].roi == 0.0 and by_horse[h].repeater_level == "WEAK_REPEATER" for h in ["H1", "H2", "H5", "H6", "H7", "H8"])
    assert [r.ketto_toroku_bango for r in table][:2] == ["H3", "H4"]
    glob = returns.horse_course_roi(runs, races, min_races=2, payout_scope="global").collect()
    assert all(r.win_odds_sum == 20.0 and r.roi == 1000.0 for r in glob)
