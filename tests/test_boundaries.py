"""Thresholds and edge rules, one case per row."""

import pytest
from pyspark.sql import functions as F

from paddock.functions.labels import distance_category
from paddock.functions.parse import parse_number
from paddock.operators import pace, returns
from paddock.operators.runs import typed_runs
from tests.builders import race, rows, run


def _one(spark, expr, value, dtype="double"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "distance,label",
    [(0, None), (1400, "短距離"), (1401, "中距離"), (2000, "中距離"), (2001, "長距離"), (10000, "長距離"), (10001, None)],
)
def test_distance_bands(spark, distance, label):
    assert _one(spark, distance_category, float(distance)) == label


@pytest.mark.parametrize("rate,tier", [(0, "WEAK"), (10, "WEAK"), (15, "AVERAGE"), (25, "GOOD"), (100, "STRONG")])
def test_repeater_tiers(spark, rate, tier):
    got = spark.createDataFrame([(float(rate),)], "win_rate double").select(returns.repeater_level()).first()[0]
    assert got == f"{tier}_REPEATER"


@pytest.mark.parametrize(
    "text,value", [("0035", 35.0), (" 7 ", 7.0), ("----", None), ("NaN", None), ("", None), (None, None), ("1.5", 1.5)]
)
def test_number_parsing(spark, text, value):
    assert _one(spark, parse_number, text, "string") == value


def _style(spark, c1, c4, finish, field):
    races = rows(spark, "jvd_ra", [race(shusso_tosu=field)])
    runs = rows(
        spark,
        "jvd_se",
        [run("H1", "01", corner_01_tsuka_juni=c1, corner_04_tsuka_juni=c4, kakutei_chakujun=finish)],
    )
    return pace.with_running_style(typed_runs(runs, races)).first()["running_style"]


@pytest.mark.parametrize(
    "c1,c4,finish,field,style",
    [
        ("04", "05", "03", "10", "追込"),  # up rate exactly 0.2 is not above it
        ("04", "06", "03", "10", "差し"),
        ("04", "05", None, "10", "不明"),  # finish missing
        ("04", "05", "04", "00", "差し"),  # field size 0, gain +1
        ("04", "03", "04", "00", "追込"),  # field size 0, gain -1
        ("04", "04", "04", "00", "不明"),  # field size 0, no gain
        ("00", "05", "04", "10", "先行"),  # '00' at corner 1 reads as 0
    ],
)
def test_running_style_edges(spark, c1, c4, finish, field, style):
    assert _style(spark, c1, c4, finish, field) == style


@pytest.mark.parametrize(
    "prev_finish,label", [(0.0, "好走"), (3.0, "好走"), (4.0, "凡走"), (5.0, "凡走"), (6.0, "大敗"), (None, "不明")]
)
def test_previous_result(spark, prev_finish, label):
    got = spark.createDataFrame([(prev_finish,)], "p double").select(pace.prev_performance(F.col("p"))).first()[0]
    assert got == label


def test_race_without_leader_is_unknown_pace(spark):
    races = rows(spark, "jvd_ra", [race()])
    runs = rows(
        spark,
        "jvd_se",
        [run(f"H{i}", f"{i:02d}", corner_01_tsuka_juni="05", corner_04_tsuka_juni="05", kakutei_chakujun=f"{i:02d}") for i in range(1, 4)],
    )
    out = pace.pace_disadvantage(typed_runs(runs, races)).collect()
    assert {r.pace_type for r in out} == {"不明"} and {r.pace_advantage for r in out} == {"中立"}


def test_unpadded_win_counts_in_scores_not_in_returns(spark):
    races = rows(spark, "jvd_ra", [race()])
    runs = rows(spark, "jvd_se", [run("H1", "01", kakutei_chakujun="1", tansho_odds="0050", tansho_ninkijun="01")])
    jockey = returns.jockey_course_odds(runs, races, min_rides=1).first()
    assert jockey.win_count == 0
    scores = pace.pace_pattern_scores(pace.pace_disadvantage(typed_runs(runs, races), with_outcomes=True)).first()
    assert scores.win_count == 1 and scores.win_odds_sum == 5.0


def test_winner_with_broken_odds(spark):
    races = rows(spark, "jvd_ra", [race()])
    runs = rows(spark, "jvd_se", [run("H1", "01", kakutei_chakujun="01", tansho_odds="----"), run("H2", "02", kakutei_chakujun="02", tansho_odds="0030")])
    r = returns.jockey_course_odds(runs, races, min_rides=1).first()
    assert (r.win_count, r.win_odds_sum, r.avg_win_odds) == (1, 0.0, 0.0)


def test_null_track_code_is_other_surface_with_dirt_going(spark):
    races = rows(spark, "jvd_ra", [race(track_code=None, babajotai_code_shiba="1", babajotai_code_dirt="3")])
    runs = rows(spark, "jvd_se", [run("H1", "01")])
    t = typed_runs(runs, races).first()
    assert (t.track_type, t.baba_jotai, t.track_condition) == ("その他", "3", "重")


def test_threshold_keeps_equal_and_drops_below(spark):
    races = rows(spark, "jvd_ra", [race(number=f"{i:02d}") for i in range(1, 4)])
    runs = rows(spark, "jvd_se", [run("H1", "01", number=f"{i:02d}") for i in range(1, 4)])
    assert returns.jockey_course_odds(runs, races, min_rides=3).count() == 1
    assert returns.jockey_course_odds(runs, races, min_rides=4).count() == 0


def test_unmapped_codes_leave_groups(spark):
    races = rows(spark, "jvd_ra", [race(venue="11", babajotai_code_shiba="5")])
    runs = rows(spark, "jvd_se", [run("H1", "01", venue="11")])
    ped = spark.createDataFrame([("H1", "S1", "Sire")], "ketto_toroku_bango string, sire_id string, sire_name string")
    assert returns.jockey_course_odds(runs, races, min_rides=1).count() == 0
    assert returns.sire_track_roi(runs, races, ped, min_races=1).count() == 0


def test_scorer_names_missing_columns(spark):
    df = spark.createDataFrame([("H1", "中立")], "ketto_toroku_bango string, prev_pattern string")
    with pytest.raises(ValueError, match="kakutei_chakujun"):
        pace.pace_pattern_scores(df)


def test_race_keys_that_paste_alike_stay_apart_in_join_but_share_pace(spark):
    # ('05', '011') and ('050', '11') paste to the same race id.
    races = rows(spark, "jvd_ra", [race(venue="05", number="011"), race(venue="050", number="11")])
    recs = [
        run("A1", "01", venue="05", number="011", corner_01_tsuka_juni="01", corner_04_tsuka_juni="01", kakutei_chakujun="05"),
        run("A2", "02", venue="05", number="011", corner_01_tsuka_juni="05", corner_04_tsuka_juni="06", kakutei_chakujun="01"),
        run("B1", "01", venue="050", number="11", corner_01_tsuka_juni="02", corner_04_tsuka_juni="02", kakutei_chakujun="08"),
        run("B2", "02", venue="050", number="11", corner_01_tsuka_juni="06", corner_04_tsuka_juni="07", kakutei_chakujun="02"),
    ]
    runs = rows(spark, "jvd_se", recs)
    plain = pace.pace_disadvantage(typed_runs(runs, races)).collect()
    paired = pace.pace_disadvantage(typed_runs(runs, races, by_race_id=True)).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, paired))
    assert len(paired) == 4
    # Leaders finished 5th and 8th: mean 6.5 >= 8 / 2, a fast pace for the shared race id.
    assert {r.pace_type for r in paired} == {"ハイ"}


def test_payout_slot_layouts(spark):
    from paddock.operators.payouts import payout_slots

    # Slot texts made up for the test, including a damaged quinella slot and
    # a place slot whose popularity digits overflow.
    hr = rows(
        spark,
        "jvd_hr",
        [
            {
                "kaisai_nen": "2020", "kaisai_tsukihi": "0105", "keibajo_code": "05", "race_bango": "01",
                "haraimodoshi_tansho_1": "0300000015002",
                "haraimodoshi_tansho_2": "             ",
                "haraimodoshi_wakuren_1": "1200000123004",
                "haraimodoshi_sanrentan_1": "0301020000123450007",
                "haraimodoshi_umaren_1": "0102ABC",
                "haraimodoshi_fukusho_1": "030000001100299999999999999",
            }
        ],
    )
    got = {(r.bet_type, r.slot): (r.runners, r.payout_yen, r.popularity) for r in payout_slots(hr).collect()}
    assert got == {
        ("tansho", 1): ([3], 150, 2),
        ("wakuren", 1): ([1, 2], 1230, 4),
        ("sanrentan", 1): ([3, 1, 2], 12345, 7),
        ("umaren", 1): (None, None, None),
        ("fukusho", 1): ([3], 110, None),
    }


def test_prior_returns_count_earlier_days_only(spark):
    races = rows(spark, "jvd_ra", [race(md="0105", number="01"), race(md="0105", number="02"), race(md="0106", number="01")])
    runs = rows(
        spark,
        "jvd_se",
        [
            run("H1", "01", md="0105", number="01", kakutei_chakujun="01", tansho_odds="0040"),
            run("H2", "01", md="0105", number="02", kakutei_chakujun="03", tansho_odds="0050"),
            run("H3", "01", md="0106", number="01", kakutei_chakujun="02", tansho_odds="0060"),
        ],
    )
    got = {
        r.ketto_toroku_bango: (r.prior_rides, r.prior_wins, r.prior_win_odds_sum, r.prior_roi)
        for r in returns.jockey_course_odds_prior(typed_runs(runs, races), min_rides=2).collect()
    }
    assert got == {"H1": (0, 0, 0.0, None), "H2": (0, 0, 0.0, None), "H3": (2, 1, 4.0, 200.0)}
