"""Small reports with results worked out by hand from made-up rows."""

import datetime
import tempfile

import pytest

from paddock.functions.keys import horse_race_id, race_date, race_id
from paddock.operators import form, payouts, quality
from paddock.operators.runs import typed_runs
from paddock.sources.tables import read_table
from tests.builders import race, rows, run


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keys_and_dates(spark):
    runs = rows(spark, "jvd_se", [run("H1", "01"), run(None, "02", md="0230"), run("H3", "03", venue=None)])
    got = {r.umaban: tuple(r)[1:] for r in runs.select("umaban", race_id(), horse_race_id(), race_date()).collect()}
    assert got == {
        "01": ("202001050501", "202001050501_H1", datetime.date(2020, 1, 5)),
        "02": ("202002300501", None, None),
        "03": (None, None, datetime.date(2020, 1, 5)),
    }


def test_closing_time_ranks_skip_after_ties_and_ignore_missing_times(spark):
    times = {"01": "350", "02": "340", "03": "340", "04": "000", "05": None, "06": "360"}
    runs = [run(f"H{n}", n, kohan_3f=t) for n, t in times.items()] + [run("H9", "01", md="0106", kohan_3f="400")]
    runs.append(runs[0])  # delivered twice: both copies count
    got = form.last_3f_rank(rows(spark, "jvd_se", runs)).select("ketto_toroku_bango", "last_3f", "last_3f_rank")
    assert _set(got) == sorted(
        [("H01", 35.0, 3), ("H01", 35.0, 3), ("H02", 34.0, 1), ("H03", 34.0, 1), ("H04", None, None), ("H05", None, None),
         ("H06", 36.0, 5), ("H9", 40.0, 1)], key=repr)


def test_wet_track_aptitude_compares_relative_finishes(spark):
    races = [race(), race(md="0106", babajotai_code_shiba="3")]
    runs = [run("H1", "01", kakutei_chakujun="08"), run("H1", "01", md="0106", kakutei_chakujun="02"), run("H2", "02", kakutei_chakujun="00")]
    got = form.wet_track_aptitude(typed_runs(rows(spark, "jvd_se", runs), rows(spark, "jvd_ra", races)))
    assert _set(got) == [("H1", 1, 1, 0.75), ("H2", 0, 0, None)]


def test_rows_without_a_partner_and_repeats(spark):
    races = rows(spark, "jvd_ra", [race(), race(), race(kyori="1600"), race(number="02")])
    runs = rows(spark, "jvd_se", [run("H1", "01"), run("H2", "02", number="09"), run("H2", "02", number="09"), run("H3", "03", year=None)])
    assert _set(quality.orphan_runs(runs, races)) == sorted(
        [("2020", "0105", "05", "09", "02", "H2")] * 2 + [(None, "0105", "05", "01", "03", "H3")], key=repr)
    assert _set(quality.repeated_race_rows(races)) == [("2020", "0105", "05", "01", 3, 2)]
    pedigree = rows(spark, "jvd_um", [{"ketto_toroku_bango": "H1"}, {"ketto_toroku_bango": "H3 "}])
    assert _set(quality.runs_without_pedigree(runs, pedigree)) == [("H2", 2), ("H3", 1)]


def test_name_spellings_differ_by_trailing_spaces(spark):
    runs = [run("H1", "01", bamei="ア"), run("H1", "01", bamei="ア　"), run("H1", "01", bamei=None), run("H2", "02"), run(None, "03"), run(None, "03", bamei="x")]
    assert _set(quality.horse_name_variants(rows(spark, "jvd_se", runs))) == [("H1", 2, ["ア", "ア　"])]


def test_starters_against_runners(spark):
    races = [race(shusso_tosu="02"), race(number="02", shusso_tosu="02"), race(number="03", shusso_tosu=None)]
    runs = [run("H1", "01"), run("H2", "02"), run("H3", "03", ijo_kubun_code="1"), run("H1", "01", number="02"), run("H1", "01", number="02")]
    got = quality.field_size_check(rows(spark, "jvd_ra", races), rows(spark, "jvd_se", runs))
    assert _set(got) == [("2020", "0105", "05", "02", "02", 1, 0), ("2020", "0105", "05", "03", None, 0, 0)]


def test_win_payout_is_ten_times_the_odds(spark):
    def paid(number, *slots):
        return race(number=number) | {f"haraimodoshi_tansho_{i}": s for i, s in enumerate(slots, 1)}

    hr = [paid("01", "0100000035001"), paid("02", "0100000036001"), paid("03", "0900000035001"), paid("04", "0100000035001", "0200000035001")]
    runs = [run("H1", "01", number=n, tansho_odds="0035") for n in ("01", "02", "03", "04")]
    got = payouts.win_payout_vs_odds(rows(spark, "jvd_hr", hr), rows(spark, "jvd_se", runs))
    assert _set(got) == [
        ("2020", "0105", "05", "02", "01", 360, "0035", "odds_differ"), ("2020", "0105", "05", "03", "09", 350, None, "no_runner")]


@pytest.mark.parametrize("fault", ["missing", "retyped"])
def test_every_delivered_file_is_checked(spark, fault):
    folder = tempfile.mkdtemp()
    good = rows(spark, "jvd_ra", [race()]).coalesce(1)
    bad = good.drop("kyori") if fault == "missing" else good.withColumn("kyori", good["kyori"].cast("int"))
    good.write.parquet(f"{folder}/jvd_ra.parquet")
    assert read_table(spark, folder, "jvd_ra", validate=True).count() == 1
    bad.write.mode("append").parquet(f"{folder}/jvd_ra.parquet")
    with pytest.raises(ValueError, match="jvd_ra.*kyori"):
        read_table(spark, folder, "jvd_ra", validate=True)
