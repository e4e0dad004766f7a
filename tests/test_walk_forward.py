"""The yearly evaluation of the win model never sees a result before its day."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.operators.payouts import payout_slots
from paddock.plans.walk_forward import evaluate_by_year
from paddock.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return [read_table(spark, sf001, t) for t in ("jvd_se", "jvd_ra", "jvd_hr")]


def evaluated(spark, tables, path, **years):
    runs, races, payouts = tables
    return {(r.race_id, r.umaban): r for r in evaluate_by_year(spark, runs, races, payouts, str(path), **years).collect()}


def test_results_of_a_day_change_no_earlier_chance(spark, tables, tmp_path):
    runs, races, payouts = tables
    years = dict(year_from=2019, year_to=2020)
    first = evaluated(spark, tables, tmp_path / "a", **years)
    days = sorted({r.race_date for r in first.values()})
    day = days[len(days) // 3]
    # Made-up results: from that day on every finishing order is turned round.
    late = F.concat("kaisai_nen", "kaisai_tsukihi") >= day.strftime("%Y%m%d")
    turned = F.lpad((19 - F.col("kakutei_chakujun").try_cast("int")).cast("string"), 2, "0")
    changed = runs.withColumn("kakutei_chakujun", F.when(late, turned).otherwise(F.col("kakutei_chakujun")))
    second = evaluated(spark, (changed, races, payouts), tmp_path / "b", **years)
    assert first.keys() == second.keys()
    differ = {r.race_date for k, r in first.items() if abs(r.win_probability - second[k].win_probability) > 1e-12}
    assert differ and min(differ) > day


def test_chances_add_up_and_payouts_match(spark, tables, tmp_path):
    found = evaluated(spark, tables, tmp_path, year_from=1959, year_to=1961)
    races = defaultdict(list)
    for r in found.values():
        assert 0 < r.win_probability < 1
        assert r.bet == (r.win_odds is not None and r.win_probability * r.win_odds >= 1.1)
        races[r.race_id].append(r)
    for starts in races.values():
        assert math.isclose(sum(r.win_probability for r in starts), 1)
        if starts[0].race_id < "1961" and min(races)[:4] == starts[0].race_id[:4]:  # nothing to learn from yet
            assert all(math.isclose(r.win_probability, 1 / len(starts)) for r in starts)
    slots = payout_slots(tables[2]).where("bet_type = 'tansho'").collect()
    paid_races = {"".join(r) for r in tables[2].select("kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango").collect()}
    for r in found.values():
        won = sum(s.payout_yen for s in slots if s.race_id == r.race_id and s.runners == [int(r.umaban)])
        assert r.payout_yen == (won if r.race_id in paid_races else None)
    stored = {r.year: r for r in spark.read.parquet(f"{tmp_path}/years").collect()}
    assert sum(r.bets for r in stored.values()) == sum(r.bet and r.payout_yen is not None for r in found.values())
