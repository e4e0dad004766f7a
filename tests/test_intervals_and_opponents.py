"""Return intervals against all possible redraws, and opponents worked out by hand."""

import itertools
import math

import numpy as np
import pytest

from paddock import jobs
from paddock.operators.intervals import redrawn_range, return_intervals
from tests.builders import race, rows, run


def _chances(tenths, times):
    """Every possible sum of a redraw with its probability."""
    runs, chances = sum(times), {}
    for drawn in itertools.product(range(runs + 1), repeat=len(times) - 1):
        if sum(drawn) <= runs:
            drawn = (runs - sum(drawn), *drawn)
            ways = math.factorial(runs) / math.prod(math.factorial(d) for d in drawn)
            total = sum(d * t for d, t in zip(drawn, tenths))
            chances[total] = chances.get(total, 0) + ways * math.prod((n / runs) ** d for n, d in zip(times, drawn))
    return chances


@pytest.mark.parametrize("tenths,times", [([0, 35], [2, 1]), ([0, 20, 90], [7, 2, 1]), ([0, 12, 13, 999], [20, 3, 1, 1]), ([15], [4]), ([0, 50], [400, 30])])
def test_interval_encloses_the_middle_of_all_redraws(tenths, times):
    low, high = redrawn_range(np.array(tenths), np.array(times))
    chances = _chances(tenths, times)
    share = lambda test: sum(p for total, p in chances.items() if test(total))
    assert share(lambda t: t < low) <= 0.08 and share(lambda t: t <= low) >= 0.02
    assert share(lambda t: t > high) <= 0.08 and share(lambda t: t >= high) >= 0.02


def test_intervals_cover_the_groups_of_the_return_tables(spark, sf001):
    keys = {"sire_track_roi": 4, "jockey_course_odds": 5, "horse_course_roi": 5}
    got = {(r.table_name, *r.group_keys): r for r in jobs.return_intervals(spark, sf001).collect()}
    expected = {(name, *r[:n]): r.roi for name, n in keys.items() for r in getattr(jobs, name)(spark, sf001).collect()}
    assert got.keys() == expected.keys() and len(got) > 100
    for key, r in got.items():
        assert r.roi == pytest.approx(expected[key]) and r.roi_low <= r.roi <= r.roi_high


def test_intervals_ignore_row_order_and_count_repeated_runs(spark):
    runs = [run("H1", f"{i:02}", kakutei_chakujun="01" if i % 3 else "05", tansho_odds=f"00{20 + i}") for i in range(1, 13)] + [run("H2", "14")] * 5
    tables = [rows(spark, "jvd_ra", [race()]), spark.createDataFrame([("H1", "S", "Sire")], "ketto_toroku_bango string, sire_id string, sire_name string")]
    one, other = [sorted(return_intervals(rows(spark, "jvd_se", r).repartition(3), *tables).collect()) for r in (runs, runs[::-1])]
    assert one == other and [(r.table_name, r.group_keys[0]) for r in one] == [
        ("horse_course_roi", "H1"), ("horse_course_roi", "H2"), ("jockey_course_odds", "00001")]
    assert tuple(one[1])[2:] == (0, 0, 0)
    assert return_intervals(rows(spark, "jvd_se", []), *tables).collect() == []
