"""Invariants that hold whatever the data."""

from pyspark.sql import functions as F

from paddock.operators import pace, returns
from paddock.operators.runs import enriched_runs, typed_runs
from paddock.sources.joins import join_lookup
from paddock.sources.tables import read_table
from tests.compare import normalise


def _tables(spark, d):
    return read_table(spark, d, "jvd_se"), read_table(spark, d, "jvd_ra")


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_one_pace_row_per_joined_run(spark, odd):
    se, ra = _tables(spark, odd)
    n = enriched_runs(se, ra).count()
    assert pace.pace_disadvantage(typed_runs(se, ra, by_race_id=True)).count() == n
    assert pace.pace_disadvantage(typed_runs(se, ra)).count() == n


def test_pattern_counts_add_up(spark, odd):
    se, ra = _tables(spark, odd)
    rows = pace.pace_disadvantage(typed_runs(se, ra, by_race_id=True), with_outcomes=True)
    scores = pace.pace_pattern_scores(rows)
    assert scores.agg(F.sum("race_count")).first()[0] == rows.count()


def test_group_payouts_add_up_to_the_total(spark, odd):
    se, ra = _tables(spark, odd)
    typed = typed_runs(se, ra)
    table = returns.jockey_course_odds(se, ra, min_rides=1)
    kept = typed.dropna(subset=returns.JOCKEY_KEYS)
    total = kept.select(F.sum(F.when((F.col("win") == 1), F.col("odds_tenths"))) / 10).first()[0]
    assert abs(table.agg(F.sum("win_odds_sum")).first()[0] - total) < 1e-6
    assert table.agg(F.sum("ride_count")).first()[0] == kept.count()


def test_repartitioning_changes_nothing(spark, odd):
    se, ra = _tables(spark, odd)
    a = pace.pace_disadvantage(typed_runs(se, ra, by_race_id=True))
    b = pace.pace_disadvantage(typed_runs(se.repartition(7), ra.repartition(3), by_race_id=True))
    assert _rows(a) == _rows(b)
    assert _rows(returns.horse_course_roi(se, ra)) == _rows(returns.horse_course_roi(se.repartition(5), ra))


def test_lookup_join_same_with_and_without_broadcast(spark, odd):
    se, ra = _tables(spark, odd)
    typed = typed_runs(se, ra)
    lookup = returns.return_lookup(typed, returns.JOCKEY_KEYS, 10, "jockey_roi")
    small = join_lookup(typed, lookup, returns.JOCKEY_KEYS)
    large = join_lookup(typed, lookup, returns.JOCKEY_KEYS, max_rows=0)
    cols = ["race_id", "umaban", "jockey_roi"]
    assert _rows(small.select(*cols)) == _rows(large.select(*cols))


def test_pace_rows_for_some_horses_match_the_full_table(spark, odd):
    se, ra = _tables(spark, odd)
    full = pace.pace_disadvantage(typed_runs(se, ra, by_race_id=True))
    horses = se.select("ketto_toroku_bango").distinct().sample(fraction=0.3, seed=5)
    part = pace.pace_rows_for_horses(se, ra, horses).select(*pace.PACE_COLUMNS)
    expected = full.join(horses, "ketto_toroku_bango", "left_semi").select(*pace.PACE_COLUMNS)
    assert part.count() > 0 and _rows(part) == _rows(expected)
