"""Physical plans: no Python in the hot path, filters reach the scan."""

from paddock import jobs
from paddock.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for name in ("jockey_course_odds_global_payout", "pace_pattern_scores", "race_card_features", "payout_slots", "last_3f_rank"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.extract_runs(spark, sf001))
    assert "PushedFilters: [IsNotNull(kaisai_nen), GreaterThanOrEqual(kaisai_nen,2010), LessThanOrEqual(kaisai_nen,2023)]" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(jobs.last_3f_rank(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "kohan_3f" in scan and "bamei" not in scan and "tansho_odds" not in scan


def test_race_window_follows_race_shuffle_only(spark, sf001):
    plan = _plan(jobs.pace_disadvantage_with_outcomes(spark, sf001))
    assert "Window" in plan and "SinglePartition" not in plan


def test_pace_chain_shuffles_runs_once_per_grouping(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.pace_disadvantage_with_outcomes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Copies of runs and of races are counted, both go by race id to the join
    # (reused by the race window), then runs by horse to the career window.
    assert plan.count("Exchange hashpartitioning") == 5, plan


def test_return_tables_aggregate_before_the_shuffle(spark, sf001):
    from paddock.operators import returns
    from paddock.sources.tables import read_table

    se, ra = read_table(spark, sf001, "jvd_se"), read_table(spark, sf001, "jvd_ra")
    plan = _plan(returns.jockey_course_odds(se, ra))
    assert "partial_count" in plan and "partial_sum" in plan


def test_point_in_time_window_runs_over_day_rows(spark, sf001):
    plan = _plan(jobs.jockey_course_odds_prior(spark, sf001))
    window = [line for line in plan.splitlines() if "Window [" in line]
    # The running totals are windows over per-day sums, fed by an aggregate.
    assert window and "HashAggregate" in plan and "partial_count" in plan
