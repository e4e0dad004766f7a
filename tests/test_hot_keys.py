"""Queries stay exact when one jockey holds a third of all runs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paddock.operators import pace
from paddock.operators.runs import FEATURE_RUN_COLUMNS, typed_runs
from paddock.sources.tables import read_table
from tests.compare import diff


@pytest.fixture(scope="module")
def skewed(spark, odd):
    """The odd tables with a third of the runs given one jockey code and name
    (a made-up hot jockey for the test)."""
    out = tempfile.mkdtemp(prefix="paddock-hot-")
    for t in ("jvd_ra", "jvd_se_feed", "jvd_um", "jvd_hr"):
        spark.read.parquet(os.path.join(odd, f"{t}.parquet")).write.parquet(os.path.join(out, f"{t}.parquet"))
    se = spark.read.parquet(os.path.join(odd, "jvd_se.parquet"))
    hot = F.pmod(F.xxhash64("kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango", "umaban"), F.lit(3)) == 0
    se = se.withColumn("kishu_code", F.when(hot, F.lit("99999")).otherwise(F.col("kishu_code"))).withColumn(
        "kishumei_ryakusho", F.when(hot, F.lit("ホット")).otherwise(F.col("kishumei_ryakusho"))
    )
    se.write.parquet(os.path.join(out, "jvd_se.parquet"))
    return out


@pytest.fixture(scope="module")
def copied(spark, odd):
    """The odd tables with one run row re-delivered until its copies are a
    third of all runs (made-up re-deliveries for the test)."""
    out = tempfile.mkdtemp(prefix="paddock-copies-")
    for t in ("jvd_ra", "jvd_se_feed", "jvd_um", "jvd_hr"):
        spark.read.parquet(os.path.join(odd, f"{t}.parquet")).write.parquet(os.path.join(out, f"{t}.parquet"))
    se = spark.read.parquet(os.path.join(odd, "jvd_se.parquet"))
    one = se.where(F.col("kakutei_chakujun") == "01").orderBy("kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango").limit(1)
    n = se.count() // 2
    copies = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_copy")
    se.unionByName(copies).write.parquet(os.path.join(out, "jvd_se.parquet"))
    return out


def test_copies_are_counted_before_the_race_and_career_windows(spark, copied):
    runs, races = read_table(spark, copied, "jvd_se"), read_table(spark, copied, "jvd_ra")
    paired = typed_runs(runs.select(*FEATURE_RUN_COLUMNS), races, by_race_id=True)
    most = paired.agg(F.max("_copies"), F.sum("_copies"), F.count("*")).first()
    assert most[0] * 4 > most[1] and most[2] * 5 < most[1] * 4
    plan = pace.pace_rows(paired)._jdf.queryExecution().executedPlan().toString()
    # The plan prints the last step first.
    assert plan.rindex("Window [") < plan.index("partial_count(1)")
