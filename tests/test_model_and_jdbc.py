"""The win model beats chance on later races; the JDBC scan reads one year per partition."""

import tempfile

from pyspark.sql import functions as F

from paddock.plans import model
from paddock.sources import jdbc
from paddock.sources.tables import read_table


def test_model_beats_chance_on_later_races(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("jvd_se", "jvd_ra", "jvd_um")]
    report = {r.name: r.value for r in model.train_win_model(spark, *tables, tempfile.mkdtemp(prefix="paddock-model-")).collect()}
    assert report["test_rows"] > 0 and report["train_rows"] > report["test_rows"]
    assert report["test_auc"] > 0.6


def test_predictions_rank_each_runner_of_the_day(spark, sf001):
    from pyspark.ml import PipelineModel

    tables = [read_table(spark, sf001, t) for t in ("jvd_se", "jvd_ra", "jvd_um")]
    path = tempfile.mkdtemp(prefix="paddock-model-")
    model.train_win_model(spark, *tables, path)
    preds = model.predict_race_win(PipelineModel.load(path), *tables)
    frame = model.model_frame(*tables)
    last = frame.agg(F.max("race_date")).first()[0]
    assert preds.count() == frame.where(F.col("race_date") == last).count() > 0
    per_race = preds.groupBy("race_id").agg(F.count("*").alias("n"), F.max("predicted_rank").alias("m")).collect()
    assert all(r.n == r.m for r in per_race)
    assert all(0.0 <= r.win_probability <= 1.0 for r in preds.collect())


def test_one_read_per_year():
    opts = jdbc.year_partition_options(2010, 2023)
    assert opts == {"partitionColumn": "race_year", "lowerBound": "2010", "upperBound": "2024", "numPartitions": "14"}
    assert "2010" not in jdbc.runs_query() and "CAST(kaisai_nen AS INTEGER)" in jdbc.runs_query()
