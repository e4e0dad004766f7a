"""Judging the win model year by year on races that it has not learned from.

Each tested year gets a model of its own, trained on all earlier years. Its inputs are
known before a race: the odds and popularity, the field, and the horse's record from
earlier days. A race's chances follow from the runners' scores together, so that they add
up to 1.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.payouts import payout_slots
from paddock.operators.starts import earlier_days, starts
from paddock.sources.store import replace_table

FEATURES = ["log_chance", "no_odds", "log_popularity", "no_popularity", "log_field", "win_share", "finish_before", "first_start"]
BET_FROM = 1.1  # expected return per yen
MOST_SCORE = 500.0  # keeps every chance above 0


def start_inputs(runs: DataFrame, races: DataFrame) -> DataFrame:
    """One row per start with ``FEATURES`` (numbers, never NULL), ``label`` (won) and the race year."""
    race, before = Window.partitionBy("race_id"), earlier_days()
    rows = starts(runs, races).select(
        "race_id", "umaban", "number", "race_date", "odds", "popularity", F.substring("race_id", 1, 4).cast("int").alias("year"),
        (F.col("finish") == 1).alias("won"), F.count("*").over(race).alias("field"), F.sum(1 / F.col("odds")).over(race).alias("book"),
        F.count("*").over(before).alias("n"), F.count_if(F.col("finish") == 1).over(before).alias("wins"), F.avg("finish").over(before).alias("mean_finish"))
    known = F.col("n") > 0
    inputs = {
        "log_chance": F.coalesce(-F.log(F.col("odds") * F.col("book")), -F.log("field")), "no_odds": F.col("odds").isNull().cast("double"),
        "log_popularity": F.coalesce(F.log("popularity"), F.log("field")), "no_popularity": F.col("popularity").isNull().cast("double"),
        "log_field": F.log("field"), "first_start": (~known).cast("double"),
        # Drawn towards one win in ten starts and a finish in mid-field while there are few starts.
        "win_share": (F.col("wins") + 1) / (F.col("n") + 10), "finish_before": F.coalesce("mean_finish", F.col("field") / 2)}
    return rows.select("race_id", "umaban", "number", "race_date", "odds", "year", "field", F.coalesce("won", F.lit(False)).cast("double").alias("label"),
                       *[value.cast("double").alias(name) for name, value in inputs.items()])


def _scored_year(inputs: DataFrame, year: int, max_iter: int) -> DataFrame:
    """The year's starts with a ``score`` from a model of all earlier years. Without
    winners and losers to learn from, all starts of a race are alike."""
    tested, earlier = inputs.where(F.col("year") == year), inputs.where(F.col("year") < year)
    if earlier.select("label").distinct().count() < 2:
        return tested.withColumn("score", F.lit(0.0))
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=max_iter)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(earlier)
    score = vector_to_array("rawPrediction")[1]
    return model.transform(tested).withColumn("score", score).select(*inputs.columns, "score")


def evaluate_by_year(spark: SparkSession, runs: DataFrame, races: DataFrame, payouts: DataFrame, path: str,
                     year_from: int = 2010, year_to: int = 2023, max_iter: int = 20) -> DataFrame:
    """One row per start of the tested years: its win probability, odds, whether a bet on it
    looked worth while, and what its win bets paid (NULL if the race's payouts are unknown).

    Writes the starts to ``path``/starts and each year's number of bets, stake, payout and
    return, at 100 yen a bet, to ``path``/years; a rerun replaces both.
    """
    inputs = start_inputs(runs, races).where(F.col("year") <= year_to).persist(StorageLevel.MEMORY_AND_DISK)
    years = [_scored_year(inputs, year, max_iter) for year in range(year_from, year_to + 1)]
    scored = years[0]
    for year in years[1:]:
        scored = scored.unionByName(year)
    race = Window.partitionBy("race_id")
    weight = F.exp(F.greatest(F.col("score") - F.max("score").over(race), F.lit(-MOST_SCORE)))
    chances = scored.withColumn("weight", weight).withColumn("win_probability", F.col("weight") / F.sum("weight").over(race))
    slots = payout_slots(payouts)
    won = slots.where("bet_type = 'tansho' and runners is not null").groupBy("race_id", F.col("runners")[0].cast("double").alias("number")).agg(F.sum("payout_yen").alias("yen"))
    paid_races = payouts.select(F.concat("kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango").alias("race_id"), F.lit(True).alias("paid")).distinct()
    judged = chances.join(paid_races, "race_id", "left").join(won, ["race_id", "number"], "left").select(
        "race_id", "umaban", "race_date", "win_probability", F.col("odds").alias("win_odds"),
        F.coalesce(F.col("win_probability") * F.col("odds") >= BET_FROM, F.lit(False)).alias("bet"),
        F.when(F.col("paid"), F.coalesce("yen", F.lit(0).cast("long"))).alias("payout_yen"))
    replace_table(judged, f"{path}/starts")
    inputs.unpersist()
    stored = spark.read.parquet(f"{path}/starts")
    settled = stored.where("bet and payout_yen is not null").groupBy(F.year("race_date").alias("year")).agg(
        F.count("*").alias("bets"), (F.count("*") * 100).alias("stake_yen"), F.sum("payout_yen").alias("payout_yen"))
    replace_table(settled.withColumn("roi", F.col("payout_yen") / F.col("stake_yen") * 100), f"{path}/years")
    return stored
