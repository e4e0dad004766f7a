"""A win-probability model trained on the race-card features.

Features per run: the previous-race pace pattern (one-hot), the sire,
jockey and horse returns (0 with a flag when no table row applies), the
run's popularity rank and win odds, age, weight carried and field size.
Label: the run won (finish text ``'01'``).

Training is Spark ML: a logistic regression fitted with distributed L-BFGS
(each iteration is one aggregation over the partitions). Every feature is
known before the run's race day (the returns are point-in-time totals over
earlier days), and runs are split at a race date so the model is judged on
races after the ones it learned from.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.parse import parse_number
from paddock.operators import pace, returns
from paddock.operators.runs import FEATURE_RUN_COLUMNS, typed_runs, with_sires
from paddock.sources.extracts import extract_pedigree

RETURN_FEATURES = ["sire_roi", "jockey_roi", "horse_roi"]
NUMERIC_FEATURES = ["popularity", "win_odds", "age", "weight_carried", "field_size"]


def model_frame(runs: DataFrame, races: DataFrame, pedigree: DataFrame) -> DataFrame:
    """One row per joined run with the model's inputs, label and race date.

    Every input is known before the run's race day: the previous-race pattern
    looks back by construction, and the sire, jockey and horse returns are
    point-in-time totals over earlier race days (``returns.prior_totals``),
    so neither training nor scoring sees a race's own result.
    """
    typed = typed_runs(runs, races)
    ped = extract_pedigree(pedigree)
    sires = ped.select("ketto_toroku_bango", "sire_id", "sire_name").dropDuplicates(["ketto_toroku_bango"])
    inputs = runs.select(*FEATURE_RUN_COLUMNS, "barei", "futan_juryo")
    card = pace.pace_rows(typed_runs(inputs, races, by_race_id=True)).join(sires, "ketto_toroku_bango", "left")
    sire_totals = returns.prior_totals(with_sires(typed, ped), returns.SIRE_KEYS, "sire")
    card = returns.attach_prior(card, sire_totals, returns.SIRE_KEYS, 20, "sire")
    card = returns.attach_prior(card, returns.prior_totals(typed, returns.JOCKEY_KEYS, "jockey"), returns.JOCKEY_KEYS, 10, "jockey")
    card = returns.attach_prior(card, returns.prior_totals(typed, returns.HORSE_KEYS, "horse"), returns.HORSE_KEYS, 3, "horse")
    cols = [
        "race_id",
        "race_date",
        "umaban",
        "ketto_toroku_bango",
        "bamei",
        F.col("win").cast("double").alias("label"),
        F.coalesce("prev_pattern", F.lit("中立")).alias("prev_pattern"),
    ]
    for c in RETURN_FEATURES:
        cols += [F.coalesce(F.col(c), F.lit(0.0)).alias(c), F.col(c).isNull().cast("double").alias(f"{c}_missing")]
    numbers = {
        "popularity": F.col("popularity"),
        "win_odds": F.col("win_odds"),
        "age": parse_number("barei"),
        "weight_carried": parse_number("futan_juryo") / 10,
        "field_size": F.col("field_size"),
    }
    for name, expr in numbers.items():
        cols += [F.coalesce(expr, F.lit(0.0)).alias(name), expr.isNull().cast("double").alias(f"{name}_missing")]
    return card.select(*cols)


def feature_columns() -> list[str]:
    out = ["pattern_vec"]
    for c in RETURN_FEATURES + NUMERIC_FEATURES:
        out += [c, f"{c}_missing"]
    return out


def win_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="prev_pattern", outputCol="pattern_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="pattern_idx", outputCol="pattern_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=feature_columns(), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def split_date(runs: DataFrame, races: DataFrame, train_share: float = 0.8):
    """The race date at the ``train_share`` quantile of dated runs, from a
    mergeable quantile sketch (a one-row result)."""
    day = F.datediff("race_date", F.lit("1900-01-01"))
    dated = typed_runs(runs, races).where(F.col("race_date").isNotNull())
    cut = dated.select(F.percentile_approx(day, train_share, 10000).alias("c")).first()["c"]
    return dated.sparkSession.range(1).select(F.date_add(F.lit("1900-01-01").cast("date"), F.lit(cut))).first()[0]


def train_win_model(
    spark: SparkSession, runs: DataFrame, races: DataFrame, pedigree: DataFrame, model_path: str
) -> DataFrame:
    """Fit on races up to a cut date, score the later ones, save the model to
    ``model_path`` (replacing an earlier one), and report coefficients and
    held-out quality."""
    cut = split_date(runs, races)
    frame = model_frame(runs, races, pedigree)
    day = F.lit(cut).cast("date")
    # The optimiser passes over the training rows once per iteration; keep
    # them cached (spilling to disk) rather than rebuilding the features.
    train = frame.where(F.col("race_date") <= day).persist(StorageLevel.MEMORY_AND_DISK)
    test = frame.where(F.col("race_date") > day)
    model = win_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    lr = model.stages[-1]
    coefs = list(lr.coefficients.toArray())
    names = _slot_names(scored.schema["features"].metadata, len(coefs))
    rows = [("intercept", float(lr.intercept))] + [(f"coef:{n}", float(c)) for n, c in zip(names, coefs)]
    rows += [("train_rows", float(train.count())), ("test_rows", float(test.count())), ("test_auc", float(auc))]
    train.unpersist()
    return spark.createDataFrame(rows, "name string, value double")


def _slot_names(metadata: dict, width: int) -> list[str]:
    """Feature-vector slot names from the assembler's column metadata."""
    names = [f"slot{i}" for i in range(width)]
    for group in metadata.get("ml_attr", {}).get("attrs", {}).values():
        for attr in group:
            names[attr["idx"]] = attr["name"]
    return names


def predict_race_win(
    model: PipelineModel, runs: DataFrame, races: DataFrame, pedigree: DataFrame, race_date=None
) -> DataFrame:
    """Win probability of each runner on ``race_date`` (default: the latest
    race date) and its rank within the race, most likely first."""
    if race_date is None:
        race_date = typed_runs(runs, races).agg(F.max("race_date")).first()[0]
    todays = model_frame(runs, races, pedigree).where(F.col("race_date") == F.lit(race_date).cast("date"))
    scored = model.transform(todays).withColumn("win_probability", vector_to_array("probability")[1])
    w = Window.partitionBy("race_id").orderBy(F.desc("win_probability"), "umaban")
    return scored.select(
        "race_id",
        "race_date",
        "umaban",
        "ketto_toroku_bango",
        "bamei",
        "win_probability",
        F.row_number().over(w).alias("predicted_rank"),
    )
