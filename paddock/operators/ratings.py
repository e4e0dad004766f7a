"""Horse and jockey ratings that allow for each other and for the opposition.

A start's result is modelled as the sum of three numbers: its race's, its horse's and its
jockey's. They are the penalised least-squares solution over all starts. The race's number
drops out by taking each race's mean away, and conjugate gradients find the others: each
step is a pass over the starts that adds up, per horse and jockey, what the current
direction predicts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.starts import starts

ROLES = {"horse": "ketto_toroku_bango", "jockey": "kishu_code"}
# Numbers of a role are broadcast only up to so many ids: every step makes a new broadcast,
# and the driver holds those of earlier steps until its garbage is collected.
BROADCAST_MAX_IDS = 20_000


def _less_race_mean(value: Column) -> Column:
    return value - F.avg(value).over(Window.partitionBy("race_id"))


def scored_starts(runs: DataFrame, races: DataFrame) -> DataFrame:
    """Starts with a finish and a jockey, in races where two or more have a finish:
    ``result`` is the share of the others that the start beat, less the race's mean."""
    race = Window.partitionBy("race_id")
    finished = starts(runs, races).where("finish is not null").withColumn("n", F.count("*").over(race))
    counted = finished.where("n >= 2 and kishu_code is not null and ketto_toroku_bango is not null")
    beaten = (F.col("n") - F.col("finish")) / (F.col("n") - 1)
    return counted.select("race_id", *[F.col(c).alias(role) for role, c in ROLES.items()], _less_race_mean(beaten).alias("result"))


def _per_id(rows: DataFrame, value: str) -> DataFrame:
    """``value`` added up per horse and per jockey, with the number of starts."""
    each = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("id"), F.col(value).alias(value)) for role in ROLES])
    return rows.select(F.inline(each)).groupBy("role", "id").agg(F.sum(value).alias(value), F.count("*").alias("starts"))


def _predicted(rows: DataFrame, numbers: DataFrame, small: dict[str, bool]) -> DataFrame:
    """The sum of each start's horse and jockey ``direction``, less the race's mean."""
    for role in ROLES:
        side = numbers.where(F.col("role") == role).select(F.col("id").alias(role), F.col("direction").alias(f"{role}_part"))
        rows = rows.join(F.broadcast(side) if small[role] else side.hint("merge"), role)
    return rows.select("race_id", *ROLES, _less_race_mean(F.col("horse_part") + F.col("jockey_part")).alias("predicted"))


def horse_jockey_ratings(runs: DataFrame, races: DataFrame, penalty: float = 10.0, tolerance: float = 0.05, most_steps: int = 1000) -> DataFrame:
    """One row per horse and per jockey: ``role``, ``id``, ``starts`` and ``rating``, which is
    100 for an average one and a point more for each hundredth of the field beaten.

    ``penalty`` draws ratings with few starts towards 100. Every rating is within
    ``tolerance`` of the exact solution: the penalty is a lower bound of the system's
    eigenvalues, so the remaining residual bounds the error. Raises ``RuntimeError`` if
    ``most_steps`` passes do not get there.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    rows = scored_starts(runs, races).repartition("race_id").persist(StorageLevel.MEMORY_AND_DISK)
    # The diagonal (each id's starts and the penalty) scales the residual before each step.
    scaled = F.col("residual") / (F.col("starts") + penalty)
    state = _per_id(rows, "result").select("role", "id", "starts", F.lit(0.0).alias("number"), F.col("result").alias("residual"))
    state = state.withColumn("direction", scaled).checkpoint(eager=True)
    sizes = {r["role"]: r["count"] for r in state.groupBy("role").count().collect()}
    small = {role: sizes.get(role, 0) <= BROADCAST_MAX_IDS for role in ROLES}
    norms = lambda: state.agg(F.sum(F.col("residual") * scaled).alias("scaled"), F.sum(F.col("residual") ** 2).alias("square")).first()
    norm, enough = norms(), (tolerance / 100 / 2 * penalty) ** 2
    for _ in range(most_steps):
        if (norm["square"] or 0.0) <= enough:
            break
        change = _per_id(_predicted(rows, state, small), "predicted").drop("starts")
        moved = state.join(change, ["role", "id"]).withColumn("change", F.col("predicted") + penalty * F.col("direction")).drop("predicted")
        moved = moved.checkpoint(eager=True)
        step = norm["scaled"] / moved.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        state = moved.withColumns({"number": F.col("number") + step * F.col("direction"), "residual": F.col("residual") - step * F.col("change")})
        last, norm = norm["scaled"], norms()
        state = state.withColumn("direction", scaled + norm["scaled"] / last * F.col("direction")).drop("change")
    else:
        raise RuntimeError(f"ratings did not settle within {most_steps} steps")
    rows.unpersist()
    return state.select("role", "id", "starts", (100 + 100 * F.col("number")).alias("rating"))
