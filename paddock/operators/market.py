"""How well the betting market judges races, and what betting on its favourites returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.payouts import payout_slots
from paddock.operators.starts import starts

UNIT_YEN = 100  # a payout is per so many yen


def market_calibration(runs: DataFrame, races: DataFrame) -> DataFrame:
    """Per popularity rank: wins and return against the wins that the odds imply.

    A start's market chance is its share of 1 / odds in its race. A race with a start
    without odds is left out, since its shares are unknown."""
    race = Window.partitionBy("race_id")
    known = starts(runs, races).select(
        "popularity", "finish", "odds", (F.count("*").over(race) == F.count("odds").over(race)).alias("complete"),
        (1 / F.col("odds") / F.sum(1 / F.col("odds")).over(race)).alias("chance"))
    won = F.col("finish") == 1
    ranks = known.where("complete and popularity is not null").groupBy("popularity").agg(
        F.count("*").alias("starts"), F.count_if(won).alias("win_count"), F.sum("chance").alias("expected_wins"),
        F.coalesce(F.sum(F.when(won, F.col("odds"))), F.lit(0.0)).alias("won_odds"))
    share = lambda c: F.col(c) / F.col("starts") * 100
    return ranks.select("popularity", "starts", "win_count", "expected_wins", share("win_count").alias("win_rate"),
                        share("expected_wins").alias("expected_win_rate"), share("won_odds").alias("roi"))


def _combinations(bet_type: Column, n: Column, bracket_pairs: Column) -> Column:
    """How many combinations of ``n`` boxed starts a bet type has."""
    pairs, triples = n * (n - 1), n * (n - 1) * (n - 2)
    return (F.when(bet_type.isin("tansho", "fukusho"), n).when(bet_type.isin("umaren", "wide"), F.expr("n * (n - 1) div 2"))
            .when(bet_type == "umatan", pairs).when(bet_type == "sanrenfuku", F.expr("n * (n - 1) * (n - 2) div 6"))
            .when(bet_type == "sanrentan", triples).when(bet_type == "wakuren", bracket_pairs))


def favourite_box_returns(payouts: DataFrame, runs: DataFrame, races: DataFrame, max_box: int = 5) -> DataFrame:
    """Per bet type and box size: the return of betting on every combination of the most
    popular starts of each race, up to that popularity rank.

    Stakes follow from the number of boxed starts by formula. A paid combination was bet if
    the box holds each of its runners (brackets for ``wakuren``) as often as it names them.
    A bet type counts in races that paid it."""
    favourites = starts(runs, races).where(F.col("popularity").between(1, max_box))
    boxes = favourites.groupBy("race_id").agg(F.collect_list(F.struct("popularity", "number", "bracket")).alias("favourites"))
    paid = payout_slots(payouts).where("runners is not null").groupBy("race_id", "bet_type").agg(
        F.collect_list(F.struct("runners", "payout_yen")).alias("paid"))
    sized = paid.join(boxes, "race_id").withColumn("box_size", F.explode(F.sequence(F.lit(1), F.lit(max_box))))
    boxed = F.filter("favourites", lambda s: s["popularity"] <= F.col("box_size"))
    sized = sized.select("bet_type", "box_size", "paid", boxed["number"].alias("numbers"), F.filter(boxed["bracket"], lambda b: b.isNotNull()).alias("brackets"))
    of = lambda values, x: F.size(F.filter(values, lambda v: v == x))
    distinct = F.array_distinct("brackets")
    shared = F.size(F.filter(distinct, lambda b: of("brackets", b) >= 2))
    chosen = F.when(F.col("bet_type") == "wakuren", F.col("brackets")).otherwise(F.col("numbers"))
    was_bet = lambda p: F.forall(p["runners"], lambda r: of(chosen, r) >= of(p["runners"], r))
    yen = F.aggregate(F.filter("paid", was_bet), F.lit(0).cast("long"), lambda total, p: total + p["payout_yen"])
    bets = sized.select("bet_type", "box_size", F.size("numbers").cast("long").alias("n"), yen.alias("payout_yen"),
                        (F.size(distinct) * (F.size(distinct) - 1) / 2 + shared).cast("long").alias("bracket_pairs"))
    staked = bets.withColumn("stake_yen", UNIT_YEN * _combinations(F.col("bet_type"), F.col("n"), F.col("bracket_pairs"))).where("stake_yen > 0")
    totals = staked.groupBy("bet_type", "box_size").agg(
        F.count("*").alias("races"), F.sum("stake_yen").alias("stake_yen"), F.sum("payout_yen").alias("payout_yen"))
    return totals.withColumn("roi", F.col("payout_yen") / F.col("stake_yen") * 100)
