"""Decoding payout slots and cross-checking win payouts against odds.

A used slot is fixed-width digits: the combination (two digits per runner,
one per bracket for bracket quinellas), the payout in yen per 100 yen
(nine digits), then the popularity. An unused slot is blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.keys import RACE_KEY, race_id
from paddock.sources.schemas import PAYOUT_SLOTS

# Combination digits and digits per runner for each bet type.
COMBINATION_DIGITS = {
    "tansho": (2, 2),
    "fukusho": (2, 2),
    "wakuren": (2, 1),
    "umaren": (4, 2),
    "wide": (4, 2),
    "umatan": (4, 2),
    "sanrenfuku": (6, 2),
    "sanrentan": (6, 2),
}
PAYOUT_DIGITS = 9


def slots_long(payouts: DataFrame) -> DataFrame:
    """One row per race row and slot: ``bet_type``, ``slot``, ``text``.

    An ``unpivot`` (a generator evaluated inside each task, no shuffle).
    """
    slot_structs = [
        F.struct(F.lit(bet).alias("bet_type"), F.lit(n).alias("slot"), F.col(f"haraimodoshi_{bet}_{n}").alias("text"))
        for bet, count in PAYOUT_SLOTS
        for n in range(1, count + 1)
    ]
    return payouts.select(*RACE_KEY, F.explode(F.array(*slot_structs)).alias("s")).select(*RACE_KEY, "s.*")


def _used(text_col: str = "text"):
    return F.col(text_col).isNotNull() & (F.trim(F.col(text_col)) != "")


def payout_slots(payouts: DataFrame) -> DataFrame:
    """One row per paid combination per race: runners, payout and popularity.

    Identical payout rows count once. A slot that does not fit the layout of
    its bet type keeps its row with NULL runners, payout and popularity.
    """
    long = slots_long(payouts.distinct()).where(_used())
    comb = F.col("comb_digits")
    per = F.col("runner_digits")
    fits = F.col("text").rlike("^[0-9]+$") & (F.length("text") > comb + PAYOUT_DIGITS)
    width_map = F.create_map(
        *[x for bet, (c, r) in COMBINATION_DIGITS.items() for x in (F.lit(bet), F.array(F.lit(c), F.lit(r)))]
    )
    sized = long.withColumn("w", F.try_element_at(width_map, F.col("bet_type"))).select(
        *RACE_KEY, "bet_type", "slot", "text", F.col("w")[0].alias("comb_digits"), F.col("w")[1].alias("runner_digits")
    )
    runners = F.transform(
        F.sequence(F.lit(0), F.try_divide(comb, per).cast("int") - 1),
        lambda i: F.substring(F.col("text"), i * per + 1, per).cast("int"),
    )
    return sized.select(
        race_id().alias("race_id"),
        "bet_type",
        F.col("slot").cast("int").alias("slot"),
        F.when(fits, runners).alias("runners"),
        F.when(fits, F.substring(F.col("text"), comb + 1, PAYOUT_DIGITS).cast("long")).alias("payout_yen"),
        # try_cast: an overlong popularity reads as NULL instead of failing the job.
        F.when(fits, F.substring(F.col("text"), comb + PAYOUT_DIGITS + 1, 100).try_cast("int")).alias("popularity"),
    )


def win_payout_vs_odds(payouts: DataFrame, runs: DataFrame) -> DataFrame:
    """Races whose single win payout does not match the winner's stored odds.

    Only races with exactly one used win slot (over their distinct payout
    rows) are checked: dead heats pay twice and are skipped. The slot's first
    two digits name the runner and the next nine the payout; a run matches on
    race key and runner number. Reported: ``no_runner`` when nothing matches,
    ``odds_differ`` per matched run whose odds are not four digits or whose
    ten-fold value differs from the payout.
    """
    cols = [f"haraimodoshi_tansho_{n}" for n in (1, 2, 3)]
    used = (
        payouts.distinct()
        .select(*RACE_KEY, F.explode(F.array(*[F.col(c) for c in cols])).alias("text"))
        .where(_used())
    )
    single = (
        used.groupBy(*RACE_KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.first("text").alias("text"))
        .where(F.col("n") == 1)
        .select(
            *RACE_KEY,
            F.substring("text", 1, 2).alias("runner"),
            F.substring("text", 3, PAYOUT_DIGITS).try_cast("long").alias("payout_yen"),
        )
    )
    # Join first, then de-duplicate: only the winners' run rows are made
    # distinct, not the whole runs table. Rows of one runner in one race are copies.
    run_side = runs.select(*RACE_KEY, F.col("umaban").alias("runner"), "tansho_odds", F.lit(True).alias("_found"))
    matched = single.join(run_side, RACE_KEY + ["runner"], "left").distinct()
    odds_value = F.when(F.col("tansho_odds").rlike("^[0-9]{4}$"), F.col("tansho_odds").cast("long") * 10)
    reason = F.when(F.col("_found").isNull(), F.lit("no_runner")).when(
        ~F.coalesce(odds_value == F.col("payout_yen"), F.lit(False)), F.lit("odds_differ")
    )
    return matched.select(*RACE_KEY, "runner", "payout_yen", "tansho_odds", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
