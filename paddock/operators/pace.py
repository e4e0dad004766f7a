"""Running style, race pace and the previous-start pace pattern.

The chain, all on the typed runs of ``paddock.operators.runs``:

1. running style per run, from the first-corner position and the gain from
   the fourth corner to the finish;
2. pace type per race, from how the early leaders finished (a window over
   the race, so no join back to the runs);
3. pace advantage per run, from style and pace;
4. previous start per run (a window over the horse's career), and from it
   the previous-race pattern;
5. pattern scores: next-race results grouped by that pattern.

The pace of a race is read from its own finishing order, so only the
``prev_*`` columns are known before a race starts. Filtering runs before
steps 2 or 4 changes their meaning; filter the outputs instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.parse import parse_number
from paddock.functions.keys import race_id
from paddock.operators.runs import COPIES, FEATURE_RUN_COLUMNS, SAME_RACE, typed_runs
from paddock.sources.joins import join_lookup

# Running style labels: leader, closer, deep closer, unknown.
LEADER, CLOSER, DEEP_CLOSER, UNKNOWN_STYLE = "先行", "差し", "追込", "不明"
# Pace labels: slow, fast, unknown.
SLOW, FAST, UNKNOWN_PACE = "スロー", "ハイ", "不明"
# Pace advantage labels: favoured, hindered, neutral.
FAVOURED, HINDERED, NEUTRAL = "有利", "不利", "中立"
# Previous-race result labels: good, ordinary, heavy loss, unknown.
GOOD, ORDINARY, HEAVY_LOSS, UNKNOWN_RESULT = "好走", "凡走", "大敗", "不明"
# Previous-race patterns; every other combination is NEUTRAL.
PATTERNS = {
    (HINDERED, HEAVY_LOSS): "展開不利→大敗",
    (HINDERED, ORDINARY): "展開不利→凡走",
    (HINDERED, GOOD): "展開不利→好走",
    (FAVOURED, HEAVY_LOSS): "展開有利→大敗",
    (FAVOURED, GOOD): "展開有利→好走",
}

PACE_COLUMNS = [
    "ketto_toroku_bango",
    "bamei",
    "race_id",
    "race_date",
    "running_style",
    "pace_type",
    "pace_advantage",
    "prev_pace_advantage",
    "prev_performance",
    "prev_pattern",
]
OUTCOME_COLUMNS = ["kakutei_chakujun", "tansho_odds", "tansho_ninkijun"]
SCORER_REQUIRED = ["ketto_toroku_bango", "prev_pattern", "race_id"] + OUTCOME_COLUMNS

# Previous-start columns and the run column each one repeats.
PREVIOUS = {"prev_race_id": "race_id", "prev_finish_pos": "finish", "prev_pace_advantage": "pace_advantage"}

LATE_GAIN_THRESHOLD = 0.2
# Copies of one run that are written out from one array.
COPY_BLOCK = 10_000


def up_rate() -> Column:
    """(fourth-corner position - finish) / field size; NULL when a part is
    missing or the field size is 0."""
    return F.try_divide(F.col("corner_4") - F.col("finish"), F.col("field_size"))


def running_style() -> Column:
    """Leader when in the first three at corner 1; otherwise closer when the
    late gain exceeds 0.2 of the field and deep closer when it does not.

    With a field size of 0 the gain ratio is undefined, and the sign of the
    raw gain decides, as an infinite ratio would.
    """
    c1 = F.col("corner_1")
    rate = F.col("up_rate")
    gain = F.col("corner_4") - F.col("finish")
    no_field = F.col("field_size") == 0
    return (
        F.when(c1 <= 3, F.lit(LEADER))
        .when((c1 > 3) & (rate > LATE_GAIN_THRESHOLD), F.lit(CLOSER))
        .when((c1 > 3) & (rate <= LATE_GAIN_THRESHOLD), F.lit(DEEP_CLOSER))
        .when((c1 > 3) & no_field & (gain > 0), F.lit(CLOSER))
        .when((c1 > 3) & no_field & (gain < 0), F.lit(DEEP_CLOSER))
        .otherwise(F.lit(UNKNOWN_STYLE))
    )


def with_running_style(typed: DataFrame) -> DataFrame:
    return typed.withColumn("up_rate", up_rate()).withColumn("running_style", running_style())


def _race_window() -> Window:
    return Window.partitionBy("race_id")


def pace_type(lead_avg: Column, field_size: Column) -> Column:
    half = field_size / 2
    return (
        F.when(lead_avg < half, F.lit(SLOW)).when(lead_avg >= half, F.lit(FAST)).otherwise(F.lit(UNKNOWN_PACE))
    )


def race_pace_profile(styled: DataFrame) -> DataFrame:
    """One row per race: leaders' and closers' counts and mean finish, the
    race date, field size and pace type."""
    if SAME_RACE in styled.columns:
        styled = each_copy(styled.where(F.col(SAME_RACE)).drop(SAME_RACE))
    is_lead = F.col("running_style") == LEADER
    is_close = F.col("running_style") == CLOSER
    prof = styled.groupBy("race_id").agg(
        F.count_if(is_lead).alias("lead_horse_count"),
        F.avg(F.when(is_lead, F.col("finish"))).alias("lead_horse_avg_rank"),
        F.count_if(is_close).alias("closing_horse_count"),
        F.avg(F.when(is_close, F.col("finish"))).alias("closing_horse_avg_rank"),
        F.min("race_date").alias("race_date"),
        F.min("field_size").alias("shusso_tosu"),
    )
    return prof.withColumn("pace_type", pace_type(F.col("lead_horse_avg_rank"), F.col("shusso_tosu")))


def pace_advantage(style: Column, pace: Column) -> Column:
    return (
        F.when((style == LEADER) & (pace == SLOW), F.lit(FAVOURED))
        .when((style == CLOSER) & (pace == FAST), F.lit(FAVOURED))
        .when((style == LEADER) & (pace == FAST), F.lit(HINDERED))
        .when((style == CLOSER) & (pace == SLOW), F.lit(HINDERED))
        .otherwise(F.lit(NEUTRAL))
    )


def with_pace_advantage(styled: DataFrame) -> DataFrame:
    """Add ``pace_type`` of the run's race and the run's ``pace_advantage``.

    The leaders' mean finish is a window average over the race, so the runs
    are never joined back to a per-race table. Runs typed with
    ``typed_runs(..., by_race_id=True)`` are already partitioned by race, so
    the window adds no shuffle; their ``_same_race`` flag keeps pairs of
    different race keys with the same pasted id out of the averages, and those
    pairs are dropped once the window has run.
    """
    w = _race_window()
    paired = SAME_RACE in styled.columns
    valid = F.col(SAME_RACE) if paired else F.lit(True)
    leads = valid & (F.col("running_style") == LEADER) & F.col("finish").isNotNull()
    copies = F.col(COPIES) if COPIES in styled.columns else F.lit(1)
    lead_avg = F.try_divide(F.sum(F.when(leads, F.col("finish") * copies)).over(w), F.sum(F.when(leads, copies)).over(w))
    size = F.min(F.when(valid, F.col("field_size"))).over(w)
    out = (
        styled.select("*", lead_avg.alias("_lead_avg"), size.alias("_race_size"))
        .withColumn("pace_type", pace_type(F.col("_lead_avg"), F.col("_race_size")))
        .withColumn("pace_advantage", pace_advantage(F.col("running_style"), F.col("pace_type")))
        .drop("_lead_avg", "_race_size")
    )
    return out.where(F.col(SAME_RACE)).drop(SAME_RACE) if paired else out


def _career_window() -> Window:
    # Career order: race date with unknown dates last, then race id.
    return Window.partitionBy("ketto_toroku_bango").orderBy(F.asc_nulls_last("race_date"), F.asc("race_id"))


def with_previous_start(advantaged: DataFrame) -> DataFrame:
    """Add ``prev_race_id``, ``prev_finish_pos`` and ``prev_pace_advantage``
    from the horse's preceding joined run; all NULL for a first start or an
    unknown horse. For counted copies these are the first copy's."""
    w = _career_window()
    known = F.col("ketto_toroku_bango").isNotNull()
    return advantaged.select("*", *(F.when(known, F.lag(own).over(w)).alias(prev) for prev, own in PREVIOUS.items()))


def each_copy(rows: DataFrame) -> DataFrame:
    """One row per copy of rows counted in ``_copies``; other frames stay as they are.

    The first copy keeps its previous start. Each later one follows the copy
    before it, so its previous start is the run itself.
    """
    if COPIES not in rows.columns:
        return rows
    first, copy, copies = F.col("_first"), F.col("_copy"), F.col(COPIES)
    step = F.lit(COPY_BLOCK).cast("long")
    blocks = rows.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, step)))
    single = blocks.withColumn("_copy", F.explode(F.sequence(first, F.least(first + step, copies) - 1)))
    later = (copy > 0) & F.col("ketto_toroku_bango").isNotNull()
    values = {prev: F.when(later, F.col(own)).otherwise(F.col(prev)) for prev, own in PREVIOUS.items() if prev in rows.columns}
    return single.withColumns(values).drop("_first", "_copy", COPIES)


def with_previous_pattern(rows: DataFrame) -> DataFrame:
    """Add ``prev_performance`` and ``prev_pattern`` from the previous start."""
    return rows.withColumn("prev_performance", prev_performance(F.col("prev_finish_pos"))).withColumn(
        "prev_pattern", prev_pattern(F.col("prev_pace_advantage"), F.col("prev_performance"))
    )


def history_of(runs: DataFrame, horses: DataFrame) -> DataFrame:
    """The stored run rows that the pace rows of ``horses`` depend on: all
    their runs, and every run of each race they ran in.

    Works on raw run rows, before the race join. A day's horses and their
    races are few enough to be broadcast (``join_lookup`` checks their number),
    so narrowing a long history costs two scans, not a shuffle of it.
    """
    horse_runs = join_lookup(runs, horses.select("ketto_toroku_bango"), ["ketto_toroku_bango"], "left_semi")
    needed = horse_runs.select(race_id().alias("_rid")).distinct()
    return join_lookup(runs.withColumn("_rid", race_id()), needed, ["_rid"], "left_semi").drop("_rid")


def pace_rows_for_horses(runs: DataFrame, races: DataFrame, horses: DataFrame) -> DataFrame:
    """Pace rows (as ``pace_rows``) of the runs of ``horses`` only, computed
    from just the history they need (``history_of``)."""
    typed = typed_runs(history_of(runs.select(*FEATURE_RUN_COLUMNS), horses), races, by_race_id=True)
    advantaged = with_pace_advantage(with_running_style(typed))
    mine = advantaged.join(horses.select("ketto_toroku_bango"), "ketto_toroku_bango", "left_semi")
    return with_previous_pattern(each_copy(with_previous_start(mine)))


def prev_performance(prev_finish: Column) -> Column:
    return (
        F.when(prev_finish <= 3, F.lit(GOOD))
        .when(prev_finish <= 5, F.lit(ORDINARY))
        .when(prev_finish > 5, F.lit(HEAVY_LOSS))
        .otherwise(F.lit(UNKNOWN_RESULT))
    )


def prev_pattern(prev_adv: Column, prev_perf: Column) -> Column:
    out = None
    for (adv, perf), label in PATTERNS.items():
        cond = (prev_adv == adv) & (prev_perf == perf)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(NEUTRAL))


def pace_rows(typed: DataFrame) -> DataFrame:
    """Typed runs with every pace column added (styles, pace, advantage,
    previous start, performance and pattern)."""
    prev = with_previous_start(with_pace_advantage(with_running_style(typed)))
    return with_previous_pattern(each_copy(prev))


def pace_disadvantage(
    typed: DataFrame, with_outcomes: bool = False, require_previous: bool = False, ordered: bool = False
) -> DataFrame:
    """Per joined run: did the pace of the horse's previous race help or hinder
    it, and how did it finish then.

    First starts are kept with pattern NEUTRAL (the pattern scores count them);
    ``require_previous=True`` drops them. ``with_outcomes=True`` appends the
    run's own stored finish, odds and popularity text, which the pattern
    scorer needs. ``ordered=True`` returns the rows in career order (horse,
    then race date with unknown dates last, then race id).
    """
    rows = pace_rows(typed)
    if require_previous:
        rows = rows.where(F.col("prev_race_id").isNotNull())
    cols = PACE_COLUMNS + (OUTCOME_COLUMNS if with_outcomes else [])
    out = rows.select(*cols)
    if ordered:
        # Career order on request only: a global sort is a range shuffle.
        out = out.orderBy("ketto_toroku_bango", F.asc_nulls_last("race_date"), "race_id")
    return out


def check_scorer_input(pace_df: DataFrame) -> None:
    """Raise ``ValueError`` naming the missing columns the scorer needs."""
    missing = [c for c in SCORER_REQUIRED if c not in pace_df.columns]
    if missing:
        raise ValueError(f"pace pattern scores need columns {missing}, which the input lacks")


def pace_pattern_scores(pace_df: DataFrame, payout_scope: str = "group") -> DataFrame:
    """Next-race results per previous-race pattern.

    Input: pace rows with outcomes (``pace_disadvantage(...,
    with_outcomes=True)``). The finish is parsed, so ``'1'`` counts as a win
    here. ``score`` = (roi - 100) / 20 + (over_popularity_rate - 50) / 10.
    ``payout_scope="global"`` uses the whole input's winning odds in every
    row, for reproducing scores built that way.
    """
    check_scorer_input(pace_df)
    if payout_scope not in ("group", "global"):
        raise ValueError(f"payout_scope must be 'group' or 'global', got {payout_scope!r}")
    f = parse_number("kakutei_chakujun")
    p = parse_number("tansho_ninkijun")
    odds = parse_number("tansho_odds")
    rows = pace_df.select(
        "prev_pattern",
        f.alias("f"),
        p.alias("p"),
        F.when((f == 1) & odds.isNotNull(), odds).alias("win_tenths"),
    )
    agg = (
        rows.groupBy("prev_pattern")
        .agg(
            F.count(F.lit(1)).alias("race_count"),
            F.count_if(F.col("f") == 1).alias("win_count"),
            F.count_if(F.col("f") <= 3).alias("top3_count"),
            F.count_if(F.col("f") < F.col("p")).alias("over_popularity_count"),
            (F.coalesce(F.sum("win_tenths"), F.lit(0.0)) / 10).alias("group_odds_sum"),
            F.avg("p").alias("avg_popularity"),
        )
        .where(F.col("prev_pattern").isNotNull())
    )
    if payout_scope == "group":
        odds_sum = F.col("group_odds_sum")
    else:
        odds_sum = rows.select((F.coalesce(F.sum("win_tenths"), F.lit(0.0)) / 10).alias("t")).scalar()
    n = F.col("race_count")
    return (
        agg.withColumn("win_odds_sum", odds_sum.cast("double"))
        .withColumn("over_popularity_rate", F.col("over_popularity_count") / n * 100)
        .withColumn("roi", F.col("win_odds_sum") / n * 100)
        .select(
            "prev_pattern",
            "race_count",
            "win_count",
            "top3_count",
            "over_popularity_count",
            "win_odds_sum",
            "avg_popularity",
            (F.col("win_count") / n * 100).alias("win_rate"),
            (F.col("top3_count") / n * 100).alias("top3_rate"),
            "over_popularity_rate",
            "roi",
            ((F.col("roi") - 100) / 20 + (F.col("over_popularity_rate") - 50) / 10).alias("score"),
        )
    )
