"""One function per named query: ``job(spark, data_dir, **params)``.

``data_dir`` is the folder holding the delivered source tables
(``jvd_ra``, ``jvd_se``, ``jvd_se_feed``, ``jvd_um``, ``jvd_hr``, one Parquet
file or folder each). Each job reads what it needs under the declared
schemas, builds its result lazily and returns a DataFrame; jobs that keep a
table write it under the session's shared work folder first (see
``paddock.sources.store``) and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.keys import RACE_KEY, horse_race_id, race_date, race_id
from paddock.operators import approx, debuts, form, intervals, market, opponents, pace, past_form, payouts, pooled, quality, ratings, returns, revisions
from paddock.operators.runs import enriched_runs as _enriched_runs
from paddock.operators.runs import FEATURE_RUN_COLUMNS, typed_runs
from paddock.plans import extraction, features, model, restatement, runs_table, walk_forward
from paddock.sources import extracts
from paddock.sources.extracts import DEFAULT_YEAR_FROM, DEFAULT_YEAR_TO
from paddock.sources.store import job_path
from paddock.sources.tables import read_table, stream_path
from paddock.streaming import pace as stream_pace
from paddock.streaming import returns as stream_returns
from paddock.streaming import revisions as stream_revisions


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in tables]


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, races = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return typed_runs(runs, races)


def _paced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed runs joined by race id, for the pace chain (see ``join_races``)."""
    runs, races = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return typed_runs(runs.select(*FEATURE_RUN_COLUMNS), races, by_race_id=True)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` in a new version folder, so results returned earlier stay readable."""
    version = f"{path}/version={uuid.uuid4().hex}"
    df.write.parquet(version)
    return spark.read.parquet(version)


# ---------------------------------------------------------------- extracts


def extract_races(spark, data_dir, year_from=DEFAULT_YEAR_FROM, year_to=DEFAULT_YEAR_TO):
    """Race extract for a year range, in race-key order."""
    (ra,) = _read(spark, data_dir, "jvd_ra")
    return extracts.extract_races(ra, year_from, year_to)


def extract_runs(spark, data_dir, year_from=DEFAULT_YEAR_FROM, year_to=DEFAULT_YEAR_TO):
    """Run extract for a year range, in race and runner order."""
    (se,) = _read(spark, data_dir, "jvd_se")
    return extracts.extract_runs(se, year_from, year_to)


def extract_pedigree(spark, data_dir):
    """Pedigree extract with sire, dam and broodmare sire, names trimmed."""
    (um,) = _read(spark, data_dir, "jvd_um")
    return extracts.extract_pedigree(um)


def pedigree_for_runners(spark, data_dir, year_from=DEFAULT_YEAR_FROM, year_to=DEFAULT_YEAR_TO):
    """Pedigree rows of the horses that ran in a year range."""
    um, se = _read(spark, data_dir, "jvd_um", "jvd_se")
    return extracts.pedigree_for_runners(um, se, year_from, year_to)


def extract_payouts(spark, data_dir, year_from=DEFAULT_YEAR_FROM, year_to=DEFAULT_YEAR_TO):
    """Payout extract for a year range: race key and 30 undecoded slots."""
    (hr,) = _read(spark, data_dir, "jvd_hr")
    return extracts.extract_payouts(hr, year_from, year_to)


# ---------------------------------------------------------------- keys and runs


def race_keys(spark, data_dir):
    """Race id, run id and race date of every run row."""
    (se,) = _read(spark, data_dir, "jvd_se")
    return se.select(
        race_id().alias("race_id"), horse_race_id().alias("horse_race_id"), race_date().alias("race_date"), "umaban"
    )


def enriched_runs(spark, data_dir):
    """Typed, labelled runs joined to their races."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return _enriched_runs(se, ra)


def payout_slots(spark, data_dir):
    """Payout slots decoded into one row per paid combination."""
    (hr,) = _read(spark, data_dir, "jvd_hr")
    return payouts.payout_slots(hr)


# ---------------------------------------------------------------- return tables


def _sire_table(spark, data_dir, min_races, scope):
    (um,) = _read(spark, data_dir, "jvd_um")
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return returns.sire_track_roi(se, ra, extracts.extract_pedigree(um), min_races, scope)


def _by_roi(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(F.desc("roi"), *keys)


def sire_track_roi(spark, data_dir, min_races=20):
    """Win-bet return of each sire's offspring by surface and going (stored)."""
    path = job_path(spark, data_dir, "sire_track_roi")
    return _by_roi(_stored(spark, _sire_table(spark, data_dir, min_races, "group"), path), returns.SIRE_KEYS)


def jockey_course_odds(spark, data_dir, min_rides=10):
    """Return and mean winning odds per jockey, venue, surface, distance band (stored)."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    path = job_path(spark, data_dir, "jockey_course_odds")
    table = returns.jockey_course_odds(se, ra, min_rides, "group")
    return _by_roi(_stored(spark, table, path), returns.JOCKEY_KEYS)


def horse_course_roi(spark, data_dir, min_races=3):
    """Return per horse, venue, surface and distance band with a repeater tier (stored)."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    path = job_path(spark, data_dir, "horse_course_roi")
    table = returns.horse_course_roi(se, ra, min_races, "group")
    return _by_roi(_stored(spark, table, path), returns.HORSE_KEYS)


def sire_track_roi_global_payout(spark, data_dir, min_races=20):
    """The sire table with the whole input's winning odds in every group."""
    return _sire_table(spark, data_dir, min_races, "global")


def jockey_course_odds_global_payout(spark, data_dir, min_rides=10):
    """The jockey table with the whole input's winning odds in every group."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return returns.jockey_course_odds(se, ra, min_rides, "global")


def horse_course_roi_global_payout(spark, data_dir, min_races=3):
    """The horse table with the whole input's winning odds in every group."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return returns.horse_course_roi(se, ra, min_races, "global")


def pooled_course_returns(spark, data_dir):
    """Jockey returns by course, surface and distance, small groups drawn towards larger ones."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return pooled.pooled_course_returns(se, ra)


def return_intervals(spark, data_dir):
    """Range in which luck alone moves the return of each sire, jockey and horse group."""
    se, ra, um = _read(spark, data_dir, "jvd_se", "jvd_ra", "jvd_um")
    return intervals.return_intervals(se, ra, extracts.extract_pedigree(um))


# ---------------------------------------------------------------- pace


def running_styles(spark, data_dir):
    """Running style of each joined run."""
    styled = pace.with_running_style(_typed(spark, data_dir))
    return styled.select("race_id", "ketto_toroku_bango", "umaban", "up_rate", "running_style")


def race_pace_profile(spark, data_dir):
    """Leaders and closers per race and the race's pace type."""
    return pace.race_pace_profile(pace.with_running_style(_typed(spark, data_dir)))


def pace_advantage(spark, data_dir):
    """Whether each run's race pace favoured its running style."""
    adv = pace.each_copy(pace.with_pace_advantage(pace.with_running_style(_paced(spark, data_dir))))
    return adv.select("race_id", "ketto_toroku_bango", "umaban", "running_style", "pace_type", "pace_advantage")


def previous_start(spark, data_dir):
    """Each run's previous start: race, finish and pace advantage."""
    rows = pace.pace_rows(_paced(spark, data_dir))
    return rows.select(
        "ketto_toroku_bango", "race_id", "race_date", "prev_race_id", "prev_finish_pos", "prev_pace_advantage"
    )


def pace_disadvantage(spark, data_dir):
    """Per run: the previous race's pace pattern (stored)."""
    path = job_path(spark, data_dir, "pace_disadvantage")
    return _stored(spark, pace.pace_disadvantage(_paced(spark, data_dir)), path)


def pace_disadvantage_with_outcomes(spark, data_dir):
    """The pace table with the run's own stored finish, odds and popularity."""
    out = pace.pace_disadvantage(_paced(spark, data_dir), with_outcomes=True)
    pace.check_scorer_input(out)
    return out


def pace_pattern_scores(spark, data_dir):
    """Next-race results and a score per previous-race pattern."""
    rows = pace.pace_disadvantage(_paced(spark, data_dir), with_outcomes=True)
    return pace.pace_pattern_scores(rows, "group")


def pace_pattern_scores_global_payout(spark, data_dir):
    """Pattern scores with the whole input's winning odds in every row."""
    rows = pace.pace_disadvantage(_paced(spark, data_dir), with_outcomes=True)
    return pace.pace_pattern_scores(rows, "global")


# ---------------------------------------------------------------- form


def last_3f_rank(spark, data_dir):
    """Closing-time rank of each runner within its race."""
    (se,) = _read(spark, data_dir, "jvd_se")
    return form.last_3f_rank(se)


def wet_track_aptitude(spark, data_dir):
    """Per horse: relative finish on firm going minus on wet going."""
    return form.wet_track_aptitude(_typed(spark, data_dir))


def form_features(spark, data_dir):
    """Per start: the horse's record, rest and changes before the race (stored)."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return _stored(spark, past_form.form_features(se, ra), job_path(spark, data_dir, "form_features"))


def debut_features(spark, data_dir):
    """Per horse: its first start, and how its relatives did at theirs before."""
    se, ra, um = _read(spark, data_dir, "jvd_se", "jvd_ra", "jvd_um")
    return debuts.debut_features(se, ra, extracts.extract_pedigree(um))


def speed_figures(spark, data_dir):
    """Per start: time against earlier winning times on the course, and the horse's earlier figures."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return past_form.speed_figures(se, ra)


def horse_jockey_ratings(spark, data_dir, penalty=10.0):
    """Ratings of horses and jockeys that allow for each other and for the opposition."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return ratings.horse_jockey_ratings(se, ra, penalty)


def common_opponents(spark, data_dir):
    """Runners of a race compared in pairs through horses that both have met before."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return opponents.common_opponents(se, ra)


# ---------------------------------------------------------------- betting market


def market_calibration(spark, data_dir):
    """Wins and return per popularity rank against the wins that the odds imply."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return market.market_calibration(se, ra)


def favourite_box_returns(spark, data_dir, max_box=5):
    """Return of boxing the most popular starts, per bet type and box size."""
    hr, se, ra = _read(spark, data_dir, "jvd_hr", "jvd_se", "jvd_ra")
    return market.favourite_box_returns(hr, se, ra, max_box)


# ---------------------------------------------------------------- data quality


def orphan_runs(spark, data_dir):
    """Runs whose race row is missing."""
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    return quality.orphan_runs(se, ra)


def repeated_race_rows(spark, data_dir):
    """Race keys delivered more than once."""
    (ra,) = _read(spark, data_dir, "jvd_ra")
    return quality.repeated_race_rows(ra)


def runs_without_pedigree(spark, data_dir):
    """Horses that ran but have no pedigree row."""
    se, um = _read(spark, data_dir, "jvd_se", "jvd_um")
    return quality.runs_without_pedigree(se, um)


def horse_name_variants(spark, data_dir):
    """Horses with more than one spelling of their name in the runs."""
    (se,) = _read(spark, data_dir, "jvd_se")
    return quality.horse_name_variants(se)


def jockey_name_variants(spark, data_dir):
    """Jockey codes with more than one spelling of the short name."""
    (se,) = _read(spark, data_dir, "jvd_se")
    return quality.jockey_name_variants(se)


def _quarantine(spark, df, faults, path) -> DataFrame:
    """Write the faulty rows to a table of their own and the valid rows, for the
    jobs downstream, to another beside it; return the faulty ones."""
    valid, bad = quality.split_valid(df, faults)
    version = uuid.uuid4().hex
    valid.write.parquet(f"{path}/valid/version={version}")
    bad.write.parquet(f"{path}/quarantined/version={version}")
    return spark.read.parquet(f"{path}/quarantined/version={version}")


def invalid_run_values(spark, data_dir):
    """Quarantined run rows with malformed result fields (stored beside the valid rows)."""
    (se,) = _read(spark, data_dir, "jvd_se")
    path = job_path(spark, data_dir, "quarantine", "runs")
    bad = _quarantine(spark, se, quality.run_value_faults(), path)
    return bad.select(*RACE_KEY, "umaban", "ketto_toroku_bango", "bad_columns")


def invalid_race_values(spark, data_dir):
    """Quarantined race rows with impossible values (stored beside the valid rows)."""
    (ra,) = _read(spark, data_dir, "jvd_ra")
    path = job_path(spark, data_dir, "quarantine", "races")
    bad = _quarantine(spark, ra, quality.race_value_faults(), path)
    return bad.select(*RACE_KEY, "bad_columns")


def field_size_check(spark, data_dir):
    """Races whose recorded starters differ from the runners delivered."""
    ra, se = _read(spark, data_dir, "jvd_ra", "jvd_se")
    return quality.field_size_check(ra, se)


def win_payout_vs_odds(spark, data_dir):
    """Races whose win payout disagrees with the winner's odds."""
    hr, se = _read(spark, data_dir, "jvd_hr", "jvd_se")
    return payouts.win_payout_vs_odds(hr, se)


# ---------------------------------------------------------------- approximate


def approx_runners_per_sire(spark, data_dir):
    """Approximate distinct horses per sire and surface."""
    (um,) = _read(spark, data_dir, "jvd_um")
    return approx.approx_runners_per_sire(_typed(spark, data_dir), extracts.extract_pedigree(um))


def approx_median_win_odds(spark, data_dir):
    """Approximate median winning odds per jockey, venue, surface, band."""
    return approx.approx_median_win_odds(_typed(spark, data_dir))


# ---------------------------------------------------------------- revisions


def runs_as_of_date(spark, data_dir, as_of="20201231"):
    """The runs table as it stood on record date ``as_of`` (YYYYMMDD)."""
    se, feed = _read(spark, data_dir, "jvd_se", "jvd_se_feed")
    return revisions.merge_revisions(se, feed, as_of=as_of)


def upsert_run_revisions(spark, data_dir):
    """Merge the revision feed into the stored runs table and return it.

    The first run stores the delivered runs with the feed merged in; later
    runs add the runs delivered since and merge the feed again, so the table
    always equals a merge from scratch."""
    se, feed = _read(spark, data_dir, "jvd_se", "jvd_se_feed")
    path = job_path(spark, data_dir, "upsert_run_revisions", "runs_by_month")
    if not runs_table.initialise(spark, path, se, feed):
        runs_table.add_delivered(spark, path, se)
        runs_table.upsert(spark, path, feed)
    return runs_table.read_live(spark, path)


def restate_pace_after_revisions(spark, data_dir):
    """Bring the stored pace table up to date with the revision feed; every row that changed."""
    se, feed, ra = _read(spark, data_dir, "jvd_se", "jvd_se_feed", "jvd_ra")
    path = job_path(spark, data_dir, "restate_pace_after_revisions")
    return restatement.restate_pace_table(spark, se, revisions.merge_revisions(se, feed), ra, path)


# ---------------------------------------------------------------- written outputs


def extract_to_year_folders(spark, data_dir, out_dir=None, year_from=DEFAULT_YEAR_FROM, year_to=DEFAULT_YEAR_TO):
    """Write the four extracts to year-partitioned folders; rows per year."""
    out = out_dir or job_path(spark, data_dir, "extract_to_year_folders")
    return extraction.extract_to_year_folders(spark, data_dir, out, year_from, year_to)


def ingest_raw_tables(spark, data_dir, out_dir=None):
    """Store the five delivered tables under declared schemas; rows read and repeats."""
    out = out_dir or job_path(spark, data_dir, "ingest_raw_tables")
    return extraction.ingest_raw_tables(spark, data_dir, out)


def build_feature_tables(spark, data_dir, out_dir=None):
    """Build and write the five feature tables; rows written per table."""
    se, ra, um = _read(spark, data_dir, "jvd_se", "jvd_ra", "jvd_um")
    out = out_dir or job_path(spark, data_dir, "build_feature_tables")
    return features.build_feature_tables(spark, se, ra, um, out)


def race_card_features(spark, data_dir):
    """Per run: pace pattern and sire, jockey and horse returns side by side."""
    se, ra, um = _read(spark, data_dir, "jvd_se", "jvd_ra", "jvd_um")
    return features.race_card_features(se, ra, um)


def incremental_feature_refresh(spark, data_dir, cutoff="2020-12-31"):
    """Add pace rows for races after ``cutoff`` to the stored pace table and
    return them. ``cutoff=None`` continues from the last processed date."""
    table = job_path(spark, data_dir, "incremental_feature_refresh", "pace")
    state = job_path(spark, data_dir, "incremental_feature_refresh", "state")
    se, ra = _read(spark, data_dir, "jvd_se", "jvd_ra")
    used = features.refresh_pace_table(spark, se, ra, table, state, cutoff)
    stored = features.read_pace_table(spark, table)
    return stored.where(F.col("race_date") > F.lit(used).cast("date"))


# ---------------------------------------------------------------- streams


def stream_run_revisions(spark, data_dir):
    """Apply the revision feed as a stream to the stored runs table."""
    (se,) = _read(spark, data_dir, "jvd_se")
    base = job_path(spark, data_dir, "stream_run_revisions", "monthly")
    return stream_revisions.stream_run_revisions(
        spark, se, stream_path(data_dir, "jvd_se_feed"), f"{base}/runs", f"{base}/_checkpoint"
    )


def stream_jockey_course_odds(spark, data_dir, min_rides=10):
    """Keep the jockey-by-course return table current as runs stream in."""
    (ra,) = _read(spark, data_dir, "jvd_ra")
    base = job_path(spark, data_dir, "stream_jockey_course_odds")
    return stream_returns.stream_jockey_course_odds(
        spark, stream_path(data_dir, "jvd_se"), ra, f"{base}/table", f"{base}/_checkpoint", min_rides
    )


def stream_pace_disadvantage(spark, data_dir):
    """Keep the per-run pace table current as runs stream in."""
    (ra,) = _read(spark, data_dir, "jvd_ra")
    base = job_path(spark, data_dir, "stream_pace_disadvantage")
    return stream_pace.stream_pace_disadvantage(
        spark, stream_path(data_dir, "jvd_se"), ra, f"{base}/seen", f"{base}/pace", f"{base}/_checkpoint"
    )


# ---------------------------------------------------------------- model


def train_win_model(spark, data_dir):
    """Train the win model on earlier races, judge it on later ones, save it."""
    se, ra, um = _read(spark, data_dir, "jvd_se", "jvd_ra", "jvd_um")
    path = job_path(spark, data_dir, "win_model")
    return model.train_win_model(spark, se, ra, um, path)


def predict_race_win(spark, data_dir, race_date=None):
    """Win probabilities for one race date's runners (default: the latest)."""
    from pyspark.ml import PipelineModel

    path = job_path(spark, data_dir, "win_model")
    if not runs_table.is_initialised(spark, path + "/metadata"):
        train_win_model(spark, data_dir)
    se, ra, um = _read(spark, data_dir, "jvd_se", "jvd_ra", "jvd_um")
    return model.predict_race_win(PipelineModel.load(path), se, ra, um, race_date)


def evaluate_win_model_by_year(spark, data_dir, year_from=2010, year_to=2023):
    """Win probabilities from models of earlier years only, and what betting on them returned (stored)."""
    se, ra, hr = _read(spark, data_dir, "jvd_se", "jvd_ra", "jvd_hr")
    path = f"{job_path(spark, data_dir, 'evaluate_win_model_by_year')}/version={uuid.uuid4().hex}"
    return walk_forward.evaluate_by_year(spark, se, ra, hr, path, year_from, year_to)


# ---------------------------------------------------------------- point in time


def jockey_course_odds_prior(spark, data_dir, min_rides=10):
    """Per run: the jockey-by-course return from earlier race days only."""
    return returns.jockey_course_odds_prior(_typed(spark, data_dir), min_rides)
