"""paddock: race-form analytics on Spark.

Reads the race, run, pedigree, payout and run-revision tables of a racing
database and computes betting-return and race-pace feature tables as plain
DataFrame transformations, so that Catalyst plans them and the work spreads
over a cluster.

Subpackages
-----------
sources    declared schemas, extracts, JDBC scans, ingestion and year folders
functions  column expressions: number parsing, keys, dates and labels
operators  DataFrame -> DataFrame building blocks (runs, returns, pace, form,
           revisions, payouts, data-quality checks, approximate summaries)
plans      multi-step jobs: feature tables, race cards, daily refresh, model
streaming  Structured Streaming versions of the revision merge and features
jobs       one function per named query, taking (spark, data_dir)
cli        ``python -m paddock``: extract, features, train, predict, run
"""

__version__ = "0.1.0"
