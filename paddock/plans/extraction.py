"""The extraction script and raw-file ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources import extracts
from paddock.sources.schemas import SCHEMAS, YEAR_PARTITIONED
from paddock.sources.store import replace_table
from paddock.sources.tables import read_table

YEAR = "kaisai_nen"


def _counts_by_year(spark: SparkSession, name: str, path: str, schema, partitioned: bool) -> DataFrame:
    stored = spark.read.schema(schema).parquet(path)
    if partitioned:
        return stored.groupBy(YEAR).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col(YEAR).cast("string").alias(YEAR), "row_count"
        )
    return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(None).cast("string").alias(YEAR), "row_count"
    )


def extract_to_year_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    year_from: int = extracts.DEFAULT_YEAR_FROM,
    year_to: int = extracts.DEFAULT_YEAR_TO,
) -> DataFrame:
    """Write the race, run, pedigree and payout extracts under ``out_dir``.

    Races, runs and payouts are partitioned by year; pedigree (the horses
    that ran in the range) is one folder. Writes replace earlier output, so a
    rerun after a stop never duplicates rows. Returns the rows written per
    dataset and year, counted from what was stored.
    """
    ra, se, um, hr = (read_table(spark, data_dir, t) for t in ("jvd_ra", "jvd_se", "jvd_um", "jvd_hr"))
    out = out_dir.rstrip("/")
    datasets = {
        "races": (extracts.extract_races(ra, year_from, year_to, ordered=False), True),
        "runs": (extracts.extract_runs(se, year_from, year_to, ordered=False), True),
        "pedigree": (extracts.pedigree_for_runners(um, se, year_from, year_to), False),
        "payouts": (extracts.extract_payouts(hr, year_from, year_to, ordered=False), True),
    }
    counts = []
    for name, (df, partitioned) in datasets.items():
        path = f"{out}/{name}"
        replace_table(df, path, [YEAR] if partitioned else None)
        counts.extend(_counts_by_year(spark, name, path, df.schema, partitioned).collect())
    # One small row per dataset and year, gathered once the writes are done,
    # so the report stays right even after a later rerun replaces the files.
    return spark.createDataFrame(counts, "table_name string, kaisai_nen string, row_count bigint")


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the delivered source files unchanged under ``out_dir/<table>``.

    Each file is checked against its declared all-text schema first (a missing
    or retyped column stops the job, naming table and column; extra columns
    are dropped). Tables with a race year are partitioned by it. Writes
    replace earlier output. Returns per table the rows read and how many of
    them repeat an identical row.
    """
    reports = []
    out = out_dir.rstrip("/")
    for table in SCHEMAS:
        df = read_table(spark, data_dir, table, validate=True)
        path = f"{out}/{table}"
        replace_table(df, path, [YEAR] if table in YEAR_PARTITIONED else None)
        stored = spark.read.schema(SCHEMAS[table]).parquet(path)
        per_row = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("n"))
        reports.extend(
            per_row.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("distinct_rows")).alias("repeated_rows"),
            ).collect()
        )
    return spark.createDataFrame(reports, "table_name string, rows_read bigint, repeated_rows bigint")
