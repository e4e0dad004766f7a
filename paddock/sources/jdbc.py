"""Reading the runs table from a relational database in parallel by year.

Spark opens one connection per partition on the executors. Each year of the
range is one partition: the year bounds are passed to Spark as numbers
(``lowerBound``/``upperBound`` with one partition per year over a numeric year
column the query computes), so no year text is ever pasted into SQL by us.
The same year range is also applied as a filter, which Spark hands to the
database with the scan; together they read every year in range exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.extracts import DEFAULT_YEAR_FROM, DEFAULT_YEAR_TO, RUN_EXTRACT_COLUMNS, year_between

YEAR_NUMBER = "race_year"


def year_partition_options(year_from: int, year_to: int) -> dict[str, str]:
    """Spark JDBC partitioning options that give one read per year."""
    lo, hi = int(year_from), int(year_to)
    if hi < lo:
        raise ValueError(f"year_to {hi} is before year_from {lo}")
    return {
        "partitionColumn": YEAR_NUMBER,
        "lowerBound": str(lo),
        "upperBound": str(hi + 1),
        "numPartitions": str(hi - lo + 1),
    }


def runs_query(table: str = "jvd_se") -> str:
    """The scanned relation: the run columns plus the year as a number.

    Only the table name (a setting, not data) goes into the text."""
    cols = ", ".join(RUN_EXTRACT_COLUMNS)
    return f"(SELECT {cols}, CAST(kaisai_nen AS INTEGER) AS {YEAR_NUMBER} FROM {table}) runs"


def read_runs_jdbc(
    spark: SparkSession,
    url: str,
    year_from: int = DEFAULT_YEAR_FROM,
    year_to: int = DEFAULT_YEAR_TO,
    table: str = "jvd_se",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The run extract for a year range, read over JDBC one year per partition.

    ``options`` carries connection settings (``user``, ``password``,
    ``driver``, ``fetchsize``...). Rows come unordered; the columns are those
    of the run extract.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", runs_query(table))
    for k, v in {**(options or {}), **year_partition_options(year_from, year_to)}.items():
        reader = reader.option(k, v)
    return reader.load().where(year_between(year_from, year_to)).select(*RUN_EXTRACT_COLUMNS)
