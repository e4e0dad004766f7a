"""Reading delivered source files under their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from paddock.sources.schemas import schema_of

FOOTERS_AT_ONCE = 16


def table_path(data_dir: str, table: str) -> str:
    """Location of a delivered table: ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def validate_schema(table: str, found: StructType) -> None:
    """Raise ``ValueError`` naming table and column when a declared column is
    missing or not text. Extra columns are allowed and ignored."""
    declared = schema_of(table)
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise ValueError(f"{table}: declared column {field.name!r} is missing from the delivered file")
        if not isinstance(by_name[field.name], StringType):
            raise ValueError(
                f"{table}: column {field.name!r} is {by_name[field.name].simpleString()}, expected string"
            )


def read_table(spark: SparkSession, data_dir: str, table: str, validate: bool = False) -> DataFrame:
    """Read ``table`` from ``data_dir`` under its declared all-text schema.

    With ``validate=True`` the schema of every delivered file (footer metadata
    only) is checked first, so a column that is missing or retyped in any of
    them stops the job.
    """
    path = table_path(data_dir, table)
    if validate:
        delivered = spark.read.parquet(path)
        validate_schema(table, delivered.schema)
        files = delivered.inputFiles()
        if len(files) > 1:
            footers = spark.read.option("basePath", path)
            with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
                for schema in pool.map(lambda file: footers.parquet(file).schema, files):
                    validate_schema(table, schema)
    return spark.read.schema(schema_of(table)).parquet(path)


def stream_path(data_dir: str, table: str) -> str:
    """``table_path`` as a glob matching exactly that name.

    The streaming file source wants a folder or a glob; the one-character
    class turns the path into a glob, so a table delivered as a single file
    streams as well as one delivered as a folder of files.
    """
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"
