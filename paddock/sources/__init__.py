"""Reading the five source tables and writing extracts.

``schemas`` declares an all-text schema per table; ``tables`` reads the
delivered files under those schemas; ``extracts`` holds the year-range
extracts; ``jdbc`` reads a table from a database in parallel by year;
``ingest`` stores raw files and extracts in year-partitioned folders.
"""

from paddock.sources.schemas import SCHEMAS, PAYOUT_SLOTS, schema_of
from paddock.sources.tables import read_table, validate_schema

__all__ = ["SCHEMAS", "PAYOUT_SLOTS", "read_table", "schema_of", "validate_schema"]
