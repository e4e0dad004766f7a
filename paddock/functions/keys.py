"""Race and run identifiers and race dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four columns that identify a race in every source table.
RACE_KEY = ["kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango"]
# A run (one horse in one race) adds the runner number.
RUN_KEY = RACE_KEY + ["umaban"]


def race_id() -> Column:
    """Year, month-day, venue and race number pasted together; NULL if a part is NULL."""
    return F.concat(*[F.col(c) for c in RACE_KEY])


def horse_race_id() -> Column:
    """``race_id`` + ``'_'`` + horse id; NULL if either is NULL."""
    return F.concat(race_id(), F.lit("_"), F.col("ketto_toroku_bango"))


def race_date() -> Column:
    """Calendar date of ``kaisai_nen`` + ``kaisai_tsukihi`` read as YYYYMMDD.

    NULL when a part is NULL or the text is not a real date (30 February).
    """
    text = F.concat(F.col("kaisai_nen"), F.col("kaisai_tsukihi"))
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
