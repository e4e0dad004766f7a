"""Column expressions shared by every operator.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
Spark functions, so it stays inside whole-stage code generation.
"""

from paddock.functions.keys import horse_race_id, race_date, race_id, RACE_KEY, RUN_KEY
from paddock.functions.labels import (
    COURSE_NAMES,
    DISTANCE_BANDS,
    GOING_LABELS,
    course_name,
    distance_category,
    going_of_surface,
    track_condition,
    track_type,
)
from paddock.functions.parse import digits, parse_number

__all__ = [
    "RACE_KEY",
    "RUN_KEY",
    "COURSE_NAMES",
    "DISTANCE_BANDS",
    "GOING_LABELS",
    "course_name",
    "digits",
    "distance_category",
    "going_of_surface",
    "horse_race_id",
    "parse_number",
    "race_date",
    "race_id",
    "track_condition",
    "track_type",
]
