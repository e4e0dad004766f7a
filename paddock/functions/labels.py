"""Label ladders for surface, going, venue and distance band.

The label texts are output data and must be emitted exactly as written here.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surface labels by the first character of track_code: turf, dirt, other.
TURF, DIRT, OTHER_SURFACE = "芝", "ダート", "その他"

# Going (ground condition) code -> label: firm, good, soft, heavy, unset.
GOING_LABELS = {"1": "良", "2": "稍重", "3": "重", "4": "不良", "0": "未設定"}

# Venue code -> name of the ten home racecourses.
COURSE_NAMES = {
    "01": "札幌",
    "02": "函館",
    "03": "福島",
    "04": "新潟",
    "05": "東京",
    "06": "中山",
    "07": "中京",
    "08": "京都",
    "09": "阪神",
    "10": "小倉",
}

# Distance bands in metres, each closed on the right: (0,1400] sprint,
# (1400,2000] middle, (2000,10000] long.
DISTANCE_BANDS = [(0, 1400, "短距離"), (1400, 2000, "中距離"), (2000, 10000, "長距離")]


def _lookup(mapping: dict[str, str], c: Column) -> Column:
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal_map, c)


def going_of_surface(
    track_code: str = "track_code",
    turf_going: str = "babajotai_code_shiba",
    dirt_going: str = "babajotai_code_dirt",
) -> Column:
    """The going of the race's own surface: turf going for track codes starting
    with ``1``, otherwise (also for NULL) the dirt going."""
    return F.when(F.col(track_code).startswith("1"), F.col(turf_going)).otherwise(F.col(dirt_going))


def track_type(track_code: str = "track_code") -> Column:
    c = F.col(track_code)
    return F.when(c.startswith("1"), F.lit(TURF)).when(c.startswith("2"), F.lit(DIRT)).otherwise(F.lit(OTHER_SURFACE))


def track_condition(going: str = "baba_jotai") -> Column:
    """Going code -> label; codes outside the list give NULL."""
    return _lookup(GOING_LABELS, F.col(going))


def course_name(venue: str = "keibajo_code") -> Column:
    """Venue code -> course name; outside races and unknown codes give NULL."""
    return _lookup(COURSE_NAMES, F.col(venue))


def distance_category(distance: str | Column = "kyori") -> Column:
    """Parsed distance -> band label; NULL outside (0, 10000]."""
    d = F.col(distance) if isinstance(distance, str) else distance
    out = None
    for low, high, label in DISTANCE_BANDS:
        cond = (d > low) & (d <= high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
