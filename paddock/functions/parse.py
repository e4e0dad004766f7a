"""Reading numbers that the source database stores as zero-padded text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
# Anything else ('----', 'NaN', 'inf', blank, exponents) is not a number.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text -> double, ignoring surrounding ASCII spaces; NULL when not a decimal.

    ``'0035'`` gives 35.0, ``' 7 '`` gives 7.0, while NULL, blank, ``'----'``
    and ``'NaN'`` give NULL. Spark's own cast would accept ``'NaN'`` and
    ``'Infinity'``, and NaN compares greater than every number, so the text is
    checked first.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def digits(c: str | Column, width: int) -> Column:
    """True when the text is exactly ``width`` ASCII digits; NULL counts as False."""
    return F.coalesce(_col(c).rlike(rf"^[0-9]{{{width}}}\z"), F.lit(False))
