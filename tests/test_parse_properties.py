"""Number parsing against a plain reading of its rule, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.parse import digits, parse_number

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


texts = st.one_of(st.none(), st.text(alphabet="0123456789 .+-eaN　\t", max_size=8))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_number_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [expected_number(v) for v in values]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40), st.integers(min_value=1, max_value=4))
def test_digit_forms(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(digits(F.col("t"), width)).collect()]
    assert got == [v is not None and re.fullmatch(f"[0-9]{{{width}}}", v) is not None for v in values]
