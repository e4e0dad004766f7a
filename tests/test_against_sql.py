"""Every query with its own SQL statement gives the same rows as DuckDB running that SQL."""

import pytest

from paddock import jobs
from tests.compare import diff, duck_rows, normalise, spark_rows, sql_files

QUERIES = sorted(sql_files())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_query_matches_sql(spark, name, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    cols, expected = duck_rows(data_dir, sql_files()[name].read_text())
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == cols
    got = spark_rows(df)
    e, g = normalise(expected), normalise(got)
    assert e == g, diff(e, g)
    if dataset == "sf001" and name not in ("pedigree_for_runners",):
        assert len(expected) > 0 or name in ("repeated_race_rows", "field_size_check")
