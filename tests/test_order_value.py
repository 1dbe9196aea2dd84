"""Order-value series jobs against their SQL statements run on DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_frame
from series_catalog.plans import order_value as O

CASES = [
    (O.monthly_trailing, O.MONTHLY_TRAILING_SQL),
    (O.daily_trailing, O.DAILY_TRAILING_SQL),
    (O.monthly_calendar_range, O.MONTHLY_CALENDAR_RANGE_SQL),
    (O.monthly_moving_average, O.MONTHLY_MOVING_AVERAGE_SQL),
]
KEY = ["func_id", "country_cd", "period"]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    actual = job(spark, data_dir).toPandas()
    expected = duckdb_frame(sql, data_dir, ["orders", "customer"])
    assert_same_rows(actual, expected, key=KEY)


def test_known_row_counts(spark, data_root):
    assert O.monthly_trailing(spark, f"{data_root}/sf0.001").count() == 1383
    assert O.monthly_trailing(spark, f"{data_root}/sf0.01").count() == 7628


def test_priority_code_is_null_unless_ascii_digit(spark):
    # Made-up priorities: a digit, a letter, a full-width digit, empty and NULL.
    df = spark.createDataFrame([("1-URGENT",), ("X-LOW",), ("３-MEDIUM",), ("",), (None,)], "p string")
    got = [r[0] for r in df.select(O.priority_code(df["p"])).collect()]
    assert got == [1, None, None, None, None]
