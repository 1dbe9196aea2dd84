"""Amounts jobs against their SQL statements run on DuckDB, at sf0.01 and on the
table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_frame
from series_catalog.plans import amount_series as A

CASES = [
    (A.trailing_sum, A.TRAILING_SUM_SQL, ["rec_id"]),
    (A.trailing_average, A.TRAILING_AVERAGE_SQL, ["rec_id"]),
    (A.trailing_multi_width, A.TRAILING_MULTI_WIDTH_SQL, ["rec_id"]),
    (A.calendar_day_sum, A.CALENDAR_DAY_SUM_SQL, ["rec_id"]),
    (A.calendar_month_sum, A.CALENDAR_MONTH_SUM_SQL, ["rec_id"]),
    (A.period_totals, A.PERIOD_TOTALS_SQL, ["func_id", "country_cd", "period"]),
    (A.latest_trailing, A.LATEST_TRAILING_SQL, ["func_id", "country_cd"]),
    (A.series_shape, A.SERIES_SHAPE_SQL, ["func_id", "country_cd"]),
    (A.trailing_sum_as_of, A.TRAILING_SUM_AS_OF_SQL, ["rec_id"]),
    (A.shared_view_read, A.SHARED_VIEW_SQL, ["rec_id"]),
    (A.trailing_sum_first_deliveries, A.TRAILING_SUM_FIRST_DELIVERIES_SQL, ["rec_id"]),
    (A.delivery_quality, A.DELIVERY_QUALITY_SQL, ["func_id", "country_cd"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    data_dir = f"{data_root}/{folder}"
    actual = job(spark, data_dir).toPandas()
    expected = duckdb_frame(sql, data_dir, ["amounts"])
    assert_same_rows(actual, expected, key=key)


@pytest.mark.parametrize(
    "job,sql",
    [(A.in_series_order, A.IN_SERIES_ORDER_SQL), (A.preview, A.PREVIEW_SQL), (A.trailing_sum_in_sql, A.TRAILING_SUM_IN_SQL_SQL)],
    ids=["in_series_order", "preview", "trailing_sum_in_sql"],
)
def test_ordered_results(spark, sf001, job, sql):
    actual = job(spark, sf001).toPandas()
    expected = duckdb_frame(sql, sf001, ["amounts"])
    assert_same_rows(actual, expected, ordered=True)


def test_hot_series_shares_are_exact(spark, sf001):
    actual = A.hot_series(spark, sf001).toPandas()
    expected = duckdb_frame(
        """SELECT func_id, country_cd, COUNT(*) / (SELECT COUNT(*) FROM amounts) AS share
           FROM amounts GROUP BY ALL HAVING share >= 0.01""",
        sf001,
        ["amounts"],
    )
    assert_same_rows(actual, expected, key=["func_id", "country_cd"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_rows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(A.restated_rows(spark, d).toPandas(), duckdb_frame(A.RESTATED_ROWS_SQL, d, ["amounts"]),
                     key=["rec_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_table_equals_full_computation(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = A.incremental_trailing_sum(spark, d)
    assert_same_rows(got.toPandas(), duckdb_frame(A.INCREMENTAL_TRAILING_SUM_SQL, d, ["amounts"]), key=["rec_id"])


def test_latest_restatement(spark, sf001):
    actual = A.latest_restatement(spark, sf001).toPandas()
    expected = duckdb_frame(A.LATEST_RESTATEMENT_SQL, sf001, ["amounts", "amount_revisions"])
    assert_same_rows(actual, expected, ["rec_id"])
