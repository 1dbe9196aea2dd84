"""The month-end report and the calendar sums written in SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duckdb_frame
from series_catalog.plans import month_end as M


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(M.month_report, M.MONTH_REPORT_SQL), (M.calendar_sums_in_sql, M.CALENDAR_SUMS_SQL)], ids=["report", "sums"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d).toPandas(), duckdb_frame(sql, d, ["amounts", "amount_revisions"]))


def test_levels_keep_missing_keys_apart_from_unused_ones(spark):
    # Made-up points: a missing key, a gap of five months, a month without any amount, a missing period.
    day = dt.date
    points = [(None, 1, day(2020, 1, 31), 0.1), (None, 1, day(2020, 1, 1), 0.2), (7, 1, day(2020, 5, 9), 1.005), (7, 1, day(2020, 6, 9), None), (7, 1, None, 5.0)]
    rows = M.monthly_levels(spark.createDataFrame(points, "func_id int, country_cd int, period date, amt double")).collect()
    by_key = {tuple(row)[:4]: tuple(row)[4:] for row in rows}
    assert len(by_key) == len(rows) == 16
    assert by_key["function", None, None, day(2020, 1, 1)] == (2, 0.3, 0.3)
    assert by_key["all", None, None, day(2020, 5, 1)] == (1, 1.01, 1.31)
    assert by_key["country", None, 1, day(2020, 6, 1)] == (1, None, 1.01)
    assert by_key["series", 7, 1, None] == (1, 5.0, 5.0)
