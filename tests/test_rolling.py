"""Frame semantics of the rolling operators on small hand-built series, and the
hot-series split plan against the single-window plan and a plain Python loop.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from series_catalog.operators import rolling
from series_catalog.operators.rolling import HotSeriesPolicy

D = dt.date

# Edge cases: short frames, ties, a NULL amount, calendar gaps, an all-NULL
# frame, negative amounts, NULL dates and a NULL key.
EDGE_ROWS = [
    (1, 1, 10, D(2020, 1, 1), 1),
    (2, 1, 10, D(2020, 1, 2), 2),
    (3, 1, 10, D(2020, 1, 5), 4),
    (4, 1, 10, D(2020, 1, 5), 8),
    (5, 1, 10, D(2020, 1, 6), None),
    (6, 1, 10, D(2020, 2, 1), 16),
    (7, 1, 10, D(2020, 6, 1), 32),
    (8, 1, 20, D(2020, 1, 1), None),
    (9, 1, 20, D(2020, 1, 2), -5),
    (10, 2, 10, None, 64),
    (11, 2, 10, None, 128),
    (12, 2, 10, D(2020, 1, 1), 256),
    (13, None, 10, D(2020, 1, 1), 512),
    (14, None, 10, D(2020, 1, 3), 1024),
]
ROWS_SUM = [1, 3, 7, 15, 15, 30, 60, None, -5, 64, 192, 448, 512, 1536]
RANGE_DAYS = [1, 3, 15, 15, 14, 16, 32, None, -5, 192, 192, 256, 512, 1536]
RANGE_MONTHS = [15, 15, 15, 15, 15, 31, 48, -5, -5, 192, 192, 256, 1536, 1536]
ROWS_AVG = [1, 1.5, 7 / 3, 3.75, 3.75, 7.5, 15, None, -5, 64, 96, 448 / 3, 512, 768]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, "id int, func_id int, country_cd int, period date, amt int")


def _by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize("policy", [None, HotSeriesPolicy(min_rows=1, segment_rows=2), HotSeriesPolicy(min_rows=4)])
def test_row_frames(edge, policy):
    keys, order = ["func_id", "country_cd"], ["period", "id"]
    out = rolling.rolling_rows(edge, keys, order, "amt", "s", policy=policy)
    assert _by_id(out, "s") == ROWS_SUM
    avg = rolling.rolling_rows(edge, keys, order, "amt", "a", agg="avg", policy=policy)
    got = _by_id(avg, "a")
    assert all((g is None and e is None) or abs(g - e) < 1e-9 for g, e in zip(got, ROWS_AVG))


def _python_frames(rows, width):
    """Plain loop: rows are (id, k1, k2, period, amt); order by period NULL first, id."""
    series = {}
    for r in rows:
        series.setdefault((r[1], r[2]), []).append(r)
    out = {}
    for members in series.values():
        members.sort(key=lambda r: (r[3] is not None, r[3] or D(1, 1, 1), r[0]))
        for i, r in enumerate(members):
            vals = [m[4] for m in members[max(0, i - width) : i + 1] if m[4] is not None]
            out[r[0]] = (sum(vals) if vals else None, len(vals), [m[0] for m in members[max(0, i - width) : i + 1]])
    return out


def _random_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.6
        k1 = 7 if hot else rnd.choice([1, 2, 3, None])
        k2 = 250 if hot else rnd.choice([10, 20, None])
        period = None if rnd.random() < 0.05 else D(2020, 1, 1) + dt.timedelta(days=rnd.randrange(40))
        amt = None if rnd.random() < 0.1 else rnd.randrange(-50, 100)
        rows.append((rnd.randrange(1 << 40) * 1000 + i, k1, k2, period, amt))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("segment_rows", [6, 100, 1 << 20])
@pytest.mark.parametrize("min_rows", [1, 100])
def test_split_plan_matches_python_loop(spark, seed, segment_rows, min_rows):
    rows = _random_rows(600, seed)
    df = spark.createDataFrame(rows, "id long, func_id int, country_cd int, period date, amt int").repartition(5)
    policy = HotSeriesPolicy(min_rows=min_rows, segment_rows=segment_rows)
    aggs = {
        "s3": (F.sum("amt"), 2),
        "s5": (F.sum("amt"), 4),
        "n5": (F.count("amt"), 4),
        "ids": (F.collect_list("id"), 4),
        "s13": (F.sum("amt"), 12),
    }
    out = rolling.trailing_rows(df, ["func_id", "country_cd"], ["period", "id"], aggs, policy=policy)
    assert out.count() == len(rows)
    got = {r["id"]: r for r in out.collect()}
    f3, f5, f13 = _python_frames(rows, 2), _python_frames(rows, 4), _python_frames(rows, 12)
    for rid in got:
        r = got[rid]
        assert r["s3"] == f3[rid][0]
        assert (r["s5"], r["n5"], list(r["ids"])) == f5[rid]
        assert r["s13"] == f13[rid][0]


def test_hot_series_are_found_and_bounded(spark):
    rows = _random_rows(600, 3)
    df = spark.createDataFrame(rows, "id long, func_id int, country_cd int, period date, amt int")
    hot = rolling.find_hot_series(df, ["func_id", "country_cd"], HotSeriesPolicy(min_rows=300))
    assert [tuple(r) for r in hot.collect()] == [(7, 250)]
    assert rolling.find_hot_series(df, ["func_id", "country_cd"], HotSeriesPolicy(min_rows=10_000)) is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plain_plan_is_one_exchange_in_the_jvm(spark, sf001):
    df = spark.read.parquet(f"{sf001}/amounts.parquet").select("rec_id", "period", "func_id", "country_cd", "local_amt")
    plan = _plan(rolling.rolling_rows(df, ["func_id", "country_cd"], ["period", "rec_id"], "local_amt", "s"))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert "ReadSchema: struct<rec_id" in df._jdf.queryExecution().executedPlan().toString() or "FileScan" in plan


def test_split_plan_marks_hot_rows_by_broadcast_and_stays_in_the_jvm(spark, sf001):
    df = spark.read.parquet(f"{sf001}/amounts.parquet").select("rec_id", "period", "func_id", "country_cd", "local_amt")
    out = rolling.trailing_rows(
        df, ["func_id", "country_cd"], ["period", "rec_id"], {"s": (F.sum("local_amt"), 4)},
        policy=HotSeriesPolicy(min_rows=1000),
    )
    plan = _plan(out)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_split_plan_with_a_text_tie_breaker(spark):
    rows = _random_rows(500, 5)
    named = [(f"file_{r[0] % 7}", r[0] % 1000, *r[1:]) for r in rows]
    df = spark.createDataFrame(named, "file string, line long, func_id int, country_cd int, period date, amt int")
    order = ["period", "file", "line"]
    aggs = {"s5": (F.sum("amt"), 4)}
    policy = HotSeriesPolicy(min_rows=50, segment_rows=40)
    split = rolling.trailing_rows(df, ["func_id", "country_cd"], order, aggs, policy=policy)
    plain = rolling.trailing_rows(df, ["func_id", "country_cd"], order, aggs, policy=None)
    assert split.count() == plain.count() == len(named)
    assert split.exceptAll(plain).count() == 0


def test_one_period_with_a_text_tie_breaker_is_cut_into_even_segments(spark):
    rows = [(f"file_{i % 7}", i, 7, 250, None, i % 11) for i in range(1000)]
    df = spark.createDataFrame(rows, "file string, line long, func_id int, country_cd int, period date, amt int")
    keys, order = ["func_id", "country_cd"], ["period", "file", "line"]
    policy = HotSeriesPolicy(min_rows=500, segment_rows=100)
    sizes = [r["count"] for r in rolling.in_segments(df, keys, order, policy).groupBy("_segment").count().collect()]
    assert len(sizes) >= 8 and max(sizes) <= 200

    amounts = [r[5] for r in sorted(rows)]
    expected = [sum(amounts[max(0, i - 4) : i + 1]) for i in range(len(rows))]
    df.createOrReplaceTempView("one_busy_period")
    try:
        for out in (
            rolling.rolling_rows(df, keys, order, "amt", "s", policy=policy),
            rolling.trailing_sum_sql(spark, "one_busy_period", keys, order, "amt", "s", policy=policy),
        ):
            assert [r["s"] for r in out.orderBy("file", "line").collect()] == expected
    finally:
        spark.catalog.dropTempView("one_busy_period")


def test_split_plan_equals_single_window_at_larger_scale(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/amounts.parquet").select(
        "rec_id", "period", "func_id", "country_cd", "local_amt"
    )
    keys, order = ["func_id", "country_cd"], ["period", "rec_id"]
    aggs = {"s5": (F.sum("local_amt"), 4), "n13": (F.count("local_amt"), 12)}
    policy = HotSeriesPolicy(min_rows=5_000, segment_rows=2_000)
    hot = rolling.find_hot_series(df, keys, policy)
    assert hot is not None and hot.count() >= 1
    split = rolling.trailing_rows(df, keys, order, aggs, policy=policy)
    plain = rolling.trailing_rows(df, keys, order, aggs, policy=None)
    assert split.count() == plain.count() == df.count()
    assert split.exceptAll(plain).count() == 0
