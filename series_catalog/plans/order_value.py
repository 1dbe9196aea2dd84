"""Order value as keyed series: trailing totals and averages per order priority
and customer nation.

Orders are joined to customers on the customer key (orders without a customer
drop out).  Each order falls in a point ``(func_id, country_cd, period)``:
``func_id`` is the integer value of the first character of the order priority
when that character is an ASCII digit, else NULL; ``country_cd`` is the
customer's nation.  ``local_amt`` is the exact decimal sum of the order prices,
each rounded half away from zero to two decimals, returned as double.

The join lets Catalyst/AQE pick the strategy from measured sizes (a broadcast
only when the customer side is small).  The aggregate after it uses map-side
partial sums, and the frames then run over points, whose number per series is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from series_catalog.functions.periods import month_index, month_start
from series_catalog.sources.tables import read_table

KEYS = ("func_id", "country_cd")


def priority_code(priority: Column) -> Column:
    """Integer value of the first character when it is an ASCII digit, else NULL."""
    first = F.substring(priority, 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("int"))


def order_value_points(orders: DataFrame, customer: DataFrame, period: Column) -> DataFrame:
    """One row per point with its exact order value: func_id, country_cd, period, local_amt."""
    o = orders.select(
        "o_custkey",
        priority_code(F.col("o_orderpriority")).alias("func_id"),
        period.alias("period"),
        F.col("o_totalprice").cast("decimal(18,2)").alias("_amt"),
    )
    c = customer.select("c_custkey", F.col("c_nationkey").alias("country_cd"))
    joined = o.join(c, o["o_custkey"] == c["c_custkey"], "inner")
    return joined.groupBy("func_id", "country_cd", "period").agg(
        F.sum("_amt").cast("double").alias("local_amt")
    )


def _points(spark: SparkSession, data_dir: str, daily: bool = False) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    customer = read_table(spark, data_dir, "customer")
    period = F.to_date("o_orderdate") if daily else month_start("o_orderdate")
    return order_value_points(orders, customer, period)


def _rows_frame(preceding: int = 4):
    return Window.partitionBy(*KEYS).orderBy(F.col("period").asc_nulls_first()).rowsBetween(-preceding, 0)


def monthly_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly points with ``rolling_amt``: the point and the four points before it."""
    pts = _points(spark, data_dir)
    out = pts.withColumn("rolling_amt", F.sum("local_amt").over(_rows_frame()))
    return out.select("period", "func_id", "country_cd", "local_amt", "rolling_amt")


def daily_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily points with ``rolling_amt`` over the point and the four points before it,
    whatever the calendar gaps.
    """
    pts = _points(spark, data_dir, daily=True)
    out = pts.withColumn("rolling_amt", F.sum("local_amt").over(_rows_frame()))
    return out.select("period", "func_id", "country_cd", "local_amt", "rolling_amt")


def monthly_calendar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly points with ``range_amt``: the sum over the points of the series in the
    same month and the four calendar months before; missing months shrink the frame.
    """
    pts = _points(spark, data_dir).withColumn("_m", month_index("period"))
    w = Window.partitionBy(*KEYS).orderBy("_m").rangeBetween(-4, 0)
    out = pts.withColumn("range_amt", F.sum("local_amt").over(w))
    return out.select("period", "func_id", "country_cd", "local_amt", "range_amt")


def monthly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly points with ``avg_amt``: the mean of the point and the four points before it."""
    pts = _points(spark, data_dir)
    out = pts.withColumn("avg_amt", F.avg("local_amt").over(_rows_frame()))
    return out.select("period", "func_id", "country_cd", "local_amt", "avg_amt")


def _points_sql(period: str) -> str:
    return f"""
WITH points AS (
  SELECT {period} AS period,
         CASE WHEN regexp_full_match(substr(o_orderpriority, 1, 1), '[0-9]')
              THEN CAST(substr(o_orderpriority, 1, 1) AS INTEGER) END AS func_id,
         c_nationkey AS country_cd,
         SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS amt
  FROM orders JOIN customer ON o_custkey = c_custkey
  GROUP BY 1, 2, 3)"""


_MONTH = "CAST(date_trunc('month', o_orderdate) AS DATE)"
_ROWS = "OVER (PARTITION BY func_id, country_cd ORDER BY period NULLS FIRST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"

MONTHLY_TRAILING_SQL = _points_sql(_MONTH) + f"""
SELECT period, func_id, country_cd, CAST(amt AS DOUBLE) AS local_amt,
       CAST(SUM(amt) {_ROWS} AS DOUBLE) AS rolling_amt
FROM points
"""

DAILY_TRAILING_SQL = _points_sql("CAST(o_orderdate AS DATE)") + f"""
SELECT period, func_id, country_cd, CAST(amt AS DOUBLE) AS local_amt,
       CAST(SUM(amt) {_ROWS} AS DOUBLE) AS rolling_amt
FROM points
"""

MONTHLY_CALENDAR_RANGE_SQL = _points_sql(_MONTH) + """
SELECT period, func_id, country_cd, CAST(amt AS DOUBLE) AS local_amt,
       CAST(SUM(amt) OVER (PARTITION BY func_id, country_cd
                           ORDER BY year(period) * 12 + month(period) NULLS FIRST
                           RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) AS range_amt
FROM points
"""

MONTHLY_MOVING_AVERAGE_SQL = _points_sql(_MONTH) + f"""
SELECT period, func_id, country_cd, CAST(amt AS DOUBLE) AS local_amt,
       AVG(CAST(amt AS DOUBLE)) {_ROWS} AS avg_amt
FROM points
"""
