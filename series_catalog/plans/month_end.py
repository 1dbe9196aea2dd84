"""Month-end jobs over the ``amounts`` table.

* :func:`month_report` -- corrected amounts per month for every series, function, country and overall;
* :func:`calendar_sums_in_sql` -- calendar-day and calendar-month trailing sums as SQL text over a shared view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from series_catalog.functions.periods import month_index
from series_catalog.plans import amount_series
from series_catalog.plans.amount_series import AMOUNT_COLUMNS, SERIES_KEYS
from series_catalog.session import freeze, run_start_millis, scratch_dir
from series_catalog.sinks import files
from series_catalog.sources.tables import amounts

REPORT_SCHEMA = "level string, func_id int, country_cd int, month date, n_points bigint, month_amt double, five_month_amt double"
REPORT_FORMAT = files.faithful(null_marker="\\N")
LEVELS = {"series": ("func_id", "country_cd"), "function": ("func_id",), "country": ("country_cd",), "all": ()}
EXACT = "decimal(28, 2)"


def monthly_levels(points: DataFrame) -> DataFrame:
    """Totals per month and their five-month sums for each of ``LEVELS``, from ``points`` with series keys, ``period`` and ``amt``.

    Points are added up once, by series and month; the other levels add up these totals.  Sums are exact.  A month without
    any amount has none; missing months shrink the five-month frame; points without a period form a month of their own.
    """
    month = F.trunc("period", "month").alias("month")
    series = points.groupBy(*SERIES_KEYS, month).agg(F.count("*").alias("n_points"), F.sum(F.round("amt", 2).cast(EXACT)).alias("month_amt"))
    levels = [
        F.struct(F.lit(level).alias("level"), *((F.col(key) if key in used else F.lit(None).cast("int")).alias(key) for key in SERIES_KEYS))
        for level, used in LEVELS.items()
    ]
    keys = ["level", *SERIES_KEYS]
    totals = (
        series.select(F.inline(F.array(*levels)), "month", "n_points", "month_amt")
        .groupBy(*keys, "month")
        .agg(F.sum("n_points").alias("n_points"), F.sum("month_amt").cast(EXACT).alias("month_amt"))
    )
    # By now a group holds one row for each calendar month.
    frame = Window.partitionBy(*keys, F.col("month").isNull()).orderBy(F.coalesce(month_index("month"), F.lit(0))).rangeBetween(-4, 0)
    return totals.select(
        *keys, "month", "n_points", F.col("month_amt").cast("double").alias("month_amt"), F.sum("month_amt").over(frame).cast("double").alias("five_month_amt")
    )


def month_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The month-end report, exported as one delimited file under ``<target>/ts<start millis>`` and read back from it.

    It takes each amount point once, with its latest restatement.  Without ``target`` the file goes to a new scratch folder.
    """
    run = run_start_millis()
    points = amount_series.latest_restatement(spark, data_dir).withColumnRenamed("latest_amt", "amt")
    order = ("level", *SERIES_KEYS, "month")
    folders = files.export_snapshot(
        {"month_report": monthly_levels(points)}, target or scratch_dir(spark, "month-end"), run, REPORT_FORMAT, {"month_report": order}
    )
    return files.read_delimited(spark, folders["month_report"], REPORT_SCHEMA, REPORT_FORMAT)


CALENDAR_SUMS_TEXT = """
WITH days AS (
  SELECT func_id, country_cd, period, year(period) * 12 + month(period) AS month_no, sum(local_amt) AS day_amt
  FROM {view} GROUP BY func_id, country_cd, period),
months AS (
  SELECT func_id, country_cd, month_no,
         sum(sum(day_amt)) OVER (PARTITION BY func_id, country_cd ORDER BY month_no RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS range_months_amt
  FROM days GROUP BY func_id, country_cd, month_no),
frames AS (
  SELECT func_id, country_cd, period, month_no,
         sum(day_amt) OVER (PARTITION BY func_id, country_cd ORDER BY unix_date(period) RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS range_days_amt
  FROM days),
sums AS (
  SELECT f.func_id, f.country_cd, f.period, f.range_days_amt, m.range_months_amt
  FROM frames f JOIN months m ON f.func_id <=> m.func_id AND f.country_cd <=> m.country_cd AND f.month_no <=> m.month_no)
SELECT r.rec_id, r.period, r.func_id, r.country_cd, r.local_amt, s.range_days_amt, s.range_months_amt
FROM {view} r JOIN sums s ON r.func_id <=> s.func_id AND r.country_cd <=> s.country_cd AND r.period <=> s.period"""


def calendar_sums_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amounts row with its series' sums over five calendar days and five calendar months, from SQL over a published view.

    The text adds up days and months first, so that no window holds more than a row for each day of a series.  The sums are
    compared with those of the DataFrame jobs; a difference beyond rounding raises ``ValueError``.
    """
    view = amount_series.publish_view(amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5]))
    found = freeze(spark.sql(CALENDAR_SUMS_TEXT.format(view=view)))
    for job, column in ((amount_series.calendar_day_sum, "range_days_amt"), (amount_series.calendar_month_sum, "range_months_amt")):
        both = found.select("rec_id", column).join(job(spark, data_dir).select("rec_id", "range_amt"), "rec_id", "full")
        near = F.abs(F.col(column) - F.col("range_amt")) <= 0.005 + 1e-9 * F.abs("range_amt")
        different = both.where(~F.coalesce(near, F.col(column).isNull() & F.col("range_amt").isNull())).count()
        if different:
            raise ValueError(f"{different} rows have another {column} than without SQL text")
    return found


# The same results in SQL (DuckDB dialect) over amounts and amount_revisions.
MONTH_REPORT_SQL = f"""
WITH p AS (SELECT func_id, country_cd, date_trunc('month', period)::DATE AS month, CAST(round(latest_amt, 2) AS DECIMAL(28, 2)) AS amt
           FROM ({amount_series.LATEST_RESTATEMENT_SQL})),
l AS (
  SELECT 'series' AS level, func_id, country_cd, month, amt FROM p UNION ALL SELECT 'function', func_id, NULL, month, amt FROM p
  UNION ALL SELECT 'country', NULL, country_cd, month, amt FROM p UNION ALL SELECT 'all', NULL, NULL, month, amt FROM p),
m AS (SELECT level, func_id, country_cd, month, count(*) AS n_points, sum(amt) AS month_amt FROM l GROUP BY ALL)
SELECT level, func_id, country_cd, month, n_points, CAST(month_amt AS DOUBLE) AS month_amt,
       CAST(sum(month_amt) OVER (PARTITION BY level, func_id, country_cd, month IS NULL ORDER BY coalesce(year(month) * 12 + month(month), 0)
                                 RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) AS five_month_amt
FROM m"""
CALENDAR_SUMS_SQL = """
SELECT rec_id, period, func_id, country_cd, local_amt,
       sum(local_amt) OVER (PARTITION BY func_id, country_cd ORDER BY period NULLS FIRST RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW) AS range_days_amt,
       sum(local_amt) OVER (PARTITION BY func_id, country_cd ORDER BY year(period) * 12 + month(period) NULLS FIRST
                            RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS range_months_amt
FROM amounts"""
