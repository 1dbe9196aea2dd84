"""Jobs over the ``amounts`` table: trailing totals, averages, calendar frames,
ordered views and series statistics.

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/amounts.parquet`` and
returns a lazy DataFrame.  A series is ``(func_id, country_cd)`` with NULL as a
key value of its own; rows of a series are ordered by ``period`` (NULLs first)
and then by the unique ``rec_id``, which makes every frame deterministic.

The ``*_SQL`` constants state the same results in plain SQL over a table named
``amounts``; they run on DuckDB as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from series_catalog.functions.periods import day_index, month_index
from series_catalog.operators import incremental, profile, rolling
from series_catalog.session import scratch_dir
from series_catalog.sources.tables import amounts, read_table

SERIES_KEYS = ("func_id", "country_cd")
SERIES_ORDER = ("period", "rec_id")
AMOUNT_COLUMNS = ("rec_id", "period", "func_id", "country_cd", "local_amt", "loaded_at")
VIEW_NAME = "amounts_shared"

_FRAME_ORDER = "ORDER BY period NULLS FIRST, rec_id"
_SERIES = "PARTITION BY func_id, country_cd"


def _frame_sql(agg: str, out: str, preceding: int = 4) -> str:
    return f"{agg} OVER ({_SERIES} {_FRAME_ORDER} ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW) AS {out}"


def trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amounts row with ``rolling_amt``: the sum of its amount and the amounts
    of the four rows before it in its series (NULL amounts hold a slot, add nothing).
    """
    df = amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5])
    return rolling.rolling_rows(df, SERIES_KEYS, SERIES_ORDER, "local_amt", "rolling_amt")


TRAILING_SUM_SQL = f"""
SELECT rec_id, period, func_id, country_cd, local_amt,
       {_frame_sql("SUM(local_amt)", "rolling_amt")}
FROM amounts
"""


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amounts row with ``avg_amt``: the mean of the non-NULL amounts of the row
    and the four rows before it; NULL when the frame holds none.
    """
    df = amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5])
    return rolling.rolling_rows(df, SERIES_KEYS, SERIES_ORDER, "local_amt", "avg_amt", agg="avg")


TRAILING_AVERAGE_SQL = f"""
SELECT rec_id, period, func_id, country_cd, local_amt,
       {_frame_sql("AVG(local_amt)", "avg_amt")}
FROM amounts
"""


def trailing_multi_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums over the trailing 3, 5 and 13 rows and the count of amounts in the
    5-row frame, computed in one pass over the series.
    """
    df = amounts(spark, data_dir).select("rec_id", "func_id", "country_cd", "period", "local_amt")
    amt = F.col("local_amt")
    framed = rolling.trailing_rows(
        df,
        SERIES_KEYS,
        SERIES_ORDER,
        {"sum_3": (F.sum(amt), 2), "sum_5": (F.sum(amt), 4), "sum_13": (F.sum(amt), 12), "n_5": (F.count(amt), 4)},
    )
    return framed.select("rec_id", "func_id", "country_cd", "period", "sum_3", "sum_5", "sum_13", "n_5")


TRAILING_MULTI_WIDTH_SQL = f"""
SELECT rec_id, func_id, country_cd, period,
       {_frame_sql("SUM(local_amt)", "sum_3", 2)},
       {_frame_sql("SUM(local_amt)", "sum_5", 4)},
       {_frame_sql("SUM(local_amt)", "sum_13", 12)},
       {_frame_sql("COUNT(local_amt)", "n_5", 4)}
FROM amounts
"""


def calendar_day_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with ``range_amt``: the sum over its series' rows dated from four
    days before its period up to that period, tied periods included.
    """
    df = amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5])
    return rolling.trailing_range(df, SERIES_KEYS, day_index("period"), "local_amt", "range_amt")


CALENDAR_DAY_SUM_SQL = """
SELECT rec_id, period, func_id, country_cd, local_amt,
       SUM(local_amt) OVER (PARTITION BY func_id, country_cd ORDER BY period NULLS FIRST
                            RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW) AS range_amt
FROM amounts
"""


def calendar_month_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with ``range_amt``: the sum over its series' rows whose period lies in
    the same calendar month or one of the four months before.
    """
    df = amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5])
    return rolling.trailing_range(df, SERIES_KEYS, month_index("period"), "local_amt", "range_amt")


CALENDAR_MONTH_SUM_SQL = """
SELECT rec_id, period, func_id, country_cd, local_amt,
       SUM(local_amt) OVER (PARTITION BY func_id, country_cd
                            ORDER BY year(period) * 12 + month(period) NULLS FIRST
                            RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS range_amt
FROM amounts
"""


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (series, period), then the sum over each period group and the
    four groups before it.
    """
    df = amounts(spark, data_dir).select(*SERIES_KEYS, "period", "local_amt")
    out = rolling.rolling_period_totals(df, SERIES_KEYS, "period", "local_amt")
    return out.select("func_id", "country_cd", "period", "n_rows", "period_amt", "rolling_amt")


PERIOD_TOTALS_SQL = """
WITH g AS (
  SELECT func_id, country_cd, period, COUNT(*) AS n_rows, SUM(local_amt) AS period_amt
  FROM amounts GROUP BY func_id, country_cd, period)
SELECT func_id, country_cd, period, n_rows, period_amt,
       SUM(period_amt) OVER (PARTITION BY func_id, country_cd ORDER BY period NULLS FIRST
                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_amt
FROM g
"""


def latest_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current trailing five-row total of every series: rec_id, period and
    rolling_amt of its last row, with the number of rows of the series.  Only the
    last rows of each series are framed.
    """
    df = amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5])
    out = rolling.latest_trailing(df, SERIES_KEYS, SERIES_ORDER, "local_amt", "rolling_amt")
    return out.select("func_id", "country_cd", "rec_id", "period", "rolling_amt", "n_rows")


LATEST_TRAILING_SQL = f"""
WITH f AS (
  SELECT func_id, country_cd, rec_id, period,
         {_frame_sql("SUM(local_amt)", "rolling_amt")},
         COUNT(*) OVER (PARTITION BY func_id, country_cd) AS n_rows,
         ROW_NUMBER() OVER (PARTITION BY func_id, country_cd
                            ORDER BY period DESC NULLS LAST, rec_id DESC) AS back
  FROM amounts)
SELECT func_id, country_cd, rec_id, period, rolling_amt, n_rows FROM f WHERE back = 1
"""


def in_series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All amounts rows in one global order: func_id, country_cd, period, rec_id."""
    return rolling.series_ordered(amounts(spark, data_dir), SERIES_KEYS, SERIES_ORDER)


IN_SERIES_ORDER_SQL = """
SELECT * FROM amounts
ORDER BY func_id NULLS FIRST, country_cd NULLS FIRST, period NULLS FIRST, rec_id
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 amounts rows in series order."""
    return rolling.series_head(amounts(spark, data_dir), SERIES_KEYS, SERIES_ORDER, 100)


PREVIEW_SQL = IN_SERIES_ORDER_SQL + "LIMIT 100\n"


def publish_view(df: DataFrame, name: str = VIEW_NAME) -> str:
    """Publish ``df`` under an application-wide view name, replacing an earlier one.

    Returns the qualified name other sessions of the application query.
    """
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def shared_view_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish amounts application-wide, then select it through SQL in a second session."""
    name = publish_view(amounts(spark, data_dir))
    return spark.newSession().sql(f"SELECT * FROM {name}")


SHARED_VIEW_SQL = "SELECT * FROM amounts"


_ORDERED = "ORDER BY func_id NULLS FIRST, country_cd NULLS FIRST, period NULLS FIRST, rec_id"


def trailing_sum_in_sql(
    spark: SparkSession, data_dir: str, policy: rolling.HotSeriesPolicy | None = rolling.DEFAULT_POLICY
) -> DataFrame:
    """The trailing five-row sum written in SQL over the published view, returned
    in series order.  Hot series (see :class:`rolling.HotSeriesPolicy`) are framed
    by segments in the SQL text itself, so no task holds a whole hot series.
    """
    name = publish_view(amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5]))
    framed = rolling.trailing_sum_sql(spark, name, SERIES_KEYS, SERIES_ORDER, "local_amt", "rolling_amt",
                                      policy=policy)
    return framed.orderBy(*[F.col(c).asc_nulls_first() for c in (*SERIES_KEYS, *SERIES_ORDER)])


TRAILING_SUM_IN_SQL_SQL = TRAILING_SUM_SQL + (
    "ORDER BY func_id NULLS FIRST, country_cd NULLS FIRST, period NULLS FIRST, rec_id\n"
)


def series_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, span, ties and calendar-month gaps of every series."""
    return profile.series_profile(amounts(spark, data_dir), SERIES_KEYS, "period")


SERIES_SHAPE_SQL = """
WITH s AS (
  SELECT func_id, country_cd, COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE period IS NULL) AS n_null_period,
         COUNT(DISTINCT period) AS n_periods, MIN(period) AS first_period, MAX(period) AS last_period
  FROM amounts GROUP BY func_id, country_cd),
d AS (SELECT DISTINCT func_id, country_cd, period FROM amounts WHERE period IS NOT NULL),
g AS (
  SELECT func_id, country_cd,
         year(period) * 12 + month(period)
           - LAG(year(period) * 12 + month(period)) OVER (PARTITION BY func_id, country_cd ORDER BY period) AS step
  FROM d)
SELECT s.func_id, s.country_cd, n_rows, n_null_period, n_periods, first_period, last_period,
       n_rows - n_null_period - n_periods AS n_tied_rows,
       (SELECT COUNT(*) FROM g WHERE g.func_id IS NOT DISTINCT FROM s.func_id
          AND g.country_cd IS NOT DISTINCT FROM s.country_cd AND g.step > 1) AS n_gap_periods
FROM s
"""


def hot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series holding at least 1 % of amounts rows, with their estimated share."""
    return profile.hot_series_shares(amounts(spark, data_dir), SERIES_KEYS, min_share=0.01)


AS_OF = "2025-01-01 00:00:00"


def load_time(text: str):
    """A wall-clock load time literal, compared without any time-zone shift."""
    return F.lit(text).cast("timestamp_ntz")


def trailing_sum_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Trailing five-row totals as they stood at ``as_of``: only rows loaded strictly
    before it appear or count in any frame.
    """
    df = amounts(spark, data_dir).where(F.col("loaded_at") < load_time(as_of))
    df = df.select(*AMOUNT_COLUMNS[:5])
    return rolling.rolling_rows(df, SERIES_KEYS, SERIES_ORDER, "local_amt", "rolling_amt")


TRAILING_SUM_AS_OF_SQL = f"""
SELECT rec_id, period, func_id, country_cd, local_amt,
       {_frame_sql("SUM(local_amt)", "rolling_amt")}
FROM amounts WHERE loaded_at < TIMESTAMP '2025-01-01 00:00:00'
"""


RESTATEMENT_CUTOFF = "2026-01-01 00:00:00"


def restated_rows(spark: SparkSession, data_dir: str, cutoff: str = RESTATEMENT_CUTOFF) -> DataFrame:
    """Rows loaded before ``cutoff`` whose trailing five-row frame was changed by rows
    loaded later, with the frame total before and after.
    """
    df = amounts(spark, data_dir).select(*AMOUNT_COLUMNS)
    early = F.col("loaded_at") < load_time(cutoff)
    out = incremental.restated_frames(df, SERIES_KEYS, SERIES_ORDER, "local_amt", early)
    return out.select("rec_id", "func_id", "country_cd", "period", "before_amt", "after_amt")


_WINDOW = "PARTITION BY func_id, country_cd ORDER BY period NULLS FIRST, rec_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW"
RESTATED_ROWS_SQL = f"""
WITH e AS (SELECT rec_id, func_id, country_cd, period, SUM(local_amt) OVER w AS before_amt,
                  list_sort(list(rec_id) OVER w) AS ids
           FROM amounts WHERE loaded_at < TIMESTAMP '2026-01-01 00:00:00' WINDOW w AS ({_WINDOW})),
f AS (SELECT rec_id, SUM(local_amt) OVER w AS after_amt, list_sort(list(rec_id) OVER w) AS ids
      FROM amounts WINDOW w AS ({_WINDOW}))
SELECT e.rec_id, func_id, country_cd, period, before_amt, after_amt
FROM e JOIN f ON e.rec_id = f.rec_id WHERE e.ids <> f.ids
"""


def incremental_trailing_sum(
    spark: SparkSession, data_dir: str, cutoff: str = RESTATEMENT_CUTOFF, buckets: int = 4
) -> DataFrame:
    """Maintain a trailing-total table in two loads and return it after the second.

    Load one writes the table for rows loaded before ``cutoff``; load two adds all
    later rows, many of them late for earlier periods, and recomputes only the
    frames from each touched series' earliest new row onward.  The table then
    equals a computation over all rows.
    """
    path = scratch_dir(spark, "trailing")
    rows = amounts(spark, data_dir)
    cols = list(AMOUNT_COLUMNS[:5])

    def frame(df: DataFrame) -> DataFrame:
        return rolling.rolling_rows(df, SERIES_KEYS, SERIES_ORDER, "local_amt", "rolling_amt")

    for load in (F.col("loaded_at") < load_time(cutoff), F.col("loaded_at") >= load_time(cutoff)):
        incremental.refresh(spark, path, rows.where(load).select(*cols), frame, SERIES_KEYS, SERIES_ORDER,
                            buckets=buckets)
    return spark.read.parquet(path).select(*cols, "rolling_amt")


INCREMENTAL_TRAILING_SUM_SQL = TRAILING_SUM_SQL


def first_deliveries(df: DataFrame) -> DataFrame:
    """Rows with re-delivered copies removed: among rows equal in period, series
    keys and amount, the earliest loaded one (then lowest rec_id) stays.  A missing
    amount tells nothing about being a copy, so those rows all stay.  Groups are keyed by period as well, so no group is a whole series.
    """
    copy = ["func_id", "country_cd", "period", "local_amt"]
    first = F.row_number().over(Window.partitionBy(*copy).orderBy("loaded_at", "rec_id"))
    return df.withColumn("_copy", first).where((F.col("_copy") == 1) | F.col("local_amt").isNull()).drop("_copy")


def trailing_sum_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-row totals over amounts with re-delivered copies counted once."""
    df = first_deliveries(amounts(spark, data_dir).select(*AMOUNT_COLUMNS)).select(*AMOUNT_COLUMNS[:5])
    return rolling.rolling_rows(df, SERIES_KEYS, SERIES_ORDER, "local_amt", "rolling_amt")


TRAILING_SUM_FIRST_DELIVERIES_SQL = f"""
WITH f AS (
  SELECT * FROM amounts
  QUALIFY row_number() OVER (PARTITION BY func_id, country_cd, period, local_amt ORDER BY loaded_at, rec_id) = 1
          OR local_amt IS NULL)
SELECT rec_id, period, func_id, country_cd, local_amt,
       {_frame_sql("SUM(local_amt)", "rolling_amt")}
FROM f
"""


def latest_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount point once, with its first-loaded amount and the corrected one.

    ``amount_revisions`` links later deliveries to the point they repeat.  One whose amount
    is missing or the same is a copy; of the others the latest loaded (then highest rec_id)
    gives ``latest_amt``.  Points without any keep their first amount.
    """
    rows = amounts(spark, data_dir).select(*AMOUNT_COLUMNS)
    links = read_table(spark, data_dir, "amount_revisions").select("rec_id", "first_rec_id").distinct()
    points = rows.join(links, "rec_id", "left_anti").select(
        "rec_id", "func_id", "country_cd", "period", F.col("local_amt").alias("first_amt")
    )
    revised = rows.where(F.col("local_amt").isNotNull()).join(links, "rec_id")
    restated = (
        revised.select(F.col("first_rec_id"), F.struct("loaded_at", "rec_id", "local_amt").alias("revision"))
        .join(points.select(F.col("rec_id").alias("first_rec_id"), "first_amt"), "first_rec_id")
        .where(~F.col("revision.local_amt").eqNullSafe(F.col("first_amt")))
        .groupBy(F.col("first_rec_id").alias("rec_id"))
        .agg(F.max("revision")["local_amt"].alias("restated_amt"))
    )
    latest = F.coalesce("restated_amt", "first_amt").alias("latest_amt")
    return points.join(restated, "rec_id", "left").select(*points.columns, latest)


LATEST_RESTATEMENT_SQL = """
WITH p AS (SELECT * FROM amounts WHERE rec_id NOT IN (SELECT rec_id FROM amount_revisions WHERE rec_id IS NOT NULL)),
r AS (
  SELECT p.rec_id, a.local_amt,
         row_number() OVER (PARTITION BY p.rec_id ORDER BY a.loaded_at DESC NULLS LAST, a.rec_id DESC) AS back
  FROM p JOIN amount_revisions v ON v.first_rec_id = p.rec_id JOIN amounts a ON a.rec_id = v.rec_id
  WHERE a.local_amt IS NOT NULL AND a.local_amt IS DISTINCT FROM p.local_amt)
SELECT p.rec_id, func_id, country_cd, period, p.local_amt AS first_amt, coalesce(r.local_amt, p.local_amt) AS latest_amt
FROM p LEFT JOIN r ON r.rec_id = p.rec_id AND r.back = 1
"""


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, NULL amounts, re-delivered copies, restatements and late loads."""
    df = amounts(spark, data_dir).select(*AMOUNT_COLUMNS)
    return profile.series_quality(df, SERIES_KEYS, "period", "local_amt", "loaded_at")


DELIVERY_QUALITY_SQL = """
WITH g1 AS (
  SELECT func_id, country_cd, period, local_amt, count(*) AS n,
         count(*) FILTER (WHERE date_diff('day', period, CAST(loaded_at AS DATE)) > 30) AS late
  FROM amounts GROUP BY func_id, country_cd, period, local_amt),
g2 AS (
  SELECT func_id, country_cd, period, sum(n) AS n, sum(CASE WHEN local_amt IS NULL THEN 0 ELSE n - 1 END) AS copies, count(local_amt) AS amounts,
         sum(CASE WHEN local_amt IS NULL THEN n ELSE 0 END) AS null_amt, sum(late) AS late
  FROM g1 GROUP BY func_id, country_cd, period)
SELECT func_id, country_cd, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(null_amt) AS BIGINT) AS n_null_amount,
       CAST(sum(copies) AS BIGINT) AS n_redelivered,
       CAST(sum(CASE WHEN period IS NOT NULL THEN greatest(amounts - 1, 0) ELSE 0 END) AS BIGINT) AS n_extra_amounts,
       CAST(sum(late) AS BIGINT) AS n_late
FROM g2 GROUP BY func_id, country_cd
"""
