"""Shape statistics of keyed series: sizes, spans, ties, gaps and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_catalog.functions.periods import month_index
from series_catalog.session import freeze


def series_profile(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """One row per series: n_rows, n_null_period, n_periods, first_period,
    last_period, n_tied_rows and n_gap_periods.

    A gap period is a distinct period whose calendar month is more than one month
    after the previous distinct period of the series.  Rows are counted once, per
    (series, period) with partial counts; that table, whose size per series is
    bounded by the calendar, gives everything else.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, period).agg(F.count(F.lit(1)).alias("_n"))
    step = month_index(period) - F.lag(month_index(period)).over(Window.partitionBy(*keys).orderBy(period))
    sizes = counts.withColumn("_gap", F.coalesce(step > 1, F.lit(False))).groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col(period).isNull(), F.col("_n")).otherwise(0)).alias("n_null_period"),
        F.count(period).alias("n_periods"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.count_if("_gap").alias("n_gap_periods"),
    )
    tied = F.col("n_rows") - F.col("n_null_period") - F.col("n_periods")
    return sizes.select(
        *keys, "n_rows", "n_null_period", "n_periods", "first_period", "last_period",
        tied.alias("n_tied_rows"), "n_gap_periods",
    )


def hot_series_shares(df: DataFrame, keys: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Series holding at least ``min_share`` of all rows, with their exact share.

    Rows are counted per series in one pass with map-side partial counts; the total is
    the sum of those counts.
    """
    counts = freeze(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 1
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share >= min_share).select(*keys, share.alias("share"))


def series_quality(
    df: DataFrame, keys: Sequence[str], period: str, value: str, loaded_at: str, late_days: int = 30
) -> DataFrame:
    """Delivery quality of every series: n_rows, n_null_amount, n_redelivered
    (rows repeating an earlier row's period and amount; missing amounts repeat nothing), n_extra_amounts (distinct
    amounts delivered for one period beyond the first: tied points or
    restatements, which the rows alone do not tell apart) and n_late (rows loaded
    more than ``late_days`` days after their period).

    Three chained aggregates -- per (series, period, amount), per (series,
    period), per series -- each with map-side partial aggregation and no join.
    """
    keys = list(keys)
    late = F.datediff(F.to_date(F.col(loaded_at)), F.col(period)) > late_days
    copies = df.groupBy(*keys, period, value).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")
    )
    periods = copies.groupBy(*keys, period).agg(
        F.sum("_n").alias("_n"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_n") - 1).otherwise(0)).alias("_copies"),
        F.count(value).alias("_amounts"),
        F.sum(F.when(F.col(value).isNull(), F.col("_n")).otherwise(0)).alias("_null"),
        F.sum("_late").alias("_late"),
    )
    extra = F.when(F.col(period).isNotNull(), F.greatest(F.col("_amounts") - 1, F.lit(0))).otherwise(0)
    return periods.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.sum("_null").cast("long").alias("n_null_amount"),
        F.sum("_copies").cast("long").alias("n_redelivered"),
        F.sum(extra).cast("long").alias("n_extra_amounts"),
        F.sum("_late").cast("long").alias("n_late"),
    )
