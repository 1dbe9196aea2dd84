"""Quantiles and distinct counts of series over several months, from one stored summary for each series and month.

A summary holds the number of amounts, a quantile sketch and a distinct-count sketch.  Summaries merge, so late
rows are summed up alone and joined to the summaries of their own months, and a frame of months needs no amounts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_catalog.functions.periods import month_index
from series_catalog.session import freeze
from series_catalog.sources.tables import read_if_present

MONTH = "month_no"
RANK_PRECISION = 1000  # a rank is off by about 0.1 % (standard deviation), by 1 % practically never
DISTINCT_PRECISION = 14  # 2^14 registers: 0.8 % (standard deviation)


def month_summaries(rows: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """One summary for each series and month; rows without period or value take no part."""
    usable = rows.where(F.col(period).isNotNull() & F.col(value).isNotNull())
    same_zero = F.col(value) + F.lit(0.0)
    return usable.groupBy(*keys, month_index(period).alias(MONTH)).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double(value, F.lit(RANK_PRECISION)).alias("ranks"),
        F.hll_sketch_agg(F.xxhash64(same_zero), F.lit(DISTINCT_PRECISION)).alias("kinds"),
    )


def merged_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    return summaries.groupBy(*by).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("ranks", F.lit(RANK_PRECISION)).alias("ranks"), F.hll_union_agg("kinds").alias("kinds")
    )


def add_rows(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], period: str, value: str) -> None:
    """Add ``rows`` to the summaries at ``path`` (created on first use); only those of the rows' own months are written.

    Rows must not be added twice: a summary cannot tell them apart.
    """
    new = freeze(month_summaries(rows, keys, period, value))
    current = read_if_present(spark, path)
    if current is not None:
        months = [row[0] for row in new.select(MONTH).distinct().collect()]  # bounded by the calendar
        stored = current.where(F.col(MONTH).isin(months)).select(new.columns)
        new = freeze(merged_summaries(stored.unionByName(new), [*keys, MONTH]))
    new.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def frame_statistics(summaries: DataFrame, keys: Sequence[str], preceding: int = 4) -> DataFrame:
    """Number, median, 95th percentile and distinct number of amounts in each month and the ``preceding`` months before it.

    One row for each series and month with a summary.  Each summary is sent to the months whose frames hold it.
    """
    sent = summaries.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(preceding)))).withColumn(MONTH, F.col(MONTH) + F.col("_ahead"))
    own = summaries.select(*[F.col(key).alias(f"_own_{key}") for key in [*keys, MONTH]])
    real = [F.col(key).eqNullSafe(F.col(f"_own_{key}")) for key in [*keys, MONTH]]
    framed = merged_summaries(sent.join(own, real, "left_semi"), [*keys, MONTH])
    return framed.select(
        *keys,
        F.make_date(F.floor((F.col(MONTH) - 1) / 12).cast("int"), F.pmod(F.col(MONTH) - 1, F.lit(12)) + 1, F.lit(1)).alias("month"),
        F.col("n").alias("n_amounts"),
        F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)).alias("median_amt"),
        F.kll_sketch_get_quantile_double("ranks", F.lit(0.95)).alias("p95_amt"),
        F.hll_sketch_estimate("kinds").alias("n_distinct"),
    )
