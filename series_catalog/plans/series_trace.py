"""Jobs that follow amount series from their start: running totals, and the delivered file behind every amount.

* :func:`running_total` -- each row's total since the start of its series and of its year;
* :func:`source_files` -- for each row the latest file that carried its series before it was loaded;
* :func:`resent_files` -- delivered files that repeat an earlier one;
* :func:`five_month_quantiles` -- median, 95th percentile and distinct amounts over five months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_catalog.operators import feed, resent, sketches
from series_catalog.operators.rolling import DEFAULT_POLICY, HotSeriesPolicy
from series_catalog.operators.running import Running, running_values
from series_catalog.plans.amount_series import AMOUNT_COLUMNS, RESTATEMENT_CUTOFF, SERIES_KEYS, SERIES_ORDER, load_time
from series_catalog.session import scratch_dir
from series_catalog.sources.tables import amounts, read_table

EXACT_AMOUNT = "decimal(20,2)"


def running_total(spark: SparkSession, data_dir: str, policy: HotSeriesPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each amounts row with ``total_amt`` and ``year_amt``, the sums since its series and its calendar year began.

    Amounts count as exact decimals of two places.  Rows without a period come first and form a year of their own.
    """
    rows = amounts(spark, data_dir).select(*AMOUNT_COLUMNS[:5])
    rows = rows.withColumn("_exact", F.col("local_amt").cast(EXACT_AMOUNT)).withColumn("_year", F.year("period"))
    values = {"total_amt": Running("sum", F.col("_exact")), "year_amt": Running("sum", F.col("_exact"), ["_year"])}
    summed = running_values(rows, SERIES_KEYS, SERIES_ORDER, values, policy)
    return summed.select(*AMOUNT_COLUMNS[:5], *[F.col(name).cast("double").alias(name) for name in values])


def source_files(spark: SparkSession, data_dir: str, policy: HotSeriesPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each amounts row with the file that carried its series and arrived last at or before ``loaded_at``; NULL if none did.

    A file carries the series of its valid lines.  Of files that arrived together the one with the greatest name
    counts.  Arrivals and rows are put in one order of time, in which every row takes on the last arrival before it;
    no row meets more than one file.
    """
    lines = read_table(spark, data_dir, "series_lines")
    carried = feed.parsed_lines(lines).where("reason IS NULL").select("file_name", *SERIES_KEYS).distinct()
    arrivals = carried.join(lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")), "file_name")
    rows = amounts(spark, data_dir).select("rec_id", *SERIES_KEYS, "loaded_at")
    events = arrivals.select(
        *SERIES_KEYS, F.col("arrived_at").alias("_at"), F.lit(0).alias("_is_row"), F.col("file_name").alias("_place"),
        F.struct("file_name", "arrived_at").alias("_file"),
    ).unionByName(
        rows.select(*SERIES_KEYS, F.col("loaded_at").alias("_at"), F.lit(1).alias("_is_row"), F.lit("").alias("_place"), "rec_id", "loaded_at"),
        allowMissingColumns=True,
    )
    latest = running_values(events, SERIES_KEYS, ["_at", "_is_row", "_place", "rec_id"], {"_latest": Running("last", F.col("_file"))}, policy)
    return latest.where("_is_row = 1").select("rec_id", *SERIES_KEYS, "loaded_at", "_latest.file_name", "_latest.arrived_at")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files with the content of an earlier file, so that their amounts aren't totalled twice."""
    found = resent.resent_files(read_table(spark, data_dir, "series_lines"))
    return found.select("file_name", "original_file", "arrived_at", "n_lines")


def five_month_quantiles(spark: SparkSession, data_dir: str, cutoff: str = RESTATEMENT_CUTOFF) -> DataFrame:
    """Quantiles and distinct amounts of every series over five months, from monthly summaries stored in two loads.

    Rows loaded before ``cutoff`` come first; later ones then change the summaries of their own months alone.
    """
    path = scratch_dir(spark, "summaries")
    rows = amounts(spark, data_dir)
    early = F.col("loaded_at") < load_time(cutoff)
    for load in (early, ~early):
        sketches.add_rows(spark, path, rows.where(load).select(*SERIES_KEYS, "period", "local_amt"), SERIES_KEYS, "period", "local_amt")
    return sketches.frame_statistics(spark.read.parquet(path), SERIES_KEYS)


# The same results in SQL (DuckDB dialect) over amounts and series_lines.
RUNNING_TOTAL_SQL = """
SELECT rec_id, period, func_id, country_cd, local_amt,
       CAST(sum(CAST(local_amt AS DECIMAL(20, 2))) OVER (PARTITION BY func_id, country_cd ORDER BY period NULLS FIRST, rec_id
            ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS total_amt,
       CAST(sum(CAST(local_amt AS DECIMAL(20, 2))) OVER (PARTITION BY func_id, country_cd, year(period) ORDER BY period NULLS FIRST, rec_id
            ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS year_amt
FROM amounts"""
SOURCE_FILES_SQL = r"""
WITH f AS (SELECT file_name, [regexp_replace(regexp_replace(p, '^[ \r]+|[ \r]+$', '', 'g'), '^"(.*)"$', '\1') FOR p IN string_split(line, ';')] AS c
           FROM series_lines WHERE line_no > 1),
v AS (SELECT DISTINCT file_name, TRY_CAST(c[2] AS INTEGER) AS func_id, TRY_CAST(c[3] AS INTEGER) AS country_cd FROM f
      WHERE len(c) = 4 AND regexp_full_match(c[1], '[0-9]{8}') AND try_strptime(c[1], '%Y%m%d') IS NOT NULL
        AND regexp_full_match(c[2], '[+-]?[0-9]+') AND regexp_full_match(c[3], '[+-]?[0-9]+')
        AND regexp_full_match(c[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
a AS (SELECT file_name, min(arrived_at) AS arrived_at FROM series_lines GROUP BY file_name),
s AS (SELECT func_id, country_cd, arrived_at, max(file_name) AS file_name FROM v JOIN a USING (file_name) GROUP BY ALL)
SELECT r.rec_id, r.func_id, r.country_cd, r.loaded_at, s.file_name, s.arrived_at
FROM amounts r ASOF LEFT JOIN s ON r.func_id = s.func_id AND r.country_cd = s.country_cd AND r.loaded_at >= s.arrived_at"""
RESENT_FILES_SQL = """
WITH f AS (SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n_lines, list(line ORDER BY line_no) AS content
           FROM series_lines GROUP BY file_name HAVING count(*) > 1),
r AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file FROM f)
SELECT file_name, original_file, arrived_at, n_lines FROM r WHERE file_name <> original_file"""
