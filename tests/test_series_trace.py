"""Running totals, source files of amounts and re-sent files."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_frame
from series_catalog.operators import resent, sketches
from series_catalog.operators.rolling import HotSeriesPolicy
from series_catalog.plans import series_trace as T
from series_catalog.session import scratch_dir

SMALL = HotSeriesPolicy(min_rows=300, segment_rows=100)
CASES = [(T.running_total, T.RUNNING_TOTAL_SQL), (T.source_files, T.SOURCE_FILES_SQL), (T.resent_files, T.RESENT_FILES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["running", "source", "resent"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d).toPandas(), duckdb_frame(sql, d, ["amounts", "series_lines"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [T.running_total, T.source_files])
def test_hot_series_are_scanned_by_segment(spark, data_root, folder, job):
    d = f"{data_root}/{folder}"
    split, plain = job(spark, d, SMALL), job(spark, d)
    assert "_segment" in split._jdf.queryExecution().analyzed().toString()
    assert split.count() == plain.count() and split.exceptAll(plain).isEmpty()


def test_source_is_the_last_arrival_before_loading(spark, tmp_path):
    # Made-up deliveries: two arrive together, one at the very time of loading, one names another series.
    header = "period;func_id;country_cd;local_amt"
    at = {"a": 1, "b": 5, "c": 5, "d": 9, "e": 9}
    lines = [(name, no, text, day) for name, day in at.items() for no, text in ((1, header), (2, f"20200101;{8 if name == 'e' else 7};1;2"))]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(lines)], "line_id long, file_name string, line_no int, line string, day int")
    frame.withColumn("arrived_at", F.timestamp_seconds("day")).drop("day").write.parquet(f"{tmp_path}/series_lines.parquet")
    rows = spark.createDataFrame([(i, None, 7 if i < 20 else None, 1, 1.0, i % 20) for i in (0, 1, 4, 5, 8, 9, 11, 29)], "rec_id long, period date, func_id int, country_cd int, local_amt double, day int")
    rows.withColumn("loaded_at", F.timestamp_seconds("day")).drop("day").write.parquet(f"{tmp_path}/amounts.parquet")
    found = {row.rec_id: row.file_name for row in T.source_files(spark, str(tmp_path)).collect()}
    assert found == {0: None, 1: "a", 4: "a", 5: "c", 8: "c", 9: "d", 11: "d", 29: None}


def test_files_that_share_a_fingerprint_by_chance_are_told_apart(spark):
    # Made-up files; the constant fingerprint puts all of one length into one group.
    contents = {"a": "xy", "b": "xz", "c": "xy", "d": "xz", "e": "x", "f": "x", "g": "yx", "h": "xz", "i": "XY", "j": "xyz"}
    lines = [(name, no, line, ord(name)) for name, text in contents.items() for no, line in enumerate(text, 1)]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string, arrived_at int").repartition(7)
    expected = {("c", "a"), ("d", "b"), ("h", "b")}
    for fingerprint in (None, F.lit(1)):
        found = resent.resent_files(frame, fingerprint).collect()
        assert {(row.file_name, row.original_file) for row in found} == expected and len(found) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_keep_to_their_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    found = T.five_month_quantiles(spark, d).toPandas()
    exact = duckdb_frame(
        """WITH r AS (SELECT func_id, country_cd, date_trunc('month', period) AS month, local_amt FROM amounts
                      WHERE period IS NOT NULL AND local_amt IS NOT NULL),
                m AS (SELECT DISTINCT func_id, country_cd, month FROM r)
           SELECT m.*, list(local_amt) AS amounts FROM m JOIN r ON r.func_id IS NOT DISTINCT FROM m.func_id
             AND r.country_cd IS NOT DISTINCT FROM m.country_cd AND r.month BETWEEN m.month - INTERVAL 4 MONTH AND m.month
           GROUP BY ALL""", d, ["amounts"])
    def series(row):
        return tuple(None if pd.isna(x) else int(x) for x in (row.func_id, row.country_cd)), str(row.month)[:10]

    frames = {series(row): row.amounts for row in exact.itertuples()}
    assert len(found) == len(frames)
    for row in found.itertuples():
        amounts = frames[series(row)]
        n = len(amounts)
        assert row.n_amounts == n and row.median_amt in amounts and row.p95_amt in amounts
        assert sum(amounts < row.median_amt) <= 0.51 * n and sum(amounts > row.median_amt) <= 0.51 * n
        assert sum(amounts < row.p95_amt) <= 0.96 * n and sum(amounts > row.p95_amt) <= 0.06 * n
        assert abs(row.n_distinct - len(set(amounts))) <= max(1, 0.05 * len(set(amounts)))


def test_late_rows_change_only_their_months(spark):
    rows = spark.range(4000).selectExpr("cast(id % 3 as int) k", "make_date(2020, cast(1 + id % 12 as int), 5) p", "cast(id as double) v")
    path = scratch_dir(spark, "months")
    sketches.add_rows(spark, path, rows, ["k"], "p", "v")
    before = {row.month_no: row.n for row in spark.read.parquet(path).groupBy("month_no").agg(F.sum("n").alias("n")).collect()}
    files = set(spark.read.parquet(path).inputFiles())
    sketches.add_rows(spark, path, rows.where("month(p) = 3"), ["k"], "p", "v")
    after = {row.month_no: row.n for row in spark.read.parquet(path).groupBy("month_no").agg(F.sum("n").alias("n")).collect()}
    assert after == {month: n * (2 if month % 12 == 3 else 1) for month, n in before.items()}
    march = 2020 * 12 + 3
    assert {name.split("month_no=")[1][:5] for name in files ^ set(spark.read.parquet(path).inputFiles())} == {str(march)}
