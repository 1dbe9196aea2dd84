"""Field rules of delivered series files and the typed CSV reader."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from series_catalog.operators import rolling
from series_catalog.session import scratch_dir
from series_catalog.sources.delimited import read_typed_csv

# Made-up delivered lines covering the field rules.
LINES = [
    ("f.csv", 1, "YM;FUNC_ID;COUNTRY_CD;LOCAL_AMT"),
    ("f.csv", 2, "20240131;7;250;12.50"),
    ("f.csv", 3, " 20240201 ; +7 ;\"250\";1.5E3\r"),
    ("f.csv", 4, "20240230;7;250;1"),
    ("f.csv", 5, "20240201;７;250;1"),
    ("f.csv", 6, "20240201;7;250;12,50"),
    ("f.csv", 7, "20240201;7;250"),
    ("f.csv", 8, "20240201;7;250;1;EUR"),
    ("f.csv", 9, "  \r"),
    ("f.csv", 10, "2024-02-01;7;250;1"),
    ("f.csv", 11, "20240201;99999999999;250;1"),
    ("f.csv", 12, "20240201;7;250;n/a"),
    ("f.csv", 13, "YM;FUNC_ID;COUNTRY_CD;LOCAL_AMT"),
    ("f.csv", 14, "20240201;-7;;.5"),
    ("g.csv", 1, "20240101;1;1;1"),
]


def test_typed_csv_reader_on_a_three_day_sample(spark):
    # Made-up sample: one series on three days.
    root = scratch_dir(spark, "sample").removeprefix("file:")
    os.makedirs(root)
    with open(f"{root}/series.csv", "w") as f:
        f.write("YM;FUNC_ID;COUNTRY_CD;LOCAL_AMT\n20240229;4;276;10.5\n20240301;4;276;-3\n20240304;4;276;2.25")
    df = read_typed_csv(spark, root)
    out = rolling.rolling_rows(df, ["FUNC_ID", "COUNTRY_CD"], ["YearMonth"], "LOCAL_AMT", "t21_rows_amt")
    assert [r.t21_rows_amt for r in out.orderBy("YearMonth").collect()] == [10.5, 7.5, 9.75]
    assert df.where(F.col("YearMonth").isNull()).count() == 0
