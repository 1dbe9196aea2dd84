"""The catalog job against a live catalog built by the test (all names made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from series_catalog.session import scratch_database
from series_catalog.sources.catalog import DescribeError, crawl_catalog, describe_tables


@pytest.fixture()
def shop(spark):
    with scratch_database(spark, "shop") as (db, folder):
        with scratch_database(spark, "empty"):
            q = f"`{db}`"
            spark.sql(f"""CREATE TABLE {q}.sales (id INT COMMENT 'it''s', `Type` VARCHAR(9),
                          `order date` DATE, attrs STRUCT<a: INT, b: STRING>, dt STRING)
                          USING parquet PARTITIONED BY (dt)
                          TBLPROPERTIES ('note' = 'a ''quoted'' value')""")
            spark.sql(f"CREATE TABLE {q}.clustered (k INT, v STRING) USING parquet CLUSTER BY (k)")
            spark.sql(f"CREATE TABLE {q}.defaulted (k INT, provider_id STRING DEFAULT 'x') USING parquet")
            spark.sql(f"CREATE VIEW {q}.sales_view AS SELECT id, dt FROM {q}.sales")
            spark.range(1).createOrReplaceTempView("tmp_shop_view")
            try:
                yield db, folder
            finally:
                spark.catalog.dropTempView("tmp_shop_view")


def test_crawl_skips_temporary_views_and_filters_first(spark, shop):
    db, _ = shop
    staged = crawl_catalog(spark, database=db, initials=["s"])
    names = {r.table_name for r in staged.column_lists.collect()}
    assert names == {"sales", "sales_view"}
    everything = crawl_catalog(spark, database=db)
    assert everything.entries.where(F.col("is_temporary") & (F.col("table_name") == "tmp_shop_view")).count() == 1
    assert "tmp_shop_view" not in {r.table_name for r in everything.column_lists.collect()}
    lines = staged.lines.where(F.col("table_name") == "sales").orderBy("row_pos").collect()
    assert [r.row_pos for r in lines] == list(range(len(lines)))


def test_a_table_that_cannot_be_described_names_itself(spark, shop):
    db, _ = shop
    listing = spark.createDataFrame([(db, "no_such_table", False)], "owner string, table_name string, is_temporary boolean")
    with pytest.raises(DescribeError, match="no_such_table"):
        describe_tables(spark, listing)
