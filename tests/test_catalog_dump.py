"""Catalog inventory jobs over crawl dumps: against SQL on DuckDB, plus goldens on
a small hand-built listing.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_frame
from series_catalog.operators import describe, inventory
from series_catalog.plans import catalog_dump as C

DUMPS = ["catalog_dbs", "catalog_entries", "column_lists", "describe_lines"]
TK = ["owner", "table_name"]
CASES = [
    (C.entries_in_database, C.ENTRIES_IN_DATABASE_SQL, ["table_id"]),
    (C.entries_by_initials, C.ENTRIES_BY_INITIALS_SQL, ["table_id"]),
    (C.persistent_entries, C.PERSISTENT_ENTRIES_SQL, ["table_id"]),
    (C.table_column_counts, C.TABLE_COLUMN_COUNTS_SQL, TK),
    (C.columnless_tables, C.COLUMNLESS_TABLES_SQL, TK),
    (C.column_positions, C.COLUMN_POSITIONS_SQL, [*TK, "column_order_id"]),
    (C.attribute_rows, C.ATTRIBUTE_ROWS_SQL, [*TK, "row_pos"]),
    (C.attribute_label_flags, C.ATTRIBUTE_LABEL_FLAGS_SQL, [*TK, "row_pos"]),
    (C.attributes_per_table, C.ATTRIBUTES_PER_TABLE_SQL, TK),
    (C.column_rows, C.COLUMN_ROWS_SQL, [*TK, "row_pos"]),
    (C.collapsed_column_lines, C.COLLAPSED_COLUMN_LINES_SQL, None),
    (C.tables_inventory, C.TABLES_INVENTORY_SQL, TK),
    (C.columns_inventory, C.COLUMNS_INVENTORY_SQL, [*TK, "column_name"]),
    (C.partitioned_tables, C.PARTITIONED_TABLES_SQL, TK),
    (C.database_summary, C.DATABASE_SUMMARY_SQL, ["owner"]),
    (C.type_census, C.TYPE_CENSUS_SQL, ["data_type"]),
    (C.widest, C.WIDEST_SQL, ["rank"]),
    (C.columns_matching, C.COLUMNS_MATCHING_SQL, [*TK, "column_order_id"]),
    (C.tagged_describe_lines, C.TAGGED_DESCRIBE_LINES_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    data_dir = f"{data_root}/{folder}"
    actual = job(spark, data_dir).toPandas()
    expected = duckdb_frame(sql, data_dir, DUMPS)
    assert_same_rows(actual, expected, key=key)


# A shortened listing of one partitioned table, shop.sales, whose columns are
# id, Type and dt; dt is the partition column.  A second table, shop.bare, has no
# columns and no listing.  All values are made up for the test.
SALES_LINES = [
    (0, "id", "int", "it's"),
    (1, "Type", "varchar(9)", None),
    (2, "dt", "timestamp", None),
    (3, "# Partition Information", "", ""),
    (4, "# col_name", "data_type", "comment"),
    (5, "dt", "timestamp", None),
    (6, "", "", ""),
    (7, "# Detailed Table Information", "", ""),
    (8, "Type", "MANAGED", ""),
    (9, "Provider", "parquet", ""),
    (10, "Table Properties", "[a=b]", ""),
    (11, "Location", "file:/wh/shop.db/sales", ""),
    (12, "Partition Provider", "Catalog", ""),
]


@pytest.fixture(scope="module")
def shop(spark):
    lines = spark.createDataFrame(
        [("shop", "sales", *r) for r in SALES_LINES + SALES_LINES[:3]],
        "owner string, table_name string, row_pos int, col_name string, data_type string, comment string",
    )
    lists = spark.createDataFrame(
        [("shop", "sales", ["id", "Type", "dt"]), ("shop", "bare", [])],
        "owner string, table_name string, names array<string>",
    )
    entries = spark.createDataFrame(
        [("shop", "sales", False), ("shop", "bare", False), ("", "tmp_view", True), ("shop", "sales", False)],
        "owner string, table_name string, is_temporary boolean",
    )
    return entries, lists, lines


def test_shop_table_inventory(shop):
    entries, lists, lines = shop
    tables = inventory.permanent_tables(entries)
    got = inventory.table_inventory(tables, lists, describe.labelled_lines(lines)).orderBy("table_name").collect()
    assert [tuple(r) for r in got] == [
        ("shop", "bare", "XML", "NA", "NA", "NA", "NA", "NA"),
        ("shop", "sales", "MANAGED", "parquet", "[a=b]", "file:/wh/shop.db/sales", "NA", "NA"),
    ]


def test_shop_column_inventory(shop):
    entries, lists, lines = shop
    tables = inventory.permanent_tables(entries)
    got = inventory.column_inventory(tables, lists, describe.labelled_lines(lines)).orderBy("column_order_id").collect()
    assert [tuple(r) for r in got] == [
        ("shop", "sales", "id", 1, "int", "it's", "N"),
        ("shop", "sales", "Type", 2, "varchar(9)", None, "N"),
        ("shop", "sales", "dt", 3, "timestamp", None, "Y"),
    ]


def test_column_named_like_an_attribute_is_not_an_attribute(shop):
    _, _, lines = shop
    attrs = describe.attribute_lines(describe.labelled_lines(lines)).collect()
    assert sorted(r.row_pos for r in attrs) == [8, 9, 10, 11, 12]


def test_filters(spark):
    entries = spark.createDataFrame(
        [Row(owner="core", table_name="fact_a", is_temporary=False),
         Row(owner="Core", table_name="TmpFx_1", is_temporary=False),
         Row(owner="", table_name="tmp_x", is_temporary=True)]
    )
    assert inventory.filter_database(entries, "core").count() == 1
    assert inventory.filter_database(entries, "N.A.").count() == 3
    assert [r.table_name for r in inventory.filter_table_initials(entries, ["T"]).collect()] == ["TmpFx_1"]
    assert inventory.filter_table_initials(entries, ["fact_a"]).count() == 0
    assert inventory.filter_table_initials(entries, ["N.A.", "x"]).count() == 3
    assert inventory.filter_persistent(entries).count() == 2


def _jobs_for(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


@pytest.mark.parametrize("job", [C.tables_inventory, C.columns_inventory], ids=["tables", "columns"])
def test_job_count_does_not_grow_with_the_catalog(spark, data_root, job):
    counts = []
    for folder in ("sf0.001", "sf0.01", "sf0.1"):
        d = f"{data_root}/{folder}"
        counts.append(_jobs_for(spark, f"inv-{job.__name__}-{folder}",
                                lambda: job(spark, d).write.format("noop").mode("overwrite").save()))
    # 45, 450 and 4,500 listed tables: a fixed handful of jobs each time; AQE's
    # runtime choice of join strategy may add or save one.
    assert max(counts) <= 12 and max(counts) - min(counts) <= 1, counts


def test_table_listings_are_never_sent_whole_to_every_task(spark, tmp_path):
    # Made-up catalog; its files are small enough for Spark to broadcast them by their size.
    entries = spark.createDataFrame([("db", "t", False), ("db", "empty", False)], "owner string, table_name string, is_temporary boolean")
    lists = spark.createDataFrame([("db", "t", ["a", "dt", None])], "owner string, table_name string, names array<string>")
    listing = [("a", "int"), ("dt", "date"), ("# Partition Information", ""), ("# col_name", "data_type"), ("dt", "date"), ("# Detailed Table Information", ""), ("Type", "EXTERNAL")]
    lines = spark.createDataFrame([("db", "t", i, name, kind, None) for i, (name, kind) in enumerate(listing)], "owner string, table_name string, row_pos int, col_name string, data_type string, comment string")
    for name, frame in {"entries": entries, "lists": lists, "lines": lines}.items():
        frame.write.parquet(f"{tmp_path}/{name}")
    entries, lists, lines = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("entries", "lists", "lines"))
    tables, labelled = inventory.permanent_tables(entries), describe.labelled_lines(lines)
    found = inventory.summary_by_database(entries.select("owner"), tables, lists, labelled)
    assert [tuple(row) for row in found.collect()] == [("db", 2, 0, 1, 1, 1, 3)]
    for frame in (found, inventory.table_inventory(tables, lists, labelled), inventory.column_inventory(tables, lists, labelled)):
        joins = [line for line in frame._jdf.queryExecution().sparkPlan().toString().split("\n") if "Join" in line and "table_name" in line]
        assert joins and not [line for line in joins if "Broadcast" in line], joins


def test_many_listing_lines_are_spread_over_all_shuffle_partitions(spark, monkeypatch):
    lines = spark.range(6000).selectExpr(
        "concat('shop', id % 3) AS owner", "concat('t', id % 300) AS table_name", "CAST(id DIV 300 AS int) AS row_pos",
        "concat('c', id DIV 300) AS col_name", "'int' AS data_type", "'' AS comment",
    )
    tables = lines.where("table_name < 't2'").select(*TK).distinct()
    whole = describe.labelled_lines(lines, tables)
    monkeypatch.setattr(describe, "LINES_PER_TASK", 200)
    dealt = describe.labelled_lines(lines, tables)
    held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(held) < sum(held) / 3
    assert sum(held) == whole.count() == 20 * tables.count()
    assert dealt.exceptAll(whole).isEmpty()
