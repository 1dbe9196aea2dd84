"""Catalog inventories: the all_tables and all_table_columns tables and the
reports built on them.

Inputs are three staged frames, however they were obtained (a live crawl or
landed dumps):

* ``entries``      -- owner, table_name, is_temporary (more columns allowed);
* ``column_lists`` -- owner, table_name, names (column names in schema order);
* ``lines``        -- a describe listing per table, see :mod:`.describe`.

Every transform is a set operation over all tables at once (joins and
aggregates keyed by table), so the number of Spark jobs does not grow with the
number of tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_catalog.functions.labels import ATTRIBUTE_RULES, MISSING, rule_flags
from series_catalog.operators import describe
from series_catalog.operators.describe import PARTITIONS, TABLE_KEY

COLUMNLESS_TYPE = "XML"

ALL_TABLES_DDL = (
    "owner STRING, table_name STRING, table_type STRING, table_provider STRING, "
    "table_properties STRING, table_location STRING, table_serde_properties STRING, "
    "table_storage_properties STRING"
)
ALL_TABLE_COLUMNS_DDL = (
    "owner STRING, table_name STRING, column_name STRING, column_order_id INT, "
    "data_type STRING, comment STRING, partition_column_ind VARCHAR(1)"
)
ATTRIBUTE_COLUMNS = tuple(rule[0] for rule in ATTRIBUTE_RULES)
COLUMN_INVENTORY_COLUMNS = (
    "owner", "table_name", "column_name", "column_order_id", "data_type", "comment", "partition_column_ind",
)


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Listing rows with repeated copies removed."""
    return entries.distinct()


def permanent_tables(entries: DataFrame) -> DataFrame:
    """Distinct (owner, table_name) of permanent tables and views; temporary views
    (reported with an empty database) are skipped.
    """
    return entries.where(~F.col("is_temporary")).select(*TABLE_KEY).distinct()


def of_tables(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """The ``rows``, keyed by table, that belong to ``tables``.

    A table listing is many times larger in memory than its files, by whose size Spark would choose to send it
    whole to the driver and every task; this join and the others by table key sort both sides instead.
    """
    return rows.join(tables.hint("merge"), list(TABLE_KEY), "left_semi")


def column_counts(tables: DataFrame, column_lists: DataFrame) -> DataFrame:
    """``n_columns`` per table: the length of its names, 0 without a listing."""
    c = column_lists.select(*TABLE_KEY, F.size("names").cast("long").alias("_n"))
    return tables.join(c.hint("merge"), list(TABLE_KEY), "left").select(
        *TABLE_KEY, F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("n_columns")
    )


def columnless_fallback(counts: DataFrame, columnless_type: str = COLUMNLESS_TYPE) -> DataFrame:
    """all_tables rows for tables without columns: a fixed type label and ``'NA'``."""
    return counts.where(F.col("n_columns") == 0).select(
        *TABLE_KEY,
        F.lit(columnless_type).alias("table_type"),
        *[F.lit(MISSING).alias(c) for c in ATTRIBUTE_COLUMNS[1:]],
    )


def table_inventory(
    tables: DataFrame,
    column_lists: DataFrame,
    labelled: DataFrame,
    columnless_type: str = COLUMNLESS_TYPE,
) -> DataFrame:
    """all_tables: one row per table; six attributes from its listing, ``'NA'`` when
    missing; tables without columns get ``columnless_type`` and ``'NA'``.

    One left join of the column counts with the per-table attributes; the
    columnless rule is a CASE over the count, so each input is read once.
    """
    counts = column_counts(tables, column_lists)
    attrs = describe.table_attributes(labelled)
    joined = counts.join(attrs.hint("merge"), list(TABLE_KEY), "left")
    empty = F.col("n_columns") == 0
    fallback = [F.lit(columnless_type)] + [F.lit(MISSING)] * (len(ATTRIBUTE_COLUMNS) - 1)
    return joined.select(
        *TABLE_KEY,
        *[
            F.when(empty, fb).otherwise(F.coalesce(F.col(c), F.lit(MISSING))).alias(c)
            for c, fb in zip(ATTRIBUTE_COLUMNS, fallback)
        ],
    )


def column_inventory(tables: DataFrame, column_lists: DataFrame, labelled: DataFrame) -> DataFrame:
    """all_table_columns: one row per element of a table's names that matches a
    column-block line; ``partition_column_ind`` is ``'Y'`` when the partition
    section repeats that line (same name, type and comment, NULLs equal).
    Clustering and default-value sections never count.
    """
    lists = of_tables(column_lists, tables)
    lines = describe.column_lines(labelled, lists)
    g = describe.partition_flags(lines).where(F.col("n_block") > 0)
    g = g.withColumnRenamed("col_name", "column_name").withColumn(
        "partition_column_ind", F.when(F.col("n_partition") > 0, "Y").otherwise("N")
    )
    return g.select(*COLUMN_INVENTORY_COLUMNS)


def partition_columns_report(column_inv: DataFrame, counts: DataFrame) -> DataFrame:
    """Partitioned tables with their partition columns in schema order and
    ``n_columns``.  The collected lists are bounded by each table's width.
    """
    parts = column_inv.where(F.col("partition_column_ind") == "Y")
    g = parts.groupBy(*TABLE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("column_order_id", "column_name"))).alias("_p")
    )
    return g.join(counts, list(TABLE_KEY), "inner").select(
        *TABLE_KEY, F.transform("_p", lambda s: s["column_name"]).alias("partition_columns"), "n_columns"
    )


def summary_by_database(
    databases: DataFrame,
    tables: DataFrame,
    column_lists: DataFrame,
    labelled: DataFrame,
) -> DataFrame:
    """Per database: n_tables, n_views, n_external, n_columnless, n_partitioned and
    n_columns.  A table's type is its first attribute line matching ``type``;
    tables without columns count in neither n_views nor n_external.

    One pass over the labelled lines feeds both per-table facts: the type lines
    and the partition-section lines are joined once with their table's names and
    folded by one aggregate per table.
    """
    type_rule = next(r for r in ATTRIBUTE_RULES if r[0] == "table_type")
    is_type = (
        (F.col("section") == describe.DETAILED) & ~F.col("is_marker") & (F.col("col_name") != "")
        & rule_flags("col_name")[type_rule[1]]
    )
    is_part = (F.col("section") == PARTITIONS) & ~F.col("is_marker") & (F.col("col_name") != describe.SUBHEADER)
    wanted = labelled.where(is_type | is_part).select(
        *TABLE_KEY, "row_pos", "col_name", "data_type", is_type.alias("_type"), is_part.alias("_part")
    )
    lists = of_tables(column_lists, tables)
    joined = wanted.join(lists.select(*TABLE_KEY, "names").hint("merge"), list(TABLE_KEY), "left")
    facts = joined.groupBy(*TABLE_KEY).agg(
        F.min(F.when(F.col("_type"), F.struct("row_pos", "data_type")))["data_type"].alias("table_type"),
        F.max(F.col("_part") & F.coalesce(F.array_contains("names", F.col("col_name")), F.lit(False))).alias("_partitioned"),
    )
    counts = column_counts(tables, column_lists)
    t = counts.join(facts.hint("merge"), list(TABLE_KEY), "left")
    has_cols = F.col("n_columns") > 0
    per_db = t.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.count_if(has_cols & (F.col("table_type") == "VIEW")).alias("n_views"),
        F.count_if(has_cols & (F.col("table_type") == "EXTERNAL")).alias("n_external"),
        F.count_if(~has_cols).alias("n_columnless"),
        F.count_if(F.coalesce(F.col("_partitioned"), F.lit(False))).alias("n_partitioned"),
        F.sum("n_columns").alias("n_columns"),
    )
    out = databases.select("owner").distinct().join(per_db, "owner", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "owner",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("n_tables", "n_views", "n_external", "n_columnless", "n_partitioned", "n_columns")],
    )


def column_type_census(column_inv: DataFrame) -> DataFrame:
    """How many columns and distinct tables use each declared type text."""
    return column_inv.groupBy("data_type").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_distinct(*TABLE_KEY).alias("n_tables"),
    )


def widest_tables(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tables with most columns; ties by owner, then table_name (code
    point order).  A top-k, then a rank over those ``n`` rows only.
    """
    order = [F.col("n_columns").desc(), F.col("owner").asc(), F.col("table_name").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *TABLE_KEY, "n_columns"
    )


def column_search(column_lists: DataFrame, term: str) -> DataFrame:
    """Columns whose name, lower-cased without spaces, contains ``term`` (likewise
    normalised), with their 1-based position.
    """
    needle = term.lower().replace(" ", "")
    ords = describe.ordinals(column_lists)
    name = F.replace(F.lower("column_name"), F.lit(" "), F.lit(""))
    return ords.where(F.contains(name, F.lit(needle)))


def tagged_lines(lines: DataFrame, source: str = "describe") -> DataFrame:
    """Listing lines renamed and reordered, each stamped with a constant source tag."""
    return lines.select(
        F.lit(source).alias("source"),
        "owner",
        "table_name",
        F.col("col_name").alias("column_name"),
        "row_pos",
        "data_type",
        "comment",
    )


def filter_database(entries: DataFrame, database: str | None) -> DataFrame:
    """Keep entries of one database, compared exactly; ``None`` or ``'N.A.'`` keeps all."""
    if database is None or database == "N.A.":
        return entries
    return entries.where(F.col("owner") == F.lit(database))


def filter_table_initials(entries: DataFrame, initials: Sequence[str] | None) -> DataFrame:
    """Keep entries whose name's first character is one of ``initials`` (case
    sensitive).  A longer list element never matches; ``None`` or a list starting
    with ``'N.A.'`` keeps all.
    """
    if not initials or initials[0] == "N.A.":
        return entries
    singles = [i for i in initials if len(i) == 1]
    return entries.where(F.substring("table_name", 1, 1).isin(singles))


def filter_table_names(entries: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Keep entries whose full name is listed; ``None`` keeps all."""
    return entries if names is None else entries.where(F.col("table_name").isin(list(names)))


def filter_persistent(entries: DataFrame) -> DataFrame:
    """Drop session temporary views; permanent tables and views stay."""
    return entries.where(~F.col("is_temporary"))
