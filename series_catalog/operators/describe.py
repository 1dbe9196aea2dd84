"""Interpretation of DESCRIBE FORMATTED listings landed as rows.

Input rows: ``owner, table_name, row_pos, col_name, data_type, comment`` (other
columns are carried along).  A listing starts with one line per column, then
optional sections.  A *marker* is a line whose ``col_name`` starts with ``#`` and
whose ``data_type`` is empty; every line belongs to the section of the last
marker at or before it, or to the leading column block when there is none.
Lines are classified by section, never by name, so a column called ``Type`` or
``Location`` can never pass for a table attribute.

All steps are keyed by table.  Selecting tables, labelling and de-duplication
share one hash exchange by table; a listing is bounded by the width of its
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_catalog.functions.labels import ATTRIBUTE_RULES, MISSING, rule_flags

TABLE_KEY = ("owner", "table_name")
DETAILED = "# Detailed Table Information"
PARTITIONS = "# Partition Information"
SUBHEADER = "# col_name"
LINE_COLUMNS = ("owner", "table_name", "row_pos", "col_name", "data_type", "comment")
LINES_PER_TASK = 1 << 17  # up to so many, listings are left as they are
MOST_LINES = 1 << 17  # for a task on average, where listings are dealt out


def is_marker(col_name: Column | str = "col_name", data_type: Column | str = "data_type") -> Column:
    c = F.col(col_name) if isinstance(col_name, str) else col_name
    d = F.col(data_type) if isinstance(data_type, str) else data_type
    return c.startswith("#") & (d == "")


def dealt_by_table(lines: DataFrame, *others: DataFrame) -> tuple[DataFrame, ...]:
    """``lines`` dealt out by table to tasks of at most about ``MOST_LINES``, and ``others``, to be joined with them, alike.

    Few lines are left as they are.  Listings repeat the same words, so they shuffle as a small part of what they take in
    memory; where Spark merges partitions by shuffled bytes, a task sorts millions of lines.  So all of the session's shuffle
    partitions are kept, and more are made where these would be too long.  Joins by table keep partitions dealt out here
    if both sides are; else Spark may deal the lines anew, like a side that was aggregated before.
    """
    spark = lines.sparkSession
    n_lines = lines.count()
    if n_lines <= LINES_PER_TASK * spark.sparkContext.defaultParallelism:
        return lines, *others
    num_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_lines // MOST_LINES))
    return tuple(rows.repartition(num_tasks, *TABLE_KEY) for rows in (lines, *others))


def labelled_lines(lines: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Distinct listing lines with ``section`` (NULL for the column block) and
    ``is_marker``.  Repeated lines (same table and ``row_pos``) count once.

    Only lines of ``tables``, if given, which has each table once.
    """
    lines, *wanted = dealt_by_table(lines, *([] if tables is None else [tables.select(*TABLE_KEY)]))
    for keys in wanted:  # an inner join, as Spark would move a semi join before the dealing and shuffle twice
        lines = lines.join(keys.hint("merge"), list(TABLE_KEY), "inner")
    by_table = Window.partitionBy(*TABLE_KEY).orderBy("row_pos")
    upto = by_table.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marker = is_marker()
    labelled = lines.withColumn("is_marker", marker).withColumn(
        "section", F.last(F.when(marker, F.col("col_name")), ignorenulls=True).over(upto)
    )
    first_copy = F.row_number().over(Window.partitionBy(*TABLE_KEY, "row_pos").orderBy("row_pos"))
    return labelled.withColumn("_copy", first_copy).where(F.col("_copy") == 1).drop("_copy")


def leading_block(lines: DataFrame) -> DataFrame:
    """Lines before the first marker of their table; a column whose own name starts with ``#`` stays in."""
    first_marker = F.min(F.when(is_marker(), F.col("row_pos"))).over(Window.partitionBy(*TABLE_KEY))
    return lines.withColumn("_first_marker", first_marker).where(
        F.col("_first_marker").isNull() | (F.col("row_pos") < F.col("_first_marker"))
    ).drop("_first_marker")


def attribute_lines(labelled: DataFrame) -> DataFrame:
    """Attribute lines: non-marker lines with a non-empty label in the
    ``# Detailed Table Information`` section.
    """
    return labelled.where(
        (F.col("section") == DETAILED) & ~F.col("is_marker") & (F.col("col_name") != "")
    ).select(*LINE_COLUMNS)


def label_flags(labelled: DataFrame) -> DataFrame:
    """Attribute lines with one boolean per attribute rule."""
    attrs = attribute_lines(labelled)
    return attrs.select(*TABLE_KEY, "row_pos", "col_name", *[
        v.alias(k) for k, v in rule_flags("col_name").items()
    ])


def table_attributes(labelled: DataFrame) -> DataFrame:
    """One row per table with attribute lines: for each rule the ``data_type`` of
    the lowest-``row_pos`` matching line, else ``'NA'``.

    One aggregate: partial minima of ``(row_pos, data_type)`` per rule.
    """
    flags = rule_flags("col_name")
    attrs = attribute_lines(labelled)
    aggs = [
        F.min(F.when(flags[flag], F.struct("row_pos", "data_type"))).alias(out)
        for out, flag, _, _ in ATTRIBUTE_RULES
    ]
    g = attrs.groupBy(*TABLE_KEY).agg(*aggs)
    return g.select(
        *TABLE_KEY,
        *[F.coalesce(F.col(out)["data_type"], F.lit(MISSING)).alias(out) for out, _, _, _ in ATTRIBUTE_RULES],
    )


def ordinals(column_lists: DataFrame) -> DataFrame:
    """One row per element of ``names``: owner, table_name, column_name and its
    1-based ``column_order_id``.  Positions come from the array itself, so they
    are exactly 1..n however the input is split.
    """
    return column_lists.select(
        *TABLE_KEY, F.posexplode("names").alias("_pos", "column_name")
    ).select(*TABLE_KEY, "column_name", (F.col("_pos") + 1).cast("int").alias("column_order_id"))


def column_lines(labelled: DataFrame, column_lists: DataFrame) -> DataFrame:
    """Lines of the column block and of ``# Partition Information`` (markers and
    ``# col_name`` sub-headers excluded) whose ``col_name`` equals an element of the
    table's names, with that element's ``column_order_id`` and the ``section``.
    Partition columns therefore give two rows.

    The join is on the table key, which the labelled lines are already
    partitioned by, and the ordinal is the name's position in the table's names
    array, so the lines are not shuffled again.
    """
    lines = labelled.where(
        (F.col("section").isNull() | (F.col("section") == PARTITIONS))
        & ~F.col("is_marker")
        & (F.col("col_name") != SUBHEADER)
    )
    joined = lines.join(column_lists.select(*TABLE_KEY, "names").hint("merge"), list(TABLE_KEY), "inner")
    position = F.array_position(F.col("names"), F.col("col_name")).cast("int")
    return joined.withColumn("column_order_id", position).where(F.col("column_order_id") > 0).select(
        *LINE_COLUMNS, "column_order_id", "section"
    )


def partition_flags(col_lines: DataFrame) -> DataFrame:
    """Collapse column lines equal in (col_name, data_type, comment, ordinal) --
    NULLs equal -- and flag groups seen more than once as partition columns.
    """
    g = col_lines.groupBy(*TABLE_KEY, "col_name", "column_order_id", "data_type", "comment").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("section").isNull()).alias("n_block"),
        F.count_if(F.col("section") == PARTITIONS).alias("n_partition"),
    )
    return g.withColumn("partition_column_ind", F.when(F.col("n_lines") == 1, "N").otherwise("Y"))
