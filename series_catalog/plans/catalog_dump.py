"""Catalog inventory jobs over landed crawl dumps.

A crawl lands four tables: ``catalog_dbs`` (databases), ``catalog_entries`` (the
table listing, possibly with repeated rows), ``column_lists`` (column names per
table in schema order) and ``describe_lines`` (DESCRIBE FORMATTED output, one row
per line, possibly landed twice).  The jobs here stage them as the frames the
inventory operators take and return one DataFrame each.

The ``*_SQL`` constants state the same results in SQL over those four tables and
run on DuckDB as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_catalog.operators import describe, inventory
from series_catalog.operators.describe import LINE_COLUMNS, TABLE_KEY
from series_catalog.sources.tables import read_table


@dataclass
class Staged:
    """Crawl dumps staged for the inventory operators."""

    databases: DataFrame
    entries: DataFrame
    column_lists: DataFrame
    lines: DataFrame

    @property
    def tables(self) -> DataFrame:
        return inventory.permanent_tables(self.entries)

    @property
    def labelled(self) -> DataFrame:
        return describe.labelled_lines(self.lines)


def stage_dumps(spark: SparkSession, data_dir: str) -> Staged:
    """Read the dump tables of ``data_dir`` as staged frames."""
    return Staged(
        databases=read_table(spark, data_dir, "catalog_dbs").select("owner"),
        entries=read_table(spark, data_dir, "catalog_entries").select(
            "table_id", "owner", "table_name", "is_temporary"
        ),
        column_lists=read_table(spark, data_dir, "column_lists").select(*TABLE_KEY, "names"),
        lines=read_table(spark, data_dir, "describe_lines").select(*LINE_COLUMNS),
    )


ENTRY_COLUMNS = ("table_id", "owner", "table_name", "is_temporary")


def entries_in_database(spark: SparkSession, data_dir: str, database: str | None = "core_ledger") -> DataFrame:
    """Distinct listing rows of one database (exact name); ``'N.A.'`` keeps all."""
    s = stage_dumps(spark, data_dir)
    return inventory.filter_database(inventory.distinct_entries(s.entries), database)


def entries_by_initials(
    spark: SparkSession, data_dir: str, initials: Sequence[str] = ("f", "s", "T", "z", "fact_order")
) -> DataFrame:
    """Distinct listing rows whose name starts with one of ``initials`` (case sensitive)."""
    s = stage_dumps(spark, data_dir)
    return inventory.filter_table_initials(inventory.distinct_entries(s.entries), list(initials))


def persistent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing rows without session temporary views."""
    s = stage_dumps(spark, data_dir)
    return inventory.filter_persistent(inventory.distinct_entries(s.entries))


def table_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of columns of every permanent table, zero included."""
    s = stage_dumps(spark, data_dir)
    return inventory.column_counts(s.tables, s.column_lists)


def columnless_tables(spark: SparkSession, data_dir: str, columnless_type: str = inventory.COLUMNLESS_TYPE) -> DataFrame:
    """all_tables rows of the permanent tables without columns."""
    s = stage_dumps(spark, data_dir)
    return inventory.columnless_fallback(inventory.column_counts(s.tables, s.column_lists), columnless_type)


def column_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed column with its 1-based position in its table."""
    return describe.ordinals(stage_dumps(spark, data_dir).column_lists)


def attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table-attribute lines of every listing, told apart by section."""
    return describe.attribute_lines(stage_dumps(spark, data_dir).labelled)


def attribute_label_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute lines flagged by the six label rules."""
    return describe.label_flags(stage_dumps(spark, data_dir).labelled)


def attributes_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of six attributes per table with attribute lines."""
    return describe.table_attributes(stage_dumps(spark, data_dir).labelled)


def column_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines that describe real columns, with their ordinals; partition
    columns appear once per section.
    """
    s = stage_dumps(spark, data_dir)
    return describe.column_lines(s.labelled, s.column_lists).drop("section")


def collapsed_column_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column lines collapsed per (name, type, comment, ordinal), flagged ``'Y'``
    when seen more than once.
    """
    s = stage_dumps(spark, data_dir)
    g = describe.partition_flags(describe.column_lines(s.labelled, s.column_lists))
    return g.select(
        *TABLE_KEY, F.col("col_name").alias("column_name"), "column_order_id", "data_type", "comment",
        "n_lines", "partition_column_ind",
    )


def tables_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """all_tables over the dumps."""
    s = stage_dumps(spark, data_dir)
    return inventory.table_inventory(s.tables, s.column_lists, s.labelled)


def columns_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """all_table_columns over the dumps."""
    s = stage_dumps(spark, data_dir)
    return inventory.column_inventory(s.tables, s.column_lists, s.labelled)


def partitioned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitioned tables, their partition columns in schema order and width."""
    s = stage_dumps(spark, data_dir)
    cols = inventory.column_inventory(s.tables, s.column_lists, s.labelled)
    return inventory.partition_columns_report(cols, inventory.column_counts(s.tables, s.column_lists))


def database_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: tables, views, external, columnless and partitioned tables, columns."""
    s = stage_dumps(spark, data_dir)
    return inventory.summary_by_database(s.databases, s.tables, s.column_lists, s.labelled)


def type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of each declared column type, in columns and in tables."""
    s = stage_dumps(spark, data_dir)
    return inventory.column_type_census(inventory.column_inventory(s.tables, s.column_lists, s.labelled))


def widest(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` widest permanent tables, ranked."""
    s = stage_dumps(spark, data_dir)
    return inventory.widest_tables(inventory.column_counts(s.tables, s.column_lists), n)


def columns_matching(spark: SparkSession, data_dir: str, term: str = "date") -> DataFrame:
    """Columns whose name contains ``term``, ignoring case and spaces."""
    return inventory.column_search(stage_dumps(spark, data_dir).column_lists, term)


def tagged_describe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed listing line, renamed and stamped with the tag ``'describe'``."""
    return inventory.tagged_lines(stage_dumps(spark, data_dir).lines)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over the four dump tables.

_LABELLED = """
d AS (SELECT DISTINCT ON (table_id, row_pos) owner, table_name, row_pos, col_name, data_type, comment
      FROM describe_lines),
l AS (SELECT *, (starts_with(col_name, '#') AND data_type = '') AS is_marker,
             last_value(CASE WHEN starts_with(col_name, '#') AND data_type = '' THEN col_name END IGNORE NULLS)
               OVER (PARTITION BY owner, table_name ORDER BY row_pos
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
      FROM d),
a AS (SELECT owner, table_name, row_pos, col_name, data_type, comment FROM l
      WHERE section = '# Detailed Table Information' AND NOT is_marker AND col_name <> ''),
o AS (SELECT owner, table_name, unnest(names) AS column_name,
             CAST(generate_subscripts(names, 1) AS INTEGER) AS column_order_id FROM column_lists),
t AS (SELECT DISTINCT owner, table_name FROM catalog_entries WHERE NOT is_temporary),
n AS (SELECT t.owner, t.table_name, CAST(coalesce(len(c.names), 0) AS BIGINT) AS n_columns
      FROM t LEFT JOIN column_lists c ON c.owner = t.owner AND c.table_name = t.table_name),
cl AS (SELECT l.owner, l.table_name, l.row_pos, l.col_name, l.data_type, l.comment, o.column_order_id, l.section
       FROM l JOIN o ON l.owner = o.owner AND l.table_name = o.table_name AND l.col_name = o.column_name
       WHERE (l.section IS NULL OR l.section = '# Partition Information')
         AND NOT l.is_marker AND l.col_name <> '# col_name'),
ci AS (SELECT cl.owner, cl.table_name, col_name AS column_name, column_order_id, data_type, comment,
              CASE WHEN count(*) FILTER (WHERE section = '# Partition Information') > 0 THEN 'Y' ELSE 'N' END
                AS partition_column_ind
       FROM cl SEMI JOIN t ON cl.owner = t.owner AND cl.table_name = t.table_name
       GROUP BY ALL HAVING count(*) FILTER (WHERE section IS NULL) > 0)"""


def _attr(cond: str, out: str) -> str:
    return f"coalesce(arg_min(data_type, row_pos) FILTER (WHERE {cond}), 'NA') AS {out}"


_SQUASHED = "replace(lower(col_name), ' ', '')"
_LOWER = "lower(col_name)"
_ATTRS = ",\n       ".join([
    _attr(f"contains({_SQUASHED}, 'type')", "table_type"),
    _attr(f"contains({_LOWER}, 'provider')", "table_provider"),
    _attr(f"contains({_SQUASHED}, 'tableproperties')", "table_properties"),
    _attr(f"contains({_LOWER}, 'location')", "table_location"),
    _attr(f"contains({_SQUASHED}, 'serdelibrary')", "table_serde_properties"),
    _attr(f"contains({_SQUASHED}, 'storageproperties')", "table_storage_properties"),
])

ENTRIES_IN_DATABASE_SQL = "SELECT DISTINCT * FROM catalog_entries WHERE owner = 'core_ledger'"
ENTRIES_BY_INITIALS_SQL = (
    "SELECT DISTINCT * FROM catalog_entries WHERE substr(table_name, 1, 1) IN ('f', 's', 'T', 'z', 'fact_order')"
)
PERSISTENT_ENTRIES_SQL = "SELECT DISTINCT * FROM catalog_entries WHERE NOT is_temporary"
TABLE_COLUMN_COUNTS_SQL = f"WITH {_LABELLED} SELECT * FROM n"
COLUMNLESS_TABLES_SQL = f"""WITH {_LABELLED}
SELECT owner, table_name, 'XML' AS table_type, 'NA' AS table_provider, 'NA' AS table_properties,
       'NA' AS table_location, 'NA' AS table_serde_properties, 'NA' AS table_storage_properties
FROM n WHERE n_columns = 0"""
COLUMN_POSITIONS_SQL = f"WITH {_LABELLED} SELECT * FROM o"
ATTRIBUTE_ROWS_SQL = f"WITH {_LABELLED} SELECT * FROM a"
ATTRIBUTE_LABEL_FLAGS_SQL = f"""WITH {_LABELLED}
SELECT owner, table_name, row_pos, col_name,
       contains({_SQUASHED}, 'type') AS is_type, contains({_LOWER}, 'provider') AS is_provider,
       contains({_SQUASHED}, 'tableproperties') AS is_properties, contains({_LOWER}, 'location') AS is_location,
       contains({_SQUASHED}, 'serdelibrary') AS is_serde, contains({_SQUASHED}, 'storageproperties') AS is_storage
FROM a"""
ATTRIBUTES_PER_TABLE_SQL = f"""WITH {_LABELLED}
SELECT owner, table_name,
       {_ATTRS}
FROM a GROUP BY owner, table_name"""
COLUMN_ROWS_SQL = f"""WITH {_LABELLED}
SELECT owner, table_name, row_pos, col_name, data_type, comment, column_order_id FROM cl"""
COLLAPSED_COLUMN_LINES_SQL = f"""WITH {_LABELLED}
SELECT owner, table_name, col_name AS column_name, column_order_id, data_type, comment,
       count(*) AS n_lines, CASE WHEN count(*) = 1 THEN 'N' ELSE 'Y' END AS partition_column_ind
FROM cl GROUP BY owner, table_name, col_name, column_order_id, data_type, comment"""
TABLES_INVENTORY_SQL = f"""WITH {_LABELLED},
ta AS (SELECT owner, table_name,
       {_ATTRS}
       FROM a GROUP BY owner, table_name)
SELECT n.owner, n.table_name,
       CASE WHEN n.n_columns = 0 THEN 'XML' ELSE coalesce(ta.table_type, 'NA') END AS table_type,
       CASE WHEN n.n_columns = 0 THEN 'NA' ELSE coalesce(ta.table_provider, 'NA') END AS table_provider,
       CASE WHEN n.n_columns = 0 THEN 'NA' ELSE coalesce(ta.table_properties, 'NA') END AS table_properties,
       CASE WHEN n.n_columns = 0 THEN 'NA' ELSE coalesce(ta.table_location, 'NA') END AS table_location,
       CASE WHEN n.n_columns = 0 THEN 'NA' ELSE coalesce(ta.table_serde_properties, 'NA') END AS table_serde_properties,
       CASE WHEN n.n_columns = 0 THEN 'NA' ELSE coalesce(ta.table_storage_properties, 'NA') END
         AS table_storage_properties
FROM n LEFT JOIN ta ON n.owner = ta.owner AND n.table_name = ta.table_name"""
COLUMNS_INVENTORY_SQL = f"WITH {_LABELLED} SELECT * FROM ci"
PARTITIONED_TABLES_SQL = f"""WITH {_LABELLED}
SELECT ci.owner, ci.table_name, list(column_name ORDER BY column_order_id) AS partition_columns, any_value(n.n_columns) AS n_columns
FROM ci JOIN n ON ci.owner = n.owner AND ci.table_name = n.table_name
WHERE partition_column_ind = 'Y' GROUP BY ci.owner, ci.table_name"""
DATABASE_SUMMARY_SQL = f"""WITH {_LABELLED},
tt AS (SELECT owner, table_name, arg_min(data_type, row_pos) FILTER (WHERE contains({_SQUASHED}, 'type')) AS table_type
       FROM a GROUP BY owner, table_name),
pt AS (SELECT DISTINCT owner, table_name FROM cl WHERE section = '# Partition Information'),
x AS (SELECT n.owner, n.n_columns, tt.table_type, pt.owner IS NOT NULL AS partitioned FROM n
      LEFT JOIN tt ON n.owner = tt.owner AND n.table_name = tt.table_name
      LEFT JOIN pt ON n.owner = pt.owner AND n.table_name = pt.table_name)
SELECT db.owner,
       count(x.owner) AS n_tables,
       count(*) FILTER (WHERE x.n_columns > 0 AND x.table_type = 'VIEW') AS n_views,
       count(*) FILTER (WHERE x.n_columns > 0 AND x.table_type = 'EXTERNAL') AS n_external,
       count(*) FILTER (WHERE x.n_columns = 0) AS n_columnless,
       count(*) FILTER (WHERE x.partitioned) AS n_partitioned,
       CAST(coalesce(sum(x.n_columns), 0) AS BIGINT) AS n_columns
FROM (SELECT DISTINCT owner FROM catalog_dbs) db LEFT JOIN x ON x.owner = db.owner
GROUP BY db.owner"""
TYPE_CENSUS_SQL = f"""WITH {_LABELLED}
SELECT data_type, count(*) AS n_columns, count(DISTINCT (owner, table_name)) AS n_tables FROM ci GROUP BY data_type"""
WIDEST_SQL = f"""WITH {_LABELLED}
SELECT CAST(row_number() OVER (ORDER BY n_columns DESC, owner, table_name) AS INTEGER) AS rank,
       owner, table_name, n_columns
FROM n ORDER BY n_columns DESC, owner, table_name LIMIT 20"""
COLUMNS_MATCHING_SQL = f"""WITH {_LABELLED}
SELECT * FROM o WHERE contains(replace(lower(column_name), ' ', ''), 'date')"""
TAGGED_DESCRIBE_LINES_SQL = """
SELECT 'describe' AS source, owner, table_name, col_name AS column_name, row_pos, data_type, comment
FROM describe_lines"""
