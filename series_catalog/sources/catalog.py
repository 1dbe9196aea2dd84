"""Crawling a live Spark or Hive catalog into staged frames.

Catalog commands run on the driver, one listing per database and two per table
(``SHOW COLUMNS`` and ``DESCRIBE FORMATTED``).  The crawl lands their rows and
nothing more; all interpretation happens in the inventory operators, which see
the same frames whether they come from here or from stored dumps.

Listings are landed one database at a time and per-table results in batches,
all appended to Parquet under a scratch folder, so driver memory stays bounded
by one database's listing or one batch however large the catalog is; the table
names to describe are streamed back one partition at a time.  The selection filters apply to the table listing before any table
is described.  A table that cannot be described fails the crawl with its name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_catalog.operators import inventory
from series_catalog.plans.catalog_dump import Staged
from series_catalog.session import qualified, quote_ident, scratch_dir

TABLES_SCHEMA = "owner string, table_name string, is_temporary boolean"
COLUMN_LISTS_SCHEMA = "owner string, table_name string, names array<string>"
LINES_SCHEMA = "owner string, table_name string, row_pos int, col_name string, data_type string, comment string"


class DescribeError(RuntimeError):
    """A listed table could not be described."""


def list_databases(spark: SparkSession) -> DataFrame:
    """One row per database of the current catalog, its name in ``owner``."""
    df = spark.sql("SHOW DATABASES")
    return df.select(F.col(df.columns[0]).alias("owner"))


def _listing(spark: SparkSession, db: str) -> DataFrame:
    shown = spark.sql(f"SHOW TABLES IN {quote_ident(db)}")
    return shown.select(
        F.col("namespace").alias("owner"),
        F.col("tableName").alias("table_name"),
        F.col("isTemporary").alias("is_temporary"),
    )


def list_tables(spark: SparkSession, databases: Iterable[str] | None = None) -> DataFrame:
    """Tables and views of every database: owner, table_name, is_temporary.

    Session temporary views are reported once, with an empty owner.  Each
    database's listing is landed in scratch Parquet before the next is taken, so
    the driver holds one database's listing at a time.
    """
    names = list(databases) if databases is not None else [r.owner for r in list_databases(spark).collect()]
    folder = scratch_dir(spark, "listing")
    for db in names:
        _listing(spark, db).write.mode("append").parquet(folder)
    if not names:
        return spark.createDataFrame([], TABLES_SCHEMA)
    return spark.read.schema(TABLES_SCHEMA).parquet(folder).distinct()


def _describe(spark: SparkSession, owner: str, table: str) -> tuple[tuple, list[tuple]]:
    name = qualified(owner, table)
    try:
        cols = [r[0] for r in spark.sql(f"SHOW COLUMNS IN {name}").collect()]
        lines = spark.sql(f"DESCRIBE FORMATTED {name}").collect()
    except Exception as err:
        raise DescribeError(f"cannot describe table {owner}.{table}: {err}") from err
    rows = [(owner, table, i, r["col_name"], r["data_type"], r["comment"]) for i, r in enumerate(lines)]
    return (owner, table, cols), rows


def _batches(items: Iterable, size: int) -> Iterable[list]:
    batch = []
    for item in items:
        batch.append(item)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


# Field count up to which DESCRIBE prints a struct type in full rather than
# abbreviating it; the crawl raises Spark's limit to it while it runs.
TYPE_TEXT_FIELDS = 1_000_000
_FIELDS_CONF = "spark.sql.debug.maxToStringFields"


def describe_tables(
    spark: SparkSession,
    tables: DataFrame,
    batch_size: int = 500,
    parallelism: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Column lists and describe lines of the permanent ``tables``.

    Returns ``(column_lists, lines)`` read back from the scratch Parquet the crawl
    appended to.  ``parallelism`` catalog calls are in flight at a time.  Declared
    types are landed in full, however many fields a struct has.
    """
    previous = spark.conf.get(_FIELDS_CONF, None)
    spark.conf.set(_FIELDS_CONF, str(TYPE_TEXT_FIELDS))
    try:
        return _describe_all(spark, tables, batch_size, parallelism)
    finally:
        if previous is None:
            spark.conf.unset(_FIELDS_CONF)
        else:
            spark.conf.set(_FIELDS_CONF, previous)


def _describe_all(spark: SparkSession, tables: DataFrame, batch_size: int, parallelism: int):
    folder = scratch_dir(spark, "crawl")
    keys = tables.where(~F.col("is_temporary")).select("owner", "table_name").distinct()
    wrote = False

    def describe(t: tuple[str, str]) -> tuple:
        return _describe(spark, t[0], t[1])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for batch in _batches(((r.owner, r.table_name) for r in keys.toLocalIterator()), batch_size):
            results = list(pool.map(describe, batch))
            spark.createDataFrame([c for c, _ in results], COLUMN_LISTS_SCHEMA).write.mode("append").parquet(
                f"{folder}/column_lists"
            )
            spark.createDataFrame([row for _, rows in results for row in rows], LINES_SCHEMA).write.mode(
                "append"
            ).parquet(f"{folder}/lines")
            wrote = True
    if not wrote:
        return spark.createDataFrame([], COLUMN_LISTS_SCHEMA), spark.createDataFrame([], LINES_SCHEMA)
    return spark.read.parquet(f"{folder}/column_lists"), spark.read.parquet(f"{folder}/lines")


def crawl_catalog(
    spark: SparkSession,
    database: str | None = None,
    initials: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    exclude_db: str | None = None,
    exclude_tables: Sequence[str] = (),
    parallelism: int = 4,
) -> Staged:
    """Crawl the catalog into the staged frames the inventory jobs take.

    ``database`` (exact name, ``'N.A.'`` for all), ``initials`` and ``names``
    select tables before any is described; tables ``exclude_tables`` of
    ``exclude_db`` (a job's own outputs) are skipped.
    """
    dbs = list_databases(spark)
    dbs = inventory.filter_database(dbs, database)
    db_names = [r.owner for r in dbs.collect()]
    entries = list_tables(spark, db_names)
    entries = inventory.filter_table_names(inventory.filter_table_initials(entries, initials), names)
    if exclude_db is not None and exclude_tables:
        own = (F.col("owner") == exclude_db) & F.col("table_name").isin(list(exclude_tables))
        entries = entries.where(~own)
    lists, lines = describe_tables(spark, entries, parallelism=parallelism)
    return Staged(databases=dbs, entries=entries, column_lists=lists, lines=lines)
