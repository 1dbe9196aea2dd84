"""Readers for the Parquet tables a job starts from.

Every job reads its inputs by name from one folder that holds ``<name>.parquet``.
Only the columns a job selects are read: Parquet column pruning and filter
pushdown happen in the scan because nothing here forces a schema or an action.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever committed there.  Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed series points: rec_id, period, func_id, country_cd, local_amt, loaded_at."""
    return read_table(spark, data_dir, "amounts")


def catalog_dump(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four catalog dump tables, keyed by their names."""
    return {
        name: read_table(spark, data_dir, name)
        for name in ("catalog_dbs", "catalog_entries", "column_lists", "describe_lines")
    }
