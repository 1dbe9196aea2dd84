"""Typed reads of well-formed delimited series files with Spark's CSV reader.

For files known to be clean: the header line of each file is skipped and the
declared schema binds columns by position.  Delivered files of unknown quality
go through :mod:`series_catalog.sources.feed` and the validating parser instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column layout of a delivered series file, in file order.
SERIES_SCHEMA = "YearMonth DATE, FUNC_ID INT, COUNTRY_CD INT, LOCAL_AMT DOUBLE"


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str = SERIES_SCHEMA,
    sep: str = ";",
    date_format: str | None = "yyyyMMdd",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read delimited text with a header by a declared positional schema.

    ``date_format`` is the pattern of date columns (dates written ``yyyyMMdd`` by
    default); ``mode`` is the reader's handling of malformed lines
    ('PERMISSIVE' keeps them with NULLs, 'DROPMALFORMED', 'FAILFAST').
    """
    reader = spark.read.schema(schema).option("header", "true").option("sep", sep).option("mode", mode)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.option("enforceSchema", "true").csv(path)
