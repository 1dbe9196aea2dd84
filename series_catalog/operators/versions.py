"""Trailing totals published as numbered versions, so that readers always find a complete one.

An update writes the partitions that it changes to a folder of its own, then adds one small file to the list of
versions, which names the folder of every partition.  That file appears whole or not at all: an update that
stops before it leaves nothing that a reader would see, and earlier versions keep their files.  Unchanged
partitions are shared between versions.  One update may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from series_catalog.operators.incremental import LAYOUT, _with_layout, changed_partitions, in_partitions
from series_catalog.sources.tables import read_if_present

LOAD = "load"


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(spark, f"{root}/versions")


def latest_version(spark: SparkSession, root: str) -> int:
    """The number of the latest published version; 0 before the first."""
    found = _versions(spark, root)
    return found.agg(F.max("version")).first()[0] if found is not None else 0


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The rows of a published version, the latest unless ``version`` is given, with their layout columns."""
    version = version or latest_version(spark, root)
    found = _versions(spark, root)
    parts = found.where(F.col("version") == version).select(LOAD, *LAYOUT).collect() if found is not None else []
    if not parts:
        raise LookupError(f"version {version} was never published under {root}")
    return spark.read.parquet(f"{root}/data").where(in_partitions(parts)).drop(LOAD)


def write_update(
    spark: SparkSession,
    root: str,
    new_rows: DataFrame,
    frame: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Sequence[str],
    reach: int = 4,
    buckets: int = 64,
    grain: str = "year",
) -> DataFrame:
    """Write what ``new_rows`` change in the latest version; returns the next version's list of partitions for :func:`publish`.

    The arguments are those of :func:`series_catalog.operators.incremental.refresh`.
    """
    version, load = latest_version(spark, root), uuid.uuid4().hex
    kept: list[Row] = []
    if version:
        rows, touched = changed_partitions(read_version(spark, root), new_rows, frame, keys, order, reach, buckets, grain)
        replaced = {tuple(part) for part in touched}
        listed = _versions(spark, root).where(F.col("version") == version).select(LOAD, *LAYOUT).collect()
        kept = [part for part in listed if tuple(part)[1:] not in replaced]
    else:
        rows = _with_layout(frame(new_rows), keys, order[0], buckets, grain)
        touched = _with_layout(new_rows, keys, order[0], buckets, grain).select(*LAYOUT).distinct().collect()
    rows.hint("rebalance", *LAYOUT).write.partitionBy(*LAYOUT).parquet(f"{root}/data/{LOAD}={load}")
    parts = [(version + 1, *part) for part in kept] + [(version + 1, load, *part) for part in touched]
    return spark.createDataFrame(parts, f"version int, {LOAD} string, {LAYOUT[0]} int, {LAYOUT[1]} int")


def publish(partitions: DataFrame, root: str) -> None:
    """Make the version that :func:`write_update` prepared visible to readers."""
    partitions.coalesce(1).write.mode("append").parquet(f"{root}/versions")
