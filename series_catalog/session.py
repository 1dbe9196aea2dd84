"""Session-level helpers: shared scratch folders, lineage cuts and scratch databases.

Jobs never set the master or stop Spark; the caller owns the session.  Anything a
job has to write for itself (exports, intermediate tables, checkpoints) goes under
the shared folder named by ``spark.checkpoint.dir`` so that every executor of a
cluster can reach it.
"""

from __future__ import annotations

import contextlib
import tempfile
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch output.

    Read from the session.  Only a local-mode session without the setting gets a
    fresh temporary folder, which is then registered as its checkpoint folder; a
    cluster session without it is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="series-catalog-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{checkpoint_root(spark)}/series_catalog/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a job replaces the tables its input was read from, and before a
    scratch catalog object the result depends on is dropped.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_start_millis() -> int:
    """Start time of a run in epoch milliseconds, used to name snapshot folders."""
    return int(time.time() * 1000)


def quote_ident(name: str) -> str:
    """Back-quote one identifier part for SQL text (table and column names)."""
    return "`" + name.replace("`", "``") + "`"


def qualified(db: str | None, table: str) -> str:
    return f"{quote_ident(db)}.{quote_ident(table)}" if db else quote_ident(table)


@contextlib.contextmanager
def scratch_database(spark: SparkSession, purpose: str) -> Iterator[tuple[str, str]]:
    """Create a uniquely named database under a new scratch folder; drop it on exit.

    Yields ``(database, folder)``.  Results that must outlive the block have to be
    frozen with :func:`freeze` first, because dropping the database removes the
    managed tables this block created.
    """
    folder = scratch_dir(spark, purpose)
    db = f"sc_{purpose}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {quote_ident(db)} LOCATION '{folder}/{db}.db'")
    try:
        yield db, folder
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(db)} CASCADE")
