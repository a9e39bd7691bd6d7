"""Where jobs keep their tables, checkpoints and snapshots.

Writable state lives under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a test
session) is a fresh temporary folder created and registered as the checkpoint
directory, so every executor of a real cluster writes to shared storage.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A unique, not yet existing folder for one run of job ``name``."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", name)
    return f"{checkpoint_root(spark)}/strata-runs/{safe}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str = "strata") -> str:
    """A unique database name, so concurrent runs never share catalog state."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def feed_path(tables_dir: str, table: str) -> str:
    """Location of a feed table stored as ``<tables_dir>/<table>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, table: str):
    """Batch read of one feed table."""
    return spark.read.parquet(feed_path(tables_dir, table))
