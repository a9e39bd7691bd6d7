"""Parquet tables and the catalog around them.

* ``ensure_database`` / ``register_table``: create a namespace and expose a
  data location as a named table, idempotently.
* ``ensure_table``: create an empty table with a schema if it is absent.
* ``replace_table``: replace a table's data and schema with a query result.
* ``SnapshotTable``: a table whose every version is a complete Parquet
  snapshot directory. A writer publishes a new version by finishing a new
  directory and then repointing the catalog entry; readers never see a half
  written version, and a replayed batch rewrites only its own version.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(name: str) -> str:
    for part in name.split("."):
        if not _IDENT.match(part):
            raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Full paths of the data files under ``path`` (hidden and marker files skipped)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith((".", "_")):
            out.append(st.getPath().toString())
    return sorted(out)


#: How tables are compressed: a third smaller than with Parquet's default in Spark, and about as fast to read.
COMPRESSION = "zstd"

#: In the names of folders and tables that hold one version of a replaced table.
VERSION_MARK = "__version_"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if absent."""
    loc = f" LOCATION '{_quote_path(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_ident(database)}{loc}")


def register_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> None:
    """Expose ``location`` as ``table``; refresh it if already registered.

    Refreshing makes files appended after the first registration, and
    columns a later delivery added, visible through the name.
    """
    _check_ident(table)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "VIEW":  # reads the location each time it is used
            return
        current = spark.table(table).schema
        latest = spark.read.format(fmt).option("mergeSchema", "true").load(location).schema
        extra = [f for f in latest.fields if f.name not in set(current.fieldNames())]
        if any(latest[f.name].dataType != f.dataType for f in current.fields if f.name in latest.fieldNames()):
            # A struct gained a field, which an existing entry can't take; its files stay where they are.
            spark.sql(f"DROP TABLE {table}")
            register_table(spark, table, location, fmt)
            return
        if extra:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} "
                  f"OPTIONS (mergeSchema 'true') LOCATION '{_quote_path(location)}'")


def ensure_table(spark: SparkSession, table: str, schema: T.StructType, location: str,
                 partition_columns: list[str] | None = None) -> None:
    """Create ``table`` empty with ``schema`` at ``location`` unless it exists.

    An existing table, or an existing data location, is left untouched.
    """
    _check_ident(table)
    if spark.catalog.tableExists(table):
        return
    if not path_exists(spark, location) and not partition_columns:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_columns)}) " if partition_columns else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {parts}LOCATION '{_quote_path(location)}'")
    if partition_columns and path_exists(spark, location):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def database_location(spark: SparkSession, table: str) -> str:
    """Storage folder of the database that ``table`` (``db.name`` or ``name``) belongs to."""
    db = table.split(".")[0] if "." in table else spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def replace_table(spark: SparkSession, table: str, query: DataFrame,
                  partition_columns: list[str] | None = None,
                  location_root: str | None = None) -> DataFrame:
    """Replace ``table`` with the rows and schema of ``query``.

    The result is first written in full to a new folder, so the query may read
    the table being replaced and a failed write leaves the old table intact.
    Only then is the name bound to the new folder, as a view, which takes one step: readers
    find the old rows or the new ones. Only a real table of that name has to be dropped first.
    Dropping the view later removes no files.
    """
    _check_ident(table)
    root = (location_root or database_location(spark, table)).rstrip("/")
    # A sibling of any managed folder, so dropping the old table never touches it.
    location = f"{root}/{table.split('.')[-1]}{VERSION_MARK}{uuid.uuid4().hex[:12]}"
    writer = query.write.mode("errorifexists").option("compression", COMPRESSION).format("parquet")
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.save(location)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        spark.sql(f"DROP TABLE {table}")
    source = f"parquet.`{location}`"
    if partition_columns:  # folder names don't tell the types of their values, so a table of this version declares them
        source = f"{table}{VERSION_MARK}{uuid.uuid4().hex[:12]}"
        ensure_table(spark, source, query.schema, location, partition_columns)
    columns = ", ".join(f"`{c}`" for c in query.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM {source}")
    return spark.table(table)


def drop_name(spark: SparkSession, table: str) -> None:
    """Remove a table or view from the catalog, if it is there."""
    _check_ident(table)
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {table}")


class SnapshotTable:
    """A Parquet table kept as numbered, complete snapshot directories.

    ``<root>/v=<n>.<attempt>/`` holds one attempt at version ``n``; an attempt
    counts only once its ``_SUCCESS`` marker exists, and the newest finished
    attempt of a version wins. A replayed batch therefore writes a new attempt
    beside any partial one from a crashed run; nothing is overwritten or
    deleted. The catalog name, if any, is repointed after each write.
    """

    def __init__(self, spark: SparkSession, root: str, table: str | None = None, hidden: tuple[str, ...] = ()):
        """Columns in ``hidden`` are stored, but only ``read(everything=True)`` shows them."""
        self.spark = spark
        self.hidden = hidden
        self.root = root.rstrip("/")
        self.table = _check_ident(table) if table else None

    def _finished(self) -> list[tuple[int, str, str]]:
        """``(version, attempt, folder)`` of every finished attempt, oldest attempt first."""
        out = []
        for name in list_dirs(self.spark, self.root):
            number, _, attempt = name[2:].partition(".")
            if name.startswith("v=") and number.isdigit() and attempt and \
                    path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append((int(number), attempt, name))
        return sorted(out)

    def _latest(self, below: int | None = None) -> tuple[int, str, str] | None:
        done = [a for a in self._finished() if below is None or a[0] < below]
        return done[-1] if done else None

    def latest_version(self, below: int | None = None) -> int | None:
        found = self._latest(below)
        return None if found is None else found[0]

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self, below: int | None = None, everything: bool = False) -> DataFrame | None:
        found = self._latest(below)
        if found is None:
            return None
        rows = self.spark.read.parquet(f"{self.root}/{found[2]}")
        return rows if everything else rows.drop(*self.hidden)

    def create(self, schema: T.StructType) -> None:
        """Write an empty version 0 if the table has no version yet."""
        if not self.exists():
            self.write(self.spark.createDataFrame([], schema), 0)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as a new attempt at ``version`` and publish it."""
        # Attempt ids start with the write time, so a later attempt sorts last.
        path = f"{self.root}/v={version:010d}.{time.time_ns():016x}{uuid.uuid4().hex[:6]}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        if self.table:
            if self.spark.catalog.tableExists(self.table):
                self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{_quote_path(path)}'")
                self.spark.catalog.refreshTable(self.table)
            else:
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
                                    if f.name not in self.hidden)
                self.spark.sql(f"CREATE TABLE {self.table} ({columns}) USING parquet "
                               f"LOCATION '{_quote_path(path)}'")
        return self.spark.read.parquet(path).drop(*self.hidden)
