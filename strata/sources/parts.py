"""Parquet tables in parts, of which a commit replaces or adds only some.

A dimension is cut by a hash of its key, a fact table by month and micro-batch, a bronze table by delivery day. Changing a
few rows then rewrites a few parts, and all others stay where they are.

``<root>/data/<commit>/`` holds the parts that one commit wrote, ``<root>/commits/`` one JSON line per commit: the table's
schema, and for each part the folder where its rows are now. Readers go by the newest line, so they see all of a commit or
nothing of it. A commit builds on the newest one with a lower number, hence a replayed micro-batch gives the same table
again. Nothing is overwritten or deleted; ``superseded`` tells which folders no longer count.

Rows that update others needn't be merged at once. They may wait in parts of their own, with which ``read`` merges the rest.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import COMPRESSION, VERSION_MARK, _check_ident, _fs, _quote_path, drop_name, list_dirs, list_files, path_exists
from strata.streaming import runner

PART = "_part"
WAITING = "waiting."  # begins the names of parts whose rows update those of others


def widened(schema: T.StructType, other: T.StructType) -> T.StructType:
    """``schema`` with the fields that only ``other`` has behind its own."""
    return T.StructType([*schema.fields, *(f for f in other.fields if f.name not in schema.fieldNames())])


class PartTable:
    """See the module's docstring. Columns in ``hidden`` are stored, but only ``read(everything=True)`` shows them.

    ``merge`` makes current rows of all rows while some are waiting.
    """

    def __init__(self, spark: SparkSession, root: str, table: str | None = None, hidden: Collection[str] = (),
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.hidden, self.merge = spark, root.rstrip("/"), tuple(hidden), merge
        self.table = _check_ident(table) if table else None
        self._own: dict | None = None  # the last commit made here; a table has one writer at a time

    def _newest(self, below: int | None = None) -> dict | None:
        if self._own and below is not None and self._own["version"] < below:
            return self._own
        commits = [f for f in list_files(self.spark, f"{self.root}/commits")
                   if below is None or int(f.rsplit("/", 1)[1].split(".")[0]) < below]
        if not commits:
            return None
        fs, path = _fs(self.spark, commits[-1])
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def version(self) -> int | None:
        """Number of the newest commit."""
        newest = self._newest()
        return newest and newest["version"]

    def parts(self, below: int | None = None) -> list[str]:
        newest = self._newest(below)
        return sorted(newest["parts"]) if newest else []

    def waiting(self, below: int | None = None) -> list[str]:
        """Parts whose rows are still to be merged into the others."""
        return [part for part in self.parts(below) if part.startswith(WAITING)]

    def _rows(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/data/{folder}" for folder in folders))

    def read(self, below: int | None = None, only: Collection[str] | Callable[[str], bool] | None = None,
             everything: bool = False) -> DataFrame | None:
        """The table after its newest commit (below a number), or just some of its parts; None without a commit."""
        newest = self._newest(below)
        if newest is None:
            return None
        wanted = only if callable(only) or only is None else set(only).__contains__
        rows = self._rows(T.StructType.fromJson(newest["schema"]),
                          [folder for part, folder in sorted(newest["parts"].items()) if wanted is None or wanted(part)])
        if self.merge and only is None and any(part.startswith(WAITING) for part in newest["parts"]):
            rows = self.merge(rows)
        return rows if everything else rows.drop(*self.hidden)

    def create(self, schema: T.StructType) -> None:
        """Commit an empty table unless there is one."""
        if self._newest() is None:
            self._commit(0, schema, {}, [])

    def is_done(self, batch: DataFrame, version: int) -> bool:
        """Whether a micro-batch was committed before the stream stopped; the batch is then read without effect.

        A table belongs to one checkpoint. With another one, whose batches are counted anew, this fails.
        """
        newest = self._own["version"] if self._own else self.version()
        if newest is None or newest < version:
            return False
        if newest > version:
            raise ValueError(f"{self.root} holds commit {newest}, but its checkpoint is at {version}; they don't belong together")
        batch.write.format("noop").mode("append").save()
        return True

    def commit(self, rows: DataFrame, part: Column, version: int | None = None, replaced: Collection[str] = ()) -> None:
        """Put ``rows`` in place of the parts they belong to and of those in ``replaced``.

        ``part`` names the part of each row in letters, digits, dots and hyphens. Columns new to the table are added to it;
        older parts read NULL there. Without a ``version`` this revises the newest commit, of which jobs that follow the
        table aren't told.
        """
        before = self._newest(below=version) or {"parts": {}, "schema": T.StructType().jsonValue(), "version": 0}
        announce = version is not None
        version = before["version"] if version is None else version
        folder = f"{version:010d}.{time.time_ns():016x}{uuid.uuid4().hex[:6]}"
        rows.withColumn(PART, part).write.partitionBy(PART).parquet(f"{self.root}/data/{folder}", compression=COMPRESSION)
        new = {name.split("=", 1)[1]: f"{folder}/{name}" for name in list_dirs(self.spark, f"{self.root}/data/{folder}")}
        parts = {p: f for p, f in before["parts"].items() if p not in set(replaced)} | new
        self._commit(version, widened(T.StructType.fromJson(before["schema"]), rows.drop(PART).schema), parts, list(new.values()) if announce else [])

    def _commit(self, version: int, schema: T.StructType, parts: dict[str, str], added: list[str]) -> None:
        name = f"{version:010d}.{time.time_ns():016x}{uuid.uuid4().hex[:6]}.json"
        commit = {"version": version, "added": added, "parts": parts, "schema": schema.jsonValue()}
        fs, draft = _fs(self.spark, f"{self.root}/commits/_{name}")  # hidden until it is complete
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(commit) + "\n", "utf-8"))
        stream.close()
        if not fs.rename(draft, _fs(self.spark, f"{self.root}/commits/{name}")[1]):
            raise OSError(f"commit {version} of {self.root} could not be published")
        self._own = commit

    def publish(self) -> None:
        """Make the catalog name show the newest commit, in one step."""
        newest = self._newest()
        if not self.table or newest is None:
            return
        source = f"{self.table}{VERSION_MARK}{uuid.uuid4().hex[:12]}"
        schema = T.StructType.fromJson(newest["schema"])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {source} ({columns}, {PART} string) USING parquet PARTITIONED BY ({PART}) "
                       f"LOCATION '{_quote_path(self.root)}/data'")
        places = " ".join(f"PARTITION ({PART}='{part}') LOCATION '{_quote_path(f'{self.root}/data/{folder}')}'"
                          for part, folder in sorted(newest["parts"].items()))
        if places:
            self.spark.sql(f"ALTER TABLE {source} ADD {places}")
        if self.spark.catalog.tableExists(self.table) and self.spark.catalog.getTable(self.table).tableType != "VIEW":
            drop_name(self.spark, self.table)
        shown = ", ".join(f"`{f.name}`" for f in schema.fields if f.name not in self.hidden)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table} AS SELECT {shown} FROM {source}")

    def superseded(self) -> list[str]:
        """Folders of parts that no longer belong to the table, left for the storage's owner to delete."""
        newest = self._newest() or {"parts": {}}
        current = set(newest["parts"].values())
        return [f"{self.root}/data/{folder}/{part}" for folder in list_dirs(self.spark, f"{self.root}/data")
                for part in list_dirs(self.spark, f"{self.root}/data/{folder}") if f"{folder}/{part}" not in current]

    def follow(self, apply: Callable[[DataFrame, int], None], name: str, checkpoint: str, trigger: str = "availableNow") -> None:
        """Hand the rows of all commits that ``checkpoint`` hasn't met to ``apply(rows, batch_id)``.

        Rows that a commit replaced meanwhile are handed over as they were announced.
        """
        if not path_exists(self.spark, f"{self.root}/commits"):
            raise FileNotFoundError(f"{self.root} holds no table in parts")

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            folders = [folder for row in batch.collect() for folder in row.added]
            schema = T.StructType.fromJson(self._newest()["schema"])
            apply(self._rows(schema, folders).drop(*self.hidden), batch_id)

        commits = self.spark.readStream.schema("version bigint, added array<string>").json(f"{self.root}/commits")
        runner.run(commits.writeStream.foreachBatch(apply_batch), name, checkpoint, trigger)


def key_part(key: str, of: int) -> Column:
    """One of ``of`` parts for each value of a key."""
    return F.concat(F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(of)).cast("string"), F.lit(f"-of-{of}"))


ROW_HASHES = ("_row_hash", "_row_hash_2")
HOT_SHARE = 0.01


def row_hashes(frame: DataFrame) -> list[Column]:
    """Two hashes that together tell rows apart; equal rows have equal ones, with NULL equal to NULL and NaN to NaN.

    Neither the order of the columns nor a further column that is NULL changes them.
    """
    fields = sorted(frame.schema.fields, key=lambda f: f.name)
    nested = (T.StructType, T.ArrayType, T.MapType)
    values = [F.to_json(F.col(f"`{f.name}`")) if isinstance(f.dataType, nested) else F.col(f"`{f.name}`") for f in fields]
    # A hash passes over NULLs, so the names of the columns that have a value are hashed as well.
    filled = F.concat_ws(",", *(F.when(F.col(f"`{f.name}`").isNotNull(), F.lit(f.name)) for f in fields))
    return [F.xxhash64(F.lit(seed), filled, *values).alias(name) for seed, name in enumerate(ROW_HASHES)]


def frequent_keys(rows: DataFrame, key: str, *more: Column) -> tuple[list, Row]:
    """Values that ``key`` has in more than a hundredth of ``rows``, and the result of ``more`` aggregates, in one pass.

    Each task keeps a small sketch of its most frequent values, so no keys are shuffled.
    """
    found = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(`{key}`, 200, 20000)").alias("top"), *more).first()
    return [value for value, n in found.top or () if value is not None and n > HOT_SHARE * found.n], found


def distinct_by_key(rows: DataFrame, hot: Collection, key: str = "id") -> DataFrame:
    """One copy of each distinct row, with its ``ROW_HASHES``, dealt out by ``key``.

    A join by ``key`` that follows finds its rows in place, so whole rows are shuffled once for both. Copies of rows whose key
    is ``hot`` are reduced by the tasks that read them, and spread by their hashes: no task gets all rows of such a key.
    Rows may bring their hashes, which lets columns that nobody uses later be left out of the shuffle; otherwise the hashes are
    made behind it.
    """
    def hashed(part: DataFrame) -> DataFrame:
        return part if ROW_HASHES[0] in rows.columns else part.select("*", *row_hashes(rows))

    is_hot = F.coalesce(F.col(key).isin(list(hot)), F.lit(False))
    usual = hashed((rows.where(~is_hot) if hot else rows).repartition(key)).dropDuplicates([key, *ROW_HASHES])
    return usual.union(hashed(rows.where(is_hot)).dropDuplicates(list(ROW_HASHES))) if hot else usual
