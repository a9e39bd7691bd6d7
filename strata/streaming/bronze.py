"""Landing files to bronze: append-only, stamped, checkpointed, registered.

``ingest_csv`` and ``ingest_json`` read only files the checkpoint has not
seen, add ``ingestion_date``, append Parquet files to the bronze location
through the exactly-once file sink, and register the location as a table.
A rerun with no new files adds nothing. New fields in later JSON deliveries
widen the table (old rows read NULL); a field whose type conflicts with the
existing table stops the run before anything is written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import sanitize_names
from strata.sources import files
from strata.sources.landed import LandingLog, NewFiles, merged_type, names_in
from strata.sources.tables import COMPRESSION, ensure_database, path_exists, register_table
from strata.streaming import runner


# Bytes of a row group in bronze files. Tasks share a file by its row groups, so a stream that takes one file at a time uses all cores.
ROW_GROUP = 16 << 20


@dataclass
class IngestResult:
    """What one ingest run did."""
    table: str | None
    path: str
    rejected_files: list[str] = field(default_factory=list)
    inspected_files: int = 0
    batches: list[dict] = field(default_factory=list)


def _widens(old: T.DataType, new: T.DataType) -> bool:
    """Whether files of both types can be read as one table: equal but for fields added to or absent from structs."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        have = {f.name: f.dataType for f in old.fields}
        return all(f.name not in have or _widens(have[f.name], f.dataType) for f in new.fields)
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return _widens(old.elementType, new.elementType)
    return old == new


def _schema_of_files(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a bronze table about which no run has stored anything."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema if path_exists(spark, path) else T.StructType()
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no file yet
            return T.StructType()
        raise


def _refuse_changes(known: T.StructType, schema: T.StructType) -> None:
    """Fail if a column already in the bronze table would change type; structs may gain fields."""
    have = {f.name: f.dataType for f in known.fields}
    for f in schema.fields:
        if f.name in have and not _widens(have[f.name], f.dataType):
            raise ValueError(
                f"column {f.name!r} arrives as {f.dataType.simpleString()} but bronze holds "
                f"{have[f.name].simpleString()}; refusing to rewrite existing rows"
            )


def _batch_log(query) -> list[dict]:
    out = []
    for p in query.recentProgress:
        n = p.get("numInputRows", 0)
        if n or p.get("sources"):
            out.append({"batchId": p.get("batchId"), "numInputRows": n})
    return out


def _append(spark: SparkSession, df: DataFrame, target_path: str, checkpoint_path: str,
            table: str | None, name: str, trigger: str, partition_by: list[str] | None) -> list[dict]:
    writer = df.writeStream.format("parquet").option("compression", COMPRESSION).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with runner.settings(spark, {"parquet.block.size": str(ROW_GROUP)}):  # a stream's writer takes this from the session only
        query = runner.run(writer, name, checkpoint_path, trigger, path=target_path)
    if table:
        if not path_exists(spark, target_path):
            spark.createDataFrame([], df.schema).write.mode("ignore").parquet(target_path)
        register_table(spark, table, target_path)
    return _batch_log(query)


def ingest_csv(spark: SparkSession, landing_path: str, target_path: str, checkpoint_path: str,
               table: str | None = None, database: str | None = None, delimiter: str = ",",
               escape: str = '"', schema: T.StructType | str | None = None, multi_line: bool = True,
               ingestion_date="path", max_files_per_trigger: int | None = None,
               trigger: str = "availableNow", check_header: bool = True,
               partition_by: list[str] | None = None, with_file_name: bool = False) -> IngestResult:
    """Append a folder of CSV files (header row) to a bronze Parquet table.

    Without ``schema`` the types are inferred from every accepted record and
    the raw header names are sanitised. Files whose header differs from the
    first file's are skipped and returned in ``rejected_files``, unless it only
    gained columns at the end: these are added to bronze as text. With a
    declared ``schema`` its names and types are used as given. Only files that no
    earlier run has met are opened for this.
    """
    opts = files.csv_options(delimiter, escape, multi_line)
    log = LandingLog(spark, f"{checkpoint_path.rstrip('/')}.landing")
    new = log.unseen(landing_path)
    rejected: list[str] = []
    header, widest = log.header, log.widest
    if check_header and new.paths:
        header, widest, rejected = files.expected_header(spark, new.paths, delimiter, header, widest)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if schema is None or not schema.fields:
        read_schema = _inferred_csv(spark, log, new, rejected, delimiter, escape, multi_line)
    else:
        read_schema = schema
    if check_header:  # columns that the feed has gained since its first delivery
        gained = [n for n in sanitize_names(names_in(widest, delimiter))[len(names_in(header, delimiter)):]
                  if n not in read_schema.fieldNames()]
        read_schema = T.StructType([*read_schema.fields, *(T.StructField(n, T.StringType()) for n in gained)])
    stream = files.stream_files(spark, "csv", landing_path, read_schema,
                                {**opts, "enforceSchema": "true", "recursiveFileLookup": "true"},
                                max_files_per_trigger)
    if rejected:
        stream = stream.where(~F.col("_metadata.file_path").isin(rejected))
    if with_file_name:
        stream = stream.withColumn("_file_name", F.col("_metadata.file_path"))
    stream = files.stamp_ingestion_date(stream, ingestion_date)
    if database:
        ensure_database(spark, database)
    name = f"bronze_{(table or 'csv').replace('.', '_')}"
    _refuse_changes(*((log.schema, read_schema) if log.schema else (_schema_of_files(spark, target_path), stream.schema)))
    batches = _append(spark, stream, target_path, checkpoint_path, table, name, trigger, partition_by)
    log.record(new, rejected, header, widest, read_schema)
    return IngestResult(table, target_path, rejected, new.count, batches)


def _inferred_csv(spark: SparkSession, log: LandingLog, new: NewFiles, rejected: list[str],
                  delimiter: str, escape: str, multi_line: bool) -> T.StructType:
    """Bronze names and types of a CSV feed, from its new files and what was stored about the earlier ones."""
    if not new.paths:
        return log.schema or T.StructType()
    options = dict(delimiter=delimiter, escape=escape, multi_line=multi_line)
    raw = files.infer_csv_schema(spark, new.paths, rejected, **options)
    found = T.StructType([T.StructField(n, f.dataType) for n, f in zip(sanitize_names(raw.fieldNames()), raw.fields)])
    if log.schema is None:
        return found
    merged = merged_type(log.schema, found)
    # A column that is empty in the new files looks like text.
    text = [f.name for f in merged.fields if f.name in log.schema.fieldNames() and f.dataType == T.StringType() != log.schema[f.name].dataType]
    if text:
        rows = spark.read.options(**files.csv_options(**options)).schema(
            T.StructType([T.StructField(f.name, T.StringType()) for f in found.fields])).csv(new.paths)
        filled = rows.agg(*(F.count(f"`{c}`").alias(c) for c in text)).first()
        merged = T.StructType([log.schema[f.name] if f.name in text and not filled[f.name] else f for f in merged.fields])
    return merged




def ingest_json(spark: SparkSession, landing_path: str, target_path: str, checkpoint_path: str,
                table: str | None = None, database: str | None = None,
                schema: T.StructType | str | None = None, ingestion_date="path",
                max_files_per_trigger: int | None = None, trigger: str = "availableNow",
                partition_by: list[str] | None = None, keep_corrupt: bool = True,
                with_file_name: bool = False,
                schema_hints: T.StructType | str | None = None, before_sink=None) -> IngestResult:
    """Append a folder of JSON-lines files (gzip allowed) to a bronze Parquet table.

    Without ``schema`` the types are inferred over all lines with raw field
    names, then names are sanitised (two raw names that sanitise alike are an
    error). Lines that are not valid JSON keep their text in
    ``_corrupt_record``. A declared ``schema`` is used as given: no inference,
    undeclared fields ignored, no renaming. ``schema_hints`` fixes the type of
    the named raw fields while the rest is still inferred. ``before_sink`` optionally
    transforms the stream just before it is written (for audit columns or checks).
    """
    declared = schema is not None and not (isinstance(schema, T.StructType) and not schema.fields)
    log = LandingLog(spark, f"{checkpoint_path.rstrip('/')}.landing")
    new = log.unseen(landing_path)
    options = {"recursiveFileLookup": "true"}
    if declared:
        raw = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    else:
        raw = log.schema or T.StructType()
        if new.paths:
            found = files.infer_json_schema(spark, new.paths, drop_empty=log.schema is not None)
            raw = merged_type(raw, files.apply_hints(found, schema_hints))
        raw = T.StructType([f for f in raw.fields if f.name != files.CORRUPT_COLUMN])
        if keep_corrupt:  # also when no line is malformed yet
            raw = raw.add(files.CORRUPT_COLUMN, T.StringType())
        options["columnNameOfCorruptRecord"] = files.CORRUPT_COLUMN
    stream = files.stream_files(spark, "json", landing_path, raw, options, max_files_per_trigger)
    if not declared:
        stream = files.rename_sanitised(stream)
    if with_file_name:
        stream = stream.withColumn("_file_name", F.col("_metadata.file_path"))
    stream = files.stamp_ingestion_date(stream, ingestion_date)
    if before_sink is not None:
        stream = before_sink(stream)
    if database:
        ensure_database(spark, database)
    name = f"bronze_{(table or 'json').replace('.', '_')}"
    _refuse_changes(*((log.schema, raw) if log.schema else (_schema_of_files(spark, target_path), stream.schema)))
    batches = _append(spark, stream, target_path, checkpoint_path, table, name, trigger, partition_by)
    log.record(new, [], "", "", raw)
    return IngestResult(table, target_path, [], new.count, batches)


def ingest_json_batches(spark: SparkSession, landing_path: str, target_path: str,
                        log_path: str, checkpoint_path: str, schema: T.StructType | None = None,
                        ingestion_date="path", max_files_per_trigger: int | None = 1,
                        trigger: str = "availableNow") -> IngestResult:
    """JSON-lines ingest that also records which files each micro-batch read.

    Each micro-batch writes its rows to a new attempt folder under ``target_path``
    and then appends ``(batch_id, file_name, rows, data_path)`` to the log at
    ``log_path``; the log entry is the attempt's commit. A batch replayed after
    a crash writes a new attempt, nothing is overwritten, and ``read_batches``
    keeps one committed attempt per batch.
    """
    raw = schema or files.infer_json_schema(spark, landing_path)
    stream = files.stream_files(spark, "json", landing_path, raw,
                                {"recursiveFileLookup": "true",
                                 "columnNameOfCorruptRecord": files.CORRUPT_COLUMN},
                                max_files_per_trigger)
    stream = files.rename_sanitised(stream).withColumn("_source_file", F.col("_metadata.file_path"))
    stream = files.stamp_ingestion_date(stream, ingestion_date)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        data_path = f"{target_path.rstrip('/')}/batch-{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(data_path)
        # Counted on the one column just written, so no file is parsed twice.
        (spark.read.schema("_source_file string").parquet(data_path).groupBy(F.col("_source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "file_name", "rows",
                 F.lit(data_path).alias("data_path"))
         .write.mode("append").parquet(log_path))

    writer = stream.writeStream.foreachBatch(apply_batch)
    query = runner.run(writer, "bronze_json_batches", checkpoint_path, trigger)
    return IngestResult(None, target_path, batches=_batch_log(query))


def read_batches(spark: SparkSession, log_path: str) -> tuple[DataFrame, DataFrame]:
    """``(log, rows)`` of a per-batch ingest: one committed attempt per batch.

    The attempt list is one row per micro-batch, so it is small enough to
    collect and hand to the Parquet reader as paths.
    """
    log = spark.read.parquet(log_path)
    chosen = log.groupBy("batch_id").agg(F.max("data_path").alias("data_path"))
    log = log.join(chosen, ["batch_id", "data_path"], "left_semi").dropDuplicates(["batch_id", "file_name"])
    paths = [r.data_path for r in chosen.select("data_path").collect()]
    return log.drop("data_path"), spark.read.option("mergeSchema", "true").parquet(*paths).drop("_source_file")
