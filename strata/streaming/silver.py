"""Bronze to silver: keyed dimensions and the labelled fact table.

``upsert_dimension_stream``
    Reads a bronze table as a stream, cleans each micro-batch, reduces it to
    one row per key (latest delivery day, then the listed sequence columns,
    then the remaining columns) and merges it into the parts of the dimension
    that hold these keys. A column that bronze gains is added to the dimension.
    While a run drains its source, batches may wait and be merged together.

``label_facts_stream``
    Reads bronze transactions as a stream, cleans them, drops rows that an
    earlier batch or run brought to silver, labels them with the cleaned fraud
    reports delivered by then, adds balance deltas and appends them.

Both write tables in parts (``sources.parts``): a micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.clean import AUDIT_COLUMN, clean_records
from strata.operators.enrich import balance_deltas, label_transactions
from strata.operators.upsert import latest_per_key, reject_null_keys
from strata.sources.files import CORRUPT_COLUMN
from strata.sources.parts import PART, ROW_HASHES, WAITING, PartTable, distinct_by_key, frequent_keys, key_part, row_hashes
from strata.streaming import runner


def drop_corrupt(df: DataFrame) -> DataFrame:
    """Remove malformed bronze lines and the corrupt-record column."""
    if CORRUPT_COLUMN not in df.columns:
        return df
    return df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def clean_dimension(df: DataFrame, nulls: str = "drop") -> DataFrame:
    """Dimension cleaning that keeps the delivery day for version ordering."""
    return clean_records(drop_corrupt(df), nulls=nulls, kind="dimension", keep_audit=True, dedup=False)


def reduce_dimension(df: DataFrame, key: str = "id", sequence: Sequence[str] = (), keep_day: bool = False) -> DataFrame:
    """One row per key: latest delivery day, then ``sequence``, then the rest."""
    order = ([AUDIT_COLUMN] if AUDIT_COLUMN in df.columns else []) + list(sequence)
    return latest_per_key(reject_null_keys(df, key), key, order, drop=[] if keep_day else [AUDIT_COLUMN])


def dimension_batch(df: DataFrame, key: str = "id", sequence: Sequence[str] = (),
                    nulls: str = "drop") -> DataFrame:
    """Batch form of the dimension job: the current row per key from all bronze rows."""
    return reduce_dimension(clean_dimension(df, nulls), key, sequence)


def replay_dimension_stateful(df: DataFrame, key: str = "id", sequence: Sequence[str] = (),
                              nulls: str = "drop") -> DataFrame:
    """Dimension as day-by-day runs with deduplication state kept across runs.

    A clean row identical to one delivered on an earlier day is discarded, so
    each distinct row counts only on the day it first arrived; the row that
    first arrived last wins (then ``sequence``, then the remaining columns).
    A version delivered as A, B, A therefore ends as B.
    """
    clean = clean_dimension(df, nulls)
    cols = [c for c in clean.columns if c != AUDIT_COLUMN]
    first = clean.groupBy(*cols).agg(F.min(AUDIT_COLUMN).alias(AUDIT_COLUMN))
    return reduce_dimension(first.select(*clean.columns), key, sequence)


def upsert_dimension_stream(spark: SparkSession, source: DataFrame, target_root: str,
                            checkpoint_path: str, table: str | None = None, key: str = "id",
                            sequence: Sequence[str] = (), nulls: str = "drop",
                            stateful_dedup: bool = False, trigger: str = "availableNow",
                            name: str | None = None, parts: int = 32) -> PartTable:
    """Keep a keyed dimension current from a bronze stream (see module docs).

    With ``stateful_dedup=True`` a clean row already seen in an earlier batch
    or run is dropped before the upsert, reproducing day-by-day runs with
    deduplication state (a version A, B, A ends as B). A new dimension is cut into ``parts``.
    """
    clean = clean_dimension(source, nulls)
    if stateful_dedup:
        runner.prefer_rocksdb_state(spark)
        clean = clean.dropDuplicates([c for c in clean.columns if c != AUDIT_COLUMN])
    target = PartTable(spark, target_root, table, hidden=(AUDIT_COLUMN,), merge=lambda rows: reduce_dimension(rows, key, sequence, keep_day=True))
    target.create(clean.schema)
    drains = trigger in ("availableNow", "once")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if target.is_done(batch, version):
            return
        if drains:
            add_batch(target, batch, version, key, sequence, parts)
        else:
            merge_batch(target, batch, version, key, sequence, parts)
            target.publish()

    writer = clean.writeStream.foreachBatch(apply_batch).outputMode("append")
    runner.run(writer, name or f"upsert_{table or 'dimension'}".replace(".", "_"),
               checkpoint_path, trigger)
    merge_waiting(target, key, sequence, parts)
    target.publish()
    return target


def add_batch(target: PartTable, batch: DataFrame, version: int, key: str, sequence: Sequence[str], parts: int) -> None:
    """Upsert clean rows into a dimension, where they wait until as many batches are waiting as have been merged.

    Each merge may rewrite the whole dimension. Since the time between merges doubles, many batches cost little more than
    one that has all their rows. Readers of the dimension see its current rows all the while.
    """
    if 2 * len(target.waiting(below=version)) + 2 > version:
        merge_batch(target, batch, version, key, sequence, parts)
        return
    known = target.read(below=version, only=(), everything=True).columns  # their order settles ties
    columns = [*(c for c in known if c in batch.columns), *(c for c in batch.columns if c not in known)]
    rows = reduce_dimension(batch.select(*(F.col(f"`{c}`") for c in columns)), key, sequence, keep_day=True)
    target.commit(rows, F.lit(f"{WAITING}{version}"), version)


def merge_batch(target: PartTable, batch: DataFrame, version: int, key: str, sequence: Sequence[str], parts: int) -> None:
    """Merge clean rows, and those waiting, into the parts of a dimension that hold their keys; no other part is read or written.

    Stored rows keep their delivery day and compete with the new ones, so the order in which deliveries are processed
    does not matter.
    """
    batch = batch.persist()
    try:
        _merge(target, batch, version, key, sequence, parts)
    finally:
        batch.unpersist()


def merge_waiting(target: PartTable, key: str, sequence: Sequence[str], parts: int) -> None:
    """Merge all waiting rows of a dimension into the parts that hold their keys."""
    if target.waiting():
        _merge(target, None, None, key, sequence, parts)


def _merge(target: PartTable, batch: DataFrame | None, version: int | None, key: str, sequence: Sequence[str], parts: int) -> None:
    waiting = target.waiting(below=version)
    cut = [part for part in target.parts(below=version) if part not in waiting]
    part = key_part(key, int(cut[0].rsplit("-", 1)[1]) if cut else parts)
    rows = target.read(below=version, only=waiting, everything=True)
    if batch is not None:
        rows = rows.unionByName(batch, allowMissingColumns=True)
    touched = [row[0] for row in rows.select(part).distinct().collect()]
    both = target.read(below=version, only=touched, everything=True).unionByName(rows, allowMissingColumns=True)
    target.commit(reduce_dimension(both, key, sequence, keep_day=True).repartition(part), part, version, replaced=waiting)


def clean_reports(reports: DataFrame, nulls: str = "drop") -> DataFrame:
    """Fraud reports cleaned as facts: bad dates become NULL, rows stay."""
    return clean_records(drop_corrupt(reports), nulls=nulls, kind="fact")


def clean_facts(transactions: DataFrame, nulls: str = "drop", dedup: bool = True) -> DataFrame:
    """Transactions cleaned as facts and, with ``dedup``, reduced to distinct rows (statefully on a stream)."""
    if nulls == "keep":
        transactions = reject_null_keys(transactions, "id")
    return clean_records(drop_corrupt(transactions), nulls=nulls, kind="fact", dedup=dedup)


def silver_facts(transactions: DataFrame, reports: DataFrame, nulls: str = "drop",
                 reports_cleaned: bool = False) -> DataFrame:
    """Cleaned, deduplicated transactions labelled with cleaned reports, plus deltas.

    Pass ``reports_cleaned=True`` for a report snapshot that is already clean:
    cleaning it again would drop reports whose date failed to parse.
    """
    labels = reports if reports_cleaned else clean_reports(reports, nulls)
    return balance_deltas(label_transactions(distinct_facts(transactions, nulls), labels))


def distinct_facts(transactions: DataFrame, nulls: str = "drop") -> DataFrame:
    """``clean_facts`` of batch transactions, dealt out by ``id`` for the join with their reports.

    Copies are found by hashes, so columns that nobody uses later aren't shuffled.
    """
    hot, _ = frequent_keys(transactions, "id")
    rows = clean_facts(transactions, nulls, dedup=False)
    return distinct_by_key(rows.select("*", *row_hashes(rows)), hot).select(*rows.columns)


def label_facts_stream(spark: SparkSession, source: DataFrame, reports: str | DataFrame,
                       target_root: str, checkpoint_path: str, table: str | None = None,
                       nulls: str = "drop", trigger: str = "availableNow",
                       name: str | None = None, before_sink=None,
                       reports_cleaned: bool = False, more: Callable[[], bool] | None = None) -> PartTable:
    """Append labelled silver transactions from a bronze stream (see module docs).

    ``reports`` is the location of the bronze reports, whose files are listed anew for every micro-batch: each batch
    uses the reports delivered by then. A DataFrame serves as a fixed snapshot. ``before_sink`` optionally transforms the
    labelled rows just before they are written (for audit columns or checks). ``more`` keeps one run going while
    data arrive (see ``runner.run``).
    """
    target = PartTable(spark, target_root, table, hidden=ROW_HASHES)

    def reports_now() -> DataFrame:
        return spark.read.option("mergeSchema", "true").parquet(reports) if isinstance(reports, str) else reports

    def label(facts: DataFrame, batch: DataFrame) -> DataFrame:
        labels = reports_now()
        if not reports_cleaned:
            # Only the reports of the batch's transactions are cleaned, so the others need not be shuffled.
            labels = clean_reports(labels.join(batch.select("id").distinct(), "id", "left_semi").select(*labels.columns), nulls)
        rows = balance_deltas(label_transactions(facts, labels))
        rows = rows.select(*(c for c in rows.columns if c not in ROW_HASHES), *ROW_HASHES)
        return before_sink(rows) if before_sink else rows

    append_distinct_stream(spark, source, lambda rows: clean_facts(rows, nulls, dedup=False), target, checkpoint_path,
                           name or f"silver_{table or 'facts'}".replace(".", "_"), label, trigger, more, "id")
    return target


def append_distinct_stream(spark: SparkSession, source: DataFrame, clean: Callable[[DataFrame], DataFrame], target: PartTable,
                           checkpoint_path: str, name: str, finish: Callable[[DataFrame, DataFrame], DataFrame] = lambda fresh, batch: fresh,
                           trigger: str = "availableNow", more: Callable[[], bool] | None = None, key: str | None = None) -> None:
    """Append every distinct row that ``clean`` makes of a stream once, over all batches and runs, as ``finish`` completes it.

    ``finish`` gets the rows to append, dealt out by ``key`` if one is given, and all clean rows of their batch.
    """
    drains = trigger in ("availableNow", "once")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not target.is_done(batch, batch_id + 1):
            append_unseen(target, clean(batch), batch_id + 1, finish, key=key)
            if not drains:
                target.publish()

    empty = clean(spark.createDataFrame([], source.schema))
    hashed = empty.select("*", *row_hashes(empty))
    target.create(finish(hashed, hashed).schema)
    runner.run(source.writeStream.foreachBatch(apply_batch), name, checkpoint_path, trigger, more=more)
    target.publish()


def append_unseen(target: PartTable, rows: DataFrame, version: int, finish=lambda fresh, batch: fresh, time: str = "transaction_date",
                  key: str | None = None) -> None:
    """Append those distinct ``rows`` that the table doesn't hold yet, as ``finish`` completes them.

    Equal rows have equal times: only parts of the months that occur in the batch are searched, and there just the key and
    two hashes per row. The rows are dealt out by ``key`` (without one, by a hash) for this and for what ``finish`` joins by it, so
    whole rows are shuffled once. A row that makes up much of a batch is no burden to any task (see ``distinct_by_key``).
    """
    month = F.lit("any")
    if time in rows.columns:
        month = F.coalesce(F.date_format(utc_date(F.col(time)), "yyyy-MM"), F.lit("none"))
    if key is None:
        rows, key = rows.select("*", *row_hashes(rows)), ROW_HASHES[0]
    hot, found = frequent_keys(rows, key, F.collect_set(month).alias("months"))
    months = set(found.months)
    fresh = distinct_by_key(rows, hot, key)
    if any(part.split(".")[0] in months for part in target.parts(below=version)):
        held = target.read(below=version, only=lambda part: part.split(".")[0] in months, everything=True)
        held = held.select(F.col(f"`{key}`").alias("_held_key"), *(F.col(c).alias(f"_held{c}") for c in ROW_HASHES))
        # Hashes whose bits don't differ are equal. A plain equality would make them join keys, by which all rows were dealt out anew.
        same = [fresh[c].bitwiseXOR(held[f"_held{c}"]) == 0 for c in ROW_HASHES]
        fresh = fresh.join(held, [fresh[key] == held["_held_key"], *same], "left_anti")
    target.commit(finish(fresh, rows), F.concat(month, F.lit(f".{version}")), version)


def recompute_facts(target: PartTable, ids: DataFrame, transactions: DataFrame, reports: DataFrame, nulls: str = "drop") -> None:
    """Replace the silver rows of some transaction ids by what all bronze rows now say about them.

    Only parts that hold such an id are rewritten. ``ids`` must not change with silver, so it should be a stored table.
    """
    stored = target.read(everything=True).withColumn(PART, F.regexp_extract("_metadata.file_path", f"{PART}=([^/]+)", 1))
    touched = [row[0] for row in stored.join(ids, "id", "left_semi").select(PART).distinct().collect()]
    kept = stored.where(F.col(PART).isin(touched)).join(ids, "id", "left_anti").select(*stored.columns)
    clean = clean_facts(transactions.join(ids, "id", "left_semi").select(*transactions.columns), nulls)
    labels = clean_reports(reports.join(ids, "id", "left_semi").select(*reports.columns), nulls)
    fresh = balance_deltas(label_transactions(clean.select("*", *row_hashes(clean)), labels))
    month = F.coalesce(F.date_format(utc_date(F.col("transaction_date")), "yyyy-MM"), F.lit("none"))
    fresh = fresh.withColumn(PART, F.concat(month, F.lit(f".{uuid.uuid4().hex[:12]}")))
    target.commit(kept.unionByName(fresh), F.col(PART), replaced=touched)
