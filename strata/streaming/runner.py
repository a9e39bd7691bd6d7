"""Starting a streaming write and waiting for it.

``trigger="availableNow"`` processes everything available (obeying any
per-batch file limit) and stops; ``trigger="2 minutes"`` (any interval text)
runs micro-batches on a fixed schedule until ``stop_when_drained`` sees the
source exhausted. Either way a failure inside the query is re-raised to the
caller by ``awaitTermination``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the
    session already chose a provider: deduplication state grows with the data
    and would not fit in executor heap. A query restarted from a checkpoint keeps
    the provider recorded there."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """The session has these settings herein, and its own again afterwards."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def lean_state(spark: SparkSession) -> Iterator[None]:
    """Streams started herein cut their state into one partition per core and save only what a micro-batch changed.

    Every micro-batch opens and saves all partitions of its state, however few rows it brings. A query restarted from a
    checkpoint keeps the number of partitions recorded there.
    """
    prefer_rocksdb_state(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism), CHANGELOG_CONF: "true"}):
        yield


def start(writer: DataStreamWriter, name: str, checkpoint: str, trigger: str = "availableNow",
          path: str | None = None) -> StreamingQuery:
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()


def run(writer: DataStreamWriter, name: str, checkpoint: str, trigger: str = "availableNow",
        path: str | None = None, poll_seconds: float = 0.5, more: Callable[[], bool] | None = None) -> StreamingQuery:
    """Run a stream until it has drained what is available, then return it stopped.

    With ``more`` the stream stays active: each time it has caught up, ``more`` is called, and the run ends once that
    returns False. It may bring new data or wait for some. This takes a processing-time trigger.

    For a processing-time trigger the query is stopped once at least one
    micro-batch has completed, no batch is running and the source reports no
    further data.
    """
    query = start(writer, name, checkpoint, trigger, path)
    if trigger in ("availableNow", "once"):
        query.awaitTermination()
        return query
    if more is not None:
        query.processAllAvailable()
        while more():
            query.processAllAvailable()
    while query.isActive:
        if query.exception() is not None:
            break
        status = query.status
        drained = (query.lastProgress is not None and not status.get("isDataAvailable", False)
                   and not status.get("isTriggerActive", False))
        if drained:
            query.stop()
            break
        time.sleep(poll_seconds)
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
