"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.workspace import new_run_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once and read back: computed once, and safe from lost executors."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def renamed(frame: DataFrame, needed: list[str]) -> tuple[DataFrame, list[Column]]:
    """``frame`` with all columns but ``needed`` under neutral names, and the expressions that restore it.

    An operator can then add columns of any name without touching those that merely pass through.
    """
    names = {c: c if c in needed else f"passed_{i}" for i, c in enumerate(frame.columns)}
    return (frame.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())),
            [F.col(name).alias(c) for c, name in names.items()])
