"""Keyed upsert (SCD type 1) on plain Parquet tables.

An update batch is first reduced to one row per key, then merged with the
current snapshot of the target: target rows whose key appears in the batch
are replaced (a left-anti join), new keys are inserted, nothing is deleted.

The reduction is a single hash aggregate, ``max(struct(order..., rest...))``
per key, so it is partially aggregated before the shuffle and a key with many
versions never lands in one task as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "id", order: Sequence[str] = (),
                   drop: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, then by the remaining columns.

    Remaining columns break ties in column order, so the choice is
    deterministic and replaying the same batch gives the same row. Columns in
    ``drop`` take part in the ordering (when listed in ``order``) and are
    removed from the output. NULL keys are rejected by the caller.
    """
    order = [c for c in order if c in df.columns]
    rest = [c for c in df.columns if c != key and c not in order]
    out_cols = [c for c in df.columns if c not in set(drop)]
    fields = [F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(f"`{c}`").alias(f"r{i}") for i, c in enumerate(rest)]
    best = df.groupBy(F.col(f"`{key}`").alias(key)).agg(F.max(F.struct(*fields)).alias("_best"))
    names = {c: f"_best.o{i}" for i, c in enumerate(order)}
    names.update({c: f"_best.r{i}" for i, c in enumerate(rest)})
    return best.select(*[F.col(key) if c == key else F.col(names[c]).alias(c) for c in out_cols])


def reject_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Fail the batch if any update row has a NULL key (it could never match)."""
    guard = F.when(F.col(f"`{key}`").isNull(),
                   F.raise_error(F.lit(f"upsert batch holds a NULL {key}"))).otherwise(F.lit(True))
    return df.filter(guard)


def merge_by_key(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is absent from ``updates``, plus every update row.

    ``updates`` must already hold one row per key. Columns are aligned by name;
    the result has the target's column order when the target has columns.
    """
    kept = target.join(updates.select(F.col(f"`{key}`")), on=key, how="left_anti")
    cols = target.columns if target.columns else updates.columns
    return kept.select(*cols).unionByName(updates.select(*cols))


def upsert(target: DataFrame, updates: DataFrame, key: str = "id", order: Sequence[str] = (),
           drop: Sequence[str] = ()) -> DataFrame:
    """Reduce ``updates`` to one row per key and merge them into ``target``."""
    reduced = latest_per_key(reject_null_keys(updates, key), key, order, drop)
    return merge_by_key(target, reduced, key)
