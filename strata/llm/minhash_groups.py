"""Near-duplicate groups of documents: MinHash, banding, exact confirmation, connected components.

1. Each distinct set of five-word shingles gets many universal hash minima; equal sets collapse to one member.
2. Documents that agree on a band of minima become candidates, joined into clusters by components.
3. Within a cluster, pairs whose signatures agree enough are confirmed on their full shingle sets. A large
   cluster is cut into blocks, and every pair of blocks is a task of its own. A pair that is already
   connected needs no check, so at most one link per member and task leaves it.
4. Components over the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import saved
from strata.llm.words import hash_words, mix, text_slices

_WIDTH = 5  # words in a shingle
_BANDS, _ROWS = 32, 8
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2 + _WIDTH, _BANDS * _ROWS), dtype=np.uint64)
_FACTORS, _OFFSETS = _SEEDS[0] | np.uint64(1), _SEEDS[1]
_PLACES = _SEEDS[2:, 0] | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct five-word shingles; of all its words if it has fewer."""
    words, at = hash_words(texts)
    n = max(len(words) - _WIDTH + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k, factor in enumerate(_PLACES):
        runs += words[k:k + n] * factor
    runs = mix(runs)
    for start, stop in zip(at.tolist(), at[1:].tolist()):
        if stop - start >= _WIDTH:
            yield np.unique(runs[start:stop - _WIDTH + 1])
        else:  # an empty text has the empty set
            yield mix(np.array([(words[start:stop] * _PLACES[:stop - start]).sum() + np.uint64(stop - start)], np.uint64))[:stop - start]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every universal hash (multiply, add, take the upper half) over a set."""
    least = np.full(len(_FACTORS), 1 << 32, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, ((shingles[i:i + 512, None] * _FACTORS + _OFFSETS) >> np.uint64(32)).min(0), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = _SEEDS[2:3, :_ROWS] | np.uint64(1)
    for batch in batches:
        for piece in text_slices(batch):
            sizes, keys, bands, marks = [], [], [], []
            for shingles in shingle_sets(piece.column("text")):
                least = signature(shingles)
                sizes.append(len(shingles))
                keys.append((shingles.sum(), mix(shingles ^ np.uint64(1)).sum()))
                bands.append(mix((least.reshape(_BANDS, _ROWS) * band).sum(1) + np.arange(_BANDS, dtype=np.uint64)))
                marks.append(least.astype(np.uint8).tobytes())
            keys = np.array(keys, np.uint64).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) * _BANDS + 1, _BANDS), pa.int32()),
                                             pa.array(np.concatenate(bands).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), lists,
                 pa.array(marks, pa.binary())], ["doc_id", "n_shingles", "key1", "key2", "bands", "marks"])


def _confirm(threshold: int, block: pa.Table) -> pa.Table:
    """Links that connect the documents of a block, or of two blocks with each other."""
    ids, left = np.asarray(block["doc_id"]), np.asarray(block["side"]) == 0
    marks = np.frombuffer(b"".join(block["marks"].to_pylist()), np.uint8).reshape(len(ids), -1)
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    places = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    inside, group, links = np.zeros(max(p.max() for p in places) + 1, bool), np.arange(len(ids)), []
    one_block = left.all()
    # Agreement of the signatures scatters around the similarity; five standard deviations below are let through.
    enough = threshold / 100 - 5 * np.sqrt(threshold / 100 * (1 - threshold / 100) / marks.shape[1])
    for x in range(len(ids)) if one_block else np.flatnonzero(left):
        others = np.arange(x + 1, len(ids)) if one_block else np.flatnonzero(~left)
        low, high = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
        others = others[(group[others] != group[x]) & (100 * low >= threshold * high)]
        if not len(others):
            continue
        alike = (marks[others] == marks[x]).mean(1)
        order = np.argsort(-alike, kind="stable")
        inside[places[x]] = True
        for y in others[order[alike[order] >= enough]].tolist():
            if group[y] != group[x]:
                shared = np.count_nonzero(inside[places[y]])
                if 100 * shared >= threshold * (sizes[x] + sizes[y] - shared):
                    group[group == group[y]] = group[x]
                    links.append((ids[x], ids[y]))
        inside[places[x]] = False
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicate_groups(docs: DataFrame, threshold: int = 80, block_docs: int = 1500,
                          block_shingles: int = 1_500_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of five-word shingles overlap by ``threshold`` per cent or more (A-Z counts as
    a-z; shorter texts are one shingle). ``component_id`` is the smallest id reachable by links and ``kept`` marks the
    document that has it. Texts without a word are linked with nothing. Rows that share an id count as one document; a row
    without an id stands alone, with a NULL component, and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = saved(docs.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, "
                                          "bands array<bigint>, marks binary"), "minhash-signatures")
    linked = signed.where("doc_id is not null and n_shingles > 0")
    keys = ["n_shingles", "key1", "key2"]
    copies = (linked.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").drop("last"))
    signed = signed.join(copies, keys, "left").withColumn(
        "first", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
    firsts = signed.where("doc_id = first and n_shingles > 0")

    in_band = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    clusters = connected_components(in_band.join(shared, "band").select(F.col("doc_id").alias("a"), "b"), "minhash-clusters")

    members = firsts.join(clusters, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", "marks", "root")
    members = saved(members, "minhash-members")
    cut = F.ceil(F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / block_shingles)).cast("int")
    members = members.join(members.groupBy("root").agg(cut.alias("blocks")), "root")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                data = pa.array([s.tobytes() for s in shingle_sets(piece.column("text"))], pa.binary())
                rest = [(c, n) for c, n in zip(piece.columns, piece.schema.names) if n != "text"]
                yield pa.RecordBatch.from_arrays([*(c for c, _ in rest), data], [*(n for _, n in rest), "shingles"])

    texts = docs.join(members, "doc_id").select("doc_id", "root", "blocks", "marks", "text").mapInArrow(
        sets, "doc_id bigint, root bigint, blocks int, marks binary, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = (texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .withColumn("side", (F.col("own") > F.col("other")).cast("int")))
    links = pairs.groupBy("root", "low", "high").applyInArrow(lambda block: _confirm(threshold, block), "a bigint, b bigint")
    groups = connected_components(links, "minhash-links")
    component = F.coalesce("root", "first")
    return signed.drop("bands", "marks").join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
