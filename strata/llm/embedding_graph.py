"""Near-duplicate embeddings through hierarchical navigable small-world graphs.

Vectors that share a label are cut into shards, each with a graph of its own. Every vector is looked up in every
shard of its label. A search keeps a beam of the nearest vectors seen and goes on while it finds links; an audit compares
some of the searches with all vectors of the shard and doubles the beam until they come upon the nearest vector, be it a
link or not, and on the links. Only confirmed links count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import saved

_GRAPH = "label int, shard int, vec_id bigint, copies bigint, unit binary, neighbours array<array<int>>"


class SmallWorld:
    """A graph over unit vectors (rows). ``neighbours[node][level]`` lists a node's links; few nodes reach high levels."""

    def __init__(self, vectors: np.ndarray, neighbours: list[list[list[int]]]):
        self.vectors, self.neighbours = vectors, neighbours
        self.entry = max(range(len(neighbours)), key=lambda i: len(neighbours[i]), default=None)
        self.base = [np.array(levels[0], np.int64) for levels in neighbours]

    @staticmethod
    def build(vectors: np.ndarray, links: int = 12, candidates: int = 48, seed: int = 11) -> SmallWorld:
        """Insert the vectors in order.

        A node links to near ones that are not nearer to a link chosen before. A link that a full list gives up is
        handed to the chosen neighbour that is nearer to its end, so every node stays within reach.
        """
        heights = np.random.default_rng(seed).geometric(1 - 1 / links, len(vectors))
        neighbours: list[list[list[int]]] = [[[] for _ in range(h)] for h in heights]

        def choose(node: int, near: np.ndarray, limit: int) -> tuple[list[int], list[tuple[int, int]]]:
            """Chosen neighbours, and (chosen, other) for each one left out because it is nearer to a chosen one."""
            alike = vectors[near] @ vectors[node]
            order = np.argsort(-alike, kind="stable")
            near, alike = near[order], alike[order]
            among = vectors[near] @ vectors[near].T
            open_, chosen, left_out = np.ones(len(near), bool), [], []
            while len(chosen) < limit and open_.any():
                k = int(open_.argmax())
                chosen.append(int(near[k]))
                open_[k] = False
                nearer = open_ & (among[k] > alike + 1e-12)
                open_ &= ~nearer
                left_out += [(chosen[-1], other) for other in near[nearer].tolist()]
            return chosen, left_out

        def link(node: int, other: int, level: int) -> None:
            todo = [(node, other)]
            while todo:
                node, other = todo.pop()
                its = neighbours[node][level]
                if other not in its:
                    its.append(other)
                    if len(its) > 3 * links:
                        its[:], left_out = choose(node, np.array(its), len(its))
                        todo += left_out

        for level in range(int(max(heights, default=0))):
            present = np.flatnonzero(heights > level)
            for start in range(0, len(present), 256):
                block = present[start:start + 256]
                alike = vectors[block] @ vectors[present[:start + len(block)]].T
                for k, node in enumerate(block.tolist()):
                    before = alike[k, :start + k]
                    near = np.argpartition(-before, candidates)[:candidates] if len(before) > candidates else np.arange(len(before))
                    for other in choose(node, present[near], links)[0]:
                        link(node, other, level)
                        link(other, node, level)
        return SmallWorld(vectors, neighbours)

    def search(self, query: np.ndarray, threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes found with a similarity of ``threshold`` or more, and for every node whether the search came upon it."""
        node = self.entry
        alike = float(self.vectors[node] @ query)
        for level in range(len(self.neighbours[node]) - 1, 0, -1):
            while near := self.neighbours[node][level]:
                values = self.vectors[near] @ query
                k = int(values.argmax())
                if values[k] <= alike:
                    break
                node, alike = near[k], float(values[k])
        seen = np.zeros(len(self.vectors), bool)
        seen[node] = True
        todo, kept, found = [(-alike, node)], [alike], [node] if alike >= threshold else []
        while todo:
            alike, node = heapq.heappop(todo)
            if len(kept) >= beam and -alike < min(kept[0], threshold):
                break
            near = self.base[node]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for value, other in zip((self.vectors[near] @ query).tolist(), near.tolist()):
                if value >= threshold:
                    found.append(other)
                if len(kept) < beam or value > kept[0] or value >= threshold:
                    heapq.heappush(todo, (-value, other))
                    (heapq.heappush if len(kept) < beam else heapq.heappushpop)(kept, value)
        return np.array(found, np.int64), seen


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    data = column.to_pylist()
    return np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)


def _build(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id").combine_chunks()
    graph = SmallWorld.build(_vectors(shard["unit"]))
    return shard.append_column("neighbours", pa.array(graph.neighbours, pa.list_(pa.list_(pa.int32()))))


def _search(threshold: float, beam: int, audits: int, recall: float, key: tuple, queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Links of one shard's vectors in another shard (or the same): how many each vector has, and a spanning forest."""
    shard = shard.sort_by("vec_id").combine_chunks()
    same = key[1].as_py() == key[2].as_py()
    q_ids, q_copies, q = np.asarray(queries["vec_id"]), np.asarray(queries["copies"]), _vectors(queries["unit"])
    ids, copies = np.asarray(shard["vec_id"]), np.asarray(shard["copies"])
    graph = SmallWorld(_vectors(shard["unit"]), shard["neighbours"].to_pylist())
    sample = np.linspace(0, len(q) - 1, min(audits, len(q))).astype(int)
    alike = q[sample] @ graph.vectors.T
    true = (alike >= threshold).sum()
    # Most samples may have no link here, but each has a nearest vector besides itself.
    nearest = np.where(q_ids[sample][:, None] == ids, -np.inf, alike).argmax(1)
    while beam < len(ids):
        got = [graph.search(q[i], threshold, beam) for i in sample]
        if all(seen[n] for (_, seen), n in zip(got, nearest)) and sum(len(found) for found, _ in got) >= recall * true:
            break
        beam *= 2
    n_q, n_s = np.zeros(len(q), np.int64), np.zeros(len(ids), np.int64)
    group: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := group.get(x, x)) != x:
            group[x] = x = group.get(up, up)
        return x

    pairs = []
    for i, query in enumerate(q):
        found, _ = graph.search(query, threshold, beam)
        found = found[ids[found] != q_ids[i]]
        n_q[i] = copies[found].sum()
        if not same:
            n_s[found] += q_copies[i]
        mine = root(int(q_ids[i]))
        for other in ids[found].tolist():
            if (its := root(other)) != mine:
                group[its] = mine
                pairs.append((int(q_ids[i]), other))
    counts = [(a, a, n) for a, n in [*zip(q_ids.tolist(), n_q.tolist()), *zip(ids.tolist(), n_s.tolist())] if n]
    a, b, n = zip(*counts, *((a, b, 0) for a, b in pairs)) if counts or pairs else ((), (), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(n, pa.int64())})


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision; NULL for a vector that can't be compared."""
    for batch in batches:
        units = []
        for vector in batch.column("embedding").to_pylist():
            vector = np.array(vector or [np.nan], np.float64)  # a NULL component becomes NaN
            largest = np.abs(vector).max()
            usable = np.isfinite(largest) and largest > 0
            vector = vector / largest if usable else vector
            units.append((vector / np.sqrt(vector @ vector)).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())],
                                         ["vec_id", "label", "unit"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, shard_size: int = 8192, beam: int = 32,
                           audits: int = 64, recall: float = 0.999) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors with equal labels are linked when their cosine is ``threshold`` or more. A vector that is NULL, empty or zero, or
    holds a NULL or non-finite component, and one without a label, is linked with nothing; so are vectors of other
    lengths. ``component_id`` is the smallest id reachable by links and ``kept`` marks its row. Rows with an equal vector are
    searched once and linked to each other. A row without an id counts as nobody's link and is kept. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), F.col("embedding").cast("array<double>"))
    units = saved(rows.mapInArrow(_units, "vec_id bigint, label int, unit binary").withColumn("width", F.octet_length("unit")),
                  "embedding-units")
    usable = units.where("vec_id is not null and label is not null and unit is not null")
    classes = saved(usable.groupBy("label", "width", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
                    "embedding-classes")
    cut = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / shard_size).cast("int").alias("shards"))
    # Vectors of one label but another length form a label of their own.
    part = F.hash("label", "width")
    spread = classes.join(cut, ["label", "width"]).select(
        part.alias("label"), F.pmod(F.xxhash64("first"), F.col("shards")).cast("int").alias("shard"),
        F.col("first").alias("vec_id"), "copies", "unit", "shards")
    graphs = saved(spread.drop("shards").groupBy("label", "shard").applyInArrow(_build, _GRAPH), "embedding-graphs")

    # Shard i looks into every shard j from i on; a link found counts for both ends.
    queries = spread.withColumn("of", F.explode(F.sequence("shard", F.col("shards") - 1)))
    targets = graphs.withColumn("from", F.explode(F.sequence(F.lit(0), "shard")))
    found = saved(
        queries.select("label", F.col("shard").alias("from"), "of", "vec_id", "copies", "unit").groupBy("label", "from", "of")
        .cogroup(targets.select("label", "from", F.col("shard").alias("of"), "vec_id", "copies", "unit", "neighbours")
                 .groupBy("label", "from", "of"))
        .applyInArrow(lambda key, a, b: _search(threshold, beam, audits, recall, key, a, b), "a bigint, b bigint, links bigint"),
        "embedding-links")
    groups = connected_components(found.where("a <> b").select("a", "b"), "embedding-groups")
    links = found.where("links > 0").groupBy("a").agg(F.sum("links").alias("links"))

    first = (classes.select("label", "width", "unit", "first", "copies")
             .join(links, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("label", "width", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "first").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return units.join(first, ["label", "width", "unit"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
