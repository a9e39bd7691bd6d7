"""Ranked lexical search: the highest-scoring documents for each of many queries, exact to the last unit.

A score is a scalar product. The query's vector holds a weight for each of its terms, the document's vector the impact
that a term's frequency has in a text of its length. Document vectors are ordered by length and met in buckets:

1. By Cauchy-Schwarz, no score in a bucket exceeds the product of the query's length and the bucket's greatest. Once that is
   below the query's k-th best score so far, all shorter vectors are passed over too.
2. Inside a bucket, the coordinates of the query's heaviest terms are added up. What the others can still contribute is
   bounded by the lengths that remain, which leaves few documents.
3. Those are scored in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import hash_words, text_slices

#: Every ASCII byte but digits and letters. Terms are the runs of all other characters.
BETWEEN_TERMS = bytes(b for b in range(128) if not chr(b).isalnum())

_BUCKET = 4096  # document vectors
_ROUNDING = 1 + 1e-9  # bounds are raised by more than their rounding errors
_HITS = "item int, doc_id bigint, score bigint"


class Queries:
    """Term weights of many queries over one vocabulary, heaviest terms first."""

    def __init__(self, counts: list[dict[int, int]], weights: np.ndarray):
        self.terms, self.weights, self.rest = [], [], []
        for count in counts:
            terms = np.array(sorted(count, key=lambda t: -count[t] * int(weights[t])), np.int64)
            values = np.array([count[t] for t in terms.tolist()], np.int64) * weights[terms]
            self.terms.append(terms)
            self.weights.append(values)
            # What is left of the vector's length from each term on.
            self.rest.append(np.sqrt(np.append(np.cumsum((values.astype(float) ** 2)[::-1])[::-1], 0)))
        self.size = len(weights)


class Bucket:
    """Document vectors of similar length, by document and by term."""

    def __init__(self, ids: np.ndarray, at: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        self.ids, self.at, self.terms, self.impacts = ids, at, terms, impacts
        self.squares = np.add.reduceat(np.append(impacts.astype(float) ** 2, 0), at[:-1])
        self.length = math.sqrt(self.squares.max())
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(ids)), np.diff(at))[order]
        self.by_term = impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(size + 1))

    def survivors(self, terms: np.ndarray, weights: np.ndarray, rest: np.ndarray, least: int) -> np.ndarray:
        """Documents whose score may reach ``least``."""
        # As many heavy terms as it takes for the others to be worth under half of what is asked for.
        focus = int(np.searchsorted(-rest, -least / (2 * self.length)))
        so_far, squares = np.zeros(len(self.ids)), self.squares.copy()
        for term, weight in zip(terms[:focus].tolist(), weights[:focus].tolist()):
            here = slice(self.starts[term], self.starts[term + 1])
            impacts = self.by_term[here].astype(float)
            so_far[self.rows[here]] += weight * impacts
            squares[self.rows[here]] -= impacts ** 2
        bound = so_far + rest[min(focus, len(terms))] * np.sqrt(np.maximum(squares, 1e-9 * self.squares))
        return np.flatnonzero(bound * _ROUNDING >= least)

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weights`` holds one integer for every term of the vocabulary."""
        sizes = np.diff(self.at)[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.at[rows] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[places]] * self.impacts[places], ends - sizes)


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many terms each text has, and which of the vocabulary how often. Texts without any term are left out."""
    for batch in batches:
        for piece in text_slices(batch):
            words, at = hash_words(piece.column("text"), BETWEEN_TERMS)
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[place] == words
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[known]
            pairs, counts = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
            doc, terms = np.divmod(pairs, len(vocabulary))
            ends = np.searchsorted(doc, np.arange(len(at)))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(at)), *lists], ["doc_id", "n_terms", "terms", "counts"]
            ).filter(pa.array(np.diff(at) > 0))


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, k: int, least: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query; ``least`` holds scores that k documents elsewhere are known to reach."""
    least = least.copy()
    best = [np.empty((0, 2), np.int64) for _ in queries.terms]  # negative score and id, so that sorting ranks them
    active = [i for i, terms in enumerate(queries.terms) if len(terms)]
    dense = np.zeros(queries.size, np.int64)
    for bucket in _buckets(batches, queries.size):
        still = []
        for i in active:
            terms, weights, rest = queries.terms[i], queries.weights[i], queries.rest[i]
            if bucket.length * rest[0] * _ROUNDING < least[i]:
                continue  # and so will all that follow, which are shorter
            still.append(i)
            rows = bucket.survivors(terms, weights, rest, int(least[i]))
            if not len(rows):
                continue
            dense[terms] = weights
            scores = bucket.scores(rows, dense)
            dense[terms] = 0
            good = scores >= least[i]
            both = np.vstack([best[i], np.column_stack([-scores[good], bucket.ids[rows[good]]])])
            best[i] = both[np.lexsort((both[:, 1], both[:, 0]))][:k]
            if len(best[i]) == k:
                least[i] = max(least[i], -best[i][-1, 0])
        active = still
        if not active:
            break
    items = np.repeat(np.arange(len(best)), [len(b) for b in best])
    found = np.vstack([*best, np.empty((0, 2), np.int64)])
    yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), pa.array(found[:, 1]), pa.array(-found[:, 0])],
                                     ["item", "doc_id", "score"])


def _buckets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Bucket]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BUCKET):
            part = batch.slice(start, _BUCKET)
            terms, impacts = part.column("terms"), part.column("impacts")
            at = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
            yield Bucket(part.column("doc_id").to_numpy(), at, terms.flatten().to_numpy(), impacts.flatten().to_numpy(), size)


def search(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 10_000) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best of ``docs`` (``doc_id``, ``text``) for each item.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z is folded. With N documents that have a term, df
    of them holding it, and n terms in a text against L in all of them, a term of an item that occurs tf times adds
    ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
    ``m = 25 + 75 * n * N // L``. Only scores above 0 count. Equal scores rank by ascending ``doc_id``.

    ``items`` (``item_id``, ``text``) are taken in blocks of about ``block``, each in one pass over all documents. NULL
    texts have no terms. Each distinct text of an ``item_id`` is ranked on its own. Rows that share a ``doc_id`` are
    documents of their own; those without one count in N, L and df, but aren't ranked. Empty tables give an empty one.
    Other columns are ignored.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = max(1, math.ceil(items.count() / block))
    found = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        hits = _search_block(docs, rows, k)
        names = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                                  f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        hits = hits.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = hits if found is None else found.union(hits)
    return found


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    hashes, at = hash_words(pa.array([row.text for row in items], pa.string()), BETWEEN_TERMS)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], "item int, rank int, doc_id bigint, score bigint")
    counted = saved(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _count_terms(batches, vocabulary),
        "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"), "term-counts")
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n + 2)), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * n + 2) / (2 * row["count"] + 1)))
    counts = [dict(zip(*(x.tolist() for x in np.unique(terms[a:b], return_counts=True)))) for a, b in zip(at, at[1:])]
    queries = spark.sparkContext.broadcast(Queries(counts, weights))

    m = F.lit(25) + F.expr(f"75 * n_terms * {n} div {total}")
    vectors = counted.where("doc_id is not null and size(terms) > 0").withColumn("m", m).select(
        "doc_id", "terms", F.expr("transform(counts, tf -> 1000000000L * tf div (1000L * tf + 8 * m))").alias("impacts"))
    length = F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors = saved(vectors.withColumn("length", length), "document-vectors")

    def best(part: DataFrame, least: np.ndarray) -> DataFrame:
        hits = part.select("doc_id", "terms", "impacts").mapInArrow(lambda batches: _search(batches, queries.value, k, least), _HITS)
        ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        return hits.withColumn("rank", ranked).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")

    # The longest vectors come first: their k-th best scores let every task pass over most of its own.
    least = np.ones(len(items), np.int64)
    for row in best(vectors.orderBy(F.desc("length")).limit(_BUCKET), least).where(F.col("rank") == k).collect():
        least[row.item] = row.score
    in_order = vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    return saved(best(in_order, least), "search-hits")
