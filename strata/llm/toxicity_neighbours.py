"""Toxicity from the nearest labelled examples, by exact cosine of TF-IDF vectors.

The terms are all words in the examples. Each counts by its rarity and by how unevenly the two
labels use it. Examples with the same vector share an entry of the index. A search reads the posting lists of rare terms in
full. What common terms can add is bounded by their largest weight within each block of entries, and by the length of the
entry's vector in these terms. Their weights are added up only for entries that could still be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import NON_LETTERS, hash_words, text_slices

_BLOCK = 16
_COMMON = 0.02  # share of entries from which a term's weights are bounded by block first


def _terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term) of all words; with ``known`` (sorted), only its terms, as places in it."""
    terms, at = hash_words(texts, NON_LETTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    if known is None:
        return owner, terms
    if not len(known):
        return owner[:0], np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = known[place] == terms
    return owner[hit], place[hit]


def _vectors(texts: pa.Array, terms: np.ndarray, worth: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Unit vectors as terms, their counts and weights, of the texts that have any known term."""
    owner, place = _terms(texts, terms)
    pairs, n = np.unique(owner * max(len(terms), 1) + place, return_counts=True)
    owner, place = np.divmod(pairs, max(len(terms), 1))
    weight = (1 + np.log(n)) * worth[place]
    texts_found, first = np.unique(owner, return_index=True)
    for text, start, stop in zip(texts_found.tolist(), first.tolist(), [*first[1:].tolist(), len(owner)]):
        w = weight[start:stop]
        yield text, place[start:stop].astype(np.int32), n[start:stop].astype(np.int32), (w / np.sqrt(w @ w)).astype(np.float32)


@dataclass(frozen=True)
class Lists:
    """Sparse rows: row i has ``values[codes]`` at ``places``, both from ``at[i]`` to ``at[i + 1]``."""

    at: np.ndarray
    places: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @staticmethod
    def build(rows: np.ndarray, places: np.ndarray, counts: np.ndarray, size: int) -> Lists:
        """Values are the logarithms of ``counts``, plus one. Every task holds the lists, so they take the smallest types that fit."""
        small = lambda x: x.astype(np.min_scalar_type(int(x.max(initial=0))))
        order = np.argsort(rows, kind="stable")
        known = np.flatnonzero(np.bincount(counts)) if len(counts) else np.empty(0, np.int64)
        codes = np.searchsorted(known, counts)
        at = np.append(0, np.cumsum(np.bincount(rows, minlength=size)))
        return Lists(at.astype(np.int32 if at[-1] < 1 << 31 else np.int64), small(places)[order], small(codes)[order], 1 + np.log(known))

    def read(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all that ``rows`` hold: the number of the row among them, place and value."""
        size = (self.at[rows + 1] - self.at[rows]).astype(np.int64)
        at = np.arange(size.sum()) + np.repeat(self.at[rows] - np.cumsum(size) + size, size)
        return np.repeat(np.arange(len(rows)), size), self.places[at], self.values[self.codes[at]]


@dataclass(frozen=True)
class ExampleIndex:
    """Entries (distinct vectors) with how many examples each stands for and how many of them are toxic."""

    terms: np.ndarray
    worth: np.ndarray
    row: np.ndarray  # of a common term in ``largest``, else -1
    rare: Lists  # by term: entries, with the logarithms of counts
    common: Lists  # by entry: rows of common terms, likewise
    norm: np.ndarray  # of each entry's vector
    largest: np.ndarray  # common term x block of entries
    common_norm: np.ndarray  # length of each entry's unit vector in common terms
    examples: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray  # one example of each entry, as evidence
    plain_rate: float  # toxic share of the examples without any term

    @staticmethod
    def build(terms: np.ndarray, worth: np.ndarray, rows: list[tuple[int, int, bytes, bytes]], plain_rate: float) -> ExampleIndex:
        """``rows``: (doc_id, label, terms, counts) of every example that has a term."""
        found: dict[tuple[bytes, bytes], list[int]] = {}
        for doc_id, label, places, counts in rows:
            entry = found.setdefault((places, counts), [0, 0, doc_id])
            entry[:] = entry[0] + 1, entry[1] + label, min(entry[2], doc_id)
        uses = np.zeros(len(terms), np.int64)
        for places, _ in found:
            uses[np.frombuffer(places, np.int32)] += 1

        def most_used(vector: tuple[bytes, bytes]) -> tuple[int, bytes]:
            places = np.frombuffer(vector[0], np.int32)
            return int(places[uses[places].argmax()]), vector[0]

        entries = sorted(found, key=most_used)  # so a block's entries share terms
        # The driver builds this beside Spark, so intermediate arrays stay small.
        places = np.frombuffer(b"".join(p for p, _ in entries), np.int32)
        count = np.frombuffer(b"".join(n for _, n in entries), np.int32)
        entry = np.repeat(np.arange(len(entries), dtype=np.int32), [len(p) // 4 for p, _ in entries])
        often = uses >= max(_COMMON * len(entries), 1)
        row = np.where(often, np.cumsum(often) - 1, -1).astype(np.int32)
        rare = ~often[places]
        rare_lists = Lists.build(places[rare], entry[rare], count[rare], len(terms))
        common = ~rare
        norm = np.bincount(entry[rare], ((1 + np.log(count[rare])) * worth[places[rare]]) ** 2, len(entries))
        places, count, entry = row[places[common]], count[common], entry[common]
        weight = (1 + np.log(count)) * worth[often][places]
        common_norm = np.bincount(entry, weight ** 2, len(entries))
        norm = np.sqrt(norm + common_norm)
        common_norm = np.sqrt(common_norm) / norm
        largest = np.zeros((int(often.sum()), -(-len(entries) // _BLOCK)), np.float32)
        np.maximum.at(largest, (places, entry // _BLOCK), (weight / norm[entry]).astype(np.float32))
        n, toxic, ids = np.array([found[v] for v in entries], np.int64).reshape(-1, 3).T
        return ExampleIndex(terms, worth, row, rare_lists, Lists.build(entry, places, count, len(entries)), norm, largest, common_norm,
                            n, toxic, ids, plain_rate)

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries with the largest cosine above 0, and these cosines, in order."""
        size, row = len(self.ids), self.row[places]
        worth = weights * self.worth[places]
        of, entry, level = self.rare.read(places[row < 0])
        similar = np.bincount(entry, worth[row < 0][of] * level, size) / self.norm
        query = np.zeros(len(self.largest))
        query[row[row >= 0]] = worth[row >= 0]
        ours = weights[row >= 0]
        by_block = np.repeat(ours @ self.largest[row[row >= 0]], _BLOCK)[:size]
        bound = similar + np.minimum(by_block, np.linalg.norm(ours) * self.common_norm) + 1e-5  # rounding

        def add_common(entries: np.ndarray) -> np.ndarray:
            of, term, level = self.common.read(entries)
            return similar[entries] + np.bincount(of, query[term] * level, len(entries)) / self.norm[entries]

        entries = np.argpartition(-bound, 2 * k)[:2 * k] if size > 2 * k else np.arange(size)
        exact = add_common(entries)
        if size > 2 * k:
            least = np.partition(exact, -k)[-k]
            bound[entries] = -1
            more = np.flatnonzero(bound >= least)
            entries, exact = np.append(entries, more), np.append(exact, add_common(more))
        order = np.lexsort((entries, -exact))[:k]
        order = order[exact[order] > 0]
        return entries[order], np.minimum(exact[order], 1.0)

    def vote(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[float, list[int]]:
        """Toxic share of the ``k`` nearest examples, drawn towards ``plain_rate``, and their ids. The nearer, the more one counts."""
        left, mass, toxic, ids = k, 1.0, self.plain_rate, []
        for entry, similarity in zip(*self.nearest(places, weights, k)):
            n = min(left, int(self.examples[entry]))
            counts = n * similarity / (1.01 - similarity)  # an equal text outweighs all that merely resemble
            mass += counts
            toxic += counts * self.toxic[entry] / self.examples[entry]
            ids.append(int(self.ids[entry]))
            left -= n
            if not left:
                break
        return float(toxic / mass), ids


def learn(labelled: DataFrame, max_examples: int = 20_000) -> ExampleIndex:
    """Build the index from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1); NULL labels are passed over.

    Of more rows than ``max_examples``, about that many are taken by a hash of the id: this bounds the index that every
    task holds. All terms of these examples are in it.
    """
    rows = labelled.where("toxic in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    share = max_examples / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = saved(rows, "toxicity-examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                owner, term = _terms(piece.column("text"))
                order = np.lexsort((term, owner))
                owner, term = owner[order], term[order]
                new = np.append(True, (owner[1:] != owner[:-1]) | (term[1:] != term[:-1]))[:len(term)]
                toxic = np.asarray(piece.column("toxic"))[owner[new]].astype(np.int64)
                terms, at = np.unique(term[new], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.bincount(at, 1 - toxic, len(terms)).astype(np.int64)),
                     pa.array(np.bincount(at, toxic, len(terms)).astype(np.int64))], ["term", "plain", "toxic"])

    texts = rows.groupBy("text").agg(F.max("toxic").alias("toxic"))  # copies of one text must not mark a term
    n = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    n0, n1 = n.get(0, 0), n.get(1, 0)
    found = (texts.mapInArrow(count, "term bigint, plain bigint, toxic bigint").groupBy("term")
             .agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic")).toArrow())  # bounded by the examples' number
    terms = np.asarray(found["term"]).view(np.uint64)
    order = np.argsort(terms)
    terms, plain, toxic = terms[order], np.asarray(found["plain"])[order], np.asarray(found["toxic"])[order]
    uneven = np.abs(np.log((toxic + 0.5) / (n1 + 1)) - np.log((plain + 0.5) / (n0 + 1)))
    worth = np.log((1.5 + n0 + n1) / (0.5 + plain + toxic)) * (0.01 + uneven)  # above 0 for every term
    shared = labelled.sparkSession.sparkContext.broadcast((terms, worth))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                places, counts = [b""] * piece.num_rows, [b""] * piece.num_rows
                for text, p, n, _ in _vectors(piece.column("text"), *shared.value):
                    places[text], counts[text] = p.tobytes(), n.tobytes()
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("toxic").cast(pa.int32()), pa.array(places, pa.binary()),
                                                  pa.array(counts, pa.binary())], ["doc_id", "toxic", "places", "counts"])

    examples = saved(rows.mapInArrow(vectors, "doc_id bigint, toxic int, places binary, counts binary"), "toxicity-vectors")
    without = examples.where("length(places) = 0").agg(F.avg("toxic"), F.count("*")).first()
    listed = [(row.doc_id or 0, row.toxic, bytes(row.places), bytes(row.counts))
              for row in examples.where("length(places) > 0").toLocalIterator()]
    return ExampleIndex.build(terms, worth, listed, (without[0] or 0.0) * without[1] / (without[1] + 1))


def score(docs: DataFrame, index: ExampleIndex, k: int = 15, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence`` (ids of the nearest examples).

    Only ``text`` is read, all of it. A text without any known term, empty or NULL ones included, gets the toxic share of
    such examples and no evidence. All other columns and repeated rows stay; namesakes are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the examples' number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for piece in text_slices(batch):
                scores, evidence = np.full(piece.num_rows, index.plain_rate), [[] for _ in range(piece.num_rows)]
                for text, places, _, weights in _vectors(piece.column("text"), index.terms, index.worth):
                    scores[text], evidence[text] = index.vote(places, weights, k)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                     pa.array(evidence, pa.list_(pa.int64()))], [*piece.schema.names, "score", "predicted", "evidence"])

    docs = docs.drop("score", "predicted", "evidence")
    added = {"score": F.lit(0.0), "predicted": F.lit(0), "evidence": F.lit(None).cast("array<bigint>")}
    return docs.mapInArrow(run, docs.withColumns(added).schema)
