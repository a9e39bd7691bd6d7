"""Language-model scores from a weighted backoff automaton of word n-grams.

Words are runs between ASCII white space (A-Z as a-z), and every document ends with an end token. All training documents are
counted. Repeated n-grams become states; each has arcs to longer ones and a failure arc to its suffix, weighted by the
probability that discounting left over. One walk from left to right carries the state and adds up log-probabilities.

The model grows with the corpus and may be too large for one task. The corpus is therefore cut into slices, and the n-grams
by their hashes into parts. Each part adds up what the slices counted and answers every slice about its own n-grams only;
from the answers the slice builds the piece of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import hash_words, mix, text_slices

_END = np.uint64(0xE0D)  # stands for the end of a document
_GRAM_DISCOUNT = 0.75  # taken from every count of two words or more
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NOBODY = -1  # in place of a slice: sums for the part itself


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by the end token, and where each text's begin."""
    words, at = hash_words(texts)
    return np.insert(words, at[1:], _END), at + np.arange(len(at))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class BackoffAutomaton:
    """State 0 knows nothing, states 1 to ``len(words)`` the last word, the rest longer n-grams.

    ``arcs`` holds ``state * len(words) + word`` in order. ``target``, ``gain``: where such an arc leads and its log10
    probability. ``fail``, ``backoff``: each state's failure arc and its log10 weight.
    """

    total: int
    distinct: int
    discount: float
    words: np.ndarray
    arcs: np.ndarray
    target: np.ndarray
    gain: np.ndarray
    fail: np.ndarray
    backoff: np.ndarray

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts; unseen words share what discounting took from the seen ones."""
        unseen = max(self.discount * self.distinct, 0.5)
        return np.log10(np.where(counts > 0, counts - self.discount, unseen) / max(self.total, 1))

    def walk(self, tokens: np.ndarray, alone: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 probability of each text; all texts move ahead together, one token at a time."""
        word, lengths = _find(self.words, tokens), np.diff(at)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = at[:-1][order], lengths[order]
        state, score = np.zeros(len(order), np.int64), np.zeros(len(order))
        active = len(order)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[active - 1] <= step:
                active -= 1
            here = starts[:active] + step
            w, rest = word[here], np.flatnonzero(state[:active])
            following = w + 1  # the state of the word alone, or 0
            open_ = np.ones(active, bool)
            while len(rest):
                arc = _find(self.arcs, np.where(w[rest] >= 0, state[rest] * len(self.words) + w[rest], -1))
                hit = arc >= 0
                done, arc = rest[hit], arc[hit]
                score[done] += self.gain[arc]
                following[done] = self.target[arc]
                open_[done] = False
                rest = rest[~hit]
                score[rest] += self.backoff[state[rest]]
                state[rest] = self.fail[state[rest]]
                rest = rest[state[rest] > 0]
            score[:active] += np.where(open_, alone[here], 0.0)
            state[:active] = following
        out = np.empty(len(order))
        out[order] = score
        return out


def _slices(slice_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 20, 0
        for batch in batches:
            for piece in text_slices(batch):
                if held > slice_bytes:
                    number, held = number + 1, 0
                held += piece.column("text").nbytes
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(np.full(piece.num_rows, number, np.int64))],
                                                 [*piece.schema.names, "slice"])
    return run


def _grams(tokens: np.ndarray, at: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the keys of the n-grams that end at each token, and whether the text has that many tokens there."""
    place, keys = np.arange(len(tokens)) - np.repeat(at[:-1], np.diff(at)), tokens
    for length in range(1, order + 1):
        if length > 1:
            keys = mix(np.append(np.uint64(0), keys[:-1]) * _STEP + tokens)
        yield keys, place >= length - 1


def _joined(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of several pieces as one."""
    lengths = np.concatenate([np.empty(0, np.int64), *(np.diff(at) for _, at in pieces)])
    return np.concatenate([np.empty(0, np.uint64), *(tokens for tokens, _ in pieces)]), np.append(0, np.cumsum(lengths))


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` as one binary value between each two ``cuts``."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that sorted ``keys`` belong to, and where each one's begin."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    return part[cuts].astype(np.int64), np.append(cuts, len(keys))


_COUNTS = pa.schema([("part", pa.int64()), ("slice", pa.int64()), ("length", pa.int32()), ("grams", pa.binary()), ("heads", pa.binary()),
                     ("n", pa.binary())])
_TOTALS = pa.schema([("part", pa.int64()), ("slice", pa.int64()), ("length", pa.int32()), ("grams", pa.binary()), ("n", pa.binary()),
                     ("tokens", pa.int64()), ("kinds", pa.int64()), ("once", pa.int64()), ("twice", pa.int64())])
_ANSWERS = pa.schema([("slice", pa.int64()), ("length", pa.int32()), ("grams", pa.binary()), ("n", pa.binary()), ("taken", pa.binary())])


def _count(order: int, parts: int):
    """Each slice's distinct n-grams, what precedes their last words, and how often its training documents use them."""

    def counted(number: int, pieces: list[tuple[np.ndarray, np.ndarray]], training: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tokens, at = _joined(pieces)
        training, before = np.repeat(np.concatenate(training), np.diff(at)), tokens[:0]
        for length, (keys, whole) in enumerate(_grams(tokens, at, order), 1):
            ends = np.flatnonzero(whole)
            grams, first, place = np.unique(keys[ends], return_index=True, return_inverse=True)
            n = np.bincount(place, training[ends], len(grams)).astype(np.uint32)
            part, cuts = _by_part(grams, parts)
            heads = before[ends[first] - 1] if length > 1 else before
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(np.full(len(part), number)), pa.array(np.full(len(part), length, np.int32)), _packed(grams, cuts),
                 _packed(heads, cuts if length > 1 else cuts * 0), _packed(n, cuts)], schema=_COUNTS)
            before = keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pieces, training = None, [], []
        for batch in batches:
            for piece in text_slices(batch):
                of = np.asarray(piece.column("slice"))
                for start, stop in zip(cuts := [0, *(np.flatnonzero(np.diff(of)) + 1).tolist()], [*cuts[1:], len(of)]):
                    if pieces and number != of[start]:
                        yield from counted(number, pieces, training)
                        pieces, training = [], []
                    number, part = of[start], piece.slice(start, stop - start)
                    pieces.append(_tokens(part.column("text")))
                    training.append(part.column("training").to_numpy(zero_copy_only=False))
        if pieces:
            yield from counted(number, pieces, training)

    return run


def _add_up(order: int, parts: int, least: int):
    """Totals of one part's n-grams for every slice that has them, and what they take from the n-grams before their last words."""

    def run(counts: pa.Table) -> pa.Table:
        out = []

        def add(part: np.ndarray, number: np.ndarray, length: int, grams: np.ndarray, n: np.ndarray, cuts: np.ndarray, sums=(0, 0, 0, 0)):
            sums = [pa.array(np.append(x, np.zeros(len(part) - 1)).astype(np.int64)) for x in sums]
            out.append(pa.Table.from_arrays([pa.array(part), pa.array(number), pa.array(np.full(len(part), length, np.int32)),
                                             _packed(grams, cuts), _packed(n.astype(np.float64), cuts), *sums], schema=_TOTALS))

        for length in range(1, order + 1):
            rows = counts.filter(pc.equal(counts["length"], length))
            if not rows.num_rows:
                continue
            grams = _unpacked(rows["grams"], np.uint64)
            kinds, first, place = np.unique(grams, return_index=True, return_inverse=True)
            total = np.bincount(place, _unpacked(rows["n"], np.uint32), len(kinds))
            kept = total >= (least if length > 1 else 1)
            told = kept[place]
            ends = np.cumsum(np.asarray(pc.binary_length(rows["grams"])) // 8)
            cuts = np.append(0, np.cumsum(told))[np.append(0, ends)]
            sums = (total.sum(), kept.sum(), (total == 1).sum(), (total == 2).sum()) if length == 1 else (0, 0, 0, 0)
            add(np.asarray(rows["part"]), np.asarray(rows["slice"]), length, grams[told], total[place[told]], cuts, sums)
            if length > 1 and kept.any():
                heads, at = np.unique(_unpacked(rows["heads"], np.uint64)[first[kept]], return_inverse=True)
                part, cuts = _by_part(heads, parts)
                add(part, np.full(len(part), _NOBODY), length - 1, heads, np.bincount(at, total[kept] - _GRAM_DISCOUNT), cuts)
        return pa.concat_tables(out)

    return run


def _tell_taken(totals: pa.Table) -> pa.Table:
    """One part's totals for the slices, with what longer n-grams take from each."""
    out = []
    for length in pc.unique(totals["length"]).to_pylist():
        rows = totals.filter(pc.equal(totals["length"], length))
        takers, rows = rows.filter(pc.equal(rows["slice"], _NOBODY)), rows.filter(pc.not_equal(rows["slice"], _NOBODY))
        heads, at = np.unique(_unpacked(takers["grams"], np.uint64), return_inverse=True)
        sums = np.append(np.bincount(at, _unpacked(takers["n"], np.float64), len(heads)), 0.0)  # the last for those not found
        taken = sums[_find(heads, _unpacked(rows["grams"], np.uint64))]
        cuts = np.append(0, np.cumsum(np.asarray(pc.binary_length(rows["grams"])) // 8))
        out.append(rows.select(["slice", "length", "grams", "n"]).append_column("taken", _packed(taken, cuts)))
    return pa.concat_tables(out).cast(_ANSWERS)


def _automaton(tokens: np.ndarray, at: np.ndarray, answers: pa.Table, order: int, total: int, distinct: int,
               discount: float) -> tuple[BackoffAutomaton, np.ndarray]:
    """The states and arcs that ``tokens`` can reach, and how often training has each of its words."""
    start, arcs, target, gain = 1, [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    fail, backoff = [np.zeros(1, np.int64)], [np.zeros(1)]
    for length, (keys, whole) in enumerate(_grams(tokens, at, order), 1):
        rows = answers.filter(pc.equal(answers["length"], length))
        grams, first = np.unique(_unpacked(rows["grams"], np.uint64), return_index=True)
        n = _unpacked(rows["n"], np.float64)[first]
        found = np.where(whole, _find(grams, keys), -1)
        if length == 1:
            words, counts, word, lower = grams, n, found, np.log10((n - discount) / max(total, 1))
            suffix = np.zeros(len(n), np.int64)
        else:
            # What an n-gram begins and ends with is at least as frequent, so both are known.
            end = np.zeros(len(grams), np.int64)
            end[found[found >= 0]] = np.flatnonzero(found >= 0)
            head, tail = shorter[end - 1], shorter[end]
            share = (n - _GRAM_DISCOUNT) / n_shorter[head]
            lower = np.log10(share + 10 ** (left[head] + lower[tail]))
            suffix = start - len(n_shorter) + tail
            arcs.append((start - len(n_shorter) + head) * max(len(words), 1) + word[end])
            target.append(start + np.arange(len(grams)) if length < order else suffix)
            gain.append(lower)
        if length < order:
            left = np.log10(np.clip(1 - _unpacked(rows["taken"], np.float64)[first] / n, 1e-9, 1))
            fail.append(suffix)
            backoff.append(left)
            start += len(grams)
        shorter, n_shorter = found, n
    arcs, target, gain, fail, backoff = map(np.concatenate, (arcs, target, gain, fail, backoff))
    by_arc = np.argsort(arcs)
    return BackoffAutomaton(total, distinct, discount, words, arcs[by_arc], target[by_arc], gain[by_arc], fail, backoff), np.append(counts, 0)[word]


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary", pa.float64(): "double", pa.bool_(): "boolean"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def score_documents(docs: DataFrame, order: int = 3, least_count: int = 2, slice_bytes: int = 8 << 20) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, ``training``) by a model of those with ``training``.

    The model has every word, and every longer n-gram up to ``order`` words that training has ``least_count`` times or more.
    Gives ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (each
    token alone, add-half smoothed) and ``score`` (the automaton's), both log10. A NULL or empty text is its end token; a NULL
    ``training`` means no. Repeated rows are scored and, in training, counted each time. Other columns are ignored.
    """
    columns = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                          F.coalesce("training", F.lit(False)).alias("training"))
    sliced = saved(columns.mapInArrow(_slices(slice_bytes), "doc_id bigint, text string, training boolean, slice bigint"), "lm-slices")
    parts = max(sliced.select("slice").distinct().count(), 1)  # so a part is about as large as a slice
    totals = saved(sliced.select("text", "training", "slice").mapInArrow(_count(order, parts), _ddl(_COUNTS))
                   .groupBy("part").applyInArrow(_add_up(order, parts, least_count), _ddl(_TOTALS)), "lm-totals")
    total, distinct, once, twice = (x or 0 for x in totals.agg(*map(F.sum, ("tokens", "kinds", "once", "twice"))).first())
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    answers = (totals.where(F.col("length") < order).select("part", "slice", "length", "grams", "n").groupBy("part")
               .applyInArrow(_tell_taken, _ddl(_ANSWERS))
               .union(totals.where(F.col("length") == order).select("slice", "length", "grams", "n", F.lit(b"").alias("taken"))))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return schema.empty_table()
        pieces = [_tokens(piece.column("text")) for batch in texts.combine_chunks().to_batches() for piece in text_slices(batch)]
        tokens, at = _joined(pieces)
        model, known = _automaton(tokens, at, answers, order, total, distinct, discount)
        base = np.log10((known + 0.5) / (total + 0.5 * (distinct + 1)))
        return pa.Table.from_arrays(
            [texts["doc_id"], texts["training"], pa.array(np.diff(at)), pa.array(np.add.reduceat((known > 0).astype(np.int64), at[:-1])),
             pa.array(np.full(len(at) - 1, total)), pa.array(np.add.reduceat(base, at[:-1])),
             pa.array(model.walk(tokens, model.alone(known), at))], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return sliced.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, _ddl(schema))
