"""Byte-level BPE by replaying the merges over a whole set of words at once.

An inverted index leads from each merge to the positions, in all words, where it applies now.
Merges are taken in rank order; each one touches only its own positions and their neighbours.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.pieces import PieceEncoder, id_lists
from strata.llm.words import text_slices

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.int32(2**31 - 1)


class MergeReplay:
    """Encodes distinct words by the ranks of a byte-level vocabulary (token bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        pairs = {(ranks[t[:i]] << 32 | ranks[t[i:]]): rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(2**63 - 1))
        self.merged = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], _NEVER)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair merges to, or a value above all ranks."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.merged[at], _NEVER)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        ends = np.cumsum([len(w) + 1 for w in words])  # one empty place after each word
        n = int(ends[-1])
        ids = np.full(n + 1, -1, np.int32)
        ids[:n] = self.bytes[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        ids[ends - 1] = -1
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        pair = np.full(n + 1, _NEVER, np.int32)  # the merge that applies at each position now
        at = np.flatnonzero((ids[:n] >= 0) & (ids[1:] >= 0))
        pair[at] = self.merge_of(ids[at], ids[at + 1])

        at = at[pair[at] != _NEVER]
        at = at[np.argsort(pair[at], kind="stable")]
        found, first = np.unique(pair[at], return_index=True)
        index = {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(at, first[1:]))}
        queue, late = sorted(index), []
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.array(index.pop(rank), np.int32))
            at = at[pair[at] == rank]
            if len(at) > 1 and (after[at[:-1]] == at[1:]).any():  # "aaa" merges its first two only
                new_run = np.append(True, after[at[:-1]] != at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            ids[at], ids[gone], pair[gone] = rank, -2, _NEVER
            after[at], before[beyond] = beyond, at
            previous = before[at]
            previous = previous[(previous >= 0) & (ids[previous] >= 0)]
            touched = np.concatenate([at, previous])
            right = ids[after[touched]]
            pair[touched] = merges = np.where(right >= 0, self.merge_of(ids[touched], np.maximum(right, 0)), _NEVER)
            if merges.min() < rank:
                late.append(touched[merges < rank])
            live = merges != _NEVER
            for merge, position in zip(merges[live].tolist(), touched[live].tolist()):
                if merge in index:
                    index[merge].append(position)
                else:
                    index[merge] = [position]
                    heapq.heappush(queue, merge)

        kept = np.flatnonzero(ids[:n] >= 0)
        data = ids[kept].astype("<u4").tobytes()
        stops = (np.searchsorted(kept, ends) * 4).tolist()
        out = [data[a:b] for a, b in zip([0, *stops], stops)]
        # A merge can open one of lower rank. Then a word's own order decides, so such words go one by one.
        for i in np.unique(np.searchsorted(ends, np.concatenate(late), "right")).tolist() if late else ():
            out[i] = self.encode_alone(words[i])
        return out

    def encode_alone(self, word: bytes) -> bytes:
        """One word by its definition: always the leftmost pair of the lowest rank."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return np.array([self.ranks[p] for p in parts], "<u4").tobytes()


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def _replay(rank_file: str) -> MergeReplay:
    return MergeReplay(read_ranks(rank_file))


def _encoder(rank_file: str) -> PieceEncoder:
    """An encoder for one task. It isn't kept for later ones: its remembered words would fill the worker's memory."""
    replay, pattern = _replay(rank_file), regex.compile(SPLIT_PATTERN)

    def texts(values: list[str]) -> list[bytes]:
        matches = [pattern.findall(value) for value in values]
        words = list(set().union(*matches))
        ids = dict(zip(words, replay.encode([word.encode() for word in words])))
        return [b"".join(map(ids.__getitem__, found)) for found in matches]

    return PieceEncoder(lambda values: texts([" " + value for value in values]), texts, capacity=250_000)


def _decoded(ids: pa.Array, replay: MergeReplay) -> pa.Array:
    """The bytes that each list of ids stands for."""
    offsets, values = np.asarray(ids.offsets).tolist(), ids.values
    token = replay.token_bytes.__getitem__
    return pa.array([b"".join(map(token, values[a:b].to_numpy().tolist())) for a, b in zip(offsets, offsets[1:])], pa.binary())


def encode(docs: DataFrame, rank_file: str, and_decode: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (``array<int>``): the byte-level BPE ids of each whole ``text``.

    NULL and empty texts have no ids. All other columns and all repeated rows stay; an existing
    ``ids`` column is replaced. Texts are read in bounded slices, and no rows are shuffled. With ``and_decode``, a
    ``decoded`` column holds what the ids decode to, in the same pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file)
        for batch in batches:
            for piece in text_slices(batch):
                added = {"ids": id_lists(encoder([text or "" for text in piece.column("text").to_pylist()]))}
                if and_decode:
                    added["decoded"] = _decoded(added["ids"], _replay(rank_file))
                yield pa.RecordBatch.from_arrays([*piece.columns, *added.values()], [*piece.schema.names, *added])

    added = {"ids": "array<int>"} | ({"decoded": "binary"} if and_decode else {})
    docs = docs.drop(*added)
    return docs.mapInArrow(run, docs.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema)


def decode(rows: DataFrame, rank_file: str) -> DataFrame:
    """``rows`` with ``decoded`` (binary): the bytes that each ``ids`` list stands for; NULL ids give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decoded(batch.column("ids"), _replay(rank_file))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(None).cast("binary")).schema)
