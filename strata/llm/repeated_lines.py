"""Lines that many documents share, dropped from all but one of them.

1. Every long line becomes a 128-bit digest of its text without outer white space and letter case.
2. Two Bloom filters tell which digests were seen once and which at least twice. Tasks fill filters of their own; where
   two of them overlap, a digest was seen twice. No repeated line is missed, and few others pass.
3. Only lines that pass are shuffled, to count their documents exactly and to find the one that keeps the line.

The filters grow with the number of lines up to ``max_filter_bytes``. Beyond that more lines pass and are counted for
nothing, but the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import renamed, saved
from strata.llm.words import WHITE_SPACE, text_slices

_PAGE = 1 << 16  # bytes of a filter that travel as one row
_PROBES = 3
_PAGES = "page int, once binary, twice binary"


class SeenFilter:
    """Bloom filters of the digests seen at least once and at least twice."""

    def __init__(self, size: int):
        self.once, self.twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)

    def _places(self, digests: np.ndarray) -> np.ndarray:
        first, step = digests.reshape(-1, 2).T
        return (first[:, None] + np.arange(_PROBES, dtype=np.uint64) * (step | np.uint64(1))[:, None]) % np.uint64(8 * len(self.once))

    @staticmethod
    def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(1)

    @staticmethod
    def _set(bits: np.ndarray, places: np.ndarray) -> None:
        np.bitwise_or.at(bits, (places >> np.uint64(3)).ravel(), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8).ravel())

    def add(self, digests: bytes) -> None:
        """Take in digests of 16 bytes each; one that occurs twice among them counts twice."""
        distinct, counts = np.unique(np.frombuffer(digests, "V16"), return_counts=True)
        places = self._places(distinct.view(np.uint64))
        self._set(self.twice, places[(counts > 1) | self._has(self.once, places)])
        self._set(self.once, places)

    def merge(self, page: int, once: bytes, twice: bytes) -> None:
        here = slice(page * _PAGE, (page + 1) * _PAGE)
        once = np.frombuffer(once, np.uint8)
        self.twice[here] |= np.frombuffer(twice, np.uint8) | (self.once[here] & once)
        self.once[here] |= once

    def repeated(self, digests: bytes) -> np.ndarray:
        """For each digest, whether it may have been seen twice. Never false for one that was."""
        return self._has(self.twice, self._places(np.frombuffer(digests, np.uint64)))


def line_digests(texts: pa.Array, min_chars: int) -> Iterator[tuple[list[str], list[bytes | None]]]:
    """Each text's lines, and the digest of every line that is long enough."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split.flatten()
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE.decode()))
    keys = pc.if_else(pc.greater_equal(pc.utf8_length(keys), min_chars), keys, None)
    digests = [None if key is None else blake2b(key.encode(), digest_size=16).digest() for key in keys.to_pylist()]
    lines, at = lines.to_pylist(), 0
    for size in pc.list_value_length(split).to_pylist():
        yield lines[at:at + size], digests[at:at + size]
        at += size


def _long_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            ids, found = [], []
            for doc_id, (_, digests) in zip(piece.column("doc_id").to_pylist(), line_digests(piece.column("text"), min_chars)):
                distinct = set(digests) - {None}
                found += distinct
                ids += [doc_id] * len(distinct)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "line"])


def _fill(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    seen = SeenFilter(size)
    for batch in batches:
        if batch.num_rows:
            seen.add(b"".join(batch.column("line").to_pylist()))
    for page, start in enumerate(range(0, size, _PAGE)):
        once = seen.once[start:start + _PAGE]
        if once.any():
            yield _page(page, once, seen.twice[start:start + _PAGE])


def _page(page: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([page], pa.int32()), pa.array([once.tobytes()]), pa.array([twice.tobytes()])], ["page", "once", "twice"])


def _join_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages: dict[int, SeenFilter] = {}
    for batch in batches:
        for row in batch.to_pylist():
            pages.setdefault(row["page"], SeenFilter(_PAGE)).merge(0, row["once"], row["twice"])
    for page, seen in pages.items():
        yield _page(page, seen.once, seen.twice)


def _drop(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            text = piece.column("text")
            n_lines = pc.add(pc.count_substring(text.fill_null(""), "\n"), 1).to_numpy().astype(np.int64)
            dropped, texts = np.zeros(len(text), np.int64), text.to_pylist()
            touched = np.flatnonzero(piece.column("repeated").is_valid().to_numpy(zero_copy_only=False))
            repeated = piece.column("repeated").take(pa.array(touched)).to_pylist()
            for i, drop, (lines, digests) in zip(touched.tolist(), repeated, line_digests(text.take(pa.array(touched)), min_chars)):
                drop = set(drop)
                left = [line for line, digest in zip(lines, digests) if digest not in drop]
                dropped[i], texts[i] = len(lines) - len(left), "\n".join(left)
            columns = {name: piece.column(name) for name in piece.schema.names if name != "repeated"}
            yield pa.RecordBatch.from_pydict(columns | {
                "text": pa.array(texts, text.type), "n_lines": pa.array(n_lines), "n_dropped": pa.array(dropped)})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5,
                        max_filter_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without lines that other documents repeat, with ``n_lines`` before and ``n_dropped``.

    Lines end at a line feed. They are compared without ASCII white space at both ends and without the case of A-Z. One of
    ``min_chars`` code points or more that occurs in ``min_documents`` rows or more stays only in the row with the largest
    ``doc_id`` among them, there as often as it stood. All other lines stay as they are, also repeats within one text.

    Each row counts as a document; rows that share the largest id all keep the line. A row without an id counts too, but
    keeps all its lines. A NULL text counts as one empty line and stays NULL. An empty table gives an empty one. Other
    columns pass through, except that ``n_lines`` and ``n_dropped`` are replaced.
    """
    docs, columns = renamed(docs.drop("n_lines", "n_dropped"), ["doc_id", "text"])
    found = saved(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _long_lines(batches, min_chars), "doc_id bigint, line binary"), "long-lines")
    total = found.count()
    size = _PAGE * max(1, min(max_filter_bytes, 2 * total) // _PAGE)  # 16 bits a line
    pages = (found.select("line").mapInArrow(lambda batches: _fill(batches, size), _PAGES)
             .repartition("page").mapInArrow(_join_pages, _PAGES).select("page", "twice"))
    seen = SeenFilter(size)
    for page in pages.collect():  # max_filter_bytes at most
        seen.twice[page.page * _PAGE:(page.page + 1) * _PAGE] = np.frombuffer(page.twice, np.uint8)
    shared = found.sparkSession.sparkContext.broadcast(seen.twice)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = SeenFilter(0)
        twice.once = twice.twice = shared.value
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(twice.repeated(b"".join(batch.column("line").to_pylist()))))

    suspected = saved(found.mapInArrow(suspects, found.schema), "suspected-lines")
    repeated = saved(suspected.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
                     .where(F.col("documents") >= min_documents), "repeated-lines")
    # At most a thousand lines can each make up a thousandth of all; their rows stay where they are.
    often = F.col("documents") > total // 1000
    common = F.broadcast(repeated.where(often))
    places = suspected.join(common, "line").union(
        suspected.join(common, "line", "left_anti").join(repeated.where(~often), "line"))
    drops = places.where(F.col("doc_id") < F.col("last")).groupBy("doc_id").agg(F.collect_set("line").alias("repeated"))

    nobody = F.lit(None).cast("array<binary>").alias("repeated")
    rows = docs.where("doc_id is not null").join(drops, "doc_id", "left").select(*docs.columns, "repeated").union(
        docs.where("doc_id is null").select(*docs.columns, nobody))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema) + ", n_lines bigint, n_dropped bigint"
    return rows.mapInArrow(lambda batches: _drop(batches, min_chars), schema).select(*columns, "n_lines", "n_dropped")
