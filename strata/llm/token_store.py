"""A token-id store in ORC: documents in id order, readable by stripe and searchable by id.

Each row holds one document's ids as an integer list, which ORC stores with run-length
encoding. Row indexes and a Bloom filter on ``doc_id`` let a reader skip stripes and row groups.
Files keep ``part`` (their place in the order), ``part_offset`` (ids before the document in its part)
and ``n_ids``, so a document's place in the whole stream needs one sum per part and reads no ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.pieces import id_lists
from strata.llm.words import text_slices

STORE_SCHEMA = "doc_id bigint, part int, part_offset bigint, n_ids bigint, ids array<int>"

#: A word of Latin letters with marks behind it: the split pattern always parts the two.
_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!#$%&)*,.:;?]*)")


class TextEncoder:
    """Token ids of whole texts, found for each distinct piece of a batch once and gathered by place.

    The byte-level split pattern starts a new match wherever white space follows a visible character. So a text may be cut before
    each space or line feed between two words, and its ids stay as they are. Texts with other white space are encoded in one go.
    About ``capacity`` pieces are remembered; forgetting them costs time, never results.
    """

    def __init__(self, tokenizer_file: str, capacity: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text inside a document
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.alphabet = {code: shown(chr(code))[0][0] for code in range(0xC0, 0x250)}  # letters as the model's vocabulary writes them
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.marks = dict(zip(["", "\n"], self._ids(["", "\n"])))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of each piece, with a space before it unless it begins with a line feed; none if it can't stand alone."""
        known, words, marks, tokenize, rest = self.known, self.words, self.marks, self.tokenizer.model.tokenize, []
        for piece in pieces:
            if match := _WORD.fullmatch(piece):
                line_feed, word, end = match.groups()
                if not word.isascii():
                    word = word.translate(self.alphabet)
                if not line_feed:
                    word = "Ġ" + word
                if word not in words:
                    words[word] = array("I", [token.id for token in tokenize(word)]).tobytes()
                if end not in marks:
                    marks[end] = self._ids([end])[0]
                known[piece] = marks[line_feed] + words[word] + marks[end]
            elif not piece or piece[-1].isspace() or (piece[0] != "\n" and piece[0].isspace()):
                known[piece] = b""
            else:
                rest.append(piece)
        known.update(zip(rest, self._ids([piece if piece[0] == "\n" else " " + piece for piece in rest])))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; NULL is empty."""
        texts = texts.fill_null("")
        cut = pc.replace_substring(pc.replace_substring(texts, "\n", " \n"), "\n \n", "\n\n")  # an empty line stays with the next
        lists = pc.split_pattern(pc.binary_join_element_wise("\n", cut, ""), " ")  # the line feed in front goes again below
        at, found = np.asarray(lists.offsets), lists.values.dictionary_encode()
        place, pieces = np.asarray(found.indices), found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.capacity:
            self.known, self.words = {}, {}
        self._learn([piece for piece in pieces if piece not in self.known])
        data = [self.known[piece] for piece in pieces]
        size = np.fromiter(map(len, data), np.int64, len(data)) // 4
        ids, lengths = np.frombuffer(b"".join(data), np.uint32), size[place]
        ends = np.cumsum(lengths)
        source = np.repeat((np.cumsum(size) - size)[place] - ends + lengths, lengths)
        source += np.arange(len(source))
        out, bounds = ids[source].tobytes(), (np.append(0, ends)[at] * 4).tolist()
        encoded = [out[a + 4:b] for a, b in zip(bounds, bounds[1:])]
        spaced = pc.match_substring_regex(texts, r"^[\s\pZ\x0B\x1C-\x1F\x{85}]").to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(spaced | np.logical_or.reduceat(lengths == 0, at[:-1])) if len(texts) else []
        for i, text_ids in zip(whole, self._ids(texts.take(pa.array(whole, pa.int64())).to_pylist())):
            encoded[i] = text_ids
        return encoded


@lru_cache(2)
def _encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      stripe_bytes: int = 64 << 20) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) and write the store to ``path``.

    Every document ends with ``end_id``; a NULL or empty text is that id alone. Documents stand in
    ascending ``doc_id`` order, NULL ids first, equal ids by text; repeated rows are all kept. An
    empty table gives an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for piece in text_slices(batch):
                encoded = [ids + end for ids in encoder(piece.column("text"))]
                before = offset + np.cumsum([0, *map(len, encoded)]) // 4
                offset = int(before[-1])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.full(len(encoded), part, np.int32)),
                     pa.array(before[:-1]), pa.array(np.diff(before)), id_lists(encoded)],
                    ["doc_id", "part", "part_offset", "n_ids", "ids"])

    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, STORE_SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", str(stripe_bytes)).option("compression", "zstd").orc(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows with ``start``, the number of ids of all documents before each one.

    Filters on ``doc_id`` reach the ORC indexes when they are set on this frame's ``doc_id``.
    """
    rows = spark.read.schema(STORE_SCHEMA).orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    # One short row per file that the writer made: small enough for every task at any corpus size.
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("part_offset")).alias("start"), "ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = np.asarray(ids.offsets)
            values = memoryview(np.ascontiguousarray(np.asarray(ids.values), dtype="<u4")).cast("B")
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets), pa.int64()),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
