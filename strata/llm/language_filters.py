"""Language identification with n-gram filters that answer for all languages at once.

The filter is a Bloom filter cut into slices: each slot holds one bit per language, so the AND of an n-gram's
slots gives every language whose set holds it. A text's votes are counted per language, corrected for the
share that the filter would return by chance, and the largest corrected share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import renamed
from strata.llm.words import NON_LETTERS, text_slices

UNDETERMINED = "und"
_HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[list(NON_LETTERS)] = 0x20
_LETTER[ord("A"):ord("Z") + 1] += 32


def letter_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Four bytes around every letter byte of each text (one before, two after), and where each text's begin.

    A-Z counts as a-z; every ASCII byte that is no letter, and either end of a text, as a space.
    """
    data = _LETTER[np.frombuffer(b" " + b"   ".join(texts) + b"   ", np.uint8)]
    starts = np.cumsum([0, *(len(t) + 3 for t in texts)])
    wide = data.astype(np.uint32)
    grams = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    at = np.flatnonzero(data[1:-2] != 0x20)
    return grams[at], np.searchsorted(at, starts)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[plane, slot]`` holds the bits of 64 languages; ``chance`` is each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray], bits: int = 20) -> LanguageFilter:
        languages = list(grams)
        slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)
        for k, language in enumerate(languages):
            for multiplier in _HASHES:
                slots[k // 64, _slot(grams[language], multiplier, bits)] |= np.uint64(1 << k % 64)
        full = [np.count_nonzero(slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
        return LanguageFilter(languages, slots, (np.array(full) / (1 << bits)) ** len(_HASHES))

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Corrected share of each text's n-grams that each language's set holds (texts x languages)."""
        grams, at = letter_grams(texts)
        n = np.maximum(np.diff(at), 1)
        out = np.zeros((len(texts), len(self.languages)))
        bits = self.slots.shape[1].bit_length() - 1
        places = [_slot(grams, multiplier, bits) for multiplier in _HASHES]
        for plane, slots in enumerate(self.slots):
            found = slots[places[0]] & slots[places[1]] & slots[places[2]]
            for k in range(plane * 64, min(len(self.languages), plane * 64 + 64)):
                hits = np.cumsum(np.append(np.uint64(0), found >> np.uint64(k % 64) & np.uint64(1)))
                share = (hits[at[1:]] - hits[at[:-1]]) / n
                out[:, k] = np.clip((share - self.chance[k]) / (1 - self.chance[k]), 0, 1)
        return out


def _slot(grams: np.ndarray, multiplier: int, bits: int) -> np.ndarray:
    return (grams * np.uint32(multiplier)) >> np.uint32(32 - bits)


def learn(labelled: DataFrame, rarest: float = 2e-5) -> LanguageFilter:
    """Fit the filter on all rows of ``labelled`` (``text``, ``lang``); rows with a NULL in either are passed over.

    A language's set holds the n-grams that make up at least ``rarest`` of its n-grams, so it has at most
    1 / ``rarest`` entries for any size of corpus. Languages come from the most to the least common, which settles ties.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece in text_slices(batch):
                langs, texts = piece.column("lang").to_pylist(), piece.column("text").cast(pa.binary()).to_pylist()
                for lang in set(langs):
                    grams, _ = letter_grams([text for text, of in zip(texts, langs) if of == lang])
                    known, n = totals.get(lang, (np.empty(0, np.uint32), np.empty(0, np.int64)))
                    new, more = np.unique(grams, return_counts=True)
                    both, at = np.unique(np.concatenate([known, new]), return_inverse=True)
                    totals[lang] = both, np.bincount(at, np.concatenate([n, more]), len(both)).astype(np.int64)
        for lang, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                              pa.array(n)], ["lang", "gram", "n"])

    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.broadcast(rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")))  # one row per language
    common = counts.join(totals, "lang").where(F.col("n") >= F.col("size") * rarest).select("lang", "size", "gram").toPandas()
    order = common.drop_duplicates("lang").sort_values(["size", "lang"], ascending=[False, True])["lang"]
    return LanguageFilter.build({lang: common["gram"][common["lang"] == lang].to_numpy(np.uint32) for lang in order})


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the winner's part of all languages' shares).

    Only ``text`` is read, all of it. A text that is NULL or has no letter is ``und`` with score 0, as is every
    text when no language was learned. All other columns and repeated rows stay; namesakes are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed slots: 8 MiB for 64 languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for piece in text_slices(batch):
                texts = piece.column("text").cast(pa.binary()).to_pylist()
                shares = np.hstack([model.shares([text or b"" for text in texts]), np.full((len(texts), 1), -1.0)])
                best = np.where(np.asarray(piece.column("has_letter")), shares.argmax(1), len(names) - 1)
                top = np.maximum(shares[np.arange(len(best)), best], 0)
                score = top / np.maximum(shares[:, :-1].sum(1), 1e-9)
                rest = [(c, n) for c, n in zip(piece.columns, piece.schema.names) if n != "has_letter"]
                yield pa.RecordBatch.from_arrays([*(c for c, _ in rest), pa.array(names[best], pa.string()), pa.array(score)],
                                                 [*(n for _, n in rest), "lang_pred", "score"])

    docs, columns = renamed(docs.drop("lang_pred", "score"), ["text"])
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("has_letter", has_letter).mapInArrow(predict, schema).select(*columns, "lang_pred", "score")
