"""Encode texts piece by piece, so that a repeated word costs one dictionary lookup.

A byte-level split pattern never matches across a space that stands before a visible
character, except at the start of a match. Cutting a text at such spaces therefore leaves its
ids as they are, and only pieces not seen before need the encoder itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa


class PieceEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    ``encode_spaced`` takes pieces and returns the id bytes of each with a space before it;
    ``encode_texts`` does the same for whole texts as they are. At most about ``capacity``
    pieces are remembered; forgetting some costs time, never results.
    """

    def __init__(self, encode_spaced: Callable[[list[str]], Iterable[bytes]],
                 encode_texts: Callable[[list[str]], Iterable[bytes]], capacity: int = 600_000):
        self.encode_spaced, self.encode_texts, self.capacity = encode_spaced, encode_texts, capacity
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        heads = [pieces.pop(0) for pieces in split]
        seen = set().union(*split)
        new = seen - self.known.keys()
        odd = {piece for piece in new if not piece or piece[0].isspace()}
        if len(self.known) + len(new) > self.capacity:
            self.known = {piece: ids for piece, ids in self.known.items() if piece in seen}
        fresh = list(new - odd)
        self.known.update(zip(fresh, self.encode_spaced(fresh), strict=True))
        whole = [bool(odd) and not odd.isdisjoint(pieces) for pieces in split]
        starts = self.encode_texts([text if all_ else head for text, head, all_ in zip(texts, heads, whole)])
        return [start if all_ else start + b"".join(map(self.known.__getitem__, pieces))
                for start, pieces, all_ in zip(starts, split, whole)]


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An ``array<int>`` column from the id bytes of each text."""
    offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
