"""Byte-level tokenisation with a cache, so each worker encodes each distinct word only once.

The split pattern of byte-level vocabularies never matches across the boundary from a visible character to
whitespace, or from a letter to a comma or full stop. Texts can therefore be split at these points into fragments
that are encoded independently, and most fragments in a corpus are cache hits.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from lendlens.llm.arrays import binary_array, flatten_bytes, list_array
from lendlens.sources import storage

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_BATCH_BYTES = 4 << 20
CACHE_BYTES = 48 << 20

Encoder = Callable[[pa.Array], pa.ListArray]


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from the driver's local disk, falling back to any file system Spark can access."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return storage.read_bytes(spark, path)


def valid_text_bytes() -> Column:
    """Return `text` as bytes, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text").cast("binary"), lit(b""))


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking where the text can be split safely."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    next_byte = padded[3:]
    # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    after_visible = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    after_letter = (prev1 | 0x20) - ord("a") < 26
    before_whitespace = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    return after_visible & before_whitespace | after_letter & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )


class FragmentCache:
    """Cache of token ids by fragment for a single vocabulary, limited to about `memo_bytes` bytes."""

    def __init__(self, memo_bytes: int = CACHE_BYTES):
        self._memo_bytes = memo_bytes
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(
        self, encode_fragments: Encoder, unique_fragments: pa.Array
    ) -> pa.ListArray:
        while (
            len(self._ids)
            and self._fragments.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            # Frequent fragments tend to be cached early, so evict the newer half.
            self._fragments, self._ids = (
                cached[: len(cached) // 2] for cached in (self._fragments, self._ids)
            )
        slots = np.full(len(unique_fragments) + 1, -1, np.int32)
        positions = (
            pc.index_in(self._fragments, unique_fragments)
            .fill_null(len(unique_fragments))
            .to_numpy()
        )
        slots[positions] = np.arange(len(positions), dtype=np.int32)
        misses = np.flatnonzero(slots[:-1] < 0)
        if len(misses):
            slots[misses] = len(self._ids) + np.arange(len(misses))
            new_fragments = unique_fragments.take(misses)
            self._ids = pa.concat_arrays([self._ids, encode_fragments(new_fragments)])
            self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        return self._ids.take(slots[:-1])

    def encode(self, encode_fragments: Encoder, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, calling `encode_fragments` only for cache misses."""
        data, offsets = flatten_bytes(texts)
        split_mask = find_safe_split_points(data)
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)
        fragments = binary_array(data, bounds).dictionary_encode()
        ids = self._ids_of(encode_fragments, fragments.dictionary).take(
            fragments.indices
        )
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )
