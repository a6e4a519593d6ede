"""Split texts into passages and extract passage features for the quality model.

Each text is split into nearly equal-sized passages that cover it completely. Features include byte class
frequencies, word length frequencies, hashed word frequencies, and repetition rates within the document.
"""

import string

import numpy as np
import pyarrow as pa

from lendlens.llm.arrays import (
    sliding_uint64_view,
    expand_runs,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
    iter_weighted_slices,
)

PASSAGE_BYTES = 400

_LONGEST_WORD, _WORD_BUCKETS = 16, 32
_BATCH_BYTES = 1 << 20
# Unlisted (control) bytes fall into the default class 0. The last three classes cover multi-byte UTF-8 sequences.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
    range(0x80, 0xC0),
    range(0xC0, 0xE0),
    range(0xE0, 0x100),
)
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        )
        for byte in range(256)
    ]
)


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def _byte_class_frequencies(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    frequencies = []
    for batch_slice in iter_weighted_slices(lengths, _BATCH_BYTES):
        passage_ids = np.repeat(
            np.arange(len(lengths[batch_slice])), lengths[batch_slice]
        )
        class_ids = _BYTE_TO_CLASS.take(
            data[offsets[batch_slice.start] : offsets[batch_slice.stop]]
        )
        frequencies.append(
            _sqrt_frequencies(
                passage_ids,
                class_ids,
                len(lengths[batch_slice]),
                len(_BYTE_CLASSES) + 1,
            )
        )
    return np.concatenate(frequencies)


def _extract_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start offset, length, and a hash of its length and its first and last eight bytes."""
    is_word_byte = data > ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    view = sliding_uint64_view(data)
    lengths = ends - starts
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    prefix = view[starts] << unused_bits >> unused_bits
    suffix = view[np.maximum(starts, ends - 8)] << unused_bits >> unused_bits
    return starts, lengths, mix64(mix64(prefix) + suffix + lengths.astype(np.uint64))


def _mark_duplicates(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the passage count per text. An empty text has one empty passage."""
    data, offsets = flatten_bytes(texts)
    text_sizes = np.diff(offsets)
    passage_counts = np.maximum(1, np.rint(text_sizes / PASSAGE_BYTES).astype(np.int64))
    passage_docs, passage_positions = expand_runs(passage_counts)
    passage_starts = (
        offsets[passage_docs]
        + text_sizes[passage_docs] * passage_positions // passage_counts[passage_docs]
    )
    passage_lengths = np.diff(passage_starts, append=len(data))

    word_starts, word_lengths, hashes = _extract_words(data, offsets)
    word_passages = np.searchsorted(passage_starts, word_starts, "right") - 1
    word_docs = passage_docs[word_passages]
    word_positions = (
        np.arange(len(word_starts)) - np.searchsorted(word_starts, offsets)[word_docs]
    )
    lag1_hashes, lag2_hashes = (
        np.roll(hashes, lag) * (word_positions >= lag) for lag in (1, 2)
    )
    trigrams = mix64(mix64(lag2_hashes) + lag1_hashes) + hashes
    repeat_masks = (
        hashes == lag1_hashes,
        _mark_duplicates(hashes + mix64(word_passages.astype(np.uint64))),
        _mark_duplicates(trigrams + mix64(word_docs.astype(np.uint64))),
    )
    features = (
        _byte_class_frequencies(data, passage_lengths),
        _sqrt_frequencies(
            word_passages,
            np.minimum(word_lengths, _LONGEST_WORD) - 1,
            len(passage_docs),
            _LONGEST_WORD,
        ),
        _sqrt_frequencies(
            word_passages,
            (hashes >> np.uint64(40)).astype(np.int64) % _WORD_BUCKETS,
            len(passage_docs),
            _WORD_BUCKETS,
        ),
        *(
            _sqrt_frequencies(word_passages, mask, len(passage_docs), 2)[:, 1:]
            for mask in repeat_masks
        ),
        np.log1p(
            np.stack([passage_lengths, text_sizes[passage_docs]], axis=1),
            dtype=np.float32,
        ),
    )
    return np.concatenate(features, axis=1), passage_counts
