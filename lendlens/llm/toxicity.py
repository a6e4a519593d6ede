"""Score toxicity by comparing how well text windows compress with a toxic and an ordinary zstandard dictionary.

A toxic document is mostly ordinary text with a few offensive words. Dictionaries trained on whole documents would
differ only by chance, and long windows would dilute the signal from those words. The toxic dictionary is therefore
trained on words with discriminative stems, and each window is one word. A window's gain is the number of bytes the
toxic dictionary saves over the ordinary one. The minimum gain that counts as evidence, and the mapping from evidence
to score, are calibrated on held-out documents.

Words shorter than the minimum match length are padded. Bigrams and trigrams are also windows, since a phrase of
ordinary words can be offensive. Each phrase is encoded as an eight-byte hash so its words cannot match individually,
and its gain is assigned to its first word. Phrases are learnt from toxic documents with no discriminative word.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlens.llm.arrays import (
    binary_array,
    expand_runs,
    lengths_to_offsets,
    mix64,
    sizes,
    iter_weighted_slices,
)
from lendlens.llm.documents import annotate, temp_column_name
from lendlens.llm.labelled import LabelledSample, draw_sample, sigmoid

WINDOW_BYTES = 16
DICTIONARY_BYTES = 65_536

# Candidate minimum gains for calibration, and the cap on a window's evidence, in bytes counted from that minimum.
_GAINS, _EVIDENCE_BYTES = np.arange(1, 7), 3
_NUM_FOLDS = 4
_STEM_BYTES = (4, 5, 6, 8, WINDOW_BYTES + 1)
# Minimum lift (toxic over ordinary document frequency) and log-likelihood ratio for a stem to be selected.
_LEAST_LIFT, _LEAST_SURPRISE = 20, 9.0
# Weight decay for documents containing a selected stem, and the weighted coverage below which selection stops.
_FADING, _LEAST_COVER = 0.5, 1.0
# Sized to roughly match the capacity of a dictionary.
_MOST_STEMS, _ORDINARY_WORDS = 500, 200_000
_BATCH_BYTES = 4 << 20
# Zstandard leaves tiny inputs uncompressed and finds no matches in their last bytes; padding works around both.
_FRAME = b" %b " + b"\xff" * 32
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "window_log": 17,
    "hash_log": 16,
    "search_log": 4,
}
# The shortest word that reaches `min_match` once its surrounding spaces are included.
_MIN_WORD_BYTES = _ZSTD_PARAMETERS["min_match"] - 2
_PHRASE_WORDS = 3
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


def extract_windows(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words, split into windows of at most `WINDOW_BYTES`, and each window's document index."""
    lowered = [text.decode(errors="replace").lower().encode() + b" " for text in texts]
    data = np.frombuffer(b"".join(lowered), np.uint8)
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_indices, chunk_indices = expand_runs(-((starts - ends) // WINDOW_BYTES))
    starts = starts[word_indices] + chunk_indices * WINDOW_BYTES
    windows = binary_array(
        data[in_word],
        lengths_to_offsets(np.minimum(ends[word_indices] - starts, WINDOW_BYTES)),
    )
    counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) for text in lowered]))
    )
    return windows, np.repeat(np.arange(len(texts), dtype=np.int32), counts)


def _extract_phrases(
    vocab: pa.Array, word_ids: np.ndarray, doc_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, yield the hashes and start positions of the word n-grams within each document."""
    ngram_hashes = word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocab.to_pylist()), np.uint64
    )[word_ids]
    for offset in range(1, _PHRASE_WORDS):
        ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[offset:]
        starts = np.flatnonzero(doc_indices[:-offset] == doc_indices[offset:])
        yield ngram_hashes[starts], starts


def _pad_windows(windows: pa.Array) -> list[bytes]:
    return [window.ljust(_MIN_WORD_BYTES, b"_") for window in windows.to_pylist()]


def _codes_to_bytes(codes: Iterable[int]) -> list[bytes]:
    return [code.to_bytes(8, "little") for code in codes]


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=64, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to using the raw samples as the dictionary.
        dictionary = b"".join(samples)[-DICTIONARY_BYTES:]
    return dictionary + bytes(8)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and ordinary zstandard dictionaries, plus the phrase hashes stored in the toxic one."""

    toxic: bytes
    ordinary: bytes
    phrases: tuple[int, ...] = ()

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the ordinary one."""
        frames = [_FRAME % window for window in _pad_windows(windows)]
        compressed_sizes = []
        for dictionary in (self.ordinary, self.toxic):
            # Load as raw content so savings come only from string matches, not from the dictionary's entropy tables.
            compressor = zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=zstandard.ZstdCompressionParameters(
                    **_ZSTD_PARAMETERS
                ),
            )
            compressed_sizes.append(
                np.fromiter(map(len, map(compressor.compress, frames)), np.int8)
            )
        return compressed_sizes[0] - compressed_sizes[1]

    def gains_by_place(
        self, vocab: pa.Array, word_ids: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return the maximum gain of the word and phrase windows starting at each position in `word_ids`."""
        gains = self.gains(vocab)[word_ids]
        for hashes, starts in (
            _extract_phrases(vocab, word_ids, doc_indices) if self.phrases else ()
        ):
            # Hashes missing from the toxic dictionary cannot match, so skip compressing them.
            in_dictionary = np.isin(hashes, np.array(self.phrases, np.uint64))
            unique_hashes, inverse = np.unique(
                hashes[in_dictionary], return_inverse=True
            )
            phrase_gains = self.gains(
                pa.array(_codes_to_bytes(unique_hashes.tolist()), pa.binary())
            )
            np.maximum.at(gains, starts[in_dictionary], phrase_gains[inverse])
        return gains


def _select_discriminative_terms(
    toxic: list[np.ndarray],
    ordinary: list[np.ndarray],
    get_related: Callable | None = None,
) -> list[int]:
    """Greedily select stems or phrases overrepresented in toxic documents, given each document's distinct terms.

    Selecting a term down-weights the documents that contain it and excludes the terms returned by `get_related`.
    """
    terms, term_indices, toxic_counts = np.unique(
        np.concatenate(toxic), return_inverse=True, return_counts=True
    )
    ordinary_terms = np.sort(np.concatenate(ordinary))
    ordinary_counts = np.searchsorted(ordinary_terms, terms, "right") - np.searchsorted(
        ordinary_terms, terms
    )
    doc_indices = np.repeat(
        np.arange(len(toxic), dtype=np.int32), [len(doc_terms) for doc_terms in toxic]
    )
    prior = len(toxic) / (len(toxic) + len(ordinary))
    precision = (toxic_counts / (toxic_counts + ordinary_counts)).clip(1e-9, 1 - 1e-9)
    llr = toxic_counts * np.log(precision / prior) + ordinary_counts * np.log(
        (1 - precision) / (1 - prior)
    )
    eligible = (llr >= _LEAST_SURPRISE) & (
        toxic_counts / len(toxic) >= _LEAST_LIFT * ordinary_counts / len(ordinary)
    )
    doc_indices = doc_indices[eligible[term_indices]]
    doc_weights = np.ones(len(toxic))
    selected = []
    candidates = terms[eligible]
    term_indices = (np.cumsum(eligible) - 1)[term_indices[eligible[term_indices]]]
    term_scores = llr[eligible] / toxic_counts[eligible]
    while len(selected) < min(_MOST_STEMS, len(candidates)):
        coverage = np.bincount(term_indices, doc_weights[doc_indices])
        best = int(np.argmax(coverage * term_scores))
        if coverage[best] < _LEAST_COVER:
            break
        selected.append(int(candidates[best]))
        doc_weights[doc_indices[term_indices == best]] *= _FADING
        term_scores[
            np.isin(candidates, get_related(candidates[best])) if get_related else best
        ] = -1
    return selected


class _Corpus:
    """A labelled sample encoded as word and stem ids, for training dictionaries on any subset of its documents."""

    def __init__(self, sample: LabelledSample):
        self._toxic = sample.labels == 1
        chunks = list(
            iter_weighted_slices(
                np.array([len(text) for text in sample.texts]), 1 << 20
            )
        )
        windows, doc_indices = zip(
            *(extract_windows(sample.texts[chunk]) for chunk in chunks)
        )
        encoded = pa.concat_arrays(windows).dictionary_encode()
        self.words = encoded.dictionary
        self.word_of = encoded.indices.to_numpy()
        self.owners = np.concatenate(
            [
                indices + np.int32(chunk.start)
                for indices, chunk in zip(doc_indices, chunks)
            ]
        )
        suffixed = pc.binary_join_element_wise(self.words, b"", b" ")
        stems = pa.concat_arrays(
            [pc.binary_slice(suffixed, 0, length) for length in _STEM_BYTES]
        ).dictionary_encode()
        self._stems_of = stems.indices.to_numpy().reshape(len(_STEM_BYTES), -1)
        self._stem_sizes = sizes(stems.dictionary)
        self._texts = np.split(
            self.word_of, np.searchsorted(self.owners, np.arange(1, len(sample.texts)))
        )
        self._stems_in = [
            np.unique(self._stems_of[:, word_ids]) for word_ids in self._texts
        ]
        phrases_by_length = [
            np.split(
                hashes,
                np.searchsorted(self.owners[starts], np.arange(1, len(sample.texts))),
            )
            for hashes, starts in _extract_phrases(
                self.words, self.word_of, self.owners
            )
        ]
        self._phrases_in = [
            np.unique(np.concatenate(doc_phrases))
            for doc_phrases in zip(*phrases_by_length)
        ]

    def _relatives(self, stem: int) -> np.ndarray:
        """Return all stems of the words that have this stem. They are redundant once it is selected."""
        return self._stems_of[:, (self._stems_of == stem).any(axis=0)]

    def dictionaries(self, train_mask: np.ndarray) -> CompressionDictionaries | None:
        """Train dictionaries on the documents in `train_mask`. Return None if no discriminative terms are found."""
        toxic = np.flatnonzero(train_mask & self._toxic)
        ordinary = np.flatnonzero(train_mask & ~self._toxic)
        if not (len(toxic) and len(ordinary)):
            return None
        stems = _select_discriminative_terms(
            *([self._stems_in[i] for i in indices] for indices in (toxic, ordinary)),
            self._relatives,
        )
        is_discriminative = np.isin(self._stems_of, stems).any(axis=0)
        toxic_words = [self._texts[i][is_discriminative[self._texts[i]]] for i in toxic]
        unmatched = [
            self._phrases_in[i]
            for i, word_ids in zip(toxic, toxic_words)
            if not len(word_ids)
        ]
        phrases = (
            _select_discriminative_terms(
                unmatched, [self._phrases_in[i] for i in ordinary]
            )
            if unmatched
            else []
        )
        if not (stems or phrases):
            return None
        stride = 1 + sum(len(self._texts[i]) for i in ordinary) // _ORDINARY_WORDS
        ordinary_words = [self._texts[i][::stride] for i in ordinary]

        def decode_words(word_ids: np.ndarray) -> bytes:
            return b" ".join(
                chain([b""], _pad_windows(self.words.take(word_ids)), [b""])
            )

        toxic_dict, ordinary_dict = (
            _train_dictionary(list(map(decode_words, docs)))
            for docs in (toxic_words, ordinary_words)
        )
        if phrases:
            toxic_dict = b" ".join([toxic_dict, *_codes_to_bytes(phrases), bytes(8)])
        return CompressionDictionaries(toxic_dict, ordinary_dict, tuple(phrases))


def _compute_gain_histograms(
    gains: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return a histogram of window gains for each document, with one bin per byte saved."""
    num_bins = _GAINS[-1] + _EVIDENCE_BYTES
    flat_indices = doc_indices * np.int32(num_bins) + gains.clip(0, num_bins - 1)
    return np.bincount(flat_indices, minlength=num_docs * num_bins).reshape(
        num_docs, num_bins
    )


def _build_features(gain_counts: np.ndarray, min_gain: int) -> np.ndarray:
    evidence = gain_counts @ (np.arange(gain_counts.shape[1]) - min_gain + 1).clip(
        0, _EVIDENCE_BYTES
    )
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.log1p(gain_counts.sum(axis=1) / 500),
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with weak L2 regularisation and return its log loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    penalty = 0.1
    for _ in range(30):
        scores = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * scores * (1 - scores)
        ) @ features + penalty * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (scores - labels)) + penalty * coefficients
        )
    return (
        float(weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients))),
        coefficients,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and their calibration parameters. Without dictionaries, every text scores 0.

    Scores are shifted so that `threshold` corresponds to a 50% probability of being toxic.
    """

    threshold: float
    dictionaries: CompressionDictionaries | None = None
    least_gain: int = 1
    coefficients: np.ndarray | None = None

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, threshold: float = 0.7
    ) -> "ToxicityModel":
        """Train the dictionaries on the full sample and calibrate the score on out-of-fold gains."""
        if not sample.has_both_labels:
            return cls(threshold)
        corpus = _Corpus(sample)
        folds = np.arange(len(sample.texts)) % _NUM_FOLDS
        if not (final_dicts := corpus.dictionaries(folds >= 0)):
            return cls(threshold)
        gains = np.zeros(len(corpus.word_of), np.int8)
        for fold in range(_NUM_FOLDS):
            held_out = (folds == fold)[corpus.owners]
            unique_ids, inverse = np.unique(
                corpus.word_of[held_out], return_inverse=True
            )
            fold_dicts = corpus.dictionaries(folds != fold) or final_dicts
            gains[held_out] = fold_dicts.gains_by_place(
                corpus.words.take(unique_ids), inverse, corpus.owners[held_out]
            )
        counts = _compute_gain_histograms(gains, corpus.owners, len(folds))
        fits = {
            int(gain): _fit_logistic(
                _build_features(counts, gain), sample.labels, sample.weights
            )
            for gain in _GAINS
        }
        min_gain = min(fits, key=lambda gain: fits[gain][0])
        return cls(
            threshold,
            final_dicts,
            min_gain,
            fits[min_gain][1] + [math.log(threshold / (1 - threshold)), 0, 0],
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, window count and toxic window count for each text."""
        windows, doc_indices = extract_windows(texts.to_pylist())
        if self.dictionaries is None:
            return (
                np.zeros(len(texts)),
                np.bincount(doc_indices, minlength=len(texts)),
                np.zeros(len(texts), np.int64),
            )
        encoded = windows.dictionary_encode()
        gains = self.dictionaries.gains_by_place(
            encoded.dictionary, encoded.indices.to_numpy(), doc_indices
        )
        counts = _compute_gain_histograms(gains, doc_indices, len(texts))
        scores = sigmoid(
            (_build_features(counts, self.least_gain) * self.coefficients).sum(axis=1)
        )
        return scores, counts.sum(axis=1), counts[:, self.least_gain :].sum(axis=1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    threshold: float = 0.7,
    max_documents: int = 6000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit on a labelled sample capped at `max_documents` and `max_bytes`; see `draw_sample` for label edge cases."""
    return ToxicityModel.from_sample(
        draw_sample(docs, labels, label_col, max_documents, max_bytes), threshold
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, `predicted`, `n_windows` and `n_toxic_windows` columns in a single scan with no shuffle.

    Scores depend only on the full text, so ids may be null or duplicated and identical texts get the same score.
    Null text is treated as empty and has no windows. Existing columns are preserved unless an output column has
    the same name, and an empty input returns no rows.
    """
    scored_df = annotate(
        docs,
        model.judge,
        "score double, n_windows long, n_toxic_windows long",
        _BATCH_BYTES,
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= model.threshold).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the model's threshold, with their columns unchanged."""
    score_col = temp_column_name("score")
    scored_df = annotate(
        docs, lambda texts: model.judge(texts)[:1], f"{score_col} double", _BATCH_BYTES
    )
    return scored_df.filter(col(score_col) < model.threshold).drop(score_col)
