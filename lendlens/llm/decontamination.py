"""Detect benchmark contamination in documents using approximate string matching.

The search patterns are each full benchmark item and its passages (word n-grams), since a document may quote only
part of an item or may have lost lines to deduplication.

A pattern allowing k edits is split into k + 1 pieces, so at least one must match exactly. An Aho-Corasick automaton
finds these pieces. Short pieces also match by chance, so the pigeonhole principle is applied again: some group of
g adjacent pieces has fewer than g edits, and the same holds for a subgroup of two or three. Groups fit in a machine
word, so thousands of hits can be checked at once. Only hits that pass both filters are verified against the full
pattern. No match within the edit budget is missed. Items too short to allow edits use exact whole-word matching.

Texts are lowercased, and each run of characters other than letters, marks and digits is collapsed to one space.
"""

import math
import re
import sys
import unicodedata
from collections import defaultdict
from functools import cache, cached_property, partial, reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from lendlens.llm.arrays import expand_runs, lengths_to_offsets, iter_weighted_slices
from lendlens.llm.documents import (
    annotate,
    document_key,
    temp_column_name,
    text_bytes,
    with_marks,
)
from lendlens.llm.edit_distance import (
    WORD_BITS,
    min_edit_distance,
    min_edit_distances,
    symbol_masks,
)
from lendlens.llm.staging import materialise_result

_MATCHES_TYPE = "array<struct<item_id: long, distance: int>>"
_SPACE = ord(" ")
_HIT_BATCH_SIZE = 4096
_MASK_COLUMNS = 127
# Scripts without spaces. Two Chinese or Japanese characters count as a word, or four of Thai, Lao, Burmese or Khmer.
_SYLLABIC = "\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_UNSPACED_LETTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_WORD = re.compile(
    f"[{_SYLLABIC}]{{1,2}}|[{_UNSPACED_LETTERS}]{{1,4}}|[^ {_SYLLABIC}{_UNSPACED_LETTERS}]+"
)


@cache
def _build_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE
        for char in characters
    )
    return np.fromiter(folded, "<u4")


@cache
def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of whether each code point allows a word boundary on either side."""
    pattern = re.compile(f"[ {_SYLLABIC}{_UNSPACED_LETTERS}]+")
    allows_boundary = np.zeros(sys.maxunicode + 1, bool)
    for run in pattern.finditer(
        np.arange(len(allows_boundary), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    ):
        allows_boundary[run.start() : run.end()] = True
    return allows_boundary


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _normalise_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Normalise the texts and return their concatenated code points and offsets."""
    decoded = [text.decode(errors="replace") for text in texts]
    offsets = lengths_to_offsets([len(text) for text in decoded])
    code_points = _build_folding_table().take(_to_code_points("".join(decoded)))
    is_space = code_points == _SPACE
    is_extra_space = np.zeros(len(code_points) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[offsets] = False
    return code_points[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def normalise(text: bytes) -> str:
    """Return the normalised form of the text used for matching."""
    return _from_code_points(_normalise_batch([text])[0]).strip()


def _extract_passages(text: str, num_words: int) -> list[str]:
    """Return the distinct word n-grams of a normalised text, or an empty list if it has at most `num_words` words."""
    spans = [word.span() for word in _WORD.finditer(text)]
    ngrams = dict.fromkeys(
        text[start:end] for (start, _), (_, end) in zip(spans, spans[num_words - 1 :])
    )
    return [ngram for ngram in ngrams if ngram != text]


class _PiecePosition(NamedTuple):
    """A piece's end offset within one of its groups, with that group's length and edit budget."""

    group: int
    end_in_group: int
    group_length: int
    errors: int


def _split(
    texts: list[str], budgets: list[int]
) -> tuple[dict[str, list[tuple[int, ...]]], list[str]]:
    """Split patterns into pieces and return the postings for each piece, plus the group texts.

    A posting holds the pattern index, the piece's end offset, and its positions in its subgroup and group.
    """
    postings, groups = defaultdict(list), {}

    def locate_piece(
        text: str, offsets: list[int], group_pieces: np.ndarray, end: int
    ) -> _PiecePosition:
        start = offsets[group_pieces[0]]
        group_text = text[start : offsets[group_pieces[-1] + 1]][:WORD_BITS]
        return _PiecePosition(
            groups.setdefault(group_text, len(groups)),
            end - start,
            len(group_text),
            len(group_pieces) - 1,
        )

    for pattern_index, (text, budget) in enumerate(zip(texts, budgets)):
        num_pieces = budget + 1
        offsets = [len(text) * i // num_pieces for i in range(num_pieces + 1)]
        pieces_per_group = max(1, WORD_BITS // math.ceil(len(text) / num_pieces))
        for group in np.array_split(
            np.arange(num_pieces), math.ceil(num_pieces / pieces_per_group)
        ):
            for subgroup in np.array_split(group, max(1, len(group) // 2)):
                for piece in subgroup:
                    end = offsets[piece + 1]
                    posting = (
                        pattern_index,
                        end,
                        *locate_piece(text, offsets, subgroup, end),
                        *locate_piece(text, offsets, group, end),
                    )
                    postings[text[offsets[piece] : end]].append(posting)
    return postings, list(groups)


class _PieceAutomaton:
    """Aho-Corasick automaton over pattern pieces, with per-group bitmasks for filtering hits."""

    def __init__(self, texts: list[str], budgets: list[int]):
        postings, groups = _split(texts, budgets)
        self.places = np.array(list(chain.from_iterable(postings.values())))
        self.first_places = lengths_to_offsets(
            [len(piece_postings) for piece_postings in postings.values()]
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, piece in enumerate(postings):
            self.automaton.add_word(piece, index)
        self.automaton.make_automaton()

        # Column 0 is for characters not in any item. Large alphabets share columns, which only adds extra candidates.
        unique_chars = np.unique(_to_code_points("".join(texts)))
        self.alphabet = np.zeros(unique_chars[-1] + 2, np.int32)
        self.alphabet[unique_chars] = np.arange(len(unique_chars)) % _MASK_COLUMNS + 1
        self.masks = np.zeros((len(groups), self.alphabet.max() + 1), np.uint64)
        rows, bits = expand_runs(np.array([len(group) for group in groups]))
        columns = self.alphabet[_to_code_points("".join(groups))]
        np.bitwise_or.at(
            self.masks, (rows, columns), np.uint64(1) << bits.astype(np.uint64)
        )

    def _within_budget(
        self, symbols: np.ndarray, hit_ends: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        group, end_in_group, length, budget = positions.T
        steps = np.arange((length + 2 * budget).max(initial=0))[:, None]
        windows = symbols.take(
            hit_ends + 1 - end_in_group - budget + steps, mode="clip"
        )
        return (
            min_edit_distances(
                self.masks.take(group * self.masks.shape[1] + windows), length
            )
            <= budget
        )

    def candidates(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, pattern index, estimated start) for each piece hit that passes both group filters."""
        hits = np.fromiter(
            chain.from_iterable(self.automaton.iter(_from_code_points(code_points))),
            np.int64,
        ).reshape(-1, 2)
        symbols = self.alphabet.take(code_points, mode="clip")
        posting_counts = np.diff(self.first_places)[hits[:, 1]]
        candidates = set()
        # Few hits pass the subgroup filter, so use large chunks to fill the batches for the group filter.
        for chunk in iter_weighted_slices(posting_counts, 32 * _HIT_BATCH_SIZE):
            hit_indices, posting_indices = expand_runs(posting_counts[chunk])
            hit_ends, piece_indices = hits[chunk][hit_indices].T
            postings = self.places[self.first_places[piece_indices] + posting_indices]
            for group_columns in (slice(2, 6), slice(6, 10)):
                within_budget = np.zeros(len(hit_ends), bool)
                for start in range(0, len(hit_ends), _HIT_BATCH_SIZE):
                    batch = slice(start, start + _HIT_BATCH_SIZE)
                    within_budget[batch] = self._within_budget(
                        symbols, hit_ends[batch], postings[batch, group_columns]
                    )
                hit_ends = hit_ends[within_budget]
                postings = postings[within_budget]
            text_indices = np.searchsorted(offsets, hit_ends, "right") - 1
            candidates.update(
                zip(
                    text_indices.tolist(),
                    postings[:, 0].tolist(),
                    (hit_ends + 1 - postings[:, 1]).tolist(),
                )
            )
        return candidates


class _ExactMatchAutomaton:
    """Aho-Corasick automaton for exact matching of items given as (index, text) pairs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.automaton = ahocorasick.Automaton()
        for item, text in items:
            self.automaton.add_word(
                text, [*self.automaton.get(text, []), (item, len(text))]
            )
        self.automaton.make_automaton()

    def copies(self, code_points: np.ndarray) -> set[int]:
        """Return the indices of items that match on word boundaries in a single text."""
        allows_boundary = np.concatenate(
            [[True], _build_word_boundary_table().take(code_points), [True]]
        )
        is_boundary = allows_boundary[:-1] | allows_boundary[1:]
        hits = self.automaton.iter(_from_code_points(code_points))
        return {
            item
            for end, items in hits
            for item, length in items
            if is_boundary[end + 1 - length] and is_boundary[end + 1]
        }


class ItemMatcher:
    """Fuzzy matcher for normalised (id, text) items, allowing up to `error_rate` edits per character.

    If `passage_words` is set, any word n-gram of that length also counts as a match for its item. Items shorter than
    `min_characters` must match exactly, on word boundaries where their script has them.
    """

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        error_rate: float,
        passage_words: int | None = None,
        min_characters: int = 1,
    ):
        self._ids = [item_id for item_id, _ in items]
        self._short = [
            (item, text)
            for item, (_, text) in enumerate(items)
            if len(text) < min_characters
        ]
        patterns = [
            (item, text)
            for item, (_, text) in enumerate(items)
            if len(text) >= min_characters
        ]
        self._first_passage = len(patterns)
        if passage_words:
            patterns += [
                (item, passage)
                for item, text in patterns
                for passage in _extract_passages(text, passage_words)
            ]
        self._items = [item for item, _ in patterns]
        self._texts = [text for _, text in patterns]
        self._budgets = [int(len(text) * error_rate) for text in self._texts]

    @cached_property
    def _pieces(self) -> _PieceAutomaton:
        return _PieceAutomaton(self._texts, self._budgets)

    @cached_property
    def _short_items(self) -> _ExactMatchAutomaton:
        return _ExactMatchAutomaton(self._short)

    def matches(self, texts: list[bytes]) -> list[list[tuple[int | None, int]]]:
        """Return (item id, minimum edit distance) pairs per text, preferring full matches over passage matches."""
        full_matches: list[dict[int, int]] = [{} for _ in texts]
        passage_matches: list[dict[int, int]] = [{} for _ in texts]
        code_points, offsets = _normalise_batch(texts)
        for row in range(len(texts)) if self._short else ():
            full_matches[row] = dict.fromkeys(
                self._short_items.copies(code_points[offsets[row] : offsets[row + 1]]),
                0,
            )
        # Full items sort before passages, so an item's passages can be skipped once it has a full match.
        for row, pattern_index, start in (
            sorted(self._pieces.candidates(code_points, offsets)) if self._texts else ()
        ):
            item, budget, is_passage = (
                self._items[pattern_index],
                self._budgets[pattern_index],
                pattern_index >= self._first_passage,
            )
            if is_passage and item in full_matches[row]:
                continue
            min_distances = (passage_matches if is_passage else full_matches)[row]
            if upper_bound := min(min_distances.get(item, budget + 1), budget + 1):
                pattern = list(map(ord, self._texts[pattern_index]))
                low, high = np.clip(
                    [start - budget, start + len(pattern) + budget],
                    offsets[row],
                    offsets[row + 1],
                )
                distance = min_edit_distance(
                    symbol_masks(pattern), len(pattern), code_points[low:high].tolist()
                )
                if distance < upper_bound:
                    min_distances[item] = distance
        return [
            [
                (self._ids[item], distance)
                for item, distance in (passage_distances | full_distances).items()
            ]
            for passage_distances, full_distances in zip(passage_matches, full_matches)
        ]


def _normalise_items(texts: pa.Array) -> list[list[str]]:
    return [[normalise(text) for text in texts.to_pylist()]]


def _search_block(
    docs: DataFrame, items: DataFrame, name: str, **settings
) -> DataFrame:
    item_rows = items.select("item_id", "text").collect()
    matcher = docs.sparkSession.sparkContext.broadcast(
        ItemMatcher(item_rows, **settings)
    )
    return annotate(
        docs,
        lambda texts: [matcher.value.matches(texts.to_pylist())],
        f"{name} {_MATCHES_TYPE}",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_characters: int = 20,
    block_characters: int = 2_000_000,
    output: str = "matches",
    passage_words: int = 13,
) -> DataFrame:
    """Add an array column `output` with the `item_id` and edit `distance` of each benchmark item found in the text.

    An item matches if a substring of the text is within `error_rate` edits per character of the full item or of any
    `passage_words` consecutive words in it. The distance is that of the full match if there is one, otherwise that of
    the closest matching passage. Items shorter than `min_characters` must match exactly, on word boundaries where
    their script has them. Items that are null or contain no letter, mark or digit never match.

    Items are deduplicated by normalised text, keeping the smallest id. The benchmark is broadcast in blocks of about
    `block_characters`, including passages. A single block needs no shuffle; each extra block costs another scan.

    Rows are matched independently on their full text, so ids may be null or duplicated. Null or empty texts and an
    empty benchmark produce no matches. Existing columns are preserved, except that `output` is overwritten.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("The error rate must be at least 0 and below 0.5.")
    if passage_words < 1:
        raise ValueError("A passage must have at least one word.")
    items = annotate(
        benchmark.select("item_id", text_bytes().alias("text")),
        _normalise_items,
        "text string",
    )
    non_empty_items = items.filter(F.length("text") > 0)
    items = materialise_result(
        non_empty_items.groupBy("text").agg(F.min("item_id").alias("item_id")),
        "benchmark-items",
    )
    num_items, total_chars = items.agg(count("*"), F.sum(F.length("text"))).first()
    # Each character appears in its full item and in up to `passage_words` passages.
    num_blocks = (
        min(num_items, math.ceil(total_chars * (1 + passage_words) / block_characters))
        if num_items
        else 1
    )
    first_block, *extra_blocks = (
        items.filter(pmod(xxhash64("text"), lit(num_blocks)) == block)
        for block in range(num_blocks)
    )

    search = partial(
        _search_block,
        error_rate=error_rate,
        passage_words=passage_words,
        min_characters=min_characters,
    )
    annotated = search(docs, first_block, output)
    matches = col(output)
    extra_matches_col = temp_column_name("earlier")
    if extra_blocks:
        scans = (
            search(docs.select("doc_id", "text"), block, "found")
            for block in extra_blocks
        )
        hits = [
            materialise_result(
                scan.select(
                    document_key().alias("doc"), explode("found").alias("mark")
                ),
                "leaks",
            )
            for scan in scans
        ]
        annotated = with_marks(
            annotated, reduce(DataFrame.union, hits), extra_matches_col
        )
        matches = concat(matches, extra_matches_col)
    return annotated.withColumn(output, sort_array(array_distinct(matches))).drop(
        extra_matches_col
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop rows in which `find_contamination` finds a benchmark item, leaving the columns unchanged."""
    matches_col = temp_column_name("matches")
    return (
        find_contamination(docs, benchmark, output=matches_col, **settings)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )
