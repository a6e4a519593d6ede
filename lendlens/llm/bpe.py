"""Byte-level BPE encoding and decoding, implemented as DuckDB queries that run inside each Spark task.

Partitions are processed independently, with no shuffle. Each task splits its texts into words, encodes uncached
words with a recursive query over token-position rows, and decodes by ordered aggregation; see `sql/`.
"""

import base64
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2
from tokenizers import Regex, pre_tokenizers

from lendlens.errors import InputError
from lendlens.llm.arrays import (
    binary_array,
    expand_runs,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    sizes,
    iter_weighted_slices,
)
from lendlens.llm.documents import annotate
from lendlens.llm.fragments import (
    SPLIT_PATTERN,
    TEXT_BATCH_BYTES,
    FragmentCache,
    read_vocabulary,
    valid_text_bytes,
)

# The query rewrites the whole word once per merge, so its cost is quadratic in the word length.
MAX_SQL_WORD_LENGTH = 256
_ROWS_PER_QUERY = 200_000


def _load_sql(name: str) -> str:
    return files(__package__).joinpath("sql").joinpath(f"{name}.sql").read_text()


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges using a heap, in the same order as the SQL query: lowest rank first, leftmost on ties."""
    ends = list(range(1, len(word) + 1))
    starts = list(range(-1, len(word)))
    pairs = (
        (ranks.get(word[start : start + 2]), start, start + 1, start + 2)
        for start in range(len(word) - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := ranks.get(word[starts[start] : end])) is not None:
            heappush(heap, (rank, starts[start], start, end))
        if end < len(word) and (rank := ranks.get(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class SqlCodec:
    """BPE codec backed by an in-process DuckDB database holding a rank file's vocabulary and merges."""

    def __init__(self, rank_file: bytes, cache: FragmentCache | None = None):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # This regex engine matches tiktoken's letter and digit classes; the regex module uses a newer Unicode version.
        self._split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ranks = pa.table(
            {
                "id": pa.array(self._ranks.values(), pa.int32()),
                "bytes": list(self._ranks),
            }
        )
        self._database.from_arrow(ranks).project("id, hex(bytes) AS spelling").create(
            "vocabulary"
        )
        self._database.sql(_load_sql("bpe_merges")).create("merges")
        self._memo = cache or FragmentCache()

    def _query(self, query_name: str, table_name: str, columns: dict) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(_load_sql(query_name)).to_arrow_table()

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        word_indices, positions = (
            indices.astype(np.int32) for indices in expand_runs(np.diff(offsets))
        )
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": word_indices,
            "position": positions,
            "token": tokens,
            "follower": next_tokens,
        }
        merged = self._query("bpe_word_tokens", "word_bytes", columns)
        return list_array(
            merged["token"].to_numpy(),
            lengths_to_offsets(np.bincount(merged["word"].to_numpy())),
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        # A word in the vocabulary encodes as a single token, even if no merge sequence produces it.
        direct_ids = {
            index: (
                [self._ranks[word]]
                if word in self._ranks
                else merge_long_word(word, self._ranks)
            )
            for index, word in enumerate(words)
            if word in self._ranks or len(word) > MAX_SQL_WORD_LENGTH
        }
        sql_indices = np.delete(np.arange(len(words)), list(direct_ids))
        sql_words = pa.array(words, pa.binary()).take(sql_indices)
        merged = [
            self._merge_words(sql_words[chunk])
            for chunk in iter_weighted_slices(sizes(sql_words), _ROWS_PER_QUERY)
        ]
        ids = pa.concat_arrays(
            [*merged, pa.array(direct_ids.values(), pa.list_(pa.int32()))]
        )
        return ids.take(np.argsort(np.concatenate([sql_indices, list(direct_ids)])))

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        fragment_words = [
            self._split(fragment.decode()) for fragment in fragments.to_pylist()
        ]
        ids = self._encode_words(
            [word.encode() for words in fragment_words for word, _ in words]
        )
        return list_array(
            ids.values,
            ids.offsets.to_numpy()[
                lengths_to_offsets([len(words) for words in fragment_words])
            ],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._memo.encode(self._encode_fragments, texts)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes. Very long lists are split across multiple queries."""
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(sizes(ids))
        parts: list[list[bytes]] = [[] for _ in range(len(ids))]
        for start in range(0, len(flat_ids), _ROWS_PER_QUERY):
            batch_ids = flat_ids[start : start + _ROWS_PER_QUERY]
            doc_indices, positions = expand_runs(
                np.diff(offsets.clip(start, start + len(batch_ids)))
            )
            columns = {
                "document": doc_indices.astype(np.int32),
                "position": positions.astype(np.int32),
                "id": batch_ids,
            }
            decoded = self._query("bpe_decoded_texts", "document_ids", columns)
            if pc.sum(decoded["known"]).as_py() != len(batch_ids):
                raise InputError("Some token ids are not in the vocabulary.")
            for doc_index, text in zip(
                decoded["document"].to_pylist(), decoded["decoded"].to_pylist()
            ):
                parts[doc_index].append(text)
        return list(map(b"".join, parts))


@lru_cache(maxsize=1)
def _get_worker_cache(rank_file: Broadcast) -> FragmentCache:
    return FragmentCache()


class _Vocabulary:
    """Broadcast rank file. Each task opens its own database; only the fragment cache is reused across tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self._rank_file = spark.sparkContext.broadcast(read_vocabulary(spark, path))

    @cached_property
    def codec(self) -> SqlCodec:
        """The task-local codec, created on first access."""
        return SqlCodec(self._rank_file.value, _get_worker_cache(self._rank_file))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return binary_array(
        ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * ids.offsets.to_numpy()
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    if (offsets % 4).any():
        raise InputError("Token ids must be whole 32-bit numbers.")
    return list_array(data.view("<u4").astype(np.int32), offsets // 4)


def encode(docs: DataFrame, ranks_path: str, decode_again: bool = False) -> DataFrame:
    """Tokenise each document, adding `n_tokens` and `token_ids` (packed little-endian uint32 values).

    `ranks_path` points to a file of base64 tokens and their ranks. There are no special tokens. With `decode_again`,
    the same pass decodes the ids into a binary `decoded` column for round-trip verification.

    Rows are encoded independently, so document ids may be null or duplicated. Null texts produce no tokens, and texts
    are never truncated. Existing columns are preserved unless they share an output name. Empty input returns no rows.
    """
    vocabulary = _Vocabulary(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = vocabulary.codec.encode(texts)
        return [
            sizes(ids),
            _pack_ids(ids),
            *([vocabulary.codec.decode(ids)] if decode_again else []),
        ]

    schema = "n_tokens long, token_ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return annotate(docs, encode_batch, schema, TEXT_BATCH_BYTES, valid_text_bytes())


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Nulls decode to empty bytes; unknown ids raise an error."""
    vocabulary = _Vocabulary(df.sparkSession, ranks_path)
    ids = coalesce("token_ids", lit(b""))
    return annotate(
        df,
        lambda packed: [vocabulary.codec.decode(_unpack_ids(packed))],
        "decoded binary",
        source=ids,
    )


def digest_columns() -> list[Column]:
    """Return `ids_sha256` and `decoded_sha256`, the lowercase hex digests of `token_ids` and `decoded`."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
