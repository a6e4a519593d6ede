"""Read and write a corpus as an ordered stream of token ids in range-coded, checksummed blocks.

The output directory contains `blocks`, a Parquet table with one row per block, and `manifest.json`, which is written
last. Spark commits the blocks, so task retries leave no partial output, and each block's doc id range enables data
skipping. Documents are range-partitioned into shards by id. Block offsets are relative to their shard and the
manifest records each shard's start offset, so no single task has to assign offsets for the whole stream.

Each block contains whole documents and can be decoded independently. Integers are little-endian:

    "TOK1" | document count: u32 | table size in bytes: u32 | CRC-32 of the token ids: u32
    table, deflated: all doc ids, then all null-id flags, then all lengths, each as i64
    token ids, see `range_coder`
    CRC-32 of all of the above: u32
"""

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from lendlens.errors import InputError
from lendlens.llm import range_coder
from lendlens.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    sizes,
    iter_weighted_slices,
)
from lendlens.llm.fragments import (
    TEXT_BATCH_BYTES,
    Encoder,
    FragmentCache,
    read_vocabulary,
    find_safe_split_points,
    valid_text_bytes,
)
from lendlens.llm.staging import releasing_shuffles
from lendlens.session import ship_package
from lendlens.sources import storage

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")
_BLOCK_SCHEMA = (
    "first_doc_id long, last_doc_id long, start long, n_tokens long, block binary"
)
# Blocks are large and already compressed, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#block": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_FRAGMENTS_PER_TEXT = 200


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        for text in texts.to_pylist()
    )
    return pa.array(
        [encoding.ids for encoding in chain.from_iterable(encodings)],
        pa.list_(pa.int32()),
    )


def _encode_fragments(
    tokenizer: Tokenizer, token_bytes: np.ndarray, fragments: pa.Array
) -> pa.ListArray:
    """Concatenate fragments where safe, tokenize them, then split the token ids per fragment by byte length."""
    data, offsets = flatten_bytes(fragments)
    must_split = ~find_safe_split_points(data)[offsets]
    must_split[::_FRAGMENTS_PER_TEXT] = True
    token_ids = _encode_texts(tokenizer, binary_array(data, offsets[must_split])).values
    return list_array(
        token_ids,
        np.searchsorted(lengths_to_offsets(token_bytes[token_ids.to_numpy()]), offsets),
    )


def build_text_encoder(definition: bytes) -> Encoder:
    """Build an encoder from the contents of a tokenizer file. Special-token strings are encoded as plain text."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not (
            config["model"].get("end_of_word_suffix")
            or config["model"].get("continuing_subword_prefix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_byte_level:
        return partial(_encode_texts, tokenizer)
    token_bytes = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )
    return partial(
        FragmentCache().encode, partial(_encode_fragments, tokenizer, token_bytes)
    )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: Broadcast) -> Encoder:
    return build_text_encoder(definition.value)


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray) -> bytes:
    """Serialise doc ids, per-document token counts and token ids into one block."""
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths,
    ]
    table = zlib.compress(np.array(columns, "<i8"))
    header = _HEADER.pack(
        _MAGIC, len(lengths), len(table), zlib.crc32(token_ids.astype("<u4"))
    )
    content = header + table + range_coder.encode(token_ids)
    return content + _CHECKSUM.pack(zlib.crc32(content))


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialise a block into doc ids, token counts and token ids. Raise `InputError` if it is corrupt."""
    content = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not content.startswith(_MAGIC) or checksum != _CHECKSUM.pack(
        zlib.crc32(content)
    ):
        raise InputError("A block of token ids is damaged.")
    _, num_docs, table_size, ids_checksum = _HEADER.unpack_from(content)
    table = zlib.decompress(content[_HEADER.size : _HEADER.size + table_size])
    doc_ids, null_flags, lengths = np.frombuffer(table, "<i8").reshape(3, num_docs)
    token_ids = range_coder.decode(content[_HEADER.size + table_size :])
    if zlib.crc32(token_ids) != ids_checksum:
        raise InputError("A block decodes to other token ids than were written.")
    return pa.array(doc_ids, mask=null_flags != 0), lengths, token_ids


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into one batch per block."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        *full_slices, last_slice = iter_weighted_slices(
            sizes(combined["ids"]) + 1, block_tokens
        )
        yield from (combined[row_slice] for row_slice in full_slices)
        pending = combined[last_slice]
    if pending is not None:
        yield pending


def _write_shard(
    definition: Broadcast,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        pa.record_batch(
            {
                "doc_id": batch["doc_id"][rows],
                "ids": _get_worker_encoder(definition)(batch["text"][rows]),
            }
        )
        for batch in batches
        for rows in iter_weighted_slices(sizes(batch["text"]), TEXT_BATCH_BYTES)
    )
    offset = 0
    for block_batch in _rebatch_into_blocks(encoded_batches, block_tokens):
        lengths = sizes(block_batch["ids"])
        token_ids = np.insert(
            block_batch["ids"].flatten().to_numpy(),
            lengths_to_offsets(lengths)[1:],
            end_id,
        )
        min_doc_id, max_doc_id = pc.min_max(block_batch["doc_id"]).as_py().values()
        metadata = {
            "first_doc_id": min_doc_id,
            "last_doc_id": max_doc_id,
            "start": offset,
            "n_tokens": len(token_ids),
        }
        columns = {
            name: pa.array([value], pa.int64()) for name, value in metadata.items()
        }
        yield pa.record_batch(
            columns
            | {"block": [pack_block(block_batch["doc_id"], lengths + 1, token_ids)]}
        )
        offset += len(token_ids)


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = 1 << 20,
) -> dict:
    """Write each document's token ids followed by `end_id`, ordered by `doc_id`, and return the manifest.

    `tokenizer_path` points to a Hugging Face `tokenizers` file. `output_dir` must not already contain blocks. A block
    holds at most `block_tokens` tokens unless a single document is longer; documents are never truncated.

    A null or empty text produces only `end_id`. Null doc ids sort first, ties are broken by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored, and an empty input produces no blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_vocabulary(spark, tokenizer_path))
    texts_df = docs.select(col("doc_id").cast("long"), valid_text_bytes().alias("text"))
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks_df = sorted_df.mapInArrow(
        partial(_write_shard, definition, end_id, block_tokens), _BLOCK_SCHEMA
    )
    with releasing_shuffles(spark):
        output_df = blocks_df.withColumn("shard", spark_partition_id())
        output_df.write.options(**_PARQUET_OPTIONS).parquet(
            storage.join(output_dir, "blocks")
        )

    shard_sizes = dict(
        _blocks(spark, output_dir).groupBy("shard").sum("n_tokens").collect()
    )
    offsets = lengths_to_offsets(
        [shard_sizes.get(i, 0) for i in range(max(shard_sizes, default=0) + 1)]
    ).tolist()
    manifest = {
        "format": _MAGIC.decode(),
        "end_id": end_id,
        "n_tokens": offsets[-1],
        "shard_starts": offsets[:-1],
    }
    storage.write_json(spark, storage.join(output_dir, "manifest.json"), manifest)
    return manifest


def _blocks(spark: SparkSession, tokens_dir: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(
        storage.join(tokens_dir, "blocks")
    )


def _read_blocks(
    shard_starts: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, start, block in zip(
            batch["shard"].to_pylist(), batch["start"].to_pylist(), batch["block"]
        ):
            doc_ids, lengths, ids = unpack_block(block.as_py())
            offsets = lengths_to_offsets(lengths)
            starts = shard_starts[shard] + start + offsets[:-1]
            packed = binary_array(ids.view(np.uint8), 4 * offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "token_ids": packed,
                }
            )


def read_tokens(
    spark: SparkSession, tokens_dir: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_ids`, including the end id.

    Token ids are packed as little-endian unsigned 32-bit integers. If `id_range` gives an inclusive range of doc
    ids, only those documents are returned and only the blocks that overlap the range are decoded.
    """
    manifest = storage.read_json(spark, storage.join(tokens_dir, "manifest.json"))
    if manifest is None:
        raise InputError(f"There are no finished token files in {tokens_dir}.")
    ship_package(spark)
    blocks_df = _blocks(spark, tokens_dir)
    if id_range:
        blocks_df = blocks_df.filter(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    df = blocks_df.select("shard", "start", "block").mapInArrow(
        partial(_read_blocks, manifest["shard_starts"]), schema
    )
    return df.filter(col("doc_id").between(*id_range)) if id_range else df
