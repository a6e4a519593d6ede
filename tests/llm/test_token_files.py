"""Tests for range coder round trips and for token files against the tokenizers library."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlens.errors import InputError
from lendlens.llm import range_coder
from lendlens.llm.tables import TOKENIZER_FILE, vocabulary_path
from lendlens.llm.token_files import (
    pack_block,
    read_tokens,
    build_text_encoder,
    unpack_block,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_clutter,
)

RNG = np.random.default_rng(0)


def reference_encoder(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return build_text_encoder(
        Path(vocabulary_path(request.param)).read_bytes()
    ), reference_encoder(request.param)


def bits_per_id(ids):
    return 8 * len(range_coder.encode(ids)) / len(ids)


@pytest.mark.parametrize(
    "ids",
    [
        np.array([0]),
        np.array([range_coder.MAX_ID, 0]),
        np.full(100_000, 7),
        RNG.integers(0, 3, 257),
        RNG.permutation(range_coder.MAX_ID + 1),
        RNG.zipf(1.2, 600_001) % 50_257,
    ],
)
def test_range_coder_round_trip(ids):
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_each_context_order_improves_compression():
    skewed = RNG.choice(1000, 200_000, p=[0.9] + [0.1 / 999] * 999)
    cycle = np.tile(RNG.permutation(1000), 200)
    # Each of the 31 ids is followed by every other equally often, but two ids almost always determine the next.
    strides = np.tile(
        np.concatenate([np.arange(31) * stride % 31 for stride in range(1, 31)]), 200
    )
    assert bits_per_id(skewed) < 2.2
    assert bits_per_id(cycle) < 1
    assert bits_per_id(strides) < 1


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="ids from 0"):
        range_coder.encode(np.array([range_coder.MAX_ID + 1]))


def test_detects_block_corruption():
    block = pack_block(pa.array([None, 5]), np.array([30, 20]), np.arange(50))
    assert unpack_block(block)[0].to_pylist() == [None, 5]
    # Deliberately corrupted copies: a bit flip at each byte offset, plus a truncated block.
    for corrupted in [
        *(
            block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :]
            for n in range(len(block))
        ),
        block[:-9],
    ]:
        with pytest.raises(InputError, match="damaged"):
            unpack_block(corrupted)


@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=12))
@settings(deadline=None, max_examples=150)
def test_token_ids_match_tokenizers_library(encoders, texts):
    encode, reference_encode = encoders
    assert encode(pa.array([text.encode() for text in texts])).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_token_files_contain_all_documents_sorted_by_id(spark, tmp_path):
    rows = [(1000 - 7 * i, prose(i, i)) for i in range(200)] + make_edge_case_rows()
    output_dir = str(tmp_path)
    docs = with_clutter(create_documents_df(spark, rows), "shard", "block", "n_tokens")
    manifest = write_tokens(
        docs, output_dir, vocabulary_path(TOKENIZER_FILE), block_tokens=4000
    )
    stored_rows = read_tokens(spark, output_dir).orderBy("start").collect()
    reference_encode = reference_encoder(TOKENIZER_FILE)

    actual = Counter(
        (row.doc_id, *np.frombuffer(row.token_ids, "<u4").tolist())
        for row in stored_rows
    )
    assert actual == Counter(
        (doc_id, *reference_encode(text), 0) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [*(row.start for row in stored_rows), manifest["n_tokens"]] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ]
    assert len(manifest["shard_starts"]) > 1
    assert sorted(read_tokens(spark, output_dir, (0, 90)).collect()) == [
        row for row in stored_rows[1:] if 0 <= row.doc_id <= 90
    ]


def test_empty_input_commits_empty_output(spark, tmp_path):
    with pytest.raises(InputError, match="no finished"):
        read_tokens(spark, str(tmp_path))
    write_tokens(
        create_documents_df(spark, []), str(tmp_path), vocabulary_path(TOKENIZER_FILE)
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
