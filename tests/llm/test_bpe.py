"""Test the SQL BPE encoder and decoder against tiktoken."""

import base64
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.errors import InputError
from lendlens.llm import bpe
from lendlens.llm.fragments import SPLIT_PATTERN, FragmentCache
from lendlens.llm.tables import RANK_FILE, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_clutter,
)


@pytest.fixture(scope="module")
def rank_file():
    return Path(vocabulary_path(RANK_FILE)).read_bytes()


@pytest.fixture(scope="module")
def codec(rank_file):
    return bpe.SqlCodec(rank_file)


def make_tiktoken_encoder(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    return make_tiktoken_encoder(rank_file)


@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=12))
@settings(deadline=None, max_examples=80)
def test_token_ids_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    ids = codec.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids) == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "length", [bpe.MAX_SQL_WORD_LENGTH, bpe.MAX_SQL_WORD_LENGTH + 1, 20_001]
)
def test_long_words_merge_leftmost_first(codec, expected_ids, length):
    texts = [
        "a" * length,
        "=" * length,
        prose(1, length).encode("ascii", "ignore").decode().replace(" ", "")[:length],
    ]
    assert codec.encode(pa.array([text.encode() for text in texts])).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_token_unreachable_by_merges_matches_only_whole_words():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aaa", b"aa", b"xyz"]
    small_rank_file = b"\n".join(
        b"%b %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    texts = [b"xyz", b"xyzx", b"aaaaaaaa"]
    assert bpe.SqlCodec(small_rank_file).encode(pa.array(texts)).to_pylist() == [
        make_tiktoken_encoder(small_rank_file)(text.decode()) for text in texts
    ]


def test_cache_eviction_does_not_change_results():
    def encode_as_bytes(fragments):
        return pa.array(map(list, fragments.to_pylist()), pa.list_(pa.int32()))

    cache = FragmentCache(memo_bytes=500)
    for text in (prose(seed, 80).encode() for seed in range(6)):
        assert cache.encode(encode_as_bytes, pa.array([text])).to_pylist() == [
            list(text)
        ]


def test_unknown_token_id_raises(codec):
    with pytest.raises(InputError, match="vocabulary"):
        codec.decode(pa.array([[1, 999_999]], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip(spark, expected_ids):
    path = vocabulary_path(RANK_FILE)
    encoded_df = bpe.encode(
        with_clutter(
            create_documents_df(spark, make_edge_case_rows()),
            "n_tokens",
            "token_ids",
            "decoded",
        ),
        path,
    )
    actual = Counter(
        (
            row.doc_id,
            row.n_tokens,
            tuple(np.frombuffer(row.token_ids, "<u4").tolist()),
            row.decoded.decode(),
        )
        for row in bpe.decode(encoded_df, path).collect()
    )
    expected = (
        (doc_id, expected_ids(text or ""), text or "")
        for doc_id, text in make_edge_case_rows()
    )
    assert actual == Counter(
        (doc_id, len(ids), tuple(ids), text) for doc_id, ids, text in expected
    )
    assert (
        bpe.encode(create_documents_df(spark, []), path, decode_again=True).collect()
        == []
    )
