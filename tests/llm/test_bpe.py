"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import os
import random
import subprocess
import sys
from hashlib import sha256
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark import cloudpickle

from launchlens.llm import bpe
from launchlens.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    token_round_trip,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / bpe.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpeTokenizer.from_rank_file()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text() | strategies.text("a'sl 1\n\x1c\x85é."),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_all_code_points():
    # In this vocabulary "a", "1" and "'" merge with any adjacent byte, so the IDs reveal every split next to them.
    pairs = (
        pair
        for probe in (b"a", b"1", b"'")
        for byte in SINGLE_BYTE_VOCAB
        for pair in (probe + byte, byte + probe)
    )
    ranks = SINGLE_BYTE_VOCAB | {
        pair: rank for rank, pair in enumerate(dict.fromkeys(pairs), 256)
    }
    reference = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = ByteBpeTokenizer(ranks)
    for characters in batched(
        map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]), 1 << 12
    ):
        text = "".join(f"a{character}1{character}'s\n" for character in characters)
        assert tokenizer.encode(
            pa.array([text])
        ).flatten().to_numpy().tolist() == reference.encode_ordinary(text)


def test_letters_from_newer_unicode_versions_match_tiktoken(tokenizer, expected_ids):
    texts = [f"{character}'s" for character in "\u0558\u088f\U000323b0"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_pre_token(monkeypatch):
    monkeypatch.setattr(bpe, "MOST_REMEMBERED", 1)
    tokenizer = ByteBpeTokenizer(SINGLE_BYTE_VOCAB | {b"abc": 256, b"xx": 257})
    for _ in range(2):
        assert tokenizer.encode(pa.array(["abc", "abcxxx"])).to_pylist() == [
            [256],
            [97, 98, 99, 257, 120],
        ]


def test_long_pre_tokens_are_fully_encoded_but_not_cached():
    tokenizer = ByteBpeTokenizer(SINGLE_BYTE_VOCAB | {b"ab": 256})
    for _ in range(2):
        assert (
            tokenizer.encode(pa.array(["ab" * 5000, "ab"] * 2)).to_pylist()
            == [[256] * 5000, [256]] * 2
        )
        assert list(tokenizer._remembered) == ["ab"]


def test_pickled_tokenizer_works_without_package_installed():
    script = "import pickle, sys; sys.modules['launchlens'] = None; assert pickle.load(sys.stdin.buffer).split('a b')"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(ByteBpeTokenizer(SINGLE_BYTE_VOCAB)),
        check=True,
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpeTokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "<|endoftext|>",
        "ab" * 5000,
        generate_text(random.Random(4), 170_000),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    tokenizer = ByteBpeTokenizer.from_rank_file()
    for result in (
        decode_tokens(encode_texts(docs, tokenizer), tokenizer),
        encode_and_decode(docs, tokenizer),
    ):
        rows = result.select("token_ids", "decoded", "row").collect()
        assert list(map(tuple, rows)) == [
            (expected_ids(text or ""), (text or "").encode(), "mine") for text in texts
        ]


def test_handles_unknown_ids_and_empty_input(spark):
    tokenizer = ByteBpeTokenizer(SINGLE_BYTE_VOCAB)
    tokens_df = create_df(
        spark,
        [([97, 98],), (None,), ([97, 256],), ([-1],), ([None],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode_tokens(tokens_df, tokenizer).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
    ]
    assert encode_and_decode(create_df(spark, []), tokenizer).collect() == []


def test_sample_digests_match_tiktoken(spark, sample, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(token_round_trip(spark, sample)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]
