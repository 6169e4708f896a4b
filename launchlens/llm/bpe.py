"""Byte-level BPE tokenization, backed by a SentencePiece model built directly from a ranked vocabulary.

SentencePiece merges the adjacent pair whose concatenation has the highest score, leftmost first. Byte-level BPE
merges the pair whose concatenation has the lowest rank. The two are equivalent if each byte maps to one character,
each score is the negated rank, and normalisation is disabled. No tokenizer is trained. Each text is encoded
independently, in a single scan without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, btrim, col, lit, sha2, size, to_json

from launchlens.llm.arrays import list_array, counts_to_offsets, struct_array
from launchlens.llm.patterns import MAX_BMP_CODE_POINT, expand_character_classes
from launchlens.llm.texts import iter_text_slices, to_python_strings

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Public pre-tokenization regex for 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Per-task pre-token cache limits: the entry count above which it is cleared, and the longest pre-token it retains.
MOST_REMEMBERED = 400_000
MAX_CACHED_LENGTH = 32

# Map bytes to U+0100 through U+01FF, none of which SentencePiece treats as whitespace or a control character.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise the vocabulary as a SentencePiece BPE model with one piece per token, ordered by rank."""
    # Field numbers and enum values from SentencePiece's ModelProto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece_text = 1
    score = 2
    piece_type = 3
    unknown_type = 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    piece_messages = [
        _encode_protobuf_field(piece_text, _token_to_piece(token).encode())
        + _encode_protobuf_field(score, -float(ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    # The format requires an <unk> piece. It is never emitted, since every byte has its own piece.
    piece_messages.append(
        _encode_protobuf_field(piece_text, b"<unk>")
        + _encode_protobuf_field(piece_type, unknown_type)
    )
    disabled_flags = (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    identity_normalizer = _encode_protobuf_field(name, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    specs = _encode_protobuf_field(
        trainer_spec, _encode_protobuf_field(model_type, bpe)
    ) + _encode_protobuf_field(normalizer_spec, identity_normalizer)
    return (
        b"".join(_encode_protobuf_field(pieces, message) for message in piece_messages)
        + specs
    )


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer that uses vocabulary ranks as token IDs. Special tokens are not supported."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks must run from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("The vocabulary must hold every single byte")
        self.model = serialise_model(ranks)
        self.size = len(ranks)
        # The regex engine checks non-BMP ranges one by one, so BMP-only text gets a faster pattern without them.
        self._basic_pattern = re.compile(
            expand_character_classes(pattern, MAX_BMP_CODE_POINT)
        )
        self._full_pattern = re.compile(expand_character_classes(pattern))

    @classmethod
    def from_rank_file(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> ByteBpeTokenizer:
        """Load a tokenizer from a file with one base64 token and its rank per line. Executors do not need the file.

        ``path`` defaults to ``RANK_FILE`` in the directory given by the TOKENIZER_DIR environment variable.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _ids_by_piece(self) -> dict[str, int]:
        return {
            piece: rank
            for rank, piece in enumerate(
                self._processor.id_to_piece(list(range(self.size)))
            )
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(list(map(_piece_to_token, self._ids_by_piece)), pa.binary())

    @cached_property
    def _remembered(self) -> dict[str, bytes]:
        """Cache that maps previously encoded pre-tokens to their packed token IDs."""
        return {}

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens, one per match of the split pattern."""
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic_pattern if is_bmp_only else self._full_pattern).findall(
            text
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, piece, ids in zip(
            pre_tokens, pieces, self._processor.encode(pieces, num_threads=1)
        ):
            # An in-vocabulary pre-token encodes as a single token, even if no sequence of merges produces it.
            vocab_id = self._ids_by_piece.get(piece)
            self._remembered[pre_token] = array(
                "i", ids if vocab_id is None else [vocab_id]
            ).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Each pre-token is encoded independently."""
        cache = self._remembered
        if len(cache) > MOST_REMEMBERED:
            cache.clear()
        pre_tokens_per_text = list(map(self.split, to_python_strings(texts)))
        if cache_misses := set().union(*pre_tokens_per_text).difference(cache):
            self._learn(list(cache_misses))
        packed_ids = [
            b"".join(map(cache.__getitem__, pre_tokens))
            for pre_tokens in pre_tokens_per_text
        ]
        for pre_token in cache_misses:
            if len(pre_token) > MAX_CACHED_LENGTH:
                del cache[pre_token]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return list_array(
            ids,
            counts_to_offsets(
                np.array([len(data) // ids.itemsize for data in packed_ids])
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size)),
            flat_ids,
            None,
        )
        tokens = list_array(
            self._tokens.take(valid_ids),
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        return pc.binary_join(tokens, b"")


def encode_texts(docs: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, deterministically and without truncation. Null or empty text gives []."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch):
                yield tokenizer.encode(batch[row_slice])

    return docs.withColumn("token_ids", encode(col("text").cast("string")))


def decode_tokens(rows: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes: empty for a null or empty list, null if any ID is unknown."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return rows.withColumn("decoded", decode(col("token_ids").cast("array<int>")))


def encode_and_decode(docs: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` into one UDF, so each task uses one Python worker instead of two.

    Adds ``token_ids``, ``decoded``, ``n_tokens`` and two digests that make runs cheap to compare:
    ``ids_sha256`` (of the comma-separated decimal IDs) and ``decoded_sha256``.
    """

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch):
                ids = tokenizer.encode(batch[row_slice])
                yield struct_array(token_ids=ids, decoded=tokenizer.decode(ids))

    result_col = round_trip(col("text").cast("string"))
    return docs.withColumns(
        {"token_ids": result_col["token_ids"], "decoded": result_col["decoded"]}
    ).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(btrim(to_json("token_ids"), lit("[]")), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def token_round_trip(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document in a folder, returning token counts and digests of the IDs and bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_and_decode(docs, ByteBpeTokenizer.from_rank_file(rank_file))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
