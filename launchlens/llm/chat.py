"""Format conversations as training sequences, assembled at the token level.

Each role and text is tokenized separately, and the template's special tokens are inserted as reserved ids above the
vocabulary. As a result, no token crosses a turn boundary, no text can inject a special token, and the loss mask can
be derived from prefix sums of the segment lengths. Control strings inside a text are also escaped, so the formatted
string is as unambiguous as the token ids.

A very long conversation is split across tasks and produces several rows. Turns are shuffled once, unless thousands
in one conversation share a turn number and must first be sorted by text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from launchlens.llm.arrays import (
    span_coverage_mask,
    list_array,
    counts_to_offsets,
    counts_to_positions,
    struct_array,
)
from launchlens.llm.bpe import ByteBpeTokenizer
from launchlens.llm.texts import MAX_SLICE_ROWS, iter_slices_by_size
from launchlens.operators.scaling import broadcast_if_small, with_position
from launchlens.sources.workspace import checkpoint

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)

# Per-turn overhead in bytes, on top of the role and text.
_TURN_OVERHEAD = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, then for each turn ``open_role``, role, ``close_role``, text and ``end_turn``.

    Attributes:
        learned_roles: Roles whose texts are included in the loss mask.
        learn_end: Whether the mask also covers the ``end_turn`` token after those texts, which teaches a model to stop.
    """

    begin: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self) -> None:
        suffix_chars = "".join(control[1:] for control in self.controls)
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash"
            )
        if any(
            control[0] in suffix_chars or other.startswith(control)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError(
                "No control string may begin another, or hold the first character of one further on"
            )

    @property
    def controls(self) -> tuple[str, str, str, str]:
        """The control strings, in the order of their reserved ids."""
        return self.begin, self.open_role, self.close_role, self.end_turn

    def _first_characters(self, backslash_pattern: str) -> str:
        return "|".join(
            rf"\Q{control[0]}\E(?={backslash_pattern}\Q{control[1:]}\E)"
            for control in self.controls
        )

    def escape(self, text: Column) -> Column:
        r"""Break each control string with a backslash, as in ``<\/s>``. One that is broken already gets one more.

        All other text stays as it is, other backslashes included.
        """
        return regexp_replace(text, self._first_characters(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        escaped_pattern = self._first_characters(r"\\++")
        return regexp_replace(text, rf"({escaped_pattern})\\", "$1")


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _split_oversized_ranges(turns_df: DataFrame, section_turns: int) -> DataFrame:
    """Assign a new ``start`` every ``section_turns`` rows of an oversized turn range, using a distributed sort."""
    # The source partition id breaks ties between exact duplicates, so a partition boundary can fall among them.
    # Range boundaries are sampled, so checkpoint to keep them stable across both row-numbering passes.
    partitioned_df = checkpoint(
        turns_df.withColumn("origin", spark_partition_id())
        .repartitionByRange("chat", *_turn_order(), "origin")
        .withColumn("range", spark_partition_id())
    )
    section_start = (
        col("before") + _int_div(col("position") - 1, section_turns) * section_turns
    )
    numbered_df = with_position(
        partitioned_df, ["chat", "stretch"], col("range"), _turn_order()
    )
    return numbered_df.withColumn("start", section_start).select(*turns_df.columns)


def _with_sections(turns_df: DataFrame, section_turns: int) -> DataFrame:
    """Add the ``total`` turn count and section ``start`` for conversations of more than ``section_turns`` turns.

    Turns are counted per turn-number range (``stretch``) without reading the text, and adjacent ranges form a section.
    A range can only exceed ``section_turns`` rows if turn numbers are duplicated or null.
    """
    chat_window = Window.partitionBy("chat")
    section_window = Window.partitionBy("chat", _int_div(col("before"), section_turns))
    ranges_df = broadcast_if_small(
        turns_df.groupBy("chat", "stretch")
        .count()
        .withColumn(
            "before", F.sum("count").over(chat_window.orderBy("stretch")) - col("count")
        )
        .withColumn("total", F.sum("count").over(chat_window))
        .where(col("total") > section_turns)
        .withColumn("start", F.min("before").over(section_window))
    )
    joined_df = turns_df.join(ranges_df, ["chat", "stretch"], "left")
    is_oversized = zeroifnull("count") > section_turns
    if ranges_df.where(is_oversized).isEmpty():
        return joined_df
    return joined_df.where(~is_oversized).unionByName(
        _split_oversized_ranges(joined_df.where(is_oversized), section_turns)
    )


def _pieces(
    turns: DataFrame, template: ChatTemplate, section_turns: int, piece_bytes: int
) -> DataFrame:
    """Group each conversation's escaped ``turns``, in order, into chunks of bounded size.

    The few conversations with more than ``section_turns`` turns are split into sections of less than twice that many,
    and each section is sorted and numbered independently.
    """

    def clean_string(name: str) -> Column:
        return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)

    turn = col("turn").cast("long")
    # Wrap the keys in structs so that joins on a null id or turn number are null-safe.
    keyed_df = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        struct(
            turn.isNull().alias("is_last"),
            _int_div(turn, section_turns).alias("number"),
        ).alias("stretch"),
        turn,
        clean_string("role"),
        clean_string("text"),
    )

    section_window = Window.partitionBy("chat", "start").orderBy(*_turn_order())
    running_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turn_bytes = (
        octet_length("role") + octet_length("text").cast("long") + _TURN_OVERHEAD
    )
    position_cols = {
        "place": zeroifnull("start") + row_number().over(section_window) - 1,
        "piece": _int_div(
            F.sum(turn_bytes).over(running_window) - turn_bytes, piece_bytes
        ),
        "total": coalesce("total", count("*").over(full_window)),
    }
    escaped_turn = struct(
        "place", *(template.escape(col(name)).alias(name) for name in ("role", "text"))
    )
    return (
        _with_sections(keyed_df, section_turns)
        .withColumns(position_cols)
        .groupBy("chat", "start", "piece")
        .agg(
            F.min("place").alias("first_turn"),
            (count("*") == F.max("total")).alias("is_whole"),
            F.sum(turn_bytes).alias("size"),
            sort_array(collect_list(escaped_turn)).alias("turns"),
        )
        .select("chat.conv_id", "first_turn", "is_whole", "size", "turns")
    )


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy()


def encode_turns(
    turns: pa.ListArray,
    is_chat_start: np.ndarray,
    tokenizer: ByteBpeTokenizer,
    template: ChatTemplate,
) -> pa.StructArray:
    """Encode each list of escaped turns as ``token_ids`` and ``loss_mask``. ``is_chat_start`` flags lists that start a chat."""
    begin, open_role, close_role, end_turn = range(
        tokenizer.size, tokenizer.size + len(template.controls)
    )
    flat_turns = turns.flatten()
    list_offsets = counts_to_offsets(_lengths(turns))
    roles = tokenizer.encode(flat_turns.field("role"))
    texts = tokenizer.encode(flat_turns.field("text"))
    bos_counts = np.zeros(len(flat_turns), np.int64)
    bos_counts[list_offsets[:-1]] = is_chat_start

    turn_offsets = counts_to_offsets(bos_counts + _lengths(roles) + _lengths(texts) + 3)
    role_starts = turn_offsets[:-1] + bos_counts + 1
    text_starts = role_starts + _lengths(roles) + 1
    text_ends = text_starts + _lengths(texts)

    ids = np.full(turn_offsets[-1], begin, np.int32)
    ids[role_starts - 1], ids[text_starts - 1], ids[text_ends] = (
        open_role,
        close_role,
        end_turn,
    )
    for starts, segments in ((role_starts, roles), (text_starts, texts)):
        ids[
            starts.repeat(_lengths(segments)) + counts_to_positions(_lengths(segments))
        ] = segments.flatten().to_numpy()

    loss_roles = pa.array(template.learned_roles, pa.string())
    in_loss = pc.is_in(flat_turns.field("role"), loss_roles).to_numpy(
        zero_copy_only=False
    )
    mask = span_coverage_mask(
        text_starts[in_loss], text_ends[in_loss] + template.learn_end, len(ids)
    )
    offsets = turn_offsets[list_offsets]
    return struct_array(
        token_ids=list_array(ids, offsets), loss_mask=list_array(mask, offsets)
    )


def decode_turns(
    token_ids: pa.ListArray, loss_mask: pa.ListArray, tokenizer: ByteBpeTokenizer
) -> pa.StructArray:
    """Decode each sequence into its ``turns`` and the ``learned`` texts in its loss mask, both still escaped."""
    open_role = tokenizer.size + 1
    close_role = tokenizer.size + 2
    ids = token_ids.flatten().to_numpy()
    offsets = counts_to_offsets(_lengths(token_ids))
    is_content = ids < tokenizer.size

    def decode_segments(token_mask: np.ndarray, starts: np.ndarray) -> pa.Array:
        segment_offsets = counts_to_offsets(token_mask)[np.append(starts, len(ids))]
        return tokenizer.decode(list_array(ids[token_mask], segment_offsets)).cast(
            pa.string()
        )

    delimiter_indices = np.flatnonzero((ids == open_role) | (ids == close_role))
    segments = decode_segments(is_content, delimiter_indices)
    is_role = ids[delimiter_indices] == open_role
    turns = struct_array(role=segments.filter(is_role), text=segments.filter(~is_role))

    in_loss = loss_mask.flatten().to_numpy(zero_copy_only=False) & is_content
    span_starts = np.flatnonzero(np.diff(in_loss, prepend=False) & in_loss)
    return struct_array(
        turns=list_array(turns, np.searchsorted(delimiter_indices[is_role], offsets)),
        learned=list_array(
            decode_segments(in_loss, span_starts), np.searchsorted(span_starts, offsets)
        ),
    )


def format_chats(
    turns: DataFrame,
    tokenizer: ByteBpeTokenizer,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 4096,
    piece_bytes: int = 4 << 20,
) -> DataFrame:
    """Build one training sequence per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Every row is a turn, including duplicates. Turns are ordered by turn number (nulls last), then role, then text.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form a single conversation.

    A conversation exceeding ``section_turns`` turns or ``piece_bytes`` bytes is split at turn boundaries into several
    rows. Concatenating them gives the full sequence; nothing is truncated.

    Returns:
        conv_id, first_turn, is_whole: The conversation id, the row's turn offset, and whether the row has every turn.
        formatted: The sequence as text.
        token_ids, loss_mask: The token ids and whether each counts toward the loss. Special ids follow the vocabulary.
    """
    if section_turns < 1 or piece_bytes < 1:
        raise ValueError("section_turns and piece_bytes must be positive")

    @arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def encode_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for turn_lists, first_turns, sizes in batches:
            for row_slice in iter_slices_by_size(sizes.to_numpy()):
                yield encode_turns(
                    turn_lists[row_slice],
                    first_turns[row_slice].to_numpy() == 0,
                    tokenizer,
                    template,
                )

    begin, open_role, close_role, end_turn = map(lit, template.controls)
    formatted_turns = transform(
        "turns",
        lambda turn: concat(
            open_role, turn["role"], close_role, turn["text"], end_turn
        ),
    )
    return (
        _pieces(turns, template, section_turns, piece_bytes)
        .withColumn(
            "formatted",
            concat_ws("", when(col("first_turn") == 0, begin), formatted_turns),
        )
        .withColumn("sequence", encode_udf("turns", "first_turn", "size"))
        .select("conv_id", "first_turn", "is_whole", "formatted", "sequence.*")
    )


def parse_chats(
    sequences: DataFrame,
    tokenizer: ByteBpeTokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Parse ``format_chats`` output back into turns, using only ``token_ids`` and ``loss_mask``.

    Adds ``turns``, each with a ``role`` and ``text``, and ``learned``, the texts in the loss mask. All are unescaped.
    """

    @arrow_udf("turns array<struct<role: string, text: string>>, learned array<string>")
    def decode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, mask in batches:
            for row_slice in iter_slices_by_size(4 * _lengths(ids).astype(np.int64)):
                yield decode_turns(ids[row_slice], mask[row_slice], tokenizer)

    def unescape_turn(turn: Column) -> Column:
        return struct(
            *(template.unescape(turn[name]).alias(name) for name in ("role", "text"))
        )

    decoded = decode_udf("token_ids", "loss_mask")
    loss_texts = transform(decoded["learned"], lambda text: template.unescape(text))
    return sequences.withColumns(
        {"turns": transform(decoded["turns"], unescape_turn), "learned": loss_texts}
    )


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Compute one ``DIGEST_SCHEMA`` row per conversation from ``parse_chats`` output, to compare runs and templates.

    ``turns_sha256`` covers every role and text, each followed by a newline, and ``loss_sha256`` the loss-mask texts.
    Single-row conversations are hashed before the shuffle. Only multi-row ones shuffle their text, which is then
    hashed incrementally.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    hash_inputs = {
        "turns_sha256": array_join(lines, ""),
        "loss_sha256": array_join("learned", ""),
    }
    count_cols = {
        "n_turns": size("turns"),
        "loss_chars": length(hash_inputs["loss_sha256"]),
        "formatted_chars": length("formatted"),
        "n_tokens": size("token_ids"),
    }
    hash_names = list(hash_inputs)
    count_names = list(count_cols)

    def merge_chunks(conv_id: int | None, chunks: Iterator[dict]) -> dict:
        hashers, totals = {
            name: hashlib.sha256() for name in hash_names
        }, dict.fromkeys(count_names, 0)
        for chunk in chunks:
            if chunk["is_whole"]:
                return chunk
            totals = {name: total + chunk[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(chunk[name].encode())
        return {
            "conv_id": conv_id,
            **totals,
            **{name: hasher.hexdigest() for name, hasher in hashers.items()},
        }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for rows in batched(
            (merge_chunks(*chat) for chat in groupby(chunks, itemgetter("conv_id"))),
            MAX_SLICE_ROWS,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), DIGEST_SCHEMA)

    digest_cols = {
        name: when(col("is_whole"), sha2(text, 256)).otherwise(text)
        for name, text in hash_inputs.items()
    }
    return (
        chats.withColumns(digest_cols | count_cols)
        .select(*DIGEST_SCHEMA.names, "first_turn", "is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_partition, from_arrow_schema(DIGEST_SCHEMA))
    )
