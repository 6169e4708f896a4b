"""Tests for chat formatting: hand-built expected output and format/parse round trips. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from launchlens.llm import sql
from launchlens.llm.bpe import ByteBpeTokenizer
from launchlens.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    parse_chats,
)
from launchlens.session import override_session_options
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, measure_shuffles, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BEGIN, OPEN, CLOSE, END = range(257, 261)


@pytest.fixture(scope="module")
def tokenizer():
    """Return a tokenizer whose vocabulary is every single byte plus ``ok``."""
    return ByteBpeTokenizer({bytes([byte]): byte for byte in range(256)} | {b"ok": 256})


def compute_expected_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize("learn_end", [False, True])
def test_token_ids_and_loss_mask_match_expected_values(spark, tokenizer, learn_end):
    template = ChatTemplate(learned_roles=("o",), learn_end=learn_end)
    turns_df = create_df(
        spark, [(1, 7, "o", "k</s>"), (1, -2, "u", "ok")], TURNS_SCHEMA
    )
    (chat,) = parse_chats(
        format_chats(turns_df, tokenizer, template), tokenizer, template
    ).collect()
    assert chat.formatted == r"<s>[INST]u[/INST]ok</s>[INST]o[/INST]k<\/s></s>"
    assert chat.token_ids == [
        BEGIN,
        OPEN,
        *b"u",
        CLOSE,
        256,
        END,
        OPEN,
        *b"o",
        CLOSE,
        *rb"k<\/s>",
        END,
    ]
    assert chat.loss_mask == [False] * 9 + [True] * 6 + [learn_end]
    assert (chat.turns, chat.learned, chat.is_whole) == (
        [("u", "ok"), ("o", "k</s>")],
        ["k</s>"],
        True,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b.|>", "$1", "😀)")]
)
def test_escaping_removes_control_strings_and_is_reversible(spark, template):
    parts = {"\\", "x"} | {
        part
        for control in template.controls
        for part in (control, control[0], control[1:])
    }
    texts_df = create_df(
        spark,
        [("".join(combination),) for combination in product(sorted(parts), repeat=4)],
        "text string",
    )
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )
        assert escaped == text or any(
            control in text.replace("\\", "") for control in template.controls
        )


@pytest.mark.parametrize("end_turn", ["<s>", "<s>>", "<<", "#", "{\\}"])
def test_rejects_unescapable_control_strings(end_turn):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(end_turn=end_turn)


def test_edge_case_rows_round_trip(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<\\\\s>\\",
        "</s",
        generate_text(random.Random(1), 200_000),
    ]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        *[(2, 5, "user", "a")] * 2,
        (2, 5, None, "c"),
    ]
    rows += [(None, 0, "[/INST]assistant", "x"), (None, 2**62, "tool", None)]
    expected = {
        1: [("assistant", text or "") for text in texts],
        2: [("", "c"), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("[/INST]assistant", "x"), ("tool", "")],
    }
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "chat", "start", "formatted", "turns"
    )
    chats = parse_chats(format_chats(turns_df, tokenizer), tokenizer)
    for chat in chats.collect():
        assert chat.turns == expected[chat.conv_id]
        assert (
            chat.token_ids.count(END) == chat.formatted.count("</s>") == len(chat.turns)
        )
    actual = {row.conv_id: row[1:5] for row in compute_chat_digests(chats).collect()}
    assert actual == {
        conv_id: compute_expected_digests(turns) for conv_id, turns in expected.items()
    }


def test_long_conversation_is_split_across_partitions_without_data_loss(
    spark, tokenizer
):
    rng = random.Random(2)
    turns = [
        (("user", "assistant")[turn % 2], generate_text(rng, 6)) for turn in range(2000)
    ]
    turns_df = create_df(
        spark,
        [(1, 3 * turn - 50, *message) for turn, message in enumerate(turns)],
        TURNS_SCHEMA,
    )
    (full_chat,) = format_chats(turns_df, tokenizer).collect()

    with override_session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chunks_df = format_chats(
            turns_df, tokenizer, section_turns=100, piece_bytes=3000
        )
        chunks = sorted(
            chunks_df.withColumn("task", spark_partition_id()).collect(),
            key=lambda chunk: chunk.first_turn,
        )
    assert (
        len({chunk.task for chunk in chunks}) > 4
        and max(len(chunk.token_ids) for chunk in chunks) < 3200
    )
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [value for chunk in chunks for value in chunk[column]] == list(
            full_chat[column]
        )
    expected = (
        1,
        *compute_expected_digests(turns),
        len(full_chat.formatted),
        len(full_chat.token_ids),
    )
    assert collect_sorted_rows(
        compute_chat_digests(parse_chats(chunks_df, tokenizer))
    ) == [expected]


def test_duplicate_turn_numbers_avoid_skew_and_preserve_order(
    spark, tokenizer, tmp_path
):
    rng = random.Random(3)
    rows = [
        (
            None,
            rng.choice([7, None]),
            rng.choice(["user", "assistant"]),
            generate_text(rng, 4),
        )
        for _ in range(1800)
    ]
    rows += [(None, 7, "user", "ok")] * 1800 + [
        (None, turn, "tool", "x") for turn in range(-30, 250)
    ]
    rows += [(1, 0, "user", "ok")]
    create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA).write.option(
        "maxRecordsPerFile", 200
    ).parquet(f"{tmp_path}/turns")
    turns_df = spark.read.parquet(f"{tmp_path}/turns")
    full_chats = {
        chat.conv_id: chat for chat in format_chats(turns_df, tokenizer).collect()
    }

    with override_session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with measure_shuffles(spark) as shuffle_metrics:
            all_chunks = format_chats(turns_df, tokenizer, section_turns=50).collect()
    assert shuffle_metrics.most_rows_read < len(rows) / 3
    for conv_id, chat in full_chats.items():
        chunks = sorted(
            (chunk for chunk in all_chunks if chunk.conv_id == conv_id),
            key=lambda chunk: chunk.first_turn,
        )
        assert [chunk.is_whole for chunk in chunks] == [conv_id == 1] * len(chunks)
        for column in ("formatted", "token_ids", "loss_mask"):
            assert [value for chunk in chunks for value in chunk[column]] == list(
                chat[column]
            )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        compute_chat_digests(
            parse_chats(
                format_chats(create_df(spark, [], TURNS_SCHEMA), tokenizer), tokenizer
            )
        ).collect()
        == []
    )


def test_sample_round_trip_matches_reference_sql(spark, sample):
    tokenizer = ByteBpeTokenizer.from_rank_file()
    chats = parse_chats(
        format_chats(spark.read.parquet(f"{sample}/conversations.parquet"), tokenizer),
        tokenizer,
    )
    actual = compute_chat_digests(chats).drop("formatted_chars", "n_tokens")
    assert_tables_equal(actual.toArrow(), run_sql(sql.CONVERSATION_DIGESTS, sample))
