"""Stage-level and end-to-end tests for the corpus pipeline, using injected defects and edge-case rows."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

import corpus_pipeline
from launchlens.sources.workspace import ScratchFolder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    clean = [generate_text(rng, rng.randint(80, 300)) for _ in range(120)]
    passage = generate_text(rng, 60)
    # Synthetic low-quality documents.
    low_quality = [
        " ".join(f"{word}###" for word in generate_text(rng, 100).split())
        for _ in range(40)
    ]
    return [
        *clean,
        *low_quality,
        clean[0],
        f"{clean[1]} more",
        f"{passage} {generate_text(rng, 90)}",
        f"{generate_text(rng, 90)} {passage}",
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "aa", "only", len(text)) for doc_id, text in enumerate(texts)
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id < 120)) for doc_id in range(160)]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_removes_low_quality_and_duplicate_text_and_preserves_clean_documents(
    spark, texts, folder
):
    expected = {doc_id: texts[doc_id] for doc_id in [*range(120), 162]} | {
        163: " ".join(texts[163].split()[:90])
    }
    result_df = corpus_pipeline.run(spark, folder).filter(
        col("n_tokens") == size("token_ids")
    )
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected.items()
    ]
    assert collect_sorted_rows(result_df, "doc_id", "decoded_sha256") == digests


def test_cli_forwards_input_and_output_paths(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(corpus_pipeline, "run", lambda *args: calls.append(args))
    corpus_pipeline.main(["corpus", "tokens"])
    ((session, *paths),) = calls
    assert session.sparkContext is spark.sparkContext and paths == ["corpus", "tokens"]


def test_each_stage_handles_edge_case_rows(spark, texts, folder):
    clean_text_rows = [(1, texts[0], None, "a", None)] * 2 + [
        (None, texts[1], "aa", "a", 5),
        (2, texts[0], "aa", "a", 7),
    ]
    edge_case_rows = [
        (doc_id, text, None, "a", None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000], 10)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, clean_text_rows + edge_case_rows, DOCUMENTS_SCHEMA),
        "score",
        "size",
        "copies",
        "kept_text",
        "token_ids",
    )
    results = {name: stage(spark, docs_df, folder) for name, stage in STAGES.items()}
    assert all(
        result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        for result_df in list(results.values())[:-1]
    )

    def collect_row_counts(stage_name):
        return Counter(map(tuple, results[stage_name].collect()))

    assert (
        Counter(clean_text_rows)
        <= collect_row_counts("quality_classifier")
        <= Counter(clean_text_rows + edge_case_rows)
    )
    assert collect_row_counts("near_duplicates") == Counter(
        clean_text_rows[1:3] + edge_case_rows
    )
    assert collect_row_counts("substring_dedup") == Counter(
        [*clean_text_rows[:3], (2, "", "aa", "a", 0), *edge_case_rows]
    )
    assert collect_row_counts("source_mixing") == Counter(
        clean_text_rows + edge_case_rows[3:]
    )
    token_counts = collect_sorted_rows(results["byte_bpe"], "doc_id", "n_tokens")
    assert len(token_counts) == len(clean_text_rows + edge_case_rows) and [
        doc_id for doc_id, count in token_counts if not count
    ] == [10, 11]


def test_mixing_upsamples_and_downsamples_sources(spark, folder):
    docs_df = create_df(
        spark,
        [
            (doc_id, "a b", "aa", "big" if doc_id < 20 else None, 3)
            for doc_id in range(30)
        ],
        DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        STAGES["source_mixing"](spark, docs_df, folder).groupBy("source").count()
    ) == [(None, 20), ("big", 10)]


def test_each_stage_handles_empty_input(spark, folder):
    docs_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    with ScratchFolder(spark, "test") as scratch:
        for stage in STAGES.values():
            docs_df = scratch.save(stage(spark, docs_df, folder))
            assert docs_df.isEmpty()
