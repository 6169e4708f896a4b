"""Tests for BM25 search against a brute-force reference. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np

from launchlens.llm import lexical, sql
from launchlens.llm.lexical import (
    Bm25,
    DocumentTrie,
    QueryGroup,
    benchmark_search,
    rank_documents,
)
from launchlens.llm.rankings import TopKBuffer
from launchlens.session import override_session_options
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_incompressible_text,
    create_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, measure_shuffles, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def compute_expected_hits(docs, items, k=10):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    doc_stats = [
        (doc_id, terms, 10 + 90 * terms.total() * num_docs // total_terms)
        for doc_id, terms in doc_terms
    ]

    hits = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        neg_scores = [
            (
                -sum(
                    idf[term]
                    * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
                    for term in query_terms & tf
                ),
                doc_id,
            )
            for doc_id, tf, length_norm in doc_stats
            if doc_id is not None
        ]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(neg_scores)[:k], 1)
            if neg_score
        ]
    return sorted(hits)


def test_trie_groups_documents_by_frequent_term_prefix():
    paths = ["abc", "ab", "abd", "abc", "bc", "ad"]
    has_term = np.array([[term in path for term in "abcd"] for path in paths])
    assert list(map(sorted, DocumentTrie._families(has_term))) == [
        [0, 3],
        [1, 2, 6],
        [5, 7],
        [4, 8],
    ]


def test_score_bounds_prune_other_topics_and_preserve_top_k():
    rng, bm25 = np.random.default_rng(0), Bm25()
    topics = np.arange(4000) % 20
    counts = rng.poisson(3 / (1 + np.arange(200) // 20), (4000, 200)) * (
        np.arange(200) % 20 == topics[:, None]
    )
    norms = rng.integers(10, 400, 4000)
    ids = rng.permutation(4000)
    terms = np.arange(20)[:, None] + [0, 60, 120, 180]
    weights = rng.integers(1, 5000, (20, 4))

    trie = DocumentTrie(counts, norms, ids)
    top_k = TopKBuffer(np.zeros(20, np.int64), 5)
    trie.search(QueryGroup(np.arange(20), np.arange(200), terms, weights), bm25, top_k)
    scores = (bm25.gain(counts[:, terms], norms[:, None, None]) * weights).sum(axis=2).T
    assert top_k.ids.tolist() == [
        ids[np.lexsort((ids, -query_scores))[:5]].tolist() for query_scores in scores
    ]
    assert trie.bounded < 0.1 * scores.size


def test_matches_reference_across_blocks_groups_and_tries_with_duplicate_texts(
    spark, monkeypatch
):
    for name, size in {"TREE_TERMS": 60, "TREE_CELLS": 1500, "STEP_TERMS": 100}.items():
        monkeypatch.setattr(lexical, name, size)
    rng, syllables = random.Random(1), "ka Lo é 7"
    texts = [generate_text(rng, rng.randint(1, 60), syllables) for _ in range(600)]
    docs = list(zip(rng.sample(range(-5000, 5000), 900), texts + texts[:1] * 300))
    items = [
        (0, texts[0]),
        *(
            (item_id, generate_text(rng, rng.randint(1, 25), syllables))
            for item_id in range(1, 30)
        ),
    ]
    hits_df = rank_documents(
        create_df(spark, docs).repartition(3),
        create_df(spark, items, ITEMS_SCHEMA),
        k=4,
        block_bytes=3000,
    )
    assert collect_sorted_rows(hits_df) == compute_expected_hits(docs, items, k=4)


def test_thresholds_from_earlier_waves_reduce_shuffled_rows(spark, monkeypatch):
    rng = random.Random(4)
    syllables = "ka lo"
    num_partitions = 24
    k = 5
    texts = [generate_text(rng, 30, syllables) for _ in range(400)]
    docs = list(zip(rng.sample(range(5000), 600), texts + texts[:1] * 200))
    items = [
        (0, texts[0]),
        *((item_id, generate_text(rng, 6, syllables)) for item_id in range(1, 40)),
    ]
    rows_shuffled = []
    for first_wave_partitions in (num_partitions, 1):
        monkeypatch.setattr(lexical, "FIRST_WAVE_PARTITIONS", first_wave_partitions)
        # A high file open cost gives each file its own task, as happens with large files.
        with override_session_options(
            spark, {"spark.sql.files.openCostInBytes": "1g"}
        ), measure_shuffles(spark) as shuffle_metrics:
            hits_df = rank_documents(
                create_df(spark, docs).repartition(num_partitions),
                create_df(spark, items, ITEMS_SCHEMA),
                k,
            )
        assert collect_sorted_rows(hits_df) == compute_expected_hits(docs, items, k)
        rows_shuffled.append(shuffle_metrics.rows)
    assert rows_shuffled[0] - rows_shuffled[1] > num_partitions * len(items) * k / 3


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(random.Random(2), 150_000)} {'la ' * 70_000}needle"
    texts = [*EDGE_CASE_TEXTS, long_text, "needle", "Don't-stop_2 É", "é x", "a\u00a0b"]
    docs = [*enumerate(texts), (7, "needle"), (None, "needle x")]
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "NEEDLE needle la",
                "don t É",
                "unheard",
                long_text[:40_000],
            ]
        )
    )
    items_df = create_df(spark, [*items, items[3], (3, "a"), (None, "x")], ITEMS_SCHEMA)
    hits_df = rank_documents(
        with_conflicting_columns(create_df(spark, docs), "score", "terms"),
        with_conflicting_columns(items_df, "rank", "doc_id"),
    )
    assert collect_sorted_rows(hits_df) == compute_expected_hits(docs, items)


def test_text_is_not_shuffled(spark):
    rng = random.Random(3)
    texts = [generate_incompressible_text(rng) for _ in range(200)]
    with measure_shuffles(spark) as shuffle_metrics:
        hits_df = rank_documents(
            create_df(spark, list(enumerate(texts))),
            create_df(spark, [(1, texts[5][:1000])], ITEMS_SCHEMA),
        )
    assert collect_sorted_rows(hits_df, "doc_id") == [(5,)]
    assert 0 < shuffle_metrics.size_bytes < len(texts[0])


def test_inputs_without_rows_or_terms_return_no_hits(spark):
    docs_df = create_df(spark, [(1, "a")])
    items_df = create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    for inputs in (
        (docs_df.limit(0), items_df),
        (docs_df, items_df.limit(0)),
        (docs_df, create_df(spark, [(1, "?")], ITEMS_SCHEMA)),
    ):
        assert rank_documents(*inputs).collect() == []


def test_matches_reference_sql_on_sample(spark, sample):
    assert_tables_equal(
        benchmark_search(spark, sample).toArrow(),
        run_sql(sql.BEST_DOCUMENTS_PER_ITEM, sample),
    )
