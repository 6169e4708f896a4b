"""Exact top-k lexical search, using branch-and-bound over an FP-tree of the documents (Han et al., 2000).

Each document is restricted to the query vocabulary. Its terms, sorted by descending document frequency, form a path
in a trie. Each node stores the maximum count of every term in its subtree and the minimum length norm. The score
increases with term count and decreases with the norm, so scoring a node like a document gives an upper bound for its
subtree. Each query traverses the trie depth first and prunes every subtree whose bound cannot reach its top k.

BM25 is computed in integers, so scores do not depend on summation order. Document text is never shuffled: a block of
queries is broadcast, each task builds tries over the documents it reads, and only the per-task top-k results are
merged. Tasks run in waves of increasing size. Each wave starts from the top-k results so far, so it prunes more
subtrees and emits fewer rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    octet_length,
    size,
    spark_partition_id,
    zeroifnull,
)

from launchlens.llm.arrays import (
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    counts_to_positions,
)
from launchlens.llm.rankings import (
    TopKBuffer,
    iter_query_blocks,
    search_top_k,
    wave_index,
)
from launchlens.llm.texts import TextBatch, iter_text_slices
from launchlens.sources.workspace import ScratchFolder

HITS_SCHEMA = "item_id long, rank int, doc_id long, score long"
# Size limit for a group of queries sharing a trie: the number of queries times the term count of the longest.
TREE_TERMS = 1 << 14
# Maximum cells in a trie's document-term matrix, which limits the number of documents per trie.
TREE_CELLS = 1 << 23
# Approximate number of terms scored in one vectorised search step.
STEP_TERMS = 1 << 16
# Number of document partitions searched in the first wave.
FIRST_WAVE_PARTITIONS = 16

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lower-cased.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 scoring. A document's score is the sum of ``weight`` times ``gain`` over distinct query terms.

    Attributes:
        k1_tenths: Term frequency saturation parameter k1, in tenths.
        b_percent: Document length normalisation parameter b, in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 1 or not 0 <= self.b_percent < 100:
            raise ValueError("k1_tenths must be positive, and b_percent from 0 to 99")

    @staticmethod
    def weight(doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def norm(self, length: int, num_docs: int, total_length: int) -> int:
        """Return a document's length norm, which is 100 at the average length."""
        return 100 - self.b_percent + self.b_percent * length * num_docs // total_length

    def gain(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency for the given counts and length norms, in millionths."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


def split_terms(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Tokenise the texts, returning a flat array of all terms and the number of terms per text."""
    raw = column.cast(pa.large_binary()).to_pylist()
    texts = TextBatch(
        pa.array(
            [(text or b"").translate(_TERM_TRANSLATION_TABLE) for text in raw],
            pa.large_binary(),
        )
    )
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(texts.ends - texts.starts)),
        pa.py_buffer(texts.data[texts.in_word]),
    ]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(texts.starts), buffers),
        texts.word_counts,
    )


def _count_terms(
    column: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> dict[str, pa.Array]:
    """Return each text's ``length``, the ids of its in-vocabulary ``terms``, and their ``counts``."""
    terms, lengths = split_terms(column)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (counts_to_parent_indices(lengths) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = counts_to_offsets(np.bincount(pairs >> 32, minlength=len(lengths)))
    return {
        "length": pa.array(lengths),
        "terms": list_array(pairs.astype(np.int32), offsets),
        "counts": list_array(counts.astype(np.int32), offsets),
    }


@dataclass(frozen=True)
class QueryGroup:
    """A group of queries that search the same tries.

    Attributes:
        rankings: Index of each query within its block.
        vocabulary: Block-level ids of the group's terms in ascending order, which puts the most frequent first.
        terms, weights: Vocabulary indices and term weights, one row per query. Rows are padded with zero weights.
    """

    rankings: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def all_of(cls, block: pa.Table) -> Iterator[QueryGroup]:
        """Group a block of query ``terms`` and ``weights`` by term count, skipping queries with no terms."""
        sizes = pc.list_value_length(block["terms"]).to_numpy()
        pending = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
        while len(pending):
            width = sizes[pending[0]]
            query_indices, pending = np.split(pending, [max(TREE_TERMS // width, 1)])
            term_mask = np.arange(width) < sizes[query_indices, None]
            queries = block.take(query_indices)
            terms, weights = np.zeros((2, *term_mask.shape), np.int64)
            vocabulary, terms[term_mask] = np.unique(
                pc.list_flatten(queries["terms"]).to_numpy(), return_inverse=True
            )
            weights[term_mask] = pc.list_flatten(queries["weights"]).to_numpy()
            yield cls(query_indices, vocabulary, terms, weights)


class DocumentTrie:
    """A compressed trie of document term paths, with nodes only where paths branch or end.

    Documents are the leaves and are numbered first. Internal nodes follow bottom-up, so the root is last.

    Attributes:
        bounded: Number of (query, node) pairs scored so far.
    """

    def __init__(self, counts: np.ndarray, norms: np.ndarray, ids: np.ndarray):
        """Build the trie from ``counts``, a document-term matrix with columns in descending document frequency."""
        self._documents, child_lists = len(ids), self._families(counts > 0)
        self._children = np.concatenate(child_lists)
        self._child_counts = np.array([0] * len(ids) + list(map(len, child_lists)))
        self._first_children = counts_to_offsets(self._child_counts)

        self._most_counts = np.concatenate(
            [counts, np.empty((len(child_lists), counts.shape[1]), counts.dtype)]
        )
        min_norms, min_ids = norms.tolist(), ids.tolist()
        for node, children in enumerate(child_lists, len(ids)):
            self._most_counts[children].max(axis=0, out=self._most_counts[node])
            min_norms.append(min(min_norms[child] for child in children))
            min_ids.append(min(min_ids[child] for child in children))
        self._least_norms = np.array(min_norms)
        self._least_ids = np.array(min_ids)
        self.bounded = 0

    @staticmethod
    def _families(has_term: np.ndarray) -> list[list[int]]:
        """Return the children of each internal node. Paths are sorted so only adjacent ones need comparing."""
        paths = np.packbits(has_term, axis=1)
        order = np.argsort(paths.view(f"S{paths.shape[1]}").ravel())
        has_term = has_term[order]
        differs = has_term[1:] != has_term[:-1]
        branch_points = np.where(
            differs.any(axis=1), differs.argmax(axis=1), has_term.shape[1]
        )
        common_prefix_lengths = [
            np.count_nonzero(path[:end]) for path, end in zip(has_term, branch_points)
        ]

        child_lists, stack = [], [(0, [])]
        for node, depth in zip(order.tolist(), [*common_prefix_lengths, 0]):
            while stack[-1][0] > depth:
                child_lists.append([*stack.pop()[1], node])
                node = len(has_term) + len(child_lists) - 1
            if stack[-1][0] < depth:
                stack.append((depth, []))
            stack[-1][1].append(node)
        return [*child_lists, stack[0][1]]

    def search(self, group: QueryGroup, scoring: Bm25, top_k: TopKBuffer) -> None:
        """Update ``top_k`` with every document that qualifies for a query in the group.

        The stack holds batches of (query, node) pairs. Each step pops a batch and pushes the children of unpruned
        nodes, with the most promising on top. A subtree that can at best tie is compared by its minimum document id.
        """
        batch_size = max(STEP_TERMS // group.terms.shape[1], 1)
        total_weights = group.weights.sum(axis=1)
        stack = [
            (
                np.arange(len(group.rankings)),
                np.full(len(group.rankings), len(self._least_ids) - 1),
            )
        ]
        while stack:
            queries, nodes = stack.pop()
            counts = self._most_counts.take(
                nodes[:, None] * self._most_counts.shape[1] + group.terms[queries]
            )
            gains = scoring.gain(counts, self._least_norms[nodes, None])
            bounds = np.einsum("vt,vt->v", group.weights[queries], gains)
            self.bounded += len(nodes)

            query_indices = group.rankings[queries]
            ids = self._least_ids[nodes]
            is_leaf = nodes < self._documents
            top_k.admit(query_indices[is_leaf], bounds[is_leaf], ids[is_leaf])
            unpruned = np.flatnonzero(
                ~is_leaf & top_k.would_admit(query_indices, bounds, ids)
            )
            unpruned = unpruned[
                np.argsort(bounds[unpruned] / total_weights[queries[unpruned]])
            ]

            sizes = self._child_counts[nodes[unpruned]]
            children = self._children[
                self._first_children[nodes[unpruned]].repeat(sizes)
                + counts_to_positions(sizes)
            ]
            queries = queries[unpruned].repeat(sizes)
            for stop in reversed(range(len(children), 0, -batch_size)):
                batch_slice = slice(max(stop - batch_size, 0), stop)
                stack.append((queries[batch_slice], children[batch_slice]))


def _build_tries(
    vectors: pa.RecordBatch, norms: np.ndarray, vocabulary: np.ndarray
) -> Iterator[DocumentTrie]:
    """Yield size-limited tries over the documents that contain at least one vocabulary term."""
    docs_per_trie = max(TREE_CELLS // len(vocabulary), 1)
    value_set = pa.array(vocabulary)
    for start in range(0, vectors.num_rows, docs_per_trie):
        rows = vectors.slice(start, docs_per_trie)
        columns = (
            pc.index_in(rows["terms"].flatten(), value_set).fill_null(-1).to_numpy()
        )
        in_vocab = columns >= 0
        doc_indices, matrix_rows = np.unique(
            counts_to_parent_indices(rows["terms"].value_lengths().to_numpy())[
                in_vocab
            ],
            return_inverse=True,
        )
        if len(doc_indices):
            values = rows["counts"].flatten().to_numpy()[in_vocab]
            counts = np.zeros(
                (len(doc_indices), len(vocabulary)), np.min_scalar_type(values.max())
            )
            counts[matrix_rows, columns[in_vocab]] = values
            yield DocumentTrie(
                counts,
                norms[start + doc_indices],
                rows["doc_id"].to_numpy()[doc_indices],
            )


def _search_block(
    docs: DataFrame, items: pa.Table, k: int, scoring: Bm25, scratch: ScratchFolder
) -> DataFrame:
    """Return the top-k hits for a block of queries, as ``HITS_SCHEMA`` rows.

    The document text is read once, for both the corpus statistics and the search.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary = sc.broadcast(split_terms(items["text"])[0].unique())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                term_counts = _count_terms(batch["text"][rows], vocabulary.value)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], **term_counts})

    vectorised = docs.mapInArrow(
        vectorise, "doc_id long, length long, terms array<int>, counts array<int>"
    )
    wave = wave_index((spark_partition_id() + 1) / FIRST_WAVE_PARTITIONS)
    vectors = scratch.save(vectorised.withColumn("wave", wave), partition_by=["wave"])
    corpus_stats = vectors.agg(
        count_if(col("length") > 0), F.sum("length"), zeroifnull(F.max("wave"))
    )
    num_docs, total_length, last_wave = corpus_stats.first()
    # Safe to collect: at most one row per term in the block's vocabulary.
    frequencies = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary.value), np.int64)
    doc_freqs[frequencies["term"].to_numpy()] = frequencies["count"].to_numpy()
    term_ranks = sc.broadcast(np.argsort(np.argsort(-doc_freqs, kind="stable")))
    weights = np.array(
        [
            scoring.weight(count, num_docs) if count else 0
            for count in doc_freqs.tolist()
        ],
        np.int64,
    )

    query_terms = _count_terms(items["text"], vocabulary.value)["terms"]
    terms = query_terms.flatten().to_numpy()
    query_indices = counts_to_parent_indices(query_terms.value_lengths().to_numpy())
    terms, query_indices = terms[weights[terms] > 0], query_indices[weights[terms] > 0]
    offsets = counts_to_offsets(np.bincount(query_indices, minlength=len(items)))
    block = pa.table(
        {
            "terms": list_array(term_ranks.value[terms], offsets),
            "weights": list_array(weights[terms], offsets),
        }
    )

    def search_partition(
        queries: pa.Table, batches: Iterator[pa.RecordBatch], top_k: TopKBuffer
    ) -> None:
        groups = list(QueryGroup.all_of(queries))
        for batch in batches:
            norms = np.array(
                [
                    scoring.norm(length, num_docs, total_length)
                    for length in batch["length"].to_pylist()
                ]
            )
            doc_offsets = counts_to_offsets(batch["terms"].value_lengths().to_numpy())
            remapped_terms = list_array(
                term_ranks.value[batch["terms"].flatten().to_numpy()], doc_offsets
            )
            batch = batch.drop_columns("terms").append_column("terms", remapped_terms)
            for group in groups:
                for trie in _build_tries(batch, norms, group.vocabulary):
                    trie.search(group, scoring, top_k)

    candidates = vectors.filter(col("doc_id").isNotNull() & (size("terms") > 0))
    waves = [
        candidates.filter(col("wave") == wave_id) for wave_id in range(last_wave + 1)
    ]
    hits = search_top_k(
        waves,
        search_partition,
        block,
        items.select(["item_id"]),
        np.zeros(len(items), np.int64),
        k,
        scratch,
    )
    vocabulary.destroy()
    term_ranks.destroy()
    return hits.withColumnRenamed("found_id", "doc_id")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each ``item_id`` and ``text``, as ``HITS_SCHEMA`` rows.

    Ties are broken by ascending ``doc_id``. Null or empty text has no terms, so it never matches as a query or a
    document. Rows of ``docs`` are not deduplicated; those with a null id count towards the corpus statistics but are
    never returned. Items are deduplicated by id, keeping the maximum text, and those with a null id are dropped.

    Args:
        block_bytes: Bytes of query text processed per pass over the documents. Does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    text = col("text").cast("string")
    doc_texts = docs.select(col("doc_id").cast("long"), text)
    queries = (
        items.select(col("item_id").cast("long"), text)
        .dropna()
        .groupBy("item_id")
        .agg(F.max(text).alias("text"))
    )
    with ScratchFolder(docs.sparkSession, "lexical") as scratch:
        blocks = iter_query_blocks(
            queries, ["item_id"], octet_length("text") + 16 * k, block_bytes, scratch
        )

        def iter_block_hits() -> Iterator[DataFrame]:
            for block in blocks:
                # Term vectors grow with the corpus, so delete each block's vectors before building the next.
                with ScratchFolder(docs.sparkSession, "term-vectors") as block_scratch:
                    yield _search_block(doc_texts, block, k, scoring, block_scratch)

        return scratch.keep(scratch.save_all(iter_block_hits(), HITS_SCHEMA))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-matching documents for each benchmark item in a folder, to check for contamination."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return rank_documents(docs, items, k=10)
