"""Substring deduplication on a compacted de Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1, and
a document is a walk. An edge is identified by its *source coordinate*: its position in a document with a smaller
id. Edges that do not recur in a later document are never stored.

1. Windows are shuffled by hash to assign each duplicate edge its source coordinate. The edges are then regrouped
   by document, and consecutive edges within one block of the source are merged into a *segment*.
2. A head-to-tail self-join of the segments finds the branch nodes, where a walk enters or leaves a source's path.
   The non-branching path between two branch nodes is compacted into one *unitig*.
3. Each visit to a unitig is verified by comparing its words with the words at its source coordinate.
4. A hash collision causes a visit to fail verification. The few affected documents fall back to exact word matching.

As a result, no word is removed based only on a window hash match between documents, and verifying a passage takes
one comparison regardless of its length. Cycles in a walk are traversed only once: a window with the same 64-bit hash
as an earlier window in the same document is kept or removed along with that window.

Only texts that visit a unitig or are the source of one are shuffled, once, to join them with their paths.
Verification and span removal both reuse that copy. All other texts go from the scan to the output without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from launchlens.llm.arrays import (
    span_coverage_mask,
    list_array,
    segment_sums,
    counts_to_offsets,
    counts_to_parent_indices,
    find_duplicate_keys,
    run_offsets,
    struct_array,
)
from launchlens.llm.parcels import TEXT_BYTES_PER_SLICE, BucketLayout
from launchlens.llm.texts import WORD_PATTERN, TextBatch, iter_text_slices
from launchlens.operators.key_filters import BloomFilter, bloom_left_join
from launchlens.operators.scaling import salt_hot_keys
from launchlens.sources.workspace import ScratchFolder

# The text hash distinguishes rows with the same doc_id.
DOCUMENT_KEY = ["doc_id", "text_hash"]
POSITION_KEY = ["doc_id", "position"]
SOURCE_KEY = ["source_id", "source_position"]
# Sources are split into blocks of this many words so that segments and unitigs can be equi-joined on the block.
BLOCK_WORDS = 64

_EDGE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("source_id", "<i8"),
        ("source_position", "<i4"),
    ]
)
# For the shuffle, "mark" packs 48 bits of a window's hash with the low 16 bits of its position. The doc_id and high
# position bits almost always match those of the previous window, so they compress well.
_WINDOW_FIELDS = {"mark": "<u8", "doc_id": "<i8", "high_position": "<u2"}
_LOW_BITS = 16
_LOW_MASK = (1 << _LOW_BITS) - 1
_REMOVAL_SCHEMA = "kept_text binary, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"


def _find_self_repeats(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows that repeat an earlier one in the same text, and of their first occurrences."""
    indices, first_indices = find_duplicate_keys(hashes + text_indices.view(np.uint64))
    return indices[indices != first_indices], first_indices[indices != first_indices]


def _distinct_windows(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document id and position of the first occurrence of each window in each text."""
    texts = TextBatch(batch["text"])
    starts = np.flatnonzero(texts.words_left >= window)
    hashes = texts.window_hashes(starts, window)
    text_indices = texts.text_of_word[starts]
    is_first = np.ones(len(starts), bool)
    is_first[_find_self_repeats(hashes, text_indices)[0]] = False
    text_indices = text_indices[is_first]
    return (
        hashes[is_first],
        batch["doc_id"].to_numpy()[text_indices],
        starts[is_first] - texts.word_offsets[text_indices],
    )


def _build_source_edges(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and edge records of windows whose hash also occurs in a document with a smaller id."""
    indices, groups = find_duplicate_keys(hashes)
    indices = indices[np.lexsort((positions[indices], doc_ids[indices], groups))]
    runs = run_offsets(hashes[indices])
    sources = np.repeat(indices[runs[:-1]], np.diff(runs))
    is_duplicate = doc_ids[indices] != doc_ids[sources]
    duplicates = indices[is_duplicate]
    sources = sources[is_duplicate]
    edges = np.empty(len(duplicates), _EDGE_DTYPE)
    for name, values in zip(
        _EDGE_DTYPE.names,
        (
            doc_ids[duplicates],
            positions[duplicates],
            doc_ids[sources],
            positions[sources],
        ),
    ):
        edges[name] = values
    return duplicates, edges


def _find_duplicate_segments(
    texts: DataFrame, text_bytes: int, window: int, hash_bits: int
) -> DataFrame:
    """Find segments of consecutive windows whose hashes also occur in a document with a smaller id.

    The result has the ``POSITION_KEY`` and ``SOURCE_KEY`` columns and a ``length``. Each slice of text is deduplicated
    map-side and emits a given window for only one document. This prevents bucket skew even when a third of the corpus
    shares a passage.
    """
    layout = BucketLayout(
        texts.sparkSession, text_bytes, {**_WINDOW_FIELDS, "edge": _EDGE_DTYPE}
    )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], TEXT_BYTES_PER_SLICE):
                hashes, doc_ids, positions = _distinct_windows(batch[rows], window)
                hashes = hashes >> (64 - hash_bits) << (64 - hash_bits)
                duplicates, edges = _build_source_edges(hashes, doc_ids, positions)
                yield layout.pack(edges["doc_id"], edge=edges)
                hashes, doc_ids, positions = (
                    np.delete(values, duplicates)
                    for values in (hashes, doc_ids, positions)
                )
                packed_windows = hashes >> _LOW_BITS << _LOW_BITS | (
                    positions & _LOW_MASK
                ).view(np.uint64)
                yield layout.pack(
                    hashes,
                    mark=packed_windows,
                    doc_id=doc_ids,
                    high_position=positions >> _LOW_BITS,
                )

    def match_windows(bucket: pa.Table) -> pa.Table:
        packed_windows, doc_ids, high_positions = (
            layout.unpack(bucket, field) for field in _WINDOW_FIELDS
        )
        positions = high_positions.astype(
            np.int32
        ) << _LOW_BITS | packed_windows.astype(np.uint16)
        _, edges = _build_source_edges(packed_windows >> _LOW_BITS, doc_ids, positions)
        edges = np.concatenate([layout.unpack(bucket, "edge"), edges])
        return pa.table(layout.pack(edges["doc_id"], edge=edges))

    def merge_edges(bucket: pa.Table) -> pa.Table:
        edges = layout.unpack(bucket, "edge")
        alignment_keys = np.array(
            [
                edges["doc_id"],
                edges["source_id"],
                edges["position"] - edges["source_position"],
            ]
        )
        order = np.lexsort((edges["position"], *alignment_keys))
        # Deduplicate edges, since rows with the same doc_id can emit the same edge twice.
        order = order[
            run_offsets(edges["position"][order], *alignment_keys[:, order])[:-1]
        ]
        source_positions = edges["source_position"][order]
        segment_offsets = run_offsets(
            *alignment_keys[:, order],
            source_positions // BLOCK_WORDS,
            source_positions - np.arange(len(order)),
        )
        first_edges = {
            name: edges[name][order[segment_offsets[:-1]]] for name in _EDGE_DTYPE.names
        }
        return pa.table(
            {**first_edges, "length": np.diff(segment_offsets).astype(np.int32)}
        )

    # Sort within partitions first so that a retried task produces the same slices.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_windows, layout.schema)
        .repartitionById(layout.tasks, col("bucket"))
        .groupBy("bucket")
        .applyInArrow(match_windows, layout.schema)
        .repartitionById(layout.tasks, col("bucket"))
        .groupBy("bucket")
        .applyInArrow(
            merge_edges,
            "doc_id long, position int, source_id long, source_position int, length int",
        )
    )


def compact(segments: DataFrame) -> DataFrame:
    """Compact duplicate segments into unitigs, each with the ``SOURCE_KEY`` of its first edge and a ``length`` in edges.

    A segment starts at the node given by its coordinates and ends ``length`` nodes later. A walk continues through
    a node where one of its segments ends and the next starts. A node where any walk has only a start or only an end
    is a branch node.
    """
    node_key = [*POSITION_KEY, *SOURCE_KEY]
    starts = segments.select(*node_key, lit(1).alias("leaves"))
    end_positions = {
        name: col(name) + col("length") for name in ("position", "source_position")
    }
    ends = segments.withColumns(end_positions).select(
        *node_key, lit(1).alias("arrives")
    )
    unmatched_endpoints = starts.join(ends, node_key, "full").filter(
        col("leaves").isNull() | col("arrives").isNull()
    )
    branch_nodes = unmatched_endpoints.groupBy(*SOURCE_KEY).agg(
        (count("leaves") - count("arrives")).alias("gained")
    )

    # A source has at most one branch node per word, regardless of how many documents duplicate it.
    source_window = Window.partitionBy("source_id").orderBy("source_position")
    intervals = branch_nodes.select(
        *SOURCE_KEY,
        (lead("source_position").over(source_window) - col("source_position")).alias(
            "length"
        ),
        F.sum("gained").over(source_window).alias("walks"),
    )
    return intervals.filter(col("walks") > 0).drop("walks")


def _word_ranges(
    texts: TextBatch, paths: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start word index and exclusive stop word index of each path."""
    text_indices = counts_to_parent_indices(
        paths.value_lengths().fill_null(0).to_numpy()
    )
    flat_paths = paths.flatten()
    starts = texts.word_offsets[text_indices] + flat_paths.field("position").to_numpy()
    return (
        text_indices,
        starts,
        starts + flat_paths.field("length").to_numpy() + window - 1,
    )


def _compute_path_digests(
    column: pa.Array, paths: pa.ListArray, window: int
) -> pa.ListArray:
    """Return a digest of the words on each path, or null if the path extends past the end of its text."""
    texts = TextBatch(column)
    normalized = texts.data.copy()
    keep_mask = texts.in_word.copy()
    normalized[texts.ends], keep_mask[texts.ends] = ord(" "), True
    word_bytes = memoryview(normalized[keep_mask])
    byte_offsets = counts_to_offsets(texts.ends - texts.starts + 1)

    text_indices, starts, stops = _word_ranges(texts, paths, window)
    in_bounds = stops <= texts.word_offsets[text_indices + 1]
    digests = [
        hashlib.blake2b(word_bytes[start:end], digest_size=16).digest() if end else None
        for start, end in zip(
            byte_offsets[starts * in_bounds].tolist(),
            byte_offsets[stops * in_bounds].tolist(),
        )
    ]
    return list_array(
        pa.array(digests, pa.binary()),
        counts_to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )


def _deduplicate_texts(docs: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the distinct non-null (``doc_id``, ``text``) pairs. Texts are compared only for duplicate ids."""
    ids = docs.select(col("doc_id").cast("long")).dropna()
    duplicate_ids = scratch.save(ids.groupBy("doc_id").count().filter(col("count") > 1))
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    if duplicate_ids.isEmpty():
        return texts
    duplicate_filter = BloomFilter(duplicate_ids, ["doc_id"])
    return duplicate_filter.rejected(texts).union(
        scratch.save(duplicate_filter.passing(texts).distinct())
    )


def _paths_by_document(
    texts: DataFrame, window: int, hash_bits: int, scratch: ScratchFolder
) -> DataFrame:
    """Collect the ``paths`` of each ``doc_id``: its unitig visits and the unitigs it is the source of."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    segments = scratch.save(
        _find_duplicate_segments(texts, text_bytes, window, hash_bits)
    )
    unitigs = scratch.save(compact(segments))

    block = floor(col("source_position") / BLOCK_WORDS)
    block_segments = segments.withColumn("block", block).withColumnsRenamed(
        {"source_position": "entry", "length": "edges"}
    )
    block_segments, block_unitigs = salt_hot_keys(
        block_segments, unitigs.withColumn("block", block), ["source_id", "block"]
    )
    offset_in_segment = col("source_position") - col("entry")
    visits = (
        block_segments.join(block_unitigs, ["source_id", "block", "salt"])
        .filter((offset_in_segment >= 0) & (offset_in_segment < col("edges")))
        .select(
            "doc_id",
            (col("position") + offset_in_segment).alias("position"),
            *SOURCE_KEY,
            "length",
        )
    )
    source_paths = unitigs.withColumns(
        {"doc_id": col("source_id"), "position": col("source_position")}
    )
    # At most two paths start at each word, so the size of the collected list is bounded by the document's length.
    paths_agg = collect_list(struct("position", "length", *SOURCE_KEY)).alias("paths")
    return scratch.save(
        visits.unionByName(source_paths).groupBy("doc_id").agg(paths_agg)
    )


def _verify_visits(
    walkers: DataFrame, window: int, scratch: ScratchFolder
) -> DataFrame:
    """Return one row per visit in each document's ``paths``, with a flag for whether it ``matches`` the source text."""

    @arrow_udf("array<binary>")
    def path_digests_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text, paths in batches:
            for rows in iter_text_slices(text):
                yield _compute_path_digests(text[rows], paths[rows], window)

    path_digests = scratch.save(
        walkers.withColumn("digest", path_digests_udf("text", "paths"))
        .select(*DOCUMENT_KEY, inline(arrays_zip("paths", "digest")))
        .select(*DOCUMENT_KEY, "paths.*", "digest")
    )
    is_source = col("doc_id") == col("source_id")
    expected = (
        path_digests.filter(is_source)
        .select(*SOURCE_KEY, "digest")
        .distinct()
        .withColumn("matches", lit(True))
    )
    candidates, expected = salt_hot_keys(
        path_digests.filter(~is_source), expected, SOURCE_KEY
    )
    compared = candidates.join(
        expected, [*SOURCE_KEY, "digest", "salt"], "left"
    ).fillna({"matches": False})
    return scratch.save(
        compared.select(*DOCUMENT_KEY, "position", "length", "source_id", "matches")
    )


def _settle_by_words(
    walkers: DataFrame, visits: DataFrame, window: int, scratch: ScratchFolder
) -> DataFrame:
    """Resolve hash collisions by exact word matching against the related source documents.

    Returns the corrected paths, as ``settled``, for each ``DOCUMENT_KEY`` with a failed visit. The earliest document
    containing a window is at most two source hops away: one within the window's slice and one within its bucket.
    """
    failed_visits = visits.filter(~col("matches"))
    source_ids = failed_visits.select(col("source_id").alias("doc_id"))
    source_visits = BloomFilter(source_ids, ["doc_id"]).passing(visits)
    candidate_ids = scratch.save(
        failed_visits.select("doc_id")
        .union(source_ids)
        .union(source_visits.select("source_id"))
        .distinct()
    )
    texts = (
        BloomFilter(candidate_ids, ["doc_id"])
        .passing(walkers.drop("paths"))
        .join(candidate_ids, "doc_id", "left_semi")
    )

    starts = sequence(lit(1), size("words") - window + 1)
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    windows = scratch.save(
        scratch.save(texts)
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .select(
            *DOCUMENT_KEY,
            posexplode(when(size("words") >= window, phrases)).alias(
                "position", "phrase"
            ),
        )
    )
    earliest = windows.groupBy("phrase").agg(F.min("doc_id").alias("earliest"))
    windows, earliest = salt_hot_keys(windows, earliest, ["phrase"])
    duplicate_windows = (
        windows.join(earliest, ["phrase", "salt"])
        .filter(col("doc_id") > col("earliest"))
        .select(
            *DOCUMENT_KEY,
            "position",
            lit(1).alias("length"),
            lit(True).alias("matches"),
        )
    )

    verified_path = when(col("matches"), struct("position", "length"))
    return scratch.keep(
        BloomFilter(failed_visits, DOCUMENT_KEY)
        .passing(visits.drop("source_id"))
        .unionByName(duplicate_windows)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(verified_path).alias("settled"),
            bool_and("matches").alias("all_match"),
        )
        .filter(~col("all_match"))
        .drop("all_match")
    )


def _with_duplicate_paths(docs: DataFrame, window: int, hash_bits: int) -> DataFrame:
    """Return each input ``row`` with ``repeats``: the paths of windows that also occur in a document with a smaller id."""
    text = col("row.text").cast("string")
    rows = docs.select(struct("*").alias("row"), col("doc_id").cast("long"))
    visited_paths = F.filter("paths", lambda path: path["source_id"] != col("doc_id"))
    duplicate_paths = transform(
        visited_paths, lambda path: path.dropFields(*SOURCE_KEY)
    )

    with ScratchFolder(docs.sparkSession, "substrings") as scratch:
        paths = _paths_by_document(
            _deduplicate_texts(docs, scratch), window, hash_bits, scratch
        )
        doc_filter = BloomFilter(paths, ["doc_id"])
        candidates = (
            doc_filter.passing(rows)
            .join(paths, "doc_id", "left")
            .withColumn("text_hash", xxhash64(text))
        )
        candidates = scratch.keep(candidates)

        docs_with_paths = candidates.filter(col("paths").isNotNull()).select(
            *DOCUMENT_KEY, text.alias("text"), "paths"
        )
        visits = _verify_visits(docs_with_paths, window, scratch)
        if not visits.filter(~col("matches")).isEmpty():
            candidates = bloom_left_join(
                candidates,
                _settle_by_words(docs_with_paths, visits, window, scratch),
                DOCUMENT_KEY,
            )
            duplicate_paths = coalesce("settled", duplicate_paths)

    passthrough_rows = doc_filter.rejected(rows).select("row")
    return candidates.select("row", duplicate_paths.alias("repeats")).unionByName(
        passthrough_rows, allowMissingColumns=True
    )


def _remove_spans(column: pa.Array, paths: pa.ListArray, window: int) -> pa.StructArray:
    """Remove every occurrence of the windows on each text's paths, returning structs with ``_REMOVAL_SCHEMA``."""
    texts = TextBatch(column)
    text_indices, starts, stops = _word_ranges(texts, paths, window)
    is_duplicate_start = span_coverage_mask(
        starts, stops - window + 1, len(texts.starts)
    )
    has_paths = np.bincount(text_indices, minlength=len(texts)) > 0
    window_starts = np.flatnonzero(
        (texts.words_left >= window) & has_paths[texts.text_of_word]
    )
    repeat_indices, first_indices = _find_self_repeats(
        texts.window_hashes(window_starts, window), texts.text_of_word[window_starts]
    )
    is_duplicate_start[window_starts[repeat_indices]] |= is_duplicate_start[
        window_starts[first_indices]
    ]

    starts = np.flatnonzero(is_duplicate_start)
    is_removed = span_coverage_mask(starts, starts + window, len(texts.starts))
    runs = run_offsets(is_removed, texts.text_of_word)
    starts = runs[:-1][is_removed[runs[:-1]]]
    stops = runs[1:][is_removed[runs[:-1]]]
    text_indices = texts.text_of_word[starts]
    span_offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))

    # Remove each span's trailing whitespace too, and its leading whitespace if the span ends the text.
    is_last = stops == texts.word_offsets[text_indices + 1]
    previous_end = np.where(
        starts > texts.word_offsets[text_indices],
        texts.ends[starts - 1],
        texts.offsets[text_indices],
    )
    byte_starts = np.where(is_last, previous_end, texts.starts[starts])
    byte_ends = np.where(
        is_last, texts.offsets[text_indices + 1] - 1, texts.starts[stops - is_last]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[texts.offsets[1:] - 1] = False

    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(texts.count_bytes(keep_mask))),
        pa.py_buffer(texts.data[keep_mask]),
    ]
    spans = struct_array(
        first_word=starts - texts.word_offsets[text_indices], n_words=stops - starts
    )
    return struct_array(
        kept_text=pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        ),
        n_words=texts.word_counts,
        n_removed=segment_sums(stops - starts, span_offsets),
        removed_spans=list_array(spans, span_offsets),
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, hash_bits: int = 64
) -> DataFrame:
    """Remove from each ``text`` the words of every window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, so the earliest document keeps a passage, and repetition within
    a single document is preserved. Rows with the same id are not deduplicated against each other, and duplicate rows
    get identical results. Rows with a null id are left unchanged and do not affect other rows. A null text has no
    words and stays null.

    Args:
        window: The number of consecutive words that must match to count as a duplicate.
        hash_bits: The width of the hash used to match windows. Affects performance only, never the result.

    Adds:
        kept_text: The remaining text with its original whitespace. Unchanged if nothing was removed.
        n_words, n_removed: The original word count and the number of words removed.
        removed_spans: The zero-based ``first_word`` and the ``n_words`` of each removed span.
    """
    if window < 1:
        raise ValueError("window must be positive")

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for column, paths in batches:
            for rows in iter_text_slices(column):
                yield _remove_spans(column[rows], paths[rows], window)

    added_columns = ["kept_text", "n_words", "n_removed", "removed_spans"]
    text = col("row.text").cast("string")
    return (
        _with_duplicate_paths(docs.drop(*added_columns), window, hash_bits)
        .select("row", remove_spans_udf(text, "repeats").alias("cut"))
        .select("row", "cut.*")
        .withColumn(
            "kept_text", when(text.isNotNull(), col("kept_text").cast("string"))
        )
        .select("row.*", *added_columns)
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the documents in ``folder`` by removing 13-word windows that occur in an earlier document.

    The remaining words are joined with single spaces and reported as a SHA-256 digest.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return remove_repeated_spans(docs, window=13).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
