"""Exact Jaccard similarity join on word shingles, using multiple prefix filters (after Rong et al., 2013).

If two sets meet the similarity threshold, their prefixes share a shingle under *any* global ordering of shingles.
The rarest-first ordering generates candidate pairs. Prefixes under additional pseudo-random orderings must also
overlap before the full sets are compared. The filters produce no false negatives, and every link is verified.

Three steps reduce the input before any pairs are generated. Identical sets are deduplicated into one *node*.
Shingles unique to one node sort first in every ordering, so they are counted and discarded, and nodes with too many
of them are pruned. For the few remaining nodes, the shared shingles are sorted by exact frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from launchlens.llm.arrays import (
    list_array,
    segment_sums,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    counts_to_positions,
    find_duplicate_keys,
    run_offsets,
    struct_array,
)
from launchlens.llm.parcels import TEXT_BYTES_PER_SLICE, BucketLayout
from launchlens.llm.texts import TextBatch, iter_text_slices
from launchlens.operators.graphs import connected_components
from launchlens.operators.key_filters import BloomFilter
from launchlens.operators.scaling import salt_hot_keys
from launchlens.sources.workspace import ScratchFolder, checkpoint

# Factor by which the number of pivots grows on each pass over the active buckets.
PIVOT_GROWTH = 256

_SET_KEY = ["digest", "check", "size"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings that determine when two documents are linked as near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle, with A to Z lowercased. A shorter text is a single shingle.
        threshold: Minimum Jaccard similarity of the two shingle sets, inclusive.
        orders: Number of global orderings used for prefix filtering. Affects performance only, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and orders must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with another to meet the threshold."""
        numerator, denominator = self.ratio
        return call_function(
            "div", numerator * size + denominator - 1, lit(denominator)
        )


class _ShingleSets:
    """The distinct 64-bit shingle hashes of each text, stored as a flat array with offsets."""

    def __init__(self, column: pa.Array, shingle_words: int):
        texts = TextBatch(column, lower_case=True)
        lengths = np.minimum(texts.word_counts, shingle_words)
        counts = np.where(lengths > 0, texts.word_counts - lengths + 1, 0)
        text_indices = counts_to_parent_indices(counts)
        hashes = texts.window_hashes(
            texts.word_offsets[text_indices] + counts_to_positions(counts),
            lengths[text_indices],
        ).view(np.int64)
        for start, stop in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        distinct_indices = run_offsets(text_indices, hashes)[:-1]
        self.hashes = hashes[distinct_indices]
        self.sizes = np.bincount(text_indices[distinct_indices], minlength=len(texts))
        self.offsets = counts_to_offsets(self.sizes)

    def digest(self, seed: int) -> np.ndarray:
        """Return a 64-bit digest of each set. Seeds 0 and 1 give the two halves of a 128-bit digest."""
        return segment_sums(mix64(self.hashes + seed).view(np.int64), self.offsets)


def _document_key() -> Column:
    """Build a key that identifies a document even if ids are null or duplicated. The smallest id sorts first."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(col("text").cast("string"))
    fields = (
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    return struct(*fields).alias("document")


def _fetch_documents(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join one row to each ``document`` in ``wanted``, using a Bloom filter to prune other rows at the scan."""
    return (
        BloomFilter(wanted, ["document"])
        .passing(rows)
        .dropDuplicates(["document"])
        .join(wanted, "document")
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return each ``document`` with its set size and digest, and one ``node`` per set with its ``first`` document."""

    @arrow_udf("size long, digest long, check long")
    def digest_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in batches:
            for row_slice in iter_text_slices(text):
                sets = _ShingleSets(text[row_slice], similarity.shingle_words)
                yield struct_array(
                    size=sets.sizes, digest=sets.digest(0), check=sets.digest(1)
                )

    text = col("text").cast("string")
    digests_df = docs.select(
        _document_key(),
        octet_length(text).alias("bytes"),
        digest_udf(text).alias("set"),
    )
    rows = scratch.save(
        digests_df.select("document", "document.doc_id", "bytes", "set.*")
    )
    nodes = scratch.save(
        rows.filter(col("size") > 0)
        .groupBy(*_SET_KEY)
        .agg(F.min("document").alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    return rows, nodes


def _estimate_shared_shingles(
    docs: DataFrame, text_bytes: int, shingle_words: int
) -> DataFrame:
    """Compute ``shared`` per ``digest``: an upper bound on the number of shingles the set shares with other sets.

    Shingles are matched by a short fingerprint, so collisions can only overcount. A shingle shared within a slice
    of text is counted locally and shuffled once, so very common shingles do not cause bucket skew.
    """
    layout = BucketLayout(
        docs.sparkSession,
        text_bytes,
        {"fingerprint": "<u4", "owner": "<i8", "sharer": "<i8"},
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], TEXT_BYTES_PER_SLICE):
                sets = _ShingleSets(batch["text"][row_slice].unique(), shingle_words)
                digests = np.repeat(sets.digest(0), sets.sizes)
                dup_indices, first_indices = find_duplicate_keys(sets.hashes)
                yield layout.pack(
                    np.full(len(dup_indices), sets.hashes.sum()),
                    sharer=np.sort(digests[dup_indices]),
                )
                digests[dup_indices] = 0
                hashes, digests = (
                    np.delete(values, dup_indices[dup_indices != first_indices])
                    for values in (sets.hashes, digests)
                )
                yield layout.pack(hashes, fingerprint=hashes, owner=digests)

    def find_overlapping_sets(bucket: pa.Table) -> pa.Table:
        dup_indices, first_indices = find_duplicate_keys(
            layout.unpack(bucket, "fingerprint")
        )
        digests = layout.unpack(bucket, "owner")
        is_shared = np.zeros(len(digests), bool)
        is_shared[first_indices[digests[dup_indices] != digests[first_indices]]] = True
        overlapping_digests = digests[dup_indices[is_shared[first_indices]]]
        return pa.table(
            {
                "digest": np.concatenate(
                    [layout.unpack(bucket, "sharer"), overlapping_digests]
                )
            }
        )

    # Sort each partition first so that a retried task produces the same slices.
    return (
        docs.select(col("text").cast("string"))
        .sortWithinPartitions("text")
        .mapInArrow(bucket_shingles, layout.schema)
        .repartitionById(layout.tasks, col("bucket"))
        .groupBy("bucket")
        .applyInArrow(find_overlapping_sets, "digest long")
        .groupBy("digest")
        .agg(F.count("*").alias("shared"))
    )


def _build_ordered_sets(
    docs: DataFrame,
    rows: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return one row per node that may have a link.

    Each row has the node's ``size``, its ``shared`` shingles sorted rarest first, the number of them in its
    ``prefix``, and ``other_prefixes``, one for each additional ordering.
    """
    text_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    candidate_nodes = scratch.save(
        nodes.join(
            _estimate_shared_shingles(docs, text_bytes, similarity.shingle_words),
            "digest",
        )
        .filter(col("shared") >= similarity.least_overlap(col("size")))
        .select("node", col("first").alias("document"))
    )

    @arrow_udf("array<long>")
    def shingle_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in batches:
            for row_slice in iter_text_slices(text):
                sets = _ShingleSets(text[row_slice], similarity.shingle_words)
                yield list_array(sets.hashes, sets.offsets)

    texts = _fetch_documents(
        docs.select(_document_key(), col("text").cast("string")), candidate_nodes
    )
    shingles_df = scratch.save(
        texts.select("node", shingle_udf("text").alias("shingles"))
    )
    size = F.size("shingles").cast("long")
    exploded_df = shingles_df.select(
        "node", size.alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = (
        exploded_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    exploded_df, frequencies = salt_hot_keys(exploded_df, frequencies, ["shingle"])

    def build_prefix(seed: int) -> Column:
        ranks = transform("shared", lambda shingle: F.hash(shingle, lit(seed)))
        return F.slice(sort_array(ranks), 1, col("prefix"))

    rarest_first = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    other_prefixes = array(*map(build_prefix, range(1, similarity.orders))).cast(
        "array<array<int>>"
    )
    return scratch.save(
        exploded_df.join(frequencies, ["shingle", "salt"])
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"), F.count("*").alias("n_shared"))
        .withColumn(
            "prefix",
            (col("n_shared") - similarity.least_overlap(col("size")) + 1).cast("int"),
        )
        .filter(col("prefix") > 0)
        .withColumn("other_prefixes", other_prefixes)
    )


def _build_prefix_postings(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build an inverted index with one row per node and rarest-first prefix shingle. A shingle's nodes form a *bucket*.

    If that shingle is the first one a pair shares, only the shingles after it can add to the overlap. ``reach`` is
    the largest partner size that can still meet the threshold (a positional filter).
    """
    numerator, denominator = similarity.ratio
    prefix = posexplode(F.slice("shared", 1, col("prefix"))).alias("place", "shingle")
    max_partner_size = call_function(
        "div",
        (numerator + denominator) * (col("n_shared") - col("place")),
        lit(numerator),
    ) - col("size")
    return sets.select("node", "size", "n_shared", prefix).select(
        "shingle", "node", "size", max_partner_size.alias("reach")
    )


def _compare(
    pivots: DataFrame,
    members: DataFrame,
    wanted: Column,
    sets: DataFrame,
    similarity: SimilaritySettings,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return verified links from a pivot ``a`` to a member ``b`` of its bucket, for pairs that satisfy ``wanted``.

    A pair's full sets are fetched only if its prefixes overlap under every ordering. The joins on bucket and on pivot
    read their shuffles directly, so adaptive query execution can split skewed buckets and pivots.
    """
    sizes_compatible = (col("member.size") <= col("pivot.reach")) & (
        col("pivot.size") <= col("member.reach")
    )
    candidates = (
        members.alias("member")
        .join(pivots.alias("pivot"), "shingle")
        .filter(sizes_compatible & wanted)
        .select(col("pivot.node").alias("a"), col("member.node").alias("b"))
        .distinct()
    )

    prefixes = sets.select("node", "other_prefixes")
    prefixes_overlap = zip_with(
        "prefixes_a", "prefixes_b", lambda a, b: arrays_overlap(a, b)
    )
    filtered_pairs = (
        candidates.join(prefixes.toDF("a", "prefixes_a"), "a")
        .join(prefixes.toDF("b", "prefixes_b"), "b")
        .filter(~array_contains(prefixes_overlap, False))
        .select("a", "b")
    )

    shingles = sets.select("node", "size", "shared")
    scored_pairs = scratch.save(
        filtered_pairs.join(shingles.toDF("b", "size_b", "shared_b"), "b")
        .join(shingles.toDF("a", "size_a", "shared_a"), "a")
        .withColumn(
            "overlap", F.size(array_intersect("shared_a", "shared_b")).cast("long")
        )
        .select(
            "a",
            "b",
            "overlap",
            (col("size_a") + col("size_b") - col("overlap")).alias("union"),
        )
    )
    numerator, denominator = similarity.ratio
    return scored_pairs.filter(denominator * col("overlap") >= numerator * col("union"))


def _select_active_postings(postings: DataFrame, pivots: int) -> DataFrame:
    """Return the postings that may still produce a new link, with about ``pivots`` per bucket flagged ``is_pivot``.

    ``pivots`` is 1 only on the first pass, when every node is its own ``component``.
    """
    bucket_stats = (
        postings.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max(col("reach") / col("size")).alias("promise"),
        )
        .groupBy("shingle")
        .agg(
            (F.sum("members") - F.max("members")).alias("outsiders"),
            max_by("component", struct("members", "component")).alias("largest"),
            F.min("least_size").alias("least_size"),
            F.max("most_reach").alias("most_reach"),
            max_by("component", struct("promise", "component")).alias("best"),
        )
        .filter(col("outsiders") > 0)
    )
    # Sample by node hash so that a node gets the same value in all its buckets and they generate the same pairs.
    sample_value = pmod(xxhash64("node", lit(pivots)), lit(1 << 40)) / (1 << 40)
    is_sampled = (col("component") != col("largest")) & (
        sample_value * col("outsiders") < pivots
    )
    salted_postings, bucket_stats = salt_hot_keys(postings, bucket_stats, ["shingle"])
    return (
        salted_postings.join(bucket_stats, ["shingle", "salt"])
        .filter(
            (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))
        )
        .select(
            *postings.columns,
            (col("node") == col("best") if pivots == 1 else is_sampled).alias(
                "is_pivot"
            ),
        )
    )


def _find_components(
    sets: DataFrame, similarity: SimilaritySettings, scratch: ScratchFolder
) -> DataFrame:
    """Assign a connected ``component`` to every ``node`` in ``sets`` without enumerating all near-duplicate pairs.

    The first pass compares the bucket member with the highest ``reach`` to ``size`` ratio against the others, which
    connects most clusters. Later passes sample pivots from outside the bucket's largest component and skip pairs that
    are already connected. Used pivots are removed, and a bucket is dropped once a single component remains. Every pair
    is therefore either compared or known to be connected.
    """
    labels = sets.select("node", col("node").alias("component"))
    postings = _build_prefix_postings(sets, similarity).withColumn(
        "component", col("node")
    )
    not_connected = col("pivot.component") != col("member.component")
    for iteration in count():
        members = scratch.save(
            _select_active_postings(postings, PIVOT_GROWTH**iteration)
        )
        if members.isEmpty():
            return labels
        links = _compare(
            members.filter(col("is_pivot")),
            members,
            not_connected,
            sets,
            similarity,
            scratch,
        )
        if not links.isEmpty():
            if iteration:
                links = links.join(labels.toDF("a", "of_a"), "a").join(
                    labels.toDF("b", "of_b"), "b"
                )
                links = scratch.save(
                    links.select(
                        col("of_a").alias("a"), col("of_b").alias("b")
                    ).distinct()
                )
            merged = connected_components(links, scratch).toDF("component", "merged")
            relabelled = labels.join(merged, "component", "left")
            labels = scratch.save(
                relabelled.select(
                    "node", coalesce("merged", "component").alias("component")
                )
            )
        postings = (
            members.filter(~col("is_pivot"))
            .drop("is_pivot", "component")
            .join(labels, "node")
        )


def _assign_representatives(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each input row's ``document``, ``n_shingles`` and ``leader``, the smallest document key in its component."""
    with ScratchFolder(docs.sparkSession, "jaccard") as scratch:
        rows, nodes = _deduplicate_shingle_sets(docs, similarity, scratch)
        sets = _build_ordered_sets(docs, rows, nodes, similarity, scratch)
        labels = _find_components(sets, similarity, scratch)

        representatives = (
            labels.join(nodes, "node")
            .groupBy("component")
            .agg(F.min("first").alias("leader"))
        )
        labels, representatives = salt_hot_keys(labels, representatives, ["component"])
        nodes = nodes.join(
            labels.join(representatives, ["component", "salt"]).select(
                "node", "leader"
            ),
            "node",
            "left",
        )
        rows, nodes = salt_hot_keys(rows, nodes, _SET_KEY)
        assignments = rows.join(nodes, [*_SET_KEY, "salt"], "left").select(
            "document",
            col("size").alias("n_shingles"),
            coalesce("leader", "first", "document").alias("leader"),
        )
        return checkpoint(assignments)


def jaccard_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    A text that is null or has no words has no shingles and no links, not even to another such text. Duplicate
    rows get identical results, and rows that share an id are linked by text only. Rows with a null id are
    included; their ``component_id`` is null only if every id in the component is null.
    """
    assignments = _assign_representatives(docs, similarity)
    return assignments.select(
        "document.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``jaccard_components``.

    Texts without words are all kept. Among rows with the same ``doc_id`` and ``text``, an arbitrary one is kept.

    A Bloom filter of the dropped or repeated documents excludes rows at the scan, and the rest pass through without
    a shuffle. Only the few excluded rows that must be kept are recovered with a shuffle.
    """
    is_representative = (col("document") == col("leader")).alias("stays")
    decisions = checkpoint(
        _assign_representatives(docs, similarity)
        .groupBy("document", is_representative)
        .count()
    )
    duplicate_filter = BloomFilter(
        decisions.filter(~col("stays") | (col("count") > 1)), ["document"]
    )
    keys_to_recover = checkpoint(
        duplicate_filter.passing(decisions.filter(col("stays")).select("document"))
    )

    rows = docs.select(struct("*").alias("row"), _document_key())
    return (
        duplicate_filter.rejected(rows)
        .unionByName(_fetch_documents(rows, keys_to_recover))
        .select("row.*")
    )


def jaccard_links(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity join as ``members`` and ``links``. Edge cases are handled as in ``jaccard_components``.

    ``members`` maps each ``doc_id`` to a ``class_id``, the id of the first document with the same shingles. ``links``
    has every linked pair of classes as ``left_id``, ``right_id`` and ``similarity``. Use it to inspect the matches:
    n near-duplicates can have O(n^2) links, which ``jaccard_components`` does not need to enumerate.
    """
    with ScratchFolder(docs.sparkSession, "jaccard") as scratch:
        rows, nodes = _deduplicate_shingle_sets(docs, similarity, scratch)
        sets = _build_ordered_sets(docs, rows, nodes, similarity, scratch)
        postings = _build_prefix_postings(sets, similarity)
        ids = nodes.select("node", "first.doc_id")
        links = (
            _compare(
                postings,
                postings,
                col("pivot.node") < col("member.node"),
                sets,
                similarity,
                scratch,
            )
            .join(ids.toDF("a", "id_a"), "a")
            .join(ids.toDF("b", "id_b"), "b")
            .select(
                least("id_a", "id_b").alias("left_id"),
                greatest("id_a", "id_b").alias("right_id"),
                (col("overlap") / col("union")).alias("similarity"),
            )
        )
        rows, nodes = salt_hot_keys(rows, nodes, _SET_KEY)
        class_id = coalesce("first.doc_id", "doc_id").alias("class_id")
        members = rows.join(nodes, [*_SET_KEY, "salt"], "left").select(
            "doc_id", class_id
        )
        return checkpoint(members), checkpoint(links)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster a folder's documents into near-duplicate groups, using five-word shingles and a threshold of 0.8."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
