"""Audience overlap, similarity and purchase sequence analyses across products."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, PRODUCT_KEY, Settings
from launchlens.operators.graphs import connected_components, page_rank
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import (
    SaleCalendar,
    find_purchases,
    aggregate_buyer_totals,
)
from launchlens.operators.scaling import (
    broadcast_if_small,
    salt_hot_keys,
    get_num_partitions,
)
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import ScratchFolder, checkpoint

PAIR_KEY = ["family_a", "product_a", "family_b", "product_b"]
# Number of sales per tile; each tile is counted against all later sales. A task flushes its counts once they use as
# much memory as MOST_TILES dense TILE_SIZE x TILE_SIZE blocks.
TILE_SIZE = 256
MOST_TILES = 256
TILES_PER_TASK = 16
# Tiles with more memberships than this are sharded by buyer across multiple tasks.
MEMBERSHIPS_PER_SHARE = 250_000
# A buyer is heavy if they bought in more than this many sales, or in more than a quarter of all sales. For light
# buyers, counting pairs directly is cheaper than looking them up afterwards.
MAX_LIGHT_WEIGHT = 512
# LSH banding: two products are a candidate pair if their signatures match on every hash in any band. This selects 98%
# of pairs with a similarity of 0.25, and 3% of those with 0.05.
NUM_BANDS = 256
HASHES_PER_BAND = 3
# Tolerance that stops floating-point error in expressions like 15 * 0.2 from raising the required buyer count by one.
_EPSILON = 1e-9


def count_shared(
    memberships: DataFrame, least_shared: Column | int = 1, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the exact count of ``shared`` users for each pair ``sale_a`` < ``sale_b`` with at least one in common.

    ``memberships`` has ``user_id`` and ``sale_id``. ``least_shared`` is a constant or an expression with one value
    per sale. Pairs below the threshold for their ``sale_a`` may be pruned. The result is checkpointed, so it does
    not depend on ``memberships`` remaining available.

    The co-occurrence counts are the product of the user-by-sale matrix with its transpose. Each task streams the
    buyers of one tile of sales through a sparse multiplication, so cost scales with the pairs that actually occur
    rather than all possible pairs. Most pairs share only one or two users and are pruned within the task. To handle
    skew, a best seller's tile is sharded by buyer and the partial counts are summed, while the work for a heavy buyer
    is spread across tiles. Sale ids should be dense and in launch order, so that each user's sales span few tiles.
    """
    # A sparse entry (cell index and count) uses four times the memory of a dense one.
    max_buffered_cells = MOST_TILES * tile_size**2 // 4

    def iter_pair_cells(
        sale_ids: np.ndarray, tile_indices: np.ndarray, partner_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded chunks of cell ids pairing each sale at ``tile_indices`` with the next ``partner_counts`` sales."""
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(partner_counts) // max_buffered_cells)) + 1
        )
        for indices, sizes in zip(
            np.split(tile_indices, split_points), np.split(partner_counts, split_points)
        ):
            partner_indices = np.arange(sizes.sum()) + np.repeat(
                indices + 1 + sizes - np.cumsum(sizes), sizes
            )
            yield sale_ids[partner_indices] * tile_size + np.repeat(
                sale_ids[indices] % tile_size, sizes
            )

    def merge_counts(
        cells: np.ndarray, counts: np.ndarray, new_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = map(
            np.concatenate,
            zip((cells, counts), np.unique(new_cells, return_counts=True)),
        )
        order = np.argsort(cells, kind="stable")
        cells, group_starts = np.unique(cells[order], return_index=True)
        return cells, np.add.reduceat(counts[order], group_starts)

    def build_pair_batch(
        tile: int, cells: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        partner_ids, tile_offsets = np.divmod(cells, tile_size)
        return pa.record_batch(
            {
                "sale_a": tile * tile_size + tile_offsets,
                "sale_b": partner_ids,
                "shared": counts,
            }
        )

    def count_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = counts = empty = np.zeros(0, np.int64)
        thresholds = np.zeros(tile_size)
        is_partial = False
        for batch in batches:
            tile = batch["tile"][0].as_py()
            is_partial = is_partial or batch["shares"][0].as_py() > 1
            sale_ids = batch["sales"].flatten().to_numpy()
            sizes = batch["sales"].value_lengths().to_numpy()
            tile_indices = np.flatnonzero(sale_ids // tile_size == tile)
            thresholds[sale_ids[tile_indices] % tile_size] = (
                batch["least"].flatten().to_numpy()
            )
            for new_cells in iter_pair_cells(
                sale_ids,
                tile_indices,
                np.repeat(np.cumsum(sizes), sizes)[tile_indices] - tile_indices - 1,
            ):
                cells, counts = merge_counts(cells, counts, new_cells)
                if len(cells) >= max_buffered_cells:
                    yield build_pair_batch(tile, cells, counts)
                    cells, counts, is_partial = empty, empty, True
        keep_mask = is_partial | (counts >= thresholds[cells % tile_size])
        yield build_pair_batch(tile, cells[keep_mask], counts[keep_mask])

    def get_tile_id(sale_id: Column) -> Column:
        return floor(sale_id / tile_size)

    basket_item = struct(
        col("sale_id").cast("long").alias("id"),
        lit(least_shared).cast("double").alias("least"),
    )
    tile_counts = broadcast_if_small(
        memberships.groupBy(get_tile_id(col("sale_id")).alias("tile")).count()
    )
    shard_counts = tile_counts.select(
        "tile", ceil(col("count") / MEMBERSHIPS_PER_SHARE).alias("shares")
    )
    num_tiles, num_memberships = tile_counts.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    num_partitions = get_num_partitions(memberships.sparkSession, num_memberships)
    tile_start = array_position("tiles", col("tile")).cast("int")
    num_in_tile = size("tiles") - size(array_remove("tiles", col("tile")))
    return checkpoint(
        memberships.repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(sort_array(collect_set(basket_item)).alias("basket"))
        .select(
            "user_id",
            "basket.id",
            "basket.least",
            transform("basket.id", get_tile_id).alias("tiles"),
        )
        .withColumn("tile", explode(array_distinct("tiles")))
        .withColumns(
            {
                "sales": F.slice("id", tile_start, size("id")),
                "least": F.slice("least", tile_start, num_in_tile),
            }
        )
        .join(shard_counts, "tile")
        .select(
            "tile",
            pmod(xxhash64("user_id"), "shares").alias("share"),
            "shares",
            "sales",
            "least",
        )
        .repartition(max(num_partitions, num_tiles // TILES_PER_TASK), "tile", "share")
        .groupBy("tile", "share")
        .applyInArrow(count_tile_pairs, "sale_a long, sale_b long, shared long")
        .groupBy("sale_a", "sale_b")
        .agg(F.sum("shared").alias("shared"))
    )


def find_overlapping_sales(
    memberships: DataFrame, min_shared: int = 1, min_similarity: float = 0.0
) -> DataFrame:
    """Return the sale pairs that meet both thresholds, with ``shared``, ``buyers_a``, ``buyers_b`` and ``jaccard``.

    ``memberships`` must be unique on ``sale_id`` and ``user_id``. Users who buy nearly everything would generate every
    possible pair, so a prefix filter is applied first: each sale excludes its heavy buyers, heaviest first, as long
    as they are too few to meet the thresholds on their own. Every qualifying pair is still found through another
    buyer. Excluded buyers are looked up only for the pairs they could push over the thresholds, so counts remain
    exact. ``memberships`` is scanned several times; materialize it if it is expensive to compute.
    """
    max_light_weight = min(
        MAX_LIGHT_WEIGHT, memberships.select("sale_id").distinct().count() // 4
    )
    user_weights = memberships.groupBy("user_id").agg(count("*").alias("weight"))
    heavy_buyers = broadcast_if_small(
        user_weights.filter(col("weight") > max_light_weight)
    )
    # Light buyers are never excluded from the prefix, so their exact weights are not needed.
    weighted_memberships = memberships.join(heavy_buyers, "user_id", "left").fillna(
        {"weight": max_light_weight}
    )
    sale_window = Window.partitionBy("sale_id")
    min_overlap = greatest(col("buyers") * (min_similarity - _EPSILON), lit(min_shared))
    prefix_stats = broadcast_if_small(
        weighted_memberships.groupBy("sale_id", "weight")
        .count()
        .withColumn("buyers", F.sum("count").over(sale_window))
        .withColumn(
            "heavy",
            zeroifnull(
                F.sum(when(col("weight") > max_light_weight, col("count"))).over(
                    sale_window
                )
            ),
        )
        .withColumn(
            "as_heavy", F.sum("count").over(sale_window.orderBy(desc("weight")))
        )
        .filter(col("as_heavy") >= min_overlap)
        .groupBy("sale_id", "buyers", "heavy")
        .agg(
            F.max("weight").alias("most_weight"),
            (col("buyers") - F.sum("count")).alias("aside"),
        )
    )
    members = weighted_memberships.join(prefix_stats, "sale_id")
    sale_stats = prefix_stats.drop("heavy")
    is_excluded = col("weight") > col("most_weight")

    # Any shared buyer not yet counted was excluded by the sale with the lower prefix cutoff.
    a_has_lower_cutoff = col("most_weight_a") <= col("most_weight_b")
    size_sum = col("buyers_a") + col("buyers_b")
    min_pair_overlap = greatest(
        size_sum * (min_similarity / (1 + min_similarity) - _EPSILON), lit(min_shared)
    )
    candidates = checkpoint(
        count_shared(members.filter(~is_excluded), min_overlap - col("heavy"))
        .join(
            sale_stats.toDF("sale_a", "buyers_a", "most_weight_a", "aside_a"), "sale_a"
        )
        .join(
            sale_stats.toDF("sale_b", "buyers_b", "most_weight_b", "aside_b"), "sale_b"
        )
        .filter(least("buyers_a", "buyers_b") >= min_pair_overlap)
        .filter(
            col("shared")
            + when(a_has_lower_cutoff, col("aside_a")).otherwise(col("aside_b"))
            >= min_pair_overlap
        )
        .withColumn(
            "sale_id", when(a_has_lower_cutoff, col("sale_a")).otherwise(col("sale_b"))
        )
        .withColumn(
            "partner", when(a_has_lower_cutoff, col("sale_b")).otherwise(col("sale_a"))
        )
    )
    heavy_memberships = memberships.join(heavy_buyers, "user_id")
    excluded_overlap = (
        candidates.join(
            heavy_memberships.join(sale_stats, "sale_id").filter(is_excluded), "sale_id"
        )
        .join(
            heavy_memberships.withColumnRenamed("sale_id", "partner"),
            ["user_id", "partner"],
            "left_semi",
        )
        .groupBy("sale_a", "sale_b")
        .agg(count("*").alias("also_shared"))
    )
    return (
        candidates.join(excluded_overlap, ["sale_a", "sale_b"], "left")
        .withColumn("shared", col("shared") + zeroifnull("also_shared"))
        .withColumn("jaccard", col("shared") / (size_sum - col("shared")))
        .filter((col("shared") >= min_shared) & (col("jaccard") >= min_similarity))
        .select("sale_a", "sale_b", "shared", "buyers_a", "buyers_b", "jaccard")
    )


def _canonicalize_pairs(
    pairs: DataFrame, calendar: SaleCalendar, *column_prefixes: str
) -> DataFrame:
    """Join the product key onto both sides of each pair, and swap sides where needed so that side a sorts first."""
    for side in "ab":
        pairs = pairs.join(
            calendar.names.toDF(f"sale_{side}", f"family_{side}", f"product_{side}"),
            f"sale_{side}",
        )
    is_ordered = array("family_a", "product_a") < array("family_b", "product_b")
    ordered_cols = {}
    for prefix in ("family", "product", *column_prefixes):
        a, b = col(f"{prefix}_a"), col(f"{prefix}_b")
        ordered_cols[f"{prefix}_a"] = when(is_ordered, a).otherwise(b)
        ordered_cols[f"{prefix}_b"] = when(is_ordered, b).otherwise(a)
    return pairs.withColumns(ordered_cols)


def product_buyer_overlap(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_shared: int = 10,
) -> DataFrame:
    """Return product pairs with at least ``min_shared`` buyers in common, with Jaccard similarity and lift."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    sale_windows = build_sale_windows(
        select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
    )
    calendar = SaleCalendar(sale_windows, settings.market, in_launch_order=True)
    memberships = checkpoint(
        find_purchases(calendar, ledger, usage).select("sale_id", "user_id").distinct()
    )
    num_buyers = memberships.select("user_id").distinct().count()
    return _canonicalize_pairs(
        find_overlapping_sales(memberships, min_shared), calendar, "buyers"
    ).select(
        *PAIR_KEY,
        "buyers_a",
        "buyers_b",
        col("shared").alias("shared_buyers"),
        "jaccard",
        (col("shared") * float(num_buyers) / (col("buyers_a") * col("buyers_b"))).alias(
            "lift"
        ),
    )


def audience_groups(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_similarity: float = 0.2,
) -> DataFrame:
    """Group products into connected components of the audience similarity graph, as candidates for new categories."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    sale_windows = build_sale_windows(
        select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
    )
    calendar = SaleCalendar(sale_windows, settings.market, in_launch_order=True)
    with ScratchFolder(spark, "audience-groups") as scratch:
        memberships = scratch.save(
            find_purchases(calendar, ledger, usage)
            .select("sale_id", "user_id")
            .distinct()
        )
        pairs = find_overlapping_sales(memberships, min_similarity=min_similarity)
        edges = scratch.save(
            pairs.select(col("sale_a").alias("a"), col("sale_b").alias("b"))
        )
        endpoints = edges.select(explode(array("a", "b")).alias("sale_id"))
        members = checkpoint(
            memberships.select("sale_id")
            .distinct()
            .join(calendar.names, "sale_id")
            .join(
                endpoints.groupBy("sale_id").agg(count("*").alias("links")),
                "sale_id",
                "left",
            )
            .join(
                connected_components(edges, scratch).toDF("sale_id", "component"),
                "sale_id",
                "left",
            )
            .withColumns(
                {
                    "component": coalesce("component", "sale_id"),
                    "links": zeroifnull("links"),
                }
            )
        )

    min_product_key = F.min(
        struct(
            col("family").alias("group_family"),
            col("product_id").alias("group_product"),
        )
    )
    groups = members.groupBy("component").agg(
        min_product_key.alias("least"), count("*").alias("group_size")
    )
    members, groups = salt_hot_keys(members, groups, ["component"])
    return members.join(groups, ["component", "salt"]).select(
        *PRODUCT_KEY, "least.*", "group_size", "links"
    )


def generate_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Generate candidate pairs ``sale_a`` < ``sale_b`` from sketch bins using locality-sensitive hashing.

    Each signature position (``draw``) takes the hash of the first non-empty bin in its own random permutation. Two
    products match at a position with probability equal to their similarity, no matter how few buyers they have.
    """
    num_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bands = checkpoint(
        sketches.repartition(num_partitions, "sale_id")
        .withColumn(
            "draw", explode(sequence(lit(0), lit(NUM_BANDS * HASHES_PER_BAND - 1)))
        )
        .groupBy("sale_id", "draw")
        .agg(min_by("least_hash", xxhash64("draw", "bin")).alias("drawn"))
        .groupBy("sale_id", floor(col("draw") / HASHES_PER_BAND))
        .agg(bit_xor(xxhash64("draw", "drawn")).alias("band"))
        .select("sale_id", "band")
    )
    collisions = bands.toDF("sale_a", "band").join(bands.toDF("sale_b", "band"), "band")
    return (
        collisions.filter(col("sale_a") < col("sale_b"))
        .select("sale_a", "sale_b")
        .distinct()
    )


def approx_similar_audiences(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_similarity: float = 0.2,
    bins: int = 512,
) -> DataFrame:
    """Find product pairs with similar audiences, using sketches whose size is bounded regardless of buyer count.

    Each sketch is a one-permutation MinHash: users are hashed into ``bins``, and each bin keeps its minimum hash.
    Similarity is the fraction of matching bins among those non-empty for either product; its standard error is under
    0.025 with 512 bins. Only the sketches are shuffled, and only pairs that share an LSH band are compared. The
    bands are tuned for a ``min_similarity`` of 0.2 or more, and miss many pairs below that.
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    user_hash = xxhash64("user_id")
    sketches = checkpoint(
        find_purchases(calendar, ledger, usage)
        .groupBy("sale_id", pmod(user_hash, lit(bins)).cast("int").alias("bin"))
        .agg(F.min(user_hash).alias("least_hash"))
    )

    sketch_arrays = checkpoint(
        sketches.groupBy("sale_id").agg(collect_list("bin"), collect_list("least_hash"))
    )
    similarity = size(array_intersect("hashes_a", "hashes_b")) / size(
        array_union("bins_a", "bins_b")
    )
    similar_pairs = (
        generate_lsh_candidates(sketches)
        .join(sketch_arrays.toDF("sale_a", "bins_a", "hashes_a"), "sale_a")
        .join(sketch_arrays.toDF("sale_b", "bins_b", "hashes_b"), "sale_b")
        .select("sale_a", "sale_b", similarity.alias("approx_jaccard"))
        .filter(col("approx_jaccard") >= min_similarity)
    )
    return _canonicalize_pairs(similar_pairs, calendar).select(
        *PAIR_KEY, "approx_jaccard"
    )


def _count_product_transitions(
    purchases: DataFrame, calendar: SaleCalendar
) -> DataFrame:
    """Count the buyers who moved directly from ``source`` to ``target``. A null target means there is no next product.

    Each user's products are ordered by first purchase date, with ties broken by product key.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_dt", *PRODUCT_KEY)
    return (
        aggregate_buyer_totals(purchases)
        .join(calendar.names, "sale_id")
        .select(
            col("sale_id").alias("source"),
            lead("sale_id").over(user_window).alias("target"),
            datediff(lead("first_dt").over(user_window), "first_dt").alias("gap"),
        )
        .groupBy("source", "target")
        .agg(count("target").alias("users"), avg("gap").alias("mean_gap_days"))
        .withColumn(
            "share",
            try_divide("users", F.sum("users").over(Window.partitionBy("source"))),
        )
    )


def next_product_flow(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the transitions from each product to the next one purchased, with buyer counts and the mean gap in days."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    return (
        _count_product_transitions(find_purchases(calendar, ledger, usage), calendar)
        .join(calendar.names.toDF("source", "from_family", "from_product"), "source")
        .join(calendar.names.toDF("target", "to_family", "to_product"), "target")
        .select(
            "from_family",
            "from_product",
            "to_family",
            "to_product",
            "users",
            "mean_gap_days",
            "share",
        )
    )


def product_flow_rank(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    damping: float = 0.85,
) -> DataFrame:
    """Rank products by PageRank over the graph of buyer transitions between products."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    transitions = checkpoint(
        _count_product_transitions(find_purchases(calendar, ledger, usage), calendar)
    )
    edges = transitions.filter(col("target").isNotNull())
    # Every product with a buyer appears as a source, even if its only target is null.
    nodes = transitions.groupBy(col("source").alias("node")).agg(
        count("target").alias("out_products")
    )
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("in_products")
    )
    return (
        page_rank(nodes, edges, damping)
        .join(nodes, "node")
        .join(in_degrees, "node", "left")
        .join(calendar.names.withColumnRenamed("sale_id", "node"), "node")
        .select(
            *PRODUCT_KEY,
            "score",
            zeroifnull("in_products").alias("in_products"),
            "out_products",
        )
    )
