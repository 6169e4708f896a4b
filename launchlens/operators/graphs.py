"""Iterative graph algorithms, implemented with the same joins and aggregations at every scale.

Both run until convergence. Each round is checkpointed to the shared folder, so losing an executor costs at most one
round. The edges of high-degree nodes are spread across tasks to avoid skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from launchlens.operators.scaling import salt_hot_keys
from launchlens.session import override_session_options
from launchlens.sources.workspace import ScratchFolder, checkpoint

STEPS_PER_CHECKPOINT = 12
# A node's outgoing edges are hashed into buckets of about this size, which can be processed by different tasks.
EDGES_PER_PARTITION = 1000
EDGES_PER_TASK = 250_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and weight ``share``.

    Dangling nodes distribute their score uniformly to all nodes, which makes the scores proportional to the solution
    of ``mass = 1 + damping * inflow(mass)``. The edges are partitioned and sorted once, so each iteration shuffles
    only masses and aggregated inflows. The L1 error of the scores is at most ``tolerance``.

    While iterating, this disables adaptive query execution and automatic broadcast joins for the session, and
    overrides its shuffle partition count. If other threads share the session, read the inputs in a ``newSession()``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = nodes.sparkSession
    source_ids = nodes.select(col("node").alias("source")).unionByName(
        edges.select("source")
    )
    sources = checkpoint(
        source_ids.groupBy("source").agg(
            ceil(count("*") / EDGES_PER_PARTITION).alias("parts")
        )
    )
    outgoing = edges.join(sources, "source").select(
        "source", pmod(xxhash64("target"), "parts").alias("part"), "target", "share"
    )
    # A zero-weight self-loop keeps every node, and its bucket count, in the result of each iteration.
    self_loops = sources.withColumns(
        {"part": lit(0), "target": col("source"), "share": lit(0.0)}
    )
    all_edges = checkpoint(outgoing.unionByName(self_loops, allowMissingColumns=True))

    # A checkpoint preserves its partitioning only if the plan is static, i.e. adaptive execution is off.
    num_partitions = 1 + math.ceil(all_edges.count() / EDGES_PER_TASK)
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    exploded_buckets = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    next_mass = (1 + damping * F.sum(col("share") * col("mass"))).alias("mass")
    contraction = damping**STEPS_PER_CHECKPOINT
    with override_session_options(spark, static_plan_conf):
        all_edges = checkpoint(
            all_edges.repartition("source", "part").sortWithinPartitions(
                "source", "part"
            )
        )
        masses, total = sources.withColumn("mass", lit(0.0)), 0.0
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                masses = (
                    all_edges.join(
                        masses.select("source", "mass", exploded_buckets),
                        ["source", "part"],
                    )
                    .groupBy(col("target").alias("source"))
                    .agg(F.max("parts").alias("parts"), next_mass)
                )
            masses = checkpoint(masses)
            previous_total, total = total, masses.agg(F.sum("mass")).first()[0] or 0.0
            # Masses increase monotonically, so the change in their total equals the L1 norm of their changes.
            if (
                2 * contraction / (1 - contraction) * (total - previous_total)
                <= tolerance * total
            ):
                return masses.select(
                    col("source").alias("node"),
                    (col("mass") / lit(total)).alias("score"),
                )


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Label each non-isolated ``node`` with its connected ``component``, identified by one of its node ids.

    ``edges`` are undirected, between the integer ids ``a`` and ``b``. Each round gives the nodes pseudorandom
    priorities and contracts each node into the lowest one within two hops (Łącki et al., 2018). A star or clique
    collapses in one round, and a path loses two thirds of its nodes. Once no edges remain, the labels are propagated
    back through the rounds. The result is stored in ``scratch``.
    """
    pairs = edges.select(col("a").cast("long"), col("b").cast("long")).filter(
        col("a") != col("b")
    )
    neighbours = pairs.union(pairs.select("b", "a"))
    mappings = []
    while not mappings or not neighbours.isEmpty():
        min_by_hash = min_by(
            "component", xxhash64(lit(len(mappings)), "component")
        ).alias("component")
        one_hop = neighbours.select("a", explode(array("a", "b")).alias("component"))
        salted, candidates = salt_hot_keys(
            neighbours, one_hop.groupBy("a").agg(min_by_hash), ["a"]
        )
        mapping = scratch.save(
            salted.join(candidates, ["a", "salt"])
            .groupBy(col("b").alias("node"))
            .agg(min_by_hash)
        )
        neighbours = scratch.save(
            neighbours.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .select(col("new_a").alias("a"), col("new_b").alias("b"))
            .filter(col("a") != col("b"))
            .distinct()
        )
        mappings.append(mapping)

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = previous_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = scratch.save(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels
