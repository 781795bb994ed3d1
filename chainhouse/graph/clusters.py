"""Connected components and community detection by iterative graph contraction.

The graph shrinks at every level, so even a long payment chain converges in a logarithmic number of levels.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.graph.payments import (
    add_reverse_edges,
    add_group_id_and_size,
    payment_edges,
    merge_parallel_edges,
)
from chainhouse.operators.joins import skew_join
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_measured,
)

# Takes a level's symmetric edges and the level number, and returns the new `label` of each `node`.
RelabelFn = Callable[[DataFrame, int], DataFrame]


def address_components(chain: Chain) -> DataFrame:
    """Group addresses into the weakly connected components of the payment graph."""
    members = connected_components(payment_edges(chain)).withColumnRenamed(
        "node", "address"
    )
    return add_group_id_and_size(members, "component").drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in a `src`/`dst` edge list its component's `label`, which is one of the component's nodes.

    Uses randomised contraction. Under a new pseudo-random order at each level, a node is labelled with the lesser
    of its minimum neighbour and that neighbour's minimum neighbour. A hub and all its leaves merge in one level.
    """

    def label_by_two_hop_min(level_edges: DataFrame, level: int) -> DataFrame:
        min_neighbours = level_edges.groupBy("src").agg(
            F.min(_random_sort_key("dst", level)).alias("first")
        )
        one_hop = min_neighbours.withColumn("neighbour", F.col("first.node"))
        two_hop = skew_join(
            one_hop, min_neighbours.toDF("neighbour", "second"), "neighbour"
        )
        return two_hop.select("src", F.least("first", "second")["node"]).toDF(
            "node", "label"
        )

    symmetric_edges = materialize(merge_parallel_edges(add_reverse_edges(edges)))
    return _contract_until_converged(
        symmetric_edges, label_by_two_hop_min, keep_loops=False
    ).withColumnRenamed("address", "node")


def address_communities(chain: Chain, resolution: float = 1.0) -> DataFrame:
    """Detect communities in the payment graph by greedy modularity optimisation.

    Each community picks the neighbour with the highest modularity gain and merges into it only if that neighbour
    has the greater strength (weighted degree), which prevents label swaps. A higher `resolution` gives smaller
    communities. Returns each address with its community and its total and intra-community payment counts.
    """
    edges, total_weight = materialize_measured(
        merge_parallel_edges(add_reverse_edges(payment_edges(chain))), F.sum("weight")
    )

    def label_by_modularity_gain(level_edges: DataFrame, level: int) -> DataFrame:
        strengths = materialize(
            level_edges.groupBy("src").agg(
                F.sum("weight").cast("double").alias("strength")
            )
        )
        for endpoint in ("src", "dst"):
            level_edges = skew_join(
                level_edges, strengths.toDF(endpoint, f"{endpoint}_strength"), endpoint
            )
        expected_weight = F.col("src_strength") * F.col("dst_strength") / total_weight
        gain = F.when(F.col("src") == F.col("dst"), 0.0).otherwise(
            F.col("weight") - resolution * expected_weight
        )
        # Break ties randomly; otherwise a path of equal-strength nodes could shift labels by one instead of merging.
        is_dst_stronger = F.struct(
            "dst_strength", _random_sort_key("dst", level)
        ) > F.struct("src_strength", _random_sort_key("src", level))
        best = F.max(
            F.struct(
                gain.alias("gain"),
                _random_sort_key("dst", level).alias("target"),
                is_dst_stronger.alias("heavier"),
            )
        )
        label = F.when(
            (best["gain"] > 0) & best["heavier"], best["target"]["node"]
        ).otherwise(F.col("src"))
        return level_edges.groupBy("src").agg(label).toDF("node", "label")

    members = materialize(
        add_group_id_and_size(
            _contract_until_converged(edges, label_by_modularity_gain, keep_loops=True),
            "community",
        )
    )
    dst_communities = members.select(
        F.col("address").alias("dst"), F.col("community").alias("partner_community")
    )
    is_internal = F.col("community") == F.col("partner_community")
    return (
        skew_join(edges, dst_communities, "dst")
        .withColumnRenamed("src", "address")
        .transform(skew_join, members, "address")
        .groupBy("address", "community", "community_size")
        .agg(
            F.sum("weight").alias("payments"),
            F.sum(F.when(is_internal, F.col("weight")).otherwise(0)).alias(
                "internal_payments"
            ),
        )
    )


def _random_sort_key(endpoint: str, level: int) -> Column:
    """Build a (`rank`, `node`) struct that sorts edge endpoints in a different pseudo-random order at each level."""
    return F.struct(
        F.xxhash64(F.lit(level), endpoint).alias("rank"), F.col(endpoint).alias("node")
    )


def _contract_until_converged(
    edges: DataFrame, relabel: RelabelFn, keep_loops: bool
) -> DataFrame:
    """Merge nodes with the same label, level by level, and return the final `label` of each `address`.

    Unless `keep_loops` is set, self-loops are dropped, which also removes fully contracted components.
    """
    labels_by_level = []
    checkpointer = IterationCheckpointer()
    for level in count():
        labels, changed_count = materialize_measured(
            relabel(edges, level), F.count_if(F.col("node") != F.col("label"))
        )
        labels_by_level.append(labels)
        if not changed_count:
            break
        for endpoint in ("src", "dst"):
            edges = (
                skew_join(edges, labels.toDF(endpoint, "label"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        if not keep_loops:
            edges = edges.where(F.col("src") != F.col("dst"))
        merged_edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        edges, edge_count = checkpointer.advance(merged_edges, F.count("*"))
        if not edge_count:
            break
    # Compose labels from the coarsest level back to the first, so each node is joined only once.
    return reduce(_compose_labels, reversed(labels_by_level)).withColumnRenamed(
        "node", "address"
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = skew_join(earlier, later.toDF("label", "last_label"), "label", "left")
    return joined.select("node", F.coalesce("last_label", "label").alias("label"))
