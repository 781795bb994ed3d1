"""Detect circular payment flows as strongly connected components of the payment graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.graph.payments import NumberedGraph, add_reverse_edges, payment_edges
from chainhouse.operators.joins import join_groups, skew_join
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import IterationCheckpointer, materialize, materialized


def circular_flow_groups(chain: Chain) -> DataFrame:
    """Return each address on a payment cycle with its component's ID, size and internal payment count.

    Each pass labels every node with its minimum ancestor and minimum descendant. If these are the same node, the
    labelled node belongs to that node's component. All members of a component share both labels, so an edge whose
    endpoints have different labels is not on a cycle. Dropping those edges and the resolved components leaves a
    much smaller graph for the next pass.
    """
    graph = NumberedGraph.of(payment_edges(chain))
    resolved_dfs = [
        graph.edges.select(
            F.col("src").alias("node"), F.col("src").alias("label"), "weight"
        ).limit(0)
    ]
    edge_checkpointer = IterationCheckpointer()
    label_checkpointer = IterationCheckpointer()
    edges, edge_count = _prune_dead_ends(graph.edges, edge_checkpointer)
    while edge_count:
        min_labels = _propagate_min_labels(edges, label_checkpointer)
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, min_labels.toDF(endpoint, f"{endpoint}_relatives"), endpoint
            )
        edges, _ = edge_checkpointer.advance(
            edges.where(F.col("src_relatives") == F.col("dst_relatives")), F.count("*")
        )
        ancestor = F.col("src_relatives.ancestor")
        is_resolved = ancestor == F.col("src_relatives.descendant")
        resolved_dfs.append(
            materialize(
                edges.where(is_resolved)
                .groupBy("src", ancestor)
                .agg(F.sum("weight").alias("weight"))
            )
        )
        edges, edge_count = _prune_dead_ends(
            edges.where(~is_resolved).select("src", "dst", "weight"), edge_checkpointer
        )

    internal_weights = (
        reduce(DataFrame.union, resolved_dfs)
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    members = materialize(internal_weights.join(graph.addresses, "node"))
    groups = members.groupBy("label").agg(
        F.min("address").alias("group"),
        F.count("*").alias("group_size"),
        F.sum("weight").alias("internal_payments"),
    )
    return join_groups(
        members.select("address", "label"), groups, ["label"], "group_size"
    ).drop("label")


def _prune_dead_ends(
    edges: DataFrame, checkpointer: IterationCheckpointer
) -> tuple[DataFrame, int]:
    """Drop edges that start at a source node or end at a sink node. Return the remaining edges and their count."""
    node_flags = (
        add_reverse_edges(edges)
        .groupBy("src")
        .agg((F.bool_or("reversed") & ~F.bool_and("reversed")).alias("both"))
    )
    with materialized(node_flags.where("both").select("src")) as internal_nodes:
        remaining_edges = edges.join(internal_nodes, "src", "left_semi").join(
            internal_nodes.toDF("dst"), "dst", "left_semi"
        )
        return checkpointer.advance(remaining_edges, F.count("*"))


def _propagate_min_labels(
    edges: DataFrame, checkpointer: IterationCheckpointer
) -> DataFrame:
    """Find each node's minimum ancestor and minimum descendant, including the node itself.

    Labels propagate forwards and backwards along the edges in the same iteration. Each node also adopts its
    label's label (pointer jumping), which speeds up convergence on long paths.
    """
    bidirectional_edges = add_reverse_edges(edges.select("src", "dst"))
    nodes = bidirectional_edges.select(
        F.explode(F.array("src", "dst")).alias("node"), "reversed"
    ).distinct()
    initial_labels = nodes.withColumns({"label": F.col("node"), "changed": F.lit(True)})
    labels, changed_count = checkpointer.advance(initial_labels, F.count_if("changed"))
    while changed_count:
        candidates = labels.withColumnsRenamed({"node": "src", "label": "offer"})
        edge_messages = bidirectional_edges.join(
            candidates.where("changed"), ["src", "reversed"]
        )
        shortcut_edges = labels.select(
            F.col("label").alias("src"), F.col("node").alias("dst"), "reversed"
        )
        updated_labels = (
            edge_messages.unionByName(
                shortcut_edges.join(candidates, ["src", "reversed"])
            )
            .select(F.col("dst").alias("node"), "reversed", "offer")
            .unionByName(labels.drop("changed"), allowMissingColumns=True)
            .groupBy("node", "reversed")
            .agg(
                F.least(F.min("label"), F.min("offer")).alias("label"),
                (F.min("offer") < F.min("label")).alias("changed"),
            )
        )
        labels, changed_count = checkpointer.advance(
            updated_labels, F.count_if("changed")
        )

    ancestor = F.min(F.when(~F.col("reversed"), F.col("label"))).alias("ancestor")
    descendant = F.min(F.when(F.col("reversed"), F.col("label"))).alias("descendant")
    min_labels = labels.groupBy("node").agg(
        F.struct(ancestor, descendant).alias("relatives")
    )
    return checkpointer.advance(min_labels, F.count("*"))[0]
