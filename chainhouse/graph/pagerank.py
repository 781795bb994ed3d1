"""Rank addresses by PageRank over the transaction graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.graph.payments import NumberedGraph, interaction_edges
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import IterationCheckpointer, cached, materialize

# Senders with more recipients than this have their edges salted across several join keys to limit skew.
EDGES_PER_SHARD = 100_000
# Adaptive query execution does not resize cached partitions, so derive the partition count from the graph size.
_NODES_PER_TASK = 500_000


def address_pagerank(
    chain: Chain,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute PageRank with edges weighted by transaction count. Scores sum to 1.

    The score of dangling nodes (addresses that never send) is redistributed evenly across all nodes. Edges are
    partitioned once and cached, so each iteration shuffles only the scores.
    """
    graph = NumberedGraph.of(interaction_edges(chain))
    node_count = max(graph.node_count, 1)
    senders = materialize(
        graph.edges.groupBy("src").agg(
            F.sum("weight").alias("sent"),
            F.ceil(F.count("*") / edges_per_shard).alias("shards"),
        )
    )
    normalized_edges = graph.edges.join(senders, "src").select(
        "src",
        F.pmod("dst", "shards").alias("shard"),
        "dst",
        (F.col("weight") / F.col("sent")).alias("share"),
    )
    initial_inflows = senders.select(
        F.col("src").alias("node"), F.lit(0.0).alias("inflow"), "shards"
    )

    def compute_score(total_inflow: float) -> Column:
        """Add an equal share of the teleport and dangling mass to the damped inflow, so scores sum to 1."""
        return (1 - damping * total_inflow) / node_count + damping * F.coalesce(
            "inflow", F.lit(0.0)
        )

    num_partitions = max(
        normalized_edges.sparkSession.sparkContext.defaultParallelism,
        node_count // _NODES_PER_TASK,
    )
    inflows = initial_inflows
    inflow_sum = 0.0
    checkpointer = IterationCheckpointer()
    with cached(
        normalized_edges.repartition(
            num_partitions, "src", "shard"
        ).sortWithinPartitions("src", "shard")
    ) as edges:
        for _ in range(iterations):
            sharded_scores = inflows.select(
                F.col("node").alias("src"),
                F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                compute_score(inflow_sum).alias("score"),
            )
            contributions = edges.join(sharded_scores, ["src", "shard"]).select(
                F.col("dst").alias("node"),
                (F.col("score") * F.col("share")).alias("inflow"),
            )
            by_node = contributions.unionByName(
                initial_inflows, allowMissingColumns=True
            ).groupBy("node")
            inflows, inflow_sum = checkpointer.advance(
                by_node.agg(
                    F.sum("inflow").alias("inflow"), F.max("shards").alias("shards")
                ),
                F.sum("inflow"),
            )
    return graph.addresses.join(inflows, "node", "left").select(
        "address", compute_score(inflow_sum).alias("score")
    )
