"""Edge builders and shared helpers for the graph jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.amounts import moved_wei
from chainhouse.operators.joins import join_groups
from chainhouse.schemas import CHAIN_ORDER
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize, materialize_measured


def interaction_edges(chain: Chain) -> DataFrame:
    """Return `src` and `dst` for every successful transaction between two different addresses."""
    return _edges(chain, F.col("success"))


def payment_edges(chain: Chain) -> DataFrame:
    """Return `src` and `dst` for every interaction that transferred a positive amount."""
    return _edges(chain, moved_wei() > 0)


def ordered_payment_edges(chain: Chain) -> DataFrame:
    """Return payment edges with `place`, a struct that sorts in chain order."""
    return _edges(chain, moved_wei() > 0, *CHAIN_ORDER).select(
        "src", "dst", F.struct(*CHAIN_ORDER).alias("place")
    )


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Merge parallel edges into one, with their count as `weight`."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, with `reversed` flagging the reversed copy."""
    directions = [
        F.struct(
            F.col(src).alias("src"),
            F.col(dst).alias("dst"),
            F.lit(src == "dst").alias("reversed"),
        )
        for src, dst in (("src", "dst"), ("dst", "src"))
    ]
    return edges.select(
        F.inline(F.array(*directions)), *edges.drop("src", "dst").columns
    )


def add_group_id_and_size(members: DataFrame, id_col: str) -> DataFrame:
    """Add the minimum `address` of each row's `label` group as `id_col`, and the group size as `<id_col>_size`."""
    members = materialize(members)
    size_col = f"{id_col}_size"
    groups = members.groupBy("label").agg(
        F.min("address").alias(id_col), F.count("*").alias(size_col)
    )
    return join_groups(members, groups, ["label"], size_col)


@dataclass(frozen=True, eq=False)
class NumberedGraph:
    """A graph of weighted `edges` between 64-bit node ids, which are a third the size of addresses in a shuffle."""

    addresses: DataFrame
    node_count: int
    edges: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "NumberedGraph":
        """Build the graph from an edge list, assigning node ids to addresses in arbitrary order."""
        edges = materialize(merge_parallel_edges(edges))
        # Hashing a single 64-bit integer is a bijection, so node ids stay unique.
        node_id = F.xxhash64(F.monotonically_increasing_id()).alias("node")
        endpoints = edges.select(
            F.explode(F.array("src", "dst")).alias("address")
        ).distinct()
        addresses, node_count = materialize_measured(
            endpoints.select("address", node_id)
        )
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(addresses.toDF(endpoint, "node"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("node", endpoint)
            )
        return cls(addresses, node_count, materialize(edges))


def _edges(chain: Chain, condition: Column, *columns: str) -> DataFrame:
    is_edge = condition & (F.col("from_address") != F.col("to_address"))
    transactions = chain.deriving(is_edge=is_edge).transactions(
        "from_address", "to_address", "is_edge", *columns
    )
    return transactions.where("is_edge").drop("is_edge").toDF("src", "dst", *columns)
