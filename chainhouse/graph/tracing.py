"""Trace payments forward from watchlist addresses, and backward to the origin of an address's funding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.graph.payments import (
    add_reverse_edges,
    ordered_payment_edges,
    payment_edges,
)
from chainhouse.graph.spreading import GraphTraversal
from chainhouse.operators.joins import join_groups, skew_join
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import IterationCheckpointer, materialize


def watchlist_hops(chain: Chain, watchlist: DataFrame) -> DataFrame:
    """Return each reachable `address` with its minimum hop count from the watchlist. The smallest origin wins ties."""
    edges = materialize(payment_edges(chain).distinct()).withColumn("path", F.lit(1))
    seeds = _distinct_watchlist_addresses(watchlist).withColumn(
        "mark", F.struct(F.lit(0).alias("hops"), F.col("address").alias("origin"))
    )
    # `path` holds the path length in payments.
    traversal = GraphTraversal(
        onward=F.col("mark").withField("hops", F.col("mark.hops") + F.col("path")),
        joined=F.col("earlier") + F.col("path"),
    )
    return traversal.least_marks(edges, seeds).select("address", "mark.*")


def trace_watched_funds(chain: Chain, watchlist: DataFrame) -> DataFrame:
    """Trace where funds from watchlist addresses may have gone, following payments only forward in chain order.

    Returns the earliest traced payment and the number of traced payments received by each non-watchlist address reached.
    """
    payments = materialize(ordered_payment_edges(chain))
    watched = _distinct_watchlist_addresses(watchlist)
    position = F.col("place")
    # `mark` is the chain position where funds first arrive. `path` holds the positions of its first and last payments.
    edges = payments.withColumn(
        "path", F.struct(position.alias("first"), position.alias("last"))
    )
    traversal = GraphTraversal(
        onward=F.when(F.col("path.first") > F.col("mark"), F.col("path.last")),
        joined=F.when(
            F.col("path.first") > F.col("earlier.last"),
            F.struct("earlier.first", "path.last"),
        ),
    )
    # Nulls sort first, so this position precedes every payment.
    min_position = F.struct(
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in payments.schema["place"].dataType
        )
    )
    arrivals = traversal.least_marks(edges, watched.withColumn("mark", min_position))

    payment = F.struct("place.*", F.col("src").alias("payer"))
    return (
        skew_join(payments, arrivals.toDF("src", "mark"), "src")
        .where(position > F.col("mark"))
        .groupBy(F.col("dst").alias("address"))
        .agg(F.min(payment).alias("first"), F.count("*").alias("traced_payments"))
        .join(watched, "address", "left_anti")
        .select("address", "first.*", "traced_payments")
    )


def funding_roots(chain: Chain) -> DataFrame:
    """Return each address's first funder, the root of its funding tree, and the size of that tree.

    An address is a root if its earliest payment is outgoing. Uses pointer jumping: every iteration doubles the
    distance covered by replacing an address's ancestor with that ancestor's own ancestor.
    """
    first_payment = F.min(
        F.struct("place", F.when(F.col("reversed"), F.col("dst")).alias("funder"))
    )
    first_funders = (
        add_reverse_edges(ordered_payment_edges(chain))
        .groupBy("src")
        .agg(first_payment["funder"])
        .toDF("address", "funder")
    )
    has_funder = F.isnotnull("funder")
    lineage = first_funders.withColumns(
        {
            "root": F.coalesce("funder", "address"),
            "depth": has_funder.cast("int"),
            "open": has_funder,
        }
    )
    checkpointer = IterationCheckpointer()
    lineage, unresolved_count = checkpointer.advance(lineage, F.count_if("open"))
    while unresolved_count:
        ancestors = lineage.select(
            F.col("address").alias("root"),
            F.struct("root", "depth", "open").alias("next"),
        )
        extended = lineage.where("open").join(ancestors, "root")
        extended = extended.select(
            "address",
            "funder",
            "next.root",
            F.col("depth") + F.col("next.depth"),
            "next.open",
        )
        lineage, unresolved_count = checkpointer.advance(
            lineage.where("NOT open").union(extended), F.count_if("open")
        )

    family_sizes = lineage.groupBy("root").agg(F.count("*").alias("family_size"))
    return join_groups(lineage.drop("open"), family_sizes, ["root"], "family_size")


def _distinct_watchlist_addresses(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("address").dropna().distinct()
