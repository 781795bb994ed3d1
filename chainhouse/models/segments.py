"""Cluster addresses by behaviour to separate occasional users, high-volume senders, exchanges and contracts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.operators.addresses import counts_by_direction
from chainhouse.operators.serving import explode_directions
from chainhouse.schemas import SENT
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize, materialize_measured

# The feature vector of an address is ln(1 + x) of these counts.
COUNT_COLUMNS = ["sent_count", "received_count", "counterparties", "call_count"]

_SEED = 1


def address_behaviour(chain: Chain) -> DataFrame:
    """Count each address's sent and received transactions, distinct counterparties and transactions sent with input."""
    flagged_chain = chain.deriving(has_input=F.length("input") > 0)
    return (
        explode_directions(
            flagged_chain.transactions("from_address", "to_address", "has_input")
        )
        .groupBy("address")
        .agg(
            *counts_by_direction(),
            F.count_distinct("counterparty").alias("counterparties"),
            F.count_if(F.col("has_input") & (F.col("direction") == SENT)).alias(
                "call_count"
            ),
        )
    )


def train_segments(behaviour: DataFrame, path: str, num_segments: int = 8) -> None:
    """Fit k-means and write the centroids to `path`, numbered from least to most active.

    Most addresses have the same counts as many others, so the model is fitted on distinct points weighted by frequency.
    """
    frequencies = behaviour.groupBy(*COUNT_COLUMNS).count().orderBy(*COUNT_COLUMNS)
    points, point_count = materialize_measured(
        frequencies.select(
            F.array(*map(F.log1p, COUNT_COLUMNS)).alias("point"), "count"
        )
    )
    if point_count <= num_segments:
        centroids = [row.point for row in points.collect()]
    else:
        k_means = KMeans(
            k=num_segments, weightCol="count", seed=_SEED, maxIter=100, tol=1e-3
        )
        model = k_means.fit(points.withColumn("features", array_to_vector("point")))
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    indexed_centroids = F.posexplode(
        F.lit(sorted(centroids, key=sum)).cast("array<array<double>>")
    ).alias("segment", "centre")
    behaviour.sparkSession.range(1, numPartitions=1).select(
        indexed_centroids
    ).write.parquet(path)


def assign_segments(behaviour: DataFrame, path: str) -> DataFrame:
    """Add `segment`, the index of the nearest centroid stored at `path`."""
    centroids = (
        behaviour.sparkSession.read.schema("segment int, centre array<double>")
        .parquet(path)
        .collect()
    )
    distances = F.array(
        *(
            sum(
                (F.log1p(name) - coordinate) ** 2
                for name, coordinate in zip(COUNT_COLUMNS, centroid)
            )
            for _, centroid in sorted(centroids)
        )
    ).cast("array<double>")
    return behaviour.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def address_segments(chain: Chain, path: str, num_segments: int = 8) -> DataFrame:
    """Train the segmentation model on all addresses and assign each address to a segment."""
    behaviour = materialize(address_behaviour(chain))
    train_segments(behaviour, path, num_segments)
    return assign_segments(behaviour, path)
