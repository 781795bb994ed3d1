"""Materialized views that are incrementally updated after each batch of transactions.

Each job returns its table once all available files are processed. The batch ID is stored with the aggregates, so
replayed batches are not double-counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from chainhouse import schemas
from chainhouse.functions.amounts import gwei_per_unit
from chainhouse.functions.numbers import floor_to_multiple
from chainhouse.functions.times import MINUTE, WEEK
from chainhouse.operators.addresses import summarize_entries
from chainhouse.operators.gas import aggregate_price_sums
from chainhouse.operators.serving import explode_directions
from chainhouse.operators.transactions import (
    RECENT_COLUMNS,
    rank_latest_transactions,
    recent_transactions,
)
from chainhouse.plans.summaries import ADDRESS_TOTALS
from chainhouse.sources.chain import Chain
from chainhouse.sources.spans import Span
from chainhouse.sources.tables import RangePartitionedTable
from chainhouse.sources.totals import LayeredAggregateTable
from chainhouse.streaming.feed import BATCH_ID_FIELD, Feed

SERIES_SCHEMA = StructType(
    [
        *schemas.long_fields("bucket_ts", "tx_count", "priced_tx"),
        StructField("price_total", DecimalType(38, 0)),
        BATCH_ID_FIELD,
    ]
)

_SERIES_TOTALS = {
    "tx_count": F.sum,
    "priced_tx": F.sum,
    "price_total": F.sum,
    "batch_id": F.max,
}
_SUMMARY_TOTALS = {"sent_count": F.sum, "received_count": F.sum, **ADDRESS_TOTALS}


def follow_gas_series(feed: Feed, bucket_s: int = 5 * MINUTE) -> DataFrame:
    """Maintain gas price aggregates per time bucket in `series`. Late rows update their bucket regardless of age."""
    series_table = RangePartitionedTable(
        feed.folder / "series", SERIES_SCHEMA, "bucket_ts", 4 * WEEK
    ).prepare()
    bucket_ts = floor_to_multiple(F.col("block_timestamp"), bucket_s).alias("bucket_ts")

    def process_batch(transactions_df: DataFrame, batch_id: int) -> None:
        sums_df = aggregate_price_sums(
            transactions_df.dropna(subset="block_timestamp"), bucket_ts
        )
        existing_df = series_table.read(series_table.partitions_of(sums_df))
        if existing_df.where(F.col("batch_id") == batch_id).isEmpty():
            grouped = existing_df.unionByName(
                sums_df.withColumn("batch_id", F.lit(batch_id))
            ).groupBy("bucket_ts")
            series_table.replace(
                grouped.agg(
                    *(
                        merge_fn(name).alias(name)
                        for name, merge_fn in _SERIES_TOTALS.items()
                    )
                )
            )

    feed.for_each_first_sighting(["block_timestamp", "gas_price"], process_batch)
    avg_gas_price = gwei_per_unit(F.col("price_total"), F.col("priced_tx"))
    return series_table.read().select(
        "bucket_ts", avg_gas_price.alias("avg_gas_price_gwei"), "tx_count"
    )


def follow_address_summaries(feed: Feed) -> DataFrame:
    """Maintain each address's sent and received counts and its first and latest block in `summaries`."""
    summaries_table = LayeredAggregateTable(
        feed.folder / "summaries", schemas.ADDRESS_TX["address"], _SUMMARY_TOTALS
    ).prepare()

    def process_batch(transactions_df: DataFrame, batch_id: int) -> None:
        summaries_table.add(
            summarize_entries(explode_directions(transactions_df)), batch_id
        )

    feed.for_each_first_sighting(["from_address", "to_address"], process_batch)
    return summaries_table.read()


def follow_recent_transactions(feed: Feed, limit: int = 20) -> DataFrame:
    """Maintain the latest `limit` transactions by chain order in `recent`. No deduplication state is needed."""
    recent_table = RangePartitionedTable(
        feed.folder / "recent", schemas.select_fields(schemas.TX, *RECENT_COLUMNS)
    ).prepare()

    def process_batch(chain: Chain, _spans: Sequence[Span], _batch_id: int) -> None:
        existing_df = recent_table.read()
        incoming_df = recent_transactions(chain, limit).drop("position")
        recent_table.replace(
            rank_latest_transactions(incoming_df.union(existing_df).distinct(), limit),
            recent_table.partitions_of(existing_df),
        )

    feed.for_each_chain(RECENT_COLUMNS, process_batch)
    return rank_latest_transactions(recent_table.read(), limit)
