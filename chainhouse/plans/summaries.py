"""A per-address summary table, updated incrementally without rescanning old ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.operators.addresses import address_totals
from chainhouse.sources.chain import Chain
from chainhouse.sources.folders import Folder
from chainhouse.sources.scratch import materialize_measured
from chainhouse.sources.totals import LayeredAggregateTable

ADDRESS_TOTALS = {"tx_count": F.sum, "first_block": F.min, "latest_block": F.max}


def summary_table(spark: SparkSession, path: str) -> LayeredAggregateTable:
    """Return the summary table at `path`. Its version is the last merged block number."""
    return LayeredAggregateTable(
        Folder(spark, path), schemas.ADDRESS_TX["address"], ADDRESS_TOTALS
    )


def last_merged_block(summary: LayeredAggregateTable) -> int | None:
    """Return the last block merged into the summary (its high-water mark), or None if it is empty."""
    return summary.version()


def merge_address_summaries(summary: LayeredAggregateTable, chain: Chain) -> None:
    """Merge the ledger entries above the last merged block into the summary. Earlier entries are not read."""
    watermark = last_merged_block(summary.prepare())
    unmerged = chain if watermark is None else chain.between(first=watermark + 1)
    new_totals, new_watermark = materialize_measured(
        address_totals(unmerged), F.max("latest_block")
    )
    summary.add(new_totals, new_watermark)


def changes_since(summary: LayeredAggregateTable, block_number: int) -> DataFrame:
    """Return the summary with `merge_action` marking rows as inserted, updated or unchanged since `block_number`."""
    action = (
        F.when(F.col("first_block") > block_number, "inserted")
        .when(F.col("latest_block") > block_number, "updated")
        .otherwise("unchanged")
    )
    return summary.read().withColumn("merge_action", action)
