"""Incrementally load the serving tables as block files arrive."""

from pyspark.sql import DataFrame

from chainhouse.operators.blocks import get_max_block_number
from chainhouse.plans.load import ProgressCallback, log_progress, store_batch
from chainhouse.sources.exports import scan_transactions
from chainhouse.sources.warehouse import Warehouse
from chainhouse.streaming.feed import Feed


def stream_blocks(
    feed: Feed, warehouse: Warehouse, on_progress: ProgressCallback = log_progress
) -> None:
    """Load each incoming block along with those of its transactions that are already in the landing directory.

    Unlike the batch load, this also ingests blocks below the checkpoint. Blocks can arrive out of order, so the
    checkpoint advances only after all available files are processed, and never if the feed has a trigger interval.
    A batch that violates a constraint fails the job before any of its rows are written.
    """
    warehouse.prepare()

    def process_batch(
        blocks_df: DataFrame, _transactions_df: DataFrame, _batch_id: int
    ) -> None:
        spans = warehouse.spans_of(blocks_df)
        if spans:
            store_batch(
                warehouse,
                blocks_df,
                scan_transactions(feed.spark, feed.landing_dir, spans),
                on_progress,
            )

    feed.for_each_batch(["blocks"], process_batch)
    if not feed.interval:
        _advance_checkpoint(warehouse)


def _advance_checkpoint(warehouse: Warehouse) -> None:
    checkpoint = warehouse.checkpoint()
    max_block_number = get_max_block_number(
        warehouse.blocks.between(first=checkpoint + 1)
    )
    if max_block_number is not None:
        warehouse.set_checkpoint(max_block_number)
