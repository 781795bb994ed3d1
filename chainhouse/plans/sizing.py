"""Load lag and backlog metrics.

Pending counts refer to source rows rather than the rows that end up stored, so they include duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.identifiers import recipient
from chainhouse.functions.numbers import floor_to_multiple, or_zero
from chainhouse.operators.blocks import get_max_block_number
from chainhouse.operators.serving import filter_block_range
from chainhouse.schemas import RANGE_BLOCKS
from chainhouse.sources.warehouse import Warehouse

_COUNT_COLUMNS = ["block_rows", "tx_rows", "ledger_rows"]


def load_lag(
    source_blocks: DataFrame, serving_blocks: DataFrame, checkpoint: int
) -> DataFrame:
    """Return one row with the highest source and serving block numbers, and the checkpoint's lag."""
    heads = (
        source_blocks.select(F.col("block_number").alias("source"))
        .unionByName(
            serving_blocks.select(F.col("block_number").alias("served")),
            allowMissingColumns=True,
        )
        .agg(
            or_zero(F.max("source")).alias("source_head"),
            F.max("served").alias("serving_head"),
        )
    )
    lag = F.greatest(F.col("source_head") - checkpoint, F.lit(0))
    return heads.withColumns(
        {"checkpoint": _long_literal(checkpoint), "blocks_behind": lag}
    )


def pending_counts(
    blocks: DataFrame, transactions: DataFrame, checkpoint: int
) -> DataFrame:
    """Return one row with the block range of the next load and its input row count for each serving table."""
    return _pending_counts_per_block(blocks, transactions, checkpoint).agg(
        _long_literal(checkpoint + 1).alias("first_block"),
        or_zero(F.max("block_number")).alias("last_block"),
        *_totals(),
    )


def range_counts(
    blocks: DataFrame,
    transactions: DataFrame,
    checkpoint: int,
    width: int = RANGE_BLOCKS,
) -> DataFrame:
    """Return pending row counts per range of `width` blocks, from just above the checkpoint to the chain head."""
    if width <= 0:
        raise ValueError(f"width must be positive, got {width}")
    first = checkpoint + 1
    head = get_max_block_number(blocks) or 0
    ranges = blocks.sparkSession.range(first, max(first, head + 1), width).select(
        F.col("id").alias("range_start"),
        F.least(F.col("id") + (width - 1), _long_literal(head)).alias("range_end"),
    )
    range_start = (
        floor_to_multiple(F.col("block_number") - first, width) + first
    ).alias("range_start")
    counts = _pending_counts_per_block(
        filter_block_range(blocks, first), transactions, checkpoint
    )
    return ranges.join(
        counts.groupBy(range_start).agg(*_totals()), "range_start", "left"
    ).fillna(0)


def block_inventory(warehouse: Warehouse) -> DataFrame:
    """Count each stored block's `tx` rows, ledger rows and `tx` rows with a stale block timestamp."""
    blocks = warehouse.blocks.read().select("block_number", "block_hash", "timestamp")
    tx_counts = warehouse.tx.read().groupBy("block_number", "block_timestamp").count()
    ledger_counts = (
        warehouse.address_tx.read()
        .groupBy("block_number")
        .agg(F.count("*").alias("ledger_rows"))
    )
    is_stale = ~F.col("block_timestamp").eqNullSafe(F.col("timestamp"))
    return (
        blocks.join(tx_counts, "block_number", "left")
        .groupBy(*blocks.columns)
        .agg(
            F.sum("count").alias("tx_rows"),
            F.sum(F.when(is_stale, F.col("count"))).alias("stale_tx_rows"),
        )
        .join(ledger_counts, "block_number", "left")
        .select(
            *blocks.columns,
            *(
                or_zero(name).alias(name)
                for name in ("tx_rows", "ledger_rows", "stale_tx_rows")
            ),
        )
    )


def loaded_blocks(warehouse: Warehouse) -> DataFrame:
    """Return every stored block with its row counts and the current checkpoint."""
    inventory = block_inventory(warehouse).drop("stale_tx_rows")
    return inventory.withColumn("checkpoint", _long_literal(warehouse.checkpoint()))


def _pending_counts_per_block(
    blocks: DataFrame, transactions: DataFrame, checkpoint: int
) -> DataFrame:
    """Count pending rows per block number. Counts are 0 or null at or below the checkpoint."""
    is_pending = F.col("block_number") > checkpoint
    block_counts = blocks.groupBy("block_number").agg(
        F.count_if(is_pending).alias("block_rows")
    )
    tx_counts = (
        transactions.where(is_pending)
        .groupBy("block_number")
        .agg(
            F.count("*").alias("tx_rows"),
            (F.count("*") + F.count(recipient())).alias("ledger_rows"),
        )
    )
    return block_counts.join(tx_counts, "block_number", "left")


def _totals() -> list[Column]:
    return [or_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]


def _long_literal(number: int) -> Column:
    return F.lit(number).cast("long")
