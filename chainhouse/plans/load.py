"""Backfill and incremental load of the serving tables.

A run reads the blocks above the checkpoint and their transactions, validates them, writes `blocks`, `tx` and
`address_tx`, and advances the checkpoint last. An interrupted run therefore leaves the checkpoint unchanged, and
the next run writes the missing rows. Late-arriving rows at or below the checkpoint require a replay.
"""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.functions.identifiers import recipient
from chainhouse.operators.constraints import null_violations
from chainhouse.operators.serving import (
    enrich_transactions_bulk,
    filter_block_range,
    deduplicate_blocks,
)
from chainhouse.operators.shortlists import (
    position_collision_filter,
    duplicate_hash_filter,
)
from chainhouse.plans import merges
from chainhouse.plans.sizing import pending_counts
from chainhouse.sources.exports import conform_to_schema, scan_blocks, scan_transactions
from chainhouse.sources.scratch import materialized
from chainhouse.sources.spans import UNBOUNDED_SPANS, in_spans
from chainhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Called with a table's name as soon as that table is written.
ProgressCallback = Callable[[str], None]

# Rows with a null block number match no block range, so they never reach validation.
_REQUIRED_BLOCK_COLUMNS = ["block_hash"]
_REQUIRED_TRANSACTION_COLUMNS = [
    "transaction_hash",
    "transaction_index",
    "from_address",
]
RULES = [
    *(
        f"{name}_null"
        for name in _REQUIRED_BLOCK_COLUMNS + _REQUIRED_TRANSACTION_COLUMNS
    ),
    "position_taken",
]


@dataclass(frozen=True)
class LoadReport:
    """The block range of a run and the input row count for each table."""

    first_block: int
    last_block: int
    block_rows: int
    tx_rows: int
    ledger_rows: int


def log_progress(table: str) -> None:
    """Log that a table was written. This is the default progress callback."""
    log.info("Wrote %s", table)


def incremental_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    last_block: int | None = None,
    progress: ProgressCallback = log_progress,
) -> LoadReport:
    """Load new data from a landing directory. On an empty warehouse this performs the backfill.

    `last_block` sets an upper bound, so that a long history can be loaded in several runs.
    """
    warehouse = Warehouse(spark, warehouse_dir).prepare()
    checkpoint = warehouse.checkpoint()
    blocks = scan_blocks(spark, landing_dir, [(checkpoint, last_block)])
    transactions = scan_transactions(spark, landing_dir, [(checkpoint + 1, last_block)])
    return load_delivery(warehouse, blocks, transactions, progress)


def replay_from_block(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, checkpoint: int
) -> LoadReport:
    """Reset the checkpoint and reload everything above it to pick up late-arriving and corrected rows."""
    Warehouse(spark, warehouse_dir).prepare().set_checkpoint(checkpoint)
    return incremental_load(spark, landing_dir, warehouse_dir)


def load_delivery(
    warehouse: Warehouse,
    blocks: DataFrame,
    transactions: DataFrame,
    progress: ProgressCallback = log_progress,
    audit_stored: bool = False,
) -> LoadReport:
    """Load the rows above the checkpoint. Raises `ConstraintViolationError` before writing if any are invalid.

    Set `audit_stored` to check position uniqueness across all of `tx`, for a warehouse loaded without validation.
    """
    checkpoint = warehouse.prepare().checkpoint()
    report = LoadReport(
        **pending_counts(blocks, transactions, checkpoint).first().asDict()
    )
    if not report.block_rows:
        log.info("No blocks above checkpoint %d", checkpoint)
        return report
    log.info("Loading %s", report)
    store_batch(
        warehouse,
        filter_block_range(blocks, report.first_block),
        transactions,
        progress,
        audit_stored,
    )
    warehouse.set_checkpoint(report.last_block)
    return report


def store_batch(
    warehouse: Warehouse,
    blocks: DataFrame,
    transactions: DataFrame,
    progress: ProgressCallback = log_progress,
    audit_stored: bool = False,
) -> None:
    """Validate a whole batch of blocks and their transactions, then write the three serving tables.

    Transactions are read and enriched with block timestamps once. Warehouse reads are pruned to the partitions
    that cover these blocks or contain an incoming hash. Blocks already fully loaded into a table are not shuffled
    again. Ledger entries for new blocks are derived from `tx`, where the rows are already partitioned and deduplicated.
    """
    with ExitStack() as stack:
        headers = stack.enter_context(materialized(deduplicate_blocks(blocks)))
        spans = warehouse.spans_of(headers)
        in_range = conform_to_schema(
            transactions.where(in_spans(F.col("block_number"), spans)),
            schemas.TRANSACTIONS,
        )
        enriched = stack.enter_context(
            materialized(enrich_transactions_bulk(in_range, headers))
        )
        incoming = enriched.withColumn("to_address", recipient())
        duplicate_filter = stack.enter_context(duplicate_hash_filter(incoming))
        keys = incoming.select("block_number", "transaction_hash")
        incomplete_filter = stack.enter_context(
            merges.incomplete_block_filter(warehouse.tx, keys, spans, duplicate_filter)
        )
        pending = incomplete_filter.narrow(incoming)
        existing_hashes = stack.enter_context(
            merges.known_hashes(warehouse.tx, pending)
        )
        existing_tx = warehouse.tx.within(UNBOUNDED_SPANS if audit_stored else spans)
        insert_positions = merges.new_positions(
            pending, existing_hashes, duplicate_filter
        ).select(*schemas.POSITION)
        collision_filter = stack.enter_context(
            position_collision_filter(
                existing_tx.select(*schemas.POSITION).union(insert_positions)
            )
        )
        merges.enforce_constraints(
            null_violations(blocks, _REQUIRED_BLOCK_COLUMNS)
            .union(null_violations(enriched, _REQUIRED_TRANSACTION_COLUMNS))
            .union(
                merges.position_violations(
                    collision_filter.narrow(existing_tx),
                    collision_filter.narrow(insert_positions),
                )
            )
        )
        existing_blocks = existing_tx.select("block_number").union(
            warehouse.address_tx.within(spans).select("block_number")
        )
        conflict_filter = stack.enter_context(
            merges.conflicting_block_filter(
                pending,
                incomplete_filter.narrow(existing_blocks),
                existing_hashes,
                duplicate_filter,
            )
        )
        warehouse.blocks.upsert(headers, ["block_number"])
        progress("blocks")
        merges.store_transactions(warehouse, pending, existing_hashes, duplicate_filter)
        progress("tx")
        conflict_free_tx = conflict_filter.exclude(
            incomplete_filter.narrow(warehouse.tx.within(spans))
        )
        remaining_tx = incomplete_filter.exclude(incoming).unionByName(
            conflict_filter.narrow(pending)
        )
        merges.store_entries(
            warehouse,
            remaining_tx,
            warehouse.spans_of(remaining_tx),
            duplicate_filter,
            conflict_free_tx,
        )
        progress("address_tx")
