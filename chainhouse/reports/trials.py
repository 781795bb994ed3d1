"""Dry runs that preview a job's effect on the stored tables.

Each dry run writes the source delivery to a scratch folder, runs the real job there and returns the result.
Existing warehouses are never modified.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.operators import audits, serving
from chainhouse.operators.display import encode_identifiers
from chainhouse.plans import (
    load,
    merges,
    publish,
    quarantine,
    repairs,
    sizing,
    summaries,
)
from chainhouse.sources.chain import Chain, StoredChain, open_chain
from chainhouse.sources.database import Database
from chainhouse.sources.exports import read_delivery, read_table
from chainhouse.sources.scratch import materialize, materialized, scratch_folder
from chainhouse.sources.warehouse import Warehouse, get_checkpoint

log = logging.getLogger(__name__)


def load_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse with only the blocks after the checkpoint stored in `data_dir`."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.ingestion_meta.append(read_table(spark, data_dir, "ingestion_meta"))
    with _capture_violations():
        load.load_delivery(warehouse, *read_delivery(spark, data_dir, "source"))
    return encode_identifiers(sizing.loaded_blocks(warehouse))


def refuse_conflicting_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fork delivery and report the violation count per rule and whether the load was rejected."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    with _capture_violations() as violations:
        load.load_delivery(
            warehouse, *read_delivery(spark, data_dir, "fork"), audit_stored=True
        )
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(violations.get(rule, 0)).cast("long").alias("violations"),
        )
        for rule in load.RULES
    ]
    tx_count_df = warehouse.tx.read().agg(F.count("*").alias("tx_rows_after"))
    return tx_count_df.select(
        F.inline(F.array(*rule_counts)),
        F.lit(bool(violations)).alias("refused"),
        "tx_rows_after",
    )


def upsert_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the late-arriving block headers and return the resulting `blocks` table."""
    warehouse = _create_warehouse_with_blocks(spark, data_dir)
    merges.upsert_blocks(warehouse, _read_late_blocks(spark, data_dir))
    return encode_identifiers(warehouse.blocks.read())


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late-arriving transactions not already stored and return the resulting `tx` table."""
    warehouse = _create_empty_warehouse(spark)
    with open_chain(spark, data_dir).whole_transactions() as transactions:
        warehouse.tx.append(transactions)
    with _capture_violations():
        merges.append_transactions(warehouse, _read_late_transactions(spark, data_dir))
    return encode_identifiers(warehouse.tx.read())


def append_address_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new ledger entries from late-arriving transactions and return the resulting ledger."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.address_tx.append(open_chain(spark, data_dir).ledger())
    merges.append_address_ledger(warehouse, _read_late_transactions(spark, data_dir))
    return encode_identifiers(warehouse.address_tx.read())


def ledger_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late-arriving transactions to `tx` and the ledger, then return the mismatches between the two."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    late_tx = materialize(_read_late_transactions(spark, data_dir))
    with _capture_violations():
        merges.append_transactions(warehouse, late_tx)
        merges.append_address_ledger(warehouse, late_tx)
    return encode_identifiers(audits.ledger_discrepancies(StoredChain(warehouse)))


def refresh_stale_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply block header corrections from the late delivery and return the transactions whose timestamp changes."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    repairs.correct_blocks(warehouse, _read_late_blocks(spark, data_dir))
    return encode_identifiers(repairs.refresh_stale_timestamps(warehouse))


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid transactions from the fork delivery and return the validation result for each row."""
    fork_tx = read_table(spark, data_dir, "fork_transactions")
    return encode_identifiers(
        quarantine.quarantine_transactions(
            _create_warehouse_with_ledger(spark, data_dir), fork_tx
        )
    )


def repair_reorganised_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fork delivery as the canonical chain and report the changes to each superseded block."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    return encode_identifiers(
        repairs.repair_reorganised_blocks(
            warehouse, *read_delivery(spark, data_dir, "fork")
        )
    )


def merge_address_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build address summaries up to the checkpoint, then merge the incremental batch twice to simulate a retry."""
    chain = open_chain(spark, data_dir)
    checkpoint = get_checkpoint(read_table(spark, data_dir, "ingestion_meta"))
    summary_table = summaries.summary_table(spark, scratch_folder(spark).path)
    initial_batch = chain.between(last=checkpoint)
    incremental_batch = chain.between(first=checkpoint + 1)
    for batch in (initial_batch, incremental_batch, incremental_batch):
        summaries.merge_address_summaries(summary_table, batch)
    return encode_identifiers(summaries.changes_since(summary_table, checkpoint))


def publish_serving_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish the serving tables twice to simulate a retry, then summarise the database contents.

    Without a JDBC `url` this uses a new embedded database, which only works in a local session.
    """
    chain = open_chain(spark, data_dir)
    database = _open_database(spark, url)
    with _capture_violations():
        for _ in range(2):
            log.info("Published %s", publish.publish_jdbc(chain, database))
    return encode_identifiers(publish.published_inventory(database))


def published_transactions(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish the serving tables once and read `tx` back. See `publish_serving_database` for the `url` default."""
    database = _open_database(spark, url)
    with _capture_violations():
        publish.publish_jdbc(open_chain(spark, data_dir), database)
    return encode_identifiers(database.read(publish.TX.name, publish.TX.schema))


def sync_serving_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Sync a database with a changing warehouse and return the published blocks after each `run`.

    The warehouse contains the history up to the checkpoint in run 1 and the full history in run 2. The fork
    delivery is applied as a chain reorg before run 3. A rejected run leaves the database unchanged.
    """
    chain = open_chain(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    database = _open_database(spark, url)
    checkpoint = get_checkpoint(read_table(spark, data_dir, "ingestion_meta"))

    def sync_and_snapshot(run_number: int) -> DataFrame:
        with _capture_violations():
            log.info("Published %s", publish.publish_warehouse(warehouse, database))
        return materialize(
            publish.published_blocks(database).select(
                F.lit(run_number).alias("run"), "*"
            )
        )

    _write_without_validation(warehouse, chain.between(last=checkpoint))
    initial_snapshot = sync_and_snapshot(1)
    _write_without_validation(warehouse, chain.between(first=checkpoint + 1))
    full_snapshot = sync_and_snapshot(2)
    repairs.repair_reorganised_blocks(
        warehouse, *read_delivery(spark, data_dir, "fork")
    )
    return encode_identifiers(
        initial_snapshot.union(full_snapshot).union(sync_and_snapshot(3))
    )


def _open_database(spark: SparkSession, url: str | None) -> Database:
    return (
        Database(spark, url)
        if url
        else Database.embedded(spark, scratch_folder(spark).path)
    )


@contextmanager
def _capture_violations() -> Iterator[dict[str, int]]:
    """Log constraint violations and collect them in the yielded dict, since a rejection is a valid dry-run result."""
    violations = {}
    try:
        yield violations
    except merges.ConstraintViolationError as error:
        log.error("The job failed. %s", error)
        violations.update(error.violations)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark).path).prepare()


def _create_warehouse_with_blocks(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_empty_warehouse(spark)
    warehouse.blocks.append(open_chain(spark, data_dir).blocks())
    return warehouse


def _create_warehouse_with_ledger(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_warehouse_with_blocks(spark, data_dir)
    with open_chain(spark, data_dir).whole_transactions() as transactions:
        warehouse.tx.append(transactions)
    warehouse.address_tx.append(
        serving.address_ledger(warehouse.tx.read()), rebalance=False
    )
    return warehouse


def _write_without_validation(warehouse: Warehouse, chain: Chain) -> None:
    warehouse.blocks.append(chain.blocks())
    with materialized(chain.transactions()) as transactions:
        warehouse.tx.append(transactions)
        warehouse.address_tx.append(serving.address_ledger(transactions))
    warehouse.set_checkpoint(
        warehouse.blocks.read().agg(F.max("block_number")).first()[0] or 0
    )


def _read_late_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.filter_block_range(
        read_table(spark, data_dir, "late_blocks"), first=1
    )


def _read_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving transactions with timestamps from the late block header, falling back to the original."""
    late_headers = serving.deduplicate_blocks(
        _read_late_blocks(spark, data_dir)
    ).select("block_number", "timestamp")
    original_headers = open_chain(spark, data_dir).blocks("block_number", "timestamp")
    headers = original_headers.join(late_headers, "block_number", "left_anti").union(
        late_headers
    )
    late_tx = serving.conform_transactions(
        read_table(spark, data_dir, "late_transactions")
    )
    return serving.enrich_transactions(late_tx, headers)
