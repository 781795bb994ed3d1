"""Load status and data quality reports covering pending, missing and invalid rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.operators import audits, constraints
from chainhouse.operators.display import encode_identifiers
from chainhouse.plans import sizing
from chainhouse.schemas import RANGE_BLOCKS
from chainhouse.sources.chain import open_chain
from chainhouse.sources.exports import read_delivery, read_table
from chainhouse.sources.warehouse import get_checkpoint


def latest_block(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the latest block across the source and late deliveries, the latest served block and the checkpoint lag."""
    delivered_blocks = read_table(spark, data_dir, "source_blocks").union(
        read_table(spark, data_dir, "late_blocks")
    )
    served_blocks = open_chain(spark, chain_dir or data_dir).blocks("block_number")
    return sizing.load_lag(
        delivered_blocks, served_blocks, _read_checkpoint(spark, data_dir)
    )


def pending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next load's candidate rows for each serving table."""
    return sizing.pending_counts(
        *read_delivery(spark, data_dir, "source"), _read_checkpoint(spark, data_dir)
    )


def range_counts(
    spark: SparkSession, data_dir: str, width: int = RANGE_BLOCKS
) -> DataFrame:
    """Count pending rows per block range, for planning and monitoring a load."""
    return sizing.range_counts(
        *read_delivery(spark, data_dir, "source"),
        _read_checkpoint(spark, data_dir),
        width,
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table of each delivery independently against the serving table constraints."""
    checks = {
        "blocks": constraints.block_violations,
        "transactions": constraints.transaction_violations,
    }
    table_checks = {
        f"{delivery}_{kind}": check
        for delivery in ("source", "late", "fork")
        for kind, check in checks.items()
    }
    violation_dfs = [
        check(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, check in table_checks.items()
    ]
    return reduce(DataFrame.union, violation_dfs)


def missing_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing block ranges that need to be backfilled."""
    return audits.missing_block_ranges(*read_delivery(spark, data_dir, "source"))


def unloadable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported transactions that an initial load would skip, with the reason for each."""
    return encode_identifiers(
        audits.unloadable_transactions(*read_delivery(spark, data_dir, "source"))
    )


def incomplete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks whose transaction totals do not reconcile with the block header."""
    return audits.incomplete_blocks(open_chain(spark, data_dir))


def missed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving rows that only a replay would load, and the checkpoint to replay from."""
    return audits.missed_late_rows(
        *read_delivery(spark, data_dir, "source"),
        *read_delivery(spark, data_dir, "late"),
    )


def nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sender's nonce sequence, which indicate missing or out-of-order transactions."""
    return encode_identifiers(audits.nonce_gaps(open_chain(spark, data_dir)))


def transaction_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported transactions with malformed or inconsistent fields."""
    return encode_identifiers(
        audits.transaction_field_audit(
            read_table(spark, data_dir, "source_transactions")
        )
    )


def _read_checkpoint(spark: SparkSession, data_dir: str) -> int:
    return get_checkpoint(read_table(spark, data_dir, "ingestion_meta"))
