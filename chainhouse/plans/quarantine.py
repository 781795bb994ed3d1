"""Load a batch's valid transactions and quarantine the invalid ones, instead of rejecting the whole batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chainhouse import schemas
from chainhouse.functions.identifiers import has_invalid_length, recipient
from chainhouse.operators.constraints import has_any_null
from chainhouse.operators.joins import skew_join
from chainhouse.operators.shortlists import duplicate_hash_filter, shortlist
from chainhouse.plans.merges import known_hashes, store_entries
from chainhouse.sources.exports import conform_to_schema
from chainhouse.sources.scratch import materialize, materialized
from chainhouse.sources.spans import Span
from chainhouse.sources.tables import Table
from chainhouse.sources.warehouse import Warehouse

QUARANTINE_SCHEMA = StructType(
    [
        *schemas.TRANSACTIONS,
        *schemas.long_fields("copies"),
        StructField("verdict", StringType()),
    ]
)


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of quarantined rows, stored as received with their verdict and occurrence count."""
    return Table(
        warehouse.folder / "quarantine",
        QUARANTINE_SCHEMA,
        "verdict",
        F.col("verdict"),
        schemas.POSITION,
    )


def quarantine_transactions(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Store the accepted rows, quarantine the invalid ones and return the verdict for each distinct row.

    The first matching verdict applies: `missing_required`, `bad_length`, `unknown_block`,
    `already_stored`, `position_taken`, `batch_conflict` with another row that passed those checks, or `accepted`.
    Validation joins use only the keys. Full rows are shuffled only to count duplicates and to join the verdicts back.
    """
    warehouse.prepare()
    incoming = conform_to_schema(transactions, schemas.TRANSACTIONS)
    spans = warehouse.spans_of(incoming)
    counted = incoming.groupBy(*incoming.columns).agg(F.count("*").alias("copies"))
    with (
        materialized(
            counted.withColumn("row_id", F.monotonically_increasing_id())
        ) as distinct_rows,
        known_hashes(warehouse.tx, distinct_rows) as existing_hashes,
        materialized(
            _validate_rows(
                distinct_rows,
                warehouse.blocks.within(spans),
                warehouse.tx.within(spans),
                existing_hashes,
            )
        ) as check_results,
    ):
        verdicts = materialize(_resolve_conflicts(check_results))
        with materialized(
            distinct_rows.join(
                verdicts.select("row_id", "block_timestamp", "verdict"), "row_id"
            )
        ) as validated:
            _write_validated_rows(warehouse, validated, spans)
    return verdicts.select("transaction_hash", *schemas.POSITION, "verdict", "copies")


def _write_validated_rows(
    warehouse: Warehouse, validated: DataFrame, spans: Sequence[Span]
) -> None:
    quarantine = quarantine_table(warehouse).prepare()
    rejected = validated.where(
        ~F.col("verdict").isin("accepted", "already_stored")
    ).select(*QUARANTINE_SCHEMA.names)
    quarantined = quarantine.read()
    key = F.xxhash64(*schemas.CHAIN_ORDER)
    with shortlist(key, quarantined.select(key).distinct()) as quarantined_filter:
        quarantine.append(
            quarantined_filter.apply(rejected, lambda df: df.subtract(quarantined))
        )

    # Write `tx` last: once a row is in it, a rerun treats that row as fully loaded.
    accepted = validated.where(F.col("verdict") == "accepted").withColumn(
        "to_address", recipient()
    )
    with duplicate_hash_filter(accepted) as duplicate_filter:
        store_entries(warehouse, accepted, spans, duplicate_filter)
    warehouse.tx.append(accepted)


def _validate_rows(
    distinct_rows: DataFrame,
    blocks: DataFrame,
    existing_tx: DataFrame,
    existing_hashes: DataFrame,
) -> DataFrame:
    """Run row-level checks and checks against the warehouse. Rows that pass have a null verdict."""
    match_flag = F.lit(True)
    block_times = blocks.select(
        "block_number",
        F.col("timestamp").alias("block_timestamp"),
        match_flag.alias("has_block"),
    )
    existing_positions = (
        skew_join(existing_tx, distinct_rows, schemas.POSITION, "left_semi")
        .select(*schemas.POSITION)
        .distinct()
    )
    is_incomplete = has_any_null(schemas.required_columns(schemas.TRANSACTIONS))
    row_verdict = F.when(is_incomplete, "missing_required").when(
        has_invalid_length(), "bad_length"
    )
    warehouse_verdict = (
        F.when(F.isnull("has_block"), "unknown_block")
        .when(F.col("is_known"), "already_stored")
        .when(F.col("is_occupied"), "position_taken")
    )
    return (
        distinct_rows.select(
            "row_id", *schemas.CHAIN_ORDER, "copies", row_verdict.alias("flaw")
        )
        .transform(skew_join, block_times, "block_number", "left")
        .transform(
            skew_join,
            existing_hashes.select("transaction_hash", match_flag.alias("is_known")),
            "transaction_hash",
            "left",
        )
        .transform(
            skew_join,
            existing_positions.withColumn("is_occupied", match_flag),
            schemas.POSITION,
            "left",
        )
        .select(
            "row_id",
            *schemas.CHAIN_ORDER,
            "block_timestamp",
            "copies",
            F.coalesce("flaw", warehouse_verdict).alias("verdict"),
        )
    )


def _resolve_conflicts(check_results: DataFrame) -> DataFrame:
    """Accept each row that passed validation if both its hash and its position are unique among those rows.

    Results are joined back on `row_id`, because hash and position can be heavily skewed join keys.
    """
    passed = check_results.where(F.isnull("verdict"))

    def find_unique_row_ids(key: list[str]) -> DataFrame:
        groups = passed.groupBy(*key).agg(
            F.count("*").alias("rows"), F.min("row_id").alias("row_id")
        )
        return groups.where(F.col("rows") == 1).select("row_id")

    unique_ids = find_unique_row_ids(["transaction_hash"]).join(
        find_unique_row_ids(schemas.POSITION), "row_id"
    )
    return check_results.join(
        unique_ids.withColumn("outcome", F.lit("accepted")), "row_id", "left"
    ).withColumn("verdict", F.coalesce("verdict", "outcome", F.lit("batch_conflict")))
