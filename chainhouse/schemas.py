"""Schemas and keys for the source, warehouse and request tables. Non-nullable fields are required."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BLOCKS = StructType(
    [
        StructField("block_number", LongType(), nullable=False),
        StructField("block_hash", BinaryType(), nullable=False),
        StructField("author", BinaryType()),
        StructField("gas_used", LongType()),
        StructField("extra_data", BinaryType()),
        StructField("timestamp", LongType()),
        StructField("base_fee_per_gas", LongType()),
        StructField("chain_id", LongType()),
    ]
)

# Source transaction schema. The block timestamp is joined in at load time.
TRANSACTIONS = StructType(
    [
        StructField("transaction_hash", BinaryType(), nullable=False),
        StructField("block_number", LongType(), nullable=False),
        StructField("transaction_index", LongType(), nullable=False),
        StructField("nonce", LongType()),
        StructField("from_address", BinaryType(), nullable=False),
        StructField("to_address", BinaryType()),
        StructField("value_string", StringType()),
        StructField("value_f64", DoubleType()),
        StructField("input", BinaryType()),
        StructField("gas_limit", LongType()),
        StructField("gas_used", LongType()),
        StructField("gas_price", LongType()),
        StructField("transaction_type", LongType()),
        StructField("max_priority_fee_per_gas", LongType()),
        StructField("max_fee_per_gas", LongType()),
        StructField("success", BooleanType()),
        StructField("n_input_bytes", LongType()),
        StructField("n_input_zero_bytes", LongType()),
        StructField("n_input_nonzero_bytes", LongType()),
        StructField("chain_id", LongType()),
    ]
)

TRANSACTIONS_WITH_HEX_VALUE = StructType(
    [*TRANSACTIONS, StructField("value_binary_hex", StringType())]
)

TX = StructType([*TRANSACTIONS, StructField("block_timestamp", LongType())])

ADDRESS_TX = StructType(
    [
        StructField("address", BinaryType(), nullable=False),
        StructField("transaction_hash", BinaryType(), nullable=False),
        StructField("block_number", LongType(), nullable=False),
        StructField("transaction_index", LongType(), nullable=False),
        StructField("direction", ShortType(), nullable=False),
        StructField("counterparty", BinaryType()),
        StructField("value_string", StringType()),
        StructField("value_f64", DoubleType()),
        StructField("success", BooleanType()),
        StructField("block_timestamp", LongType()),
        StructField("chain_id", LongType()),
    ]
)

INGESTION_META = StructType(
    [
        StructField("pipeline_name", StringType(), nullable=False),
        StructField("last_ingested_block", LongType(), nullable=False),
        StructField("updated_at", TimestampType(), nullable=False),
    ]
)

SEARCH_TERMS = StructType(
    [
        StructField("term_id", LongType(), nullable=False),
        StructField("term", StringType()),
        StructField("page", StringType()),
    ]
)

DATE_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), nullable=False),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("max_rows", IntegerType()),
    ]
)

GAS_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), nullable=False),
        StructField("timeframe", StringType()),
        StructField("asked_at", TimestampType()),
        StructField("custom_start", TimestampType()),
        StructField("custom_end", TimestampType()),
    ]
)

WATCHLIST = StructType(
    [
        StructField("watch_id", LongType(), nullable=False),
        StructField("address", BinaryType()),
    ]
)

POSITION = ["block_number", "transaction_index"]
CHAIN_ORDER = [*POSITION, "transaction_hash"]
LEDGER_KEY = ["address", *CHAIN_ORDER, "direction"]

# Values of the ledger's direction column.
SENT = 0
RECEIVED = 1

HASH_BYTES = 32
ADDRESS_BYTES = 20

# Default number of blocks per storage partition, index range or load plan row.
RANGE_BLOCKS = 50_000


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns."""
    return [field.name for field in schema if not field.nullable]


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def long_fields(*names: str) -> list[StructField]:
    """Return a nullable `LongType` field for each name."""
    return [StructField(name, LongType()) for name in names]
