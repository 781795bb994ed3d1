"""Transactions as JSON Lines with binary columns encoded as `0x` hex, for tools that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from chainhouse import schemas
from chainhouse.operators.display import encode_identifiers
from chainhouse.sources.chain import Chain

_COLUMNS = [
    "transaction_hash",
    *schemas.POSITION,
    "from_address",
    "to_address",
    "input",
    "block_timestamp",
]
_FILE_SCHEMA = """
    transaction_hash_hex string, block_number long, transaction_index long, from_address_hex string,
    to_address_hex string, input_hex string, block_timestamp long
"""


def write_hex_files(chain: Chain, path: str) -> None:
    """Export the chain's transactions to `path`, which must not already exist."""
    encode_identifiers(chain.transactions(*_COLUMNS), prefix="0x").write.json(
        path, ignoreNullFields=False
    )


def read_hex_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by `write_hex_files`, failing on any malformed record."""
    return spark.read.json(path, schema=_FILE_SCHEMA, mode="FAILFAST")
