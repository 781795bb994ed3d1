"""Append-only streams: transactions joined to their blocks, and alerts for watchlist addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chainhouse import schemas
from chainhouse.operators.joins import skew_join
from chainhouse.sources.chain import Chain
from chainhouse.sources.spans import Span
from chainhouse.sources.tables import RangePartitionedTable
from chainhouse.streaming.feed import HEADERS_SCHEMA, Feed

_MATCH_COLUMNS = ["transaction_hash", *schemas.POSITION]
MATCHES_SCHEMA = StructType(
    [
        *schemas.select_fields(schemas.TX, *_MATCH_COLUMNS, "block_timestamp"),
        schemas.BLOCKS["base_fee_per_gas"],
    ]
)

_ALERT_COLUMNS = [
    "address",
    "transaction_hash",
    "direction",
    "counterparty",
    "block_number",
    "value_string",
    "success",
]
ALERTS_SCHEMA = schemas.select_fields(schemas.ADDRESS_TX, *_ALERT_COLUMNS)


def stream_block_matches(feed: Feed) -> DataFrame:
    """Append each transaction to `matches` with its block's timestamp and base fee, once both have arrived."""
    matches_table = RangePartitionedTable(
        feed.folder / "matches", MATCHES_SCHEMA
    ).prepare()

    def process_batch(chain: Chain, spans: Sequence[Span], _batch_id: int) -> None:
        headers_df = chain.blocks(*HEADERS_SCHEMA.names).withColumnRenamed(
            "timestamp", "block_timestamp"
        )
        joined_df = skew_join(
            chain.with_strays().transactions(*_MATCH_COLUMNS),
            headers_df,
            "block_number",
        )
        matches_table.append_unseen(joined_df, ["transaction_hash"], spans)

    feed.for_each_chain(_MATCH_COLUMNS, process_batch)
    return matches_table.read()


def follow_watchlist(feed: Feed, watchlist: DataFrame) -> DataFrame:
    """Append a row to `alerts` whenever an `address` on the watchlist sends or receives a transaction."""
    alerts_table = RangePartitionedTable(
        feed.folder / "alerts", ALERTS_SCHEMA
    ).prepare()

    def process_batch(chain: Chain, spans: Sequence[Span], _batch_id: int) -> None:
        alerts_table.append_unseen(
            chain.ledger(*_ALERT_COLUMNS, address=watchlist),
            ["transaction_hash", "direction"],
            spans,
        )

    feed.for_each_chain(["from_address", *_ALERT_COLUMNS], process_batch)
    return alerts_table.read()
