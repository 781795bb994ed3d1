"""A common read interface for the served chain, backed by either a warehouse or a raw export.

Jobs request only the columns and keys they need from a `Chain`. On a raw export this keeps the
deduplication shuffle small; on a warehouse it is a plain pruned scan.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.functions.identifiers import decode_key, normalize, recipient
from chainhouse.functions.numbers import floor_to_multiple
from chainhouse.functions.times import local_date
from chainhouse.operators.joins import skew_join
from chainhouse.operators.serving import (
    address_ledger,
    enrich_transactions_bulk,
    enrich_transactions,
    filter_block_range,
    filter_time_range,
)
from chainhouse.operators.shortlists import duplicate_hash_filter
from chainhouse.sources.exports import read_delivery
from chainhouse.sources.indexed import TimeIndexedTable
from chainhouse.sources.spans import Span, in_spans, spans_of
from chainhouse.sources.tables import RangePartitionedTable
from chainhouse.sources.warehouse import Warehouse

# A single key (int, bytes or hex string), a list of ints or bytes, a DataFrame with the key column, or None for all.
Keys = int | bytes | str | list | DataFrame | None

_MAX_PUSHDOWN_KEYS = 100
_KEY_BYTES = {"transaction_hash": schemas.HASH_BYTES, "address": schemas.ADDRESS_BYTES}


class Chain(ABC):
    """A deduplicated view of the served blocks, transactions and ledger entries.

    Read methods take column names (all columns by default) and key filters: `transactions("nonce",
    block_number=42)`. Literal keys are pushed down to the scan; a DataFrame of keys becomes a semi-join.
    """

    @abstractmethod
    def blocks(self, *columns: str, **keys: Keys) -> DataFrame:
        """Read block headers."""

    @abstractmethod
    def transactions(self, *columns: str, **keys: Keys) -> DataFrame:
        """Read transactions with their block timestamp. `to_address` is null if there is no recipient."""

    @abstractmethod
    def ledger(self, *columns: str, **keys: Keys) -> DataFrame:
        """Read ledger entries: one for each transaction's sender and one for its recipient, if any."""

    @abstractmethod
    def entry_counts(self, addresses: Keys = None) -> DataFrame:
        """Count ledger `entries` by `address` and `block_number`. A pair's count may be split across rows."""

    @abstractmethod
    def between(self, first: int | None = None, last: int | None = None) -> "Chain":
        """Restrict the chain to an inclusive block range."""

    @abstractmethod
    def during(self, start_ts: int | None, end_ts: int | None) -> "Chain":
        """Restrict the chain to rows whose own timestamp is in an inclusive range, pruning blocks far outside it."""

    @abstractmethod
    def last_blocks(self, count: int) -> "Chain":
        """Restrict the chain to a trailing range that includes its last `count` blocks."""

    @abstractmethod
    def last_transactions(self, count: int) -> "Chain":
        """Restrict the chain to a trailing range that includes its last `count` transactions."""

    def with_strays(self) -> "Chain":
        """Allow orphan transactions (those with no served block), saving a join if the caller joins blocks anyway."""
        return self

    def without_strays(self, df: DataFrame) -> DataFrame:
        """Filter rows read via `with_strays`, or their aggregates, to those whose `block_number` is served."""
        return df

    @abstractmethod
    def deriving(self, **columns: Column) -> "Chain":
        """Add derived transaction columns, computed from the source columns at scan time."""

    @contextmanager
    def whole_transactions(self) -> Iterator[DataFrame]:
        """Yield all of `transactions()`, optimized for a bulk copy and valid only inside the `with` block."""
        yield self.transactions()

    def timed_transactions(self, *columns: str) -> DataFrame:
        """Read `block_timestamp` and the given columns for transactions with a non-null timestamp."""
        return self.transactions("block_timestamp", *columns).where(
            F.col("block_timestamp").isNotNull()
        )

    def dated_transactions(self, *columns: str) -> DataFrame:
        """Read `local_date` and the given columns for transactions with a non-null timestamp.

        An out-of-range timestamp, such as one in milliseconds, produces a null date.
        """
        date_col = local_date(F.col("block_timestamp")).alias("local_date")
        return self.timed_transactions(*columns).select(date_col, *columns)


@dataclass(frozen=True, eq=False)
class ExportedChain(Chain):
    """The data an initial load would serve from an export: blocks above 0 and their transactions.

    Within one export, rows with the same block number or hash are exact duplicates. Deliveries that may
    contain conflicting rows must go through a load, which resolves the conflicts.
    """

    block_rows: DataFrame
    transaction_rows: DataFrame
    # True if the blocks are a subset of the export, so it is worth computing their spans to prune the scan.
    has_few_blocks: bool = False
    keeps_strays: bool = False

    def blocks(self, *columns: str, **keys: Keys) -> DataFrame:
        columns = columns or schemas.BLOCKS.names
        return _deduplicate_and_filter(
            self._served_block_rows(), ["block_number", *columns], keys
        ).select(*columns)

    def transactions(self, *columns: str, **keys: Keys) -> DataFrame:
        return self._served(
            self._conformed_rows,
            ["transaction_hash"],
            columns or schemas.TX.names,
            keys,
        )

    @contextmanager
    def whole_transactions(self) -> Iterator[DataFrame]:
        df = self._conformed_rows.select(*schemas.TRANSACTIONS.names)
        with duplicate_hash_filter(df) as duplicate_filter:
            deduplicated_df = duplicate_filter.apply(
                df, lambda duplicates_df: duplicates_df.distinct()
            )
            yield enrich_transactions_bulk(
                deduplicated_df, self.blocks("block_number", "timestamp")
            )

    def ledger(self, *columns: str, **keys: Keys) -> DataFrame:
        columns = columns or schemas.ADDRESS_TX.names
        if any(key is not None for key in keys.values()):
            entries_df = address_ledger(self._conformed_rows)
            return self._served(
                entries_df, ["transaction_hash", "direction"], columns, keys
            )
        # With no key filter, deduplicating before each transaction expands into two entries shuffles less data.
        tx_columns = [name for name in columns if name in schemas.TX.names]
        return address_ledger(
            self.transactions("from_address", "to_address", *tx_columns)
        ).select(*columns)

    def entry_counts(self, addresses: Keys = None) -> DataFrame:
        entries_df = self.with_strays().ledger(
            "address", "block_number", address=addresses
        )
        return self.without_strays(
            entries_df.groupBy(*entries_df.columns).agg(F.count("*").alias("entries"))
        )

    def between(self, first: int | None = None, last: int | None = None) -> Chain:
        return replace(
            self,
            block_rows=filter_block_range(self.block_rows, first, last),
            transaction_rows=filter_block_range(self.transaction_rows, first, last),
        )

    def during(self, start_ts: int | None, end_ts: int | None) -> Chain:
        if start_ts is None and end_ts is None:
            return self
        return replace(
            self,
            block_rows=filter_time_range(self.block_rows, start_ts, end_ts),
            has_few_blocks=True,
        )

    def last_blocks(self, count: int) -> Chain:
        return self

    def last_transactions(self, count: int) -> Chain:
        blocks_df = self._served(self.transaction_rows, [], ["block_number"], {})
        return self.between(
            blocks_df.orderBy(F.desc("block_number"))
            .limit(count)
            .agg(F.min("block_number"))
            .first()[0]
        )

    def with_strays(self) -> Chain:
        return replace(self, keeps_strays=True)

    def without_strays(self, df: DataFrame) -> DataFrame:
        return skew_join(df, self._served_block_rows(), "block_number", "left_semi")

    def deriving(self, **columns: Column) -> Chain:
        return replace(
            self,
            transaction_rows=self._conformed_rows.withColumns(columns),
            has_few_blocks=False,
        )

    @cached_property
    def _conformed_rows(self) -> DataFrame:
        df = self.transaction_rows
        if self.has_few_blocks:
            df = df.where(in_spans(F.col("block_number"), spans_of(self.block_rows)))
        return df.withColumn("to_address", recipient())

    def _served_block_rows(self) -> DataFrame:
        return filter_block_range(self.block_rows, first=1)

    def _served(
        self,
        df: DataFrame,
        dedup_columns: Sequence[str],
        columns: Sequence[str],
        keys: Mapping[str, Keys],
    ) -> DataFrame:
        source_columns = [name for name in columns if name != "block_timestamp"]
        df = _deduplicate_and_filter(
            df, [*dedup_columns, "block_number", *source_columns], keys
        )
        if "block_timestamp" in columns:
            df = enrich_transactions(df, self.blocks("block_number", "timestamp"))
        elif not self.keeps_strays:
            df = self.without_strays(df)
        return df.select(*columns)


@dataclass(frozen=True, eq=False)
class StoredChain(Chain):
    """A warehouse's serving tables, optionally restricted to a block range and a time range in epoch seconds."""

    warehouse: Warehouse
    numbers: Span = (None, None)
    times: Span = (None, None)
    derived: Mapping[str, Column] = field(default_factory=dict)

    def blocks(self, *columns: str, **keys: Keys) -> DataFrame:
        return self._read(self.warehouse.blocks, keys).select(
            *(columns or schemas.BLOCKS.names)
        )

    def transactions(self, *columns: str, **keys: Keys) -> DataFrame:
        df = self._read(self.warehouse.tx, keys).withColumns(dict(self.derived))
        return df.select(*(columns or schemas.TX.names))

    def ledger(self, *columns: str, **keys: Keys) -> DataFrame:
        return self._read(self.warehouse.address_tx, keys).select(
            *(columns or schemas.ADDRESS_TX.names)
        )

    def entry_counts(self, addresses: Keys = None) -> DataFrame:
        return self.ledger("address", "block_number", address=addresses).withColumn(
            "entries", F.lit(1)
        )

    def between(self, first: int | None = None, last: int | None = None) -> Chain:
        return replace(self, numbers=_intersect_spans(self.numbers, (first, last)))

    def during(self, start_ts: int | None, end_ts: int | None) -> Chain:
        return replace(self, times=_intersect_spans(self.times, (start_ts, end_ts)))

    def last_blocks(self, count: int) -> Chain:
        return self._end_holding(self.warehouse.blocks, count)

    def last_transactions(self, count: int) -> Chain:
        return self._end_holding(self.warehouse.tx, count)

    def deriving(self, **columns: Column) -> Chain:
        return replace(self, derived={**self.derived, **columns})

    def _end_holding(self, table: RangePartitionedTable, count: int) -> Chain:
        """Restrict the chain to the latest partitions, doubling their number until they contain `count` rows."""
        partition_starts = table.partitions_within([self.numbers])
        num_partitions = 1
        while num_partitions < len(partition_starts):
            tail = self.between(partition_starts[-num_partitions])
            if tail._read(table, {}).limit(count).count() == count:
                return tail
            num_partitions *= 2
        return self

    def _read(
        self, table: RangePartitionedTable, keys: Mapping[str, Keys]
    ) -> DataFrame:
        """Read a table, pruning partitions by block number and time, and Parquet pages by the other keys."""
        partitions = self._partitions_of(keys.get("block_number"))
        if isinstance(table, TimeIndexedTable) and self.times != (None, None):
            time_partitions = table.partitions_during(*self.times)
            partitions = (
                time_partitions
                if partitions is None
                else sorted({*partitions} & {*time_partitions})
            )
        key_filters = {
            column: _collect_keys_if_small(values, column)
            for column, values in keys.items()
        }
        return _filter_by_keys(
            filter_time_range(table.within([self.numbers], partitions), *self.times),
            key_filters,
        )

    def _partitions_of(self, block_numbers: Keys) -> list[int] | None:
        if block_numbers is None:
            return None
        width = self.warehouse.range_blocks
        if isinstance(block_numbers, DataFrame):
            blocks = self.warehouse.blocks
            return blocks.partitions_of(
                block_numbers.where(
                    floor_to_multiple(F.col("block_number"), width).isin(
                        blocks.partitions()
                    )
                )
            )
        number_list = (
            block_numbers if isinstance(block_numbers, list) else [block_numbers]
        )
        return sorted(
            {number - number % width for number in number_list if number is not None}
        )


def open_chain(spark: SparkSession, path: str) -> Chain:
    """Open the warehouse at `path`, falling back to the source delivery of a data folder."""
    if Warehouse.exists(spark, path):
        return StoredChain(Warehouse(spark, path))
    return ExportedChain(*read_delivery(spark, path, "source"))


def _intersect_spans(*spans: Span) -> Span:
    lower_bounds, upper_bounds = (
        [bound for bound in bounds if bound is not None] for bounds in zip(*spans)
    )
    return max(lower_bounds, default=None), min(upper_bounds, default=None)


def _filter_by_keys(df: DataFrame, keys: Mapping[str, Keys]) -> DataFrame:
    for column, values in keys.items():
        if isinstance(values, DataFrame):
            df = skew_join(df, values, column, "left_semi")
        elif isinstance(values, list):
            df = df.where(F.col(column).isin(values))
        elif isinstance(values, str):
            df = df.where(
                F.col(column)
                == decode_key(normalize(F.lit(values)), _KEY_BYTES[column])
            )
        elif values is not None:
            df = df.where(F.col(column) == F.lit(values))
    return df


def _collect_keys_if_small(values: Keys, column: str) -> Keys:
    """Collect a small DataFrame of keys to a list. Unlike a join, that can use Parquet statistics and Bloom filters."""
    if not isinstance(values, DataFrame):
        return values
    head = values.select(column).dropna().take(_MAX_PUSHDOWN_KEYS + 1)
    return [row[0] for row in head] if len(head) <= _MAX_PUSHDOWN_KEYS else values


def _deduplicate_and_filter(
    df: DataFrame, columns: Sequence[str], keys: Mapping[str, Keys]
) -> DataFrame:
    """Deduplicate before filtering by key, so that heavily duplicated rows do not skew a join.

    Spark still applies the key filter first when it needs no shuffle, as with literals or a small DataFrame of keys.
    """
    return _filter_by_keys(
        df.select(*dict.fromkeys([*columns, *keys])).distinct(), keys
    )
