"""Tables with timestamp and hash indexes for partition pruning.

Indexes are updated before the data is written. An interrupted write can therefore leave false positives, which
cost an unnecessary read, but never false negatives.
"""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainhouse import schemas
from chainhouse.functions.times import DAY
from chainhouse.sources.folders import Folder
from chainhouse.sources.tables import (
    DELTA_ENCODING,
    TARGET_FILE_BYTES,
    RangePartitionedTable,
    Table,
)

_INDEXED_MARKER = "_INDEXED"
# Folder of empty marker files named "<partition>_<first day>_<last day>". Most writes reuse an existing name.
_DAY_INDEX_NAME = "_days"


class TimeIndexedTable(RangePartitionedTable):
    """A block or transaction table indexed by the earliest and latest day written to each partition.

    Timestamps are not monotonic and a transaction's `block_timestamp` can be stale, so each table has its own index.
    """

    def prepare(self) -> Self:
        """Prepare the table and backfill the index if the table was written without one."""
        super().prepare()
        if not (self.folder / _INDEXED_MARKER).exists():
            if self.partitions():
                self._index(self.read())
            self.folder.mark(_INDEXED_MARKER)
        return self

    def append(
        self,
        df: DataFrame,
        index_df: DataFrame | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Append rows. Pass their hashes, block numbers and timestamps as `index_df` to avoid computing `df` twice."""
        self._index(df if index_df is None else index_df)
        super().append(df, rebalance=rebalance)

    def partitions_during(self, start_ts: int | None, end_ts: int | None) -> list[int]:
        """Return the partitions that may have rows in an inclusive range of epoch seconds. None means unbounded."""
        if not (self.folder / _INDEXED_MARKER).exists():
            return self.partitions()
        matching_partitions = set()
        for name in (self.folder / _DAY_INDEX_NAME).names():
            partition, first_day, last_day = map(int, name.split("_"))
            if (start_ts is None or start_ts // DAY <= last_day) and (
                end_ts is None or first_day <= end_ts // DAY
            ):
                matching_partitions.add(partition)
        return sorted(matching_partitions)

    def _reindex(self, staging_folder: Folder) -> None:
        self._index(self._scan(staging_folder))

    def _index(self, df: DataFrame) -> None:
        ts_col = "timestamp" if "timestamp" in self.schema.names else "block_timestamp"
        bounds_df = (
            df.dropna(subset=ts_col)
            .groupBy(self._partition_value)
            .agg(F.min(ts_col), F.max(ts_col))
        )
        for partition, min_ts, max_ts in bounds_df.collect():
            (self.folder / _DAY_INDEX_NAME).mark(
                f"{partition}_{min_ts // DAY}_{max_ts // DAY}"
            )


class TransactionTable(TimeIndexedTable):
    """A transaction table indexed by a 64-bit fingerprint of each hash, stored in the sibling table `<name>_hashes`.

    Sorted and delta-encoded, the fingerprints are a fifth of the size of the hashes. They are wide enough that
    even a batch of millions of new hashes is unlikely to produce a false positive for any partition.
    """

    @cached_property
    def fingerprints(self) -> Table:
        """The fingerprint index, with the same partitioning as the transactions."""
        folder = Folder(self.folder.spark, f"{self.folder.path}_hashes")
        schema = StructType(schemas.long_fields("fingerprint", "range_start"))
        return Table(
            folder,
            schema,
            "range_start",
            F.col("range_start"),
            ["fingerprint"],
            DELTA_ENCODING,
        )

    def prepare(self) -> Self:
        self.fingerprints.prepare()
        return super().prepare()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> list[int]:
        self.fingerprints.compact(file_bytes)
        return super().compact(file_bytes)

    def _reindex(self, staging_folder: Folder) -> None:
        """Update the day index for all staged rows and append any fingerprints that are not yet indexed."""
        staged_df = self._scan(staging_folder)
        super()._index(staged_df)
        existing_df = self.fingerprints.read(self.partitions_of(staged_df))
        self.fingerprints.append(
            self._fingerprints_of(staged_df).join(
                existing_df, existing_df.columns, "left_anti"
            )
        )

    def _index(self, df: DataFrame) -> None:
        super()._index(df)
        self.fingerprints.append(self._fingerprints_of(df))

    def _fingerprints_of(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset="transaction_hash").select(
            fingerprint(), self._partition_value.alias("range_start")
        )


def fingerprint() -> Column:
    """Return the 64-bit fingerprint of the `transaction_hash` column."""
    return F.xxhash64("transaction_hash").alias("fingerprint")
