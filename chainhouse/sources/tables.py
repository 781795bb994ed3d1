"""Partitioned Parquet tables with append and upsert support. Each table supports one writer at a time."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainhouse import schemas
from chainhouse.functions.numbers import floor_to_multiple
from chainhouse.sources.exports import conform_to_schema, empty_dataframe
from chainhouse.sources.folders import Folder, TemporaryFolder
from chainhouse.sources.scratch import COMPRESSION
from chainhouse.sources.spans import Span, in_spans

# Write options that enable delta encoding, which suits sorted integers.
DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}

# Readers ignore paths that start with an underscore.
_STAGING_DIR = "_staging"
_STAGED_MARKER = "_STAGED"
_APPLIED_MARKER = "_APPLIED"

# Compaction targets this file size, and runs when existing files are on average smaller by the tolerance factor.
TARGET_FILE_BYTES = 128 * 2**20
_UNDERSIZE_TOLERANCE = 4
# For partitions up to this size, a shuffle is cheaper than planning a separate scan.
_SMALL_FILE_BYTES = 256 * 2**10
# Number of partitions compacted per Spark job, raised to the number of cores if that is higher.
_SCANS_PER_JOB = 36


class Table:
    """A Parquet table partitioned by `partition_column`, which is computed by the `partition_value` expression.

    Files are sorted by `order`, so filters on those columns can skip most data using min/max statistics.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_column: str,
        partition_value: Column,
        order: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self._partition_column = partition_column
        self._partition_value = partition_value
        self._order = order
        self._write_options = {"compression": COMPRESSION, **(write_options or {})}

    def prepare(self) -> Self:
        """Create the table if it does not exist and complete any overwrite interrupted in a previous run."""
        self.folder.create()
        for name in (self.folder / _STAGING_DIR).names():
            staging_dir = self.folder / _STAGING_DIR / name
            if (staging_dir / _STAGED_MARKER).exists() and not (
                staging_dir / _APPLIED_MARKER
            ).exists():
                self._reindex(staging_dir)
                self._apply(staging_dir)
        return self

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table's current rows. If `partitions` is given, only their files are listed and read."""
        return self._scan(self.folder, partitions).selectExpr(*self.schema.names)

    def partitions(self) -> list[int]:
        """List the existing integer partition values, including those of truncated partitions."""
        values = (name.partition("=")[2] for name in self._partition_names(self.folder))
        return sorted(
            int(value) for value in values if value.removeprefix("-").isdigit()
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """List the distinct partition values of the rows in `df`."""
        return sorted(
            row[0] for row in df.select(self._partition_value).distinct().collect()
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value. Large partitions are split across tasks to give evenly sized files."""
        return (
            df.withColumn("_partition", self._partition_value)
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    def append(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append rows without modifying existing files. Disable `rebalance` if `df` is already partitioned to match."""
        self._write(df, self.folder, rebalance)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert new rows and overwrite existing rows with the same key. The key must determine the partition."""
        existing_df = self.read(self.partitions_of(df) if self.partitions() else [])
        if existing_df.join(df, list(key), "left_semi").isEmpty():
            self.append(df)
        else:
            self.replace(existing_df.join(df, list(key), "left_anti").unionByName(df))

    def replace(
        self, df: DataFrame, partitions: Iterable[int] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `partitions`.

        Spark's overwrite deletes a partition before moving the new files in, so a crash in between would lose data.
        Rows are therefore staged first, and `prepare` retries the overwrite from the staged copy. With `rebalance`
        disabled, the rows are written using the existing partitioning of `df`.
        """
        staging_dir = self._stage([df], partitions, rebalance)
        self._reindex(staging_dir)
        self._apply(staging_dir)
        staging_dir.remove()

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> list[int]:
        """Compact the integer partitions that have too many files for their size, and return their values.

        Every append creates small files that are only sorted individually. A partition that fits in one file is
        read and sorted by a single task. Larger partitions are range-partitioned into one task per output file.
        """
        compacted = self._merge_files(self.prepare().partitions(), target_file_bytes)
        # Tiny files are mostly footer overhead, so the first pass can overestimate the number of files needed.
        self._merge_files(compacted, target_file_bytes)
        return compacted

    def _merge_files(
        self, partitions: Iterable[int], target_file_bytes: int
    ) -> list[int]:
        fragmented_sizes = {}
        for partition in partitions:
            file_sizes = self._partition(self.folder, partition).data_file_sizes()
            if (
                len(file_sizes)
                > 1 + _UNDERSIZE_TOLERANCE * sum(file_sizes) // target_file_bytes
            ):
                fragmented_sizes[partition] = sum(file_sizes)

        if small_sizes := {
            partition: size
            for partition, size in fragmented_sizes.items()
            if size <= target_file_bytes
        }:
            self._rewrite(self._gathered(small_sizes))
        for partition, size in fragmented_sizes.items():
            if (n_files := math.ceil(size / target_file_bytes)) > 1:
                self._rewrite(
                    [
                        self.read([partition]).repartitionByRange(
                            n_files, *(self._order or self.schema.names)
                        )
                    ]
                )
        return list(fragmented_sizes)

    def _gathered(self, partition_sizes: Mapping[int, int]) -> Iterator[DataFrame]:
        """Read partitions in batches, keeping each partition in a single task. Only tiny partitions are shuffled."""
        if tiny_partitions := [
            partition
            for partition, size in partition_sizes.items()
            if size <= _SMALL_FILE_BYTES
        ]:
            yield self.read(tiny_partitions).repartition(self._partition_value)
        larger_partitions = [
            partition
            for partition, size in partition_sizes.items()
            if size > _SMALL_FILE_BYTES
        ]
        batch_size = max(
            _SCANS_PER_JOB, self.folder.spark.sparkContext.defaultParallelism
        )
        # Spark runs a union of only single-partition inputs as one task. Adding a zero-partition input prevents this.
        empty_df = self.folder.spark.range(0).select(
            *(F.lit(None).alias(name) for name in self.schema.names)
        )
        for start in range(0, len(larger_partitions), batch_size):
            scans = (
                self.read([partition]).coalesce(1)
                for partition in larger_partitions[start : start + batch_size]
            )
            yield reduce(
                DataFrame.union, scans, conform_to_schema(empty_df, self.schema)
            )

    def _rewrite(self, batches: Iterable[DataFrame]) -> None:
        """Rewrite partitions with a new file layout. The rows are unchanged, so any index remains valid."""
        staging_dir = self._stage(batches, (), rebalance=False)
        self._apply(staging_dir)
        staging_dir.remove()

    def _stage(
        self, batches: Iterable[DataFrame], partitions: Iterable[int], rebalance: bool
    ) -> TemporaryFolder:
        staging_dir = TemporaryFolder(self.folder / _STAGING_DIR)
        try:
            for batch_df in batches:
                self._write(batch_df, staging_dir, rebalance)
        except Exception:
            staging_dir.remove()
            raise
        for partition in partitions:
            if self._partition(self.folder, partition).exists():
                self._partition(staging_dir, partition).create()
        staging_dir.mark(_STAGED_MARKER)
        return staging_dir

    def _reindex(self, staging_dir: Folder) -> None:
        """Hook for indexed tables to index the staged rows before they are applied."""

    def _apply(self, staging_dir: Folder) -> None:
        staged_df = self._scan(staging_dir)
        self._writer(staged_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder.path)
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for name in self._partition_names(staging_dir):
            if (staging_dir / name).is_empty():
                staged_df.drop(self._partition_column).limit(0).write.mode(
                    "overwrite"
                ).parquet((self.folder / name).path)
        staging_dir.mark(_APPLIED_MARKER)

    def _scan(
        self, folder: Folder, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        partition_fields = (
            []
            if self._partition_column in self.schema.names
            else schemas.long_fields(self._partition_column)
        )
        schema = StructType([*self.schema, *partition_fields])
        if partitions is None:
            return folder.spark.read.schema(schema).parquet(folder.path)
        partition_dirs = (
            self._partition(folder, partition) for partition in partitions
        )
        paths = [
            partition_dir.path
            for partition_dir in partition_dirs
            if partition_dir.exists()
        ]
        if not paths:
            return empty_dataframe(folder.spark, schema)
        return (
            folder.spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*paths)
        )

    def _partition(self, folder: Folder, partition: int) -> Folder:
        return folder / f"{self._partition_column}={partition}"

    def _write(self, df: DataFrame, folder: Folder, rebalance: bool = True) -> None:
        output_df = conform_to_schema(df, self.schema).withColumn(
            self._partition_column, self._partition_value
        )
        if rebalance:
            # Split large partitions across tasks to produce evenly sized files.
            output_df = output_df.hint("rebalance", self._partition_column)
        self._writer(output_df).mode("append").parquet(folder.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(self._partition_column, *self._order)
        return sorted_df.write.options(**self._write_options).partitionBy(
            self._partition_column
        )

    def _partition_names(self, folder: Folder) -> list[str]:
        return [
            name
            for name in folder.names()
            if name.startswith(f"{self._partition_column}=")
        ]


class RangePartitionedTable(Table):
    """A table range-partitioned on a numeric column, which is also the default sort key."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        range_column: str = "block_number",
        width: int = schemas.RANGE_BLOCKS,
        order: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ):
        self._number = F.col(range_column)
        self._width = width
        super().__init__(
            folder,
            schema,
            "range_start",
            floor_to_multiple(self._number, width),
            order or [range_column],
            write_options,
        )

    def between(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Read the rows from `first` to `last`, inclusive."""
        return self.within([(first, last)])

    def within(
        self, spans: Sequence[Span], candidate_partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the rows in `spans`, scanning only overlapping partitions, optionally limited to the candidates."""
        df = self._scan(
            self.folder, self.partitions_within(spans, candidate_partitions)
        )
        return df.where(in_spans(self._number, spans)).drop(self._partition_column)

    def partitions_within(
        self, spans: Sequence[Span], candidate_partitions: Iterable[int] | None = None
    ) -> list[int]:
        """List the candidate partitions (by default, all existing ones) that overlap any of the spans."""

        def overlaps(start: int, first: int | None, last: int | None) -> bool:
            return (first is None or first < start + self._width) and (
                last is None or start <= last
            )

        range_starts = (
            self.partitions() if candidate_partitions is None else candidate_partitions
        )
        return [
            start
            for start in range_starts
            if any(overlaps(start, *span) for span in spans)
        ]

    def append_unseen(
        self, df: DataFrame, key: Sequence[str], spans: Sequence[Span]
    ) -> None:
        """Append rows with new keys. Only `spans` are checked, so they must cover `df`, which must be unique by key."""
        self.append(df.join(self.within(spans), list(key), "left_anti"))
