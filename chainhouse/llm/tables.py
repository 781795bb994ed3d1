"""Helpers to read corpus tables, materialize intermediate results, and join to lookup tables of unknown size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.functions.numbers import or_zero
from chainhouse.llm.bloom import BloomFilter
from chainhouse.llm.columns import row_key
from chainhouse.operators.joins import skew_join
from chainhouse.sources.scratch import materialize, materialize_measured

BROADCAST_BYTES = 32 * 2**20
BYTES_PER_FIELD = 32

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from the data directory: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each write in the block finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared directory, clean up their shuffle files, and read them back."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a wide or large DataFrame to a lookup table with a flat schema, which is materialized and sized first.

    A lookup table of up to `BROADCAST_BYTES` is broadcast to avoid shuffling `rows`. Otherwise both sides are
    shuffled and hot keys are split. In that case, an inner join shuffles only the rows that pass a Bloom filter.
    """
    lengths = [
        or_zero(F.octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        lengths, F.lit(BYTES_PER_FIELD * len(lookup_df.columns)).cast("long")
    )
    with releasing_shuffles(lookup_df.sparkSession):
        lookup_df, size_bytes = materialize_measured(lookup_df, F.sum(row_bytes))
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), on, how)
    return skew_join(
        (
            BloomFilter.of(lookup_df, on).possible_members(rows)
            if how == "inner"
            else rows
        ),
        lookup_df,
        on,
        how,
    )


def pack_rows_with_key(documents: DataFrame) -> DataFrame:
    """Return each document's `row_key` and its columns packed into a `row` struct to avoid name collisions."""
    return documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
