"""Prefilters that use compact keys and checksums to find the rows needing an expensive step, so the rest skip its shuffle."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.numbers import or_zero
from chainhouse.operators.constraints import with_digest
from chainhouse.sources.scratch import materialize, materialized

# Maximum number of 64-bit keys to broadcast (16 MB).
BROADCAST_KEYS = 2_000_000

# Digests are summed in chunks of this many bits to avoid overflow, even with billions of rows in one block.
_DIGEST_CHUNK_BITS = 30


@dataclass(frozen=True, eq=False)
class KeyFilter:
    """A broadcast filter matching rows whose `key` is in `listed`. Matches every row if `listed` is None."""

    key: Column | None = None
    listed: DataFrame | None = None

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the filter."""
        return rows if self.listed is None else self._join(rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter."""
        return rows.limit(0) if self.listed is None else self._join(rows, "left_anti")

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to matching rows and pass the rest through. It must be a no-op for non-matching rows."""
        transformed = transform(self.narrow(rows))
        return (
            transformed
            if self.listed is None
            else self._join(rows, "left_anti").unionByName(transformed)
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(F.broadcast(self.listed), self.key == F.col("_listed"), how)


@contextmanager
def shortlist(key: Column, values: DataFrame) -> Iterator[KeyFilter]:
    """Yield a `KeyFilter` over a single-column DataFrame, materialized for the duration of the `with` block.

    If there are too many values to broadcast, the filter matches every row.
    """
    with materialized(values.toDF("_listed")) as listed:
        yield _build_key_filter(key, listed)


def build_persistent_key_filter(key: Column, values: DataFrame) -> KeyFilter:
    """Like `shortlist`, but keep the keys until the application ends, for results that are evaluated later."""
    return _build_key_filter(key, materialize(values.toDF("_listed")))


def can_broadcast(keys: DataFrame) -> bool:
    """Return whether a materialized DataFrame of 64-bit keys is small enough to broadcast."""
    return keys.count() <= BROADCAST_KEYS


def duplicate_hash_filter(transactions: DataFrame) -> AbstractContextManager[KeyFilter]:
    """Build a filter for rows that may have a duplicate `transaction_hash`. All other rows have a unique hash."""
    fingerprint = F.xxhash64("transaction_hash")
    return shortlist(
        fingerprint,
        transactions.groupBy(fingerprint)
        .count()
        .where(F.col("count") > 1)
        .drop("count"),
    )


def position_collision_filter(
    positions: DataFrame,
) -> AbstractContextManager[KeyFilter]:
    """Build a filter for blocks that may contain a duplicate `transaction_index`. All other blocks have none.

    Each row sets one bit in a bitmask of 64 adjacent positions, so only the bitmasks and their row counts are shuffled.
    """
    bitmask = F.bit_or(F.expr("shiftleft(1L, int(transaction_index & 63))"))
    position_groups = positions.groupBy(
        "block_number", F.shiftright("transaction_index", 6)
    )
    collisions = position_groups.agg(
        (F.count("*") > or_zero(F.bit_count(bitmask))).alias("is_crowded")
    ).where("is_crowded")
    return shortlist(F.col("block_number"), collisions.select("block_number"))


def find_mismatched_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each `block_number` whose rows differ between two DataFrames with the same columns, with an `in_left` flag.

    Blocks are compared by row count and by checksums over 120 bits of each row's SHA-256. Map-side aggregation
    means that only partial sums are shuffled, regardless of block size.
    """
    sign = F.col("_sign")
    signed_digests = with_digest(left).withColumn("_sign", F.lit(1))
    signed_digests = signed_digests.union(
        with_digest(right.select(*left.columns)).withColumn("_sign", F.lit(-1))
    )
    checksum_terms = [F.lit(1)]
    for digest_half in (F.col("_high"), F.col("_low")):
        checksum_terms += [
            F.shiftright(digest_half, _DIGEST_CHUNK_BITS),
            digest_half % 2**_DIGEST_CHUNK_BITS,
        ]
    checksum_diff = F.greatest(*(F.abs(F.sum(sign * term)) for term in checksum_terms))
    block_diffs = signed_digests.groupBy("block_number").agg(
        (F.max(sign) > 0).alias("in_left"), checksum_diff.alias("imbalance")
    )
    return block_diffs.where(F.col("imbalance") > 0).drop("imbalance")


def _build_key_filter(key: Column, listed: DataFrame) -> KeyFilter:
    key_count = listed.count()
    if key_count > BROADCAST_KEYS:
        return KeyFilter()
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate the join.
    return KeyFilter(key, listed if key_count else listed.limit(0))
