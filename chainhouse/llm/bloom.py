"""A blocked Bloom filter stored as a table, built with one aggregation and probed with one broadcast join."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.sources.scratch import materialize

# A block is one cache line of eight 64-bit lanes, and a key sets one bit in each lane of its block.
NUM_LANES = 8
BLOCK_BITS = 64 * NUM_LANES
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the filter at 32 MiB. Beyond that, more keys only raise the false positive rate.
MAX_BLOCKS = 2**19


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter over the column `key`, stored as one row of `lanes` per non-empty `block`."""

    key: str
    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, members: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
    ) -> Self:
        """Build and materialize the filter. `members` is scanned twice."""
        n_blocks = min(
            MAX_BLOCKS, max(1, math.ceil(members.count() * bits_per_key / BLOCK_BITS))
        )
        lanes = F.array(
            *(F.bit_or(_lane_bitmask(key, lane)) for lane in range(NUM_LANES))
        )
        return cls(
            key,
            n_blocks,
            materialize(
                members.groupBy(_block_index(key, n_blocks)).agg(lanes.alias("lanes"))
            ),
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a `possible` column, which is false only if the row's key is null or not in the filter."""
        bit_checks = (
            F.col("lanes")[lane].bitwiseAND(_lane_bitmask(self.key, lane)) != 0
            for lane in range(NUM_LANES)
        )
        might_contain = reduce(
            and_, bit_checks, F.isnotnull(self.key) & F.isnotnull("lanes")
        )
        joined = df.select("*", _block_index(self.key, self.n_blocks)).join(
            F.broadcast(self.blocks), "block", "left"
        )
        return joined.select(*df.columns, might_contain.alias("possible"))

    def possible_members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.probe(df).where("possible").drop("possible")


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_blocks)).alias("block")


def _lane_bitmask(key: str, lane: int) -> Column:
    bit_index = (
        F.shiftrightunsigned(F.xxhash64(key), 6 * lane).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
