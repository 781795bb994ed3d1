"""An index that maps a transaction hash to candidate block ranges, with no false negatives.

Each range stores a short fingerprint of every hash. Sorted and delta-encoded, these take about two bytes per
32-byte hash. A Bloom filter is equally compact, but each lookup would have to probe every range's filter;
fingerprints are looked up with a single equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.numbers import floor_to_multiple
from chainhouse.operators.joins import skew_join
from chainhouse.schemas import RANGE_BLOCKS
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize
from chainhouse.sources.tables import DELTA_ENCODING

# Fingerprint bits beyond ceil(log2(n)) for a range of n hashes. This limits the false positive rate to
# 1 in 1,024 per range.
_EXTRA_FINGERPRINT_BITS = 10


def write_hash_index(chain: Chain, path: str, range_blocks: int = RANGE_BLOCKS) -> None:
    """Write the index, partitioned by block range."""
    range_start = floor_to_multiple(F.col("block_number"), range_blocks).alias(
        "range_start"
    )
    digests = materialize(
        chain.transactions("transaction_hash", "block_number").select(
            range_start, _digest()
        )
    )
    bits = (
        (F.ceil(F.log2(F.count("*"))) + _EXTRA_FINGERPRINT_BITS)
        .cast("int")
        .alias("bits")
    )
    bit_lengths = materialize(digests.groupBy("range_start").agg(bits))
    index = skew_join(digests, bit_lengths, "range_start").select(
        "range_start", "bits", _fingerprint()
    )
    sort_keys = ["range_start", "fingerprint"]
    sorted_index = index.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_index.write.options(**DELTA_ENCODING).partitionBy("range_start").parquet(
        path
    )


def locate_hashes(hashes: DataFrame, path: str) -> DataFrame:
    """Return the candidate block ranges for each `transaction_hash`, using only the stored index."""
    index = hashes.sparkSession.read.schema(
        "bits int, fingerprint long, range_start long"
    ).parquet(path)
    # Safe to collect: there are at most 64 distinct fingerprint lengths, and usually two or three.
    bit_lengths = index.agg(F.collect_set("bits")).first()[0]
    probes = (
        hashes.select("transaction_hash", _digest())
        .distinct()
        .withColumn("bits", F.explode(F.lit(bit_lengths).cast("array<int>")))
        .select("transaction_hash", "bits", _fingerprint())
    )
    return (
        index.join(probes, ["bits", "fingerprint"])
        .select("transaction_hash", "range_start")
        .distinct()
    )


def _digest() -> Column:
    return F.xxhash64("transaction_hash").alias("digest")


def _fingerprint() -> Column:
    return F.call_function("shiftrightunsigned", "digest", 64 - F.col("bits")).alias(
        "fingerprint"
    )
