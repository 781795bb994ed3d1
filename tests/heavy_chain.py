"""A synthetic chain with large calldata payloads, and a helper to measure how many bytes a job shuffles.

Calldata and hashes are random bytes generated for the tests, so they are incompressible.
"""

from random import Random

from tests.rows import block, tx

_RNG = Random(0)
BLOCKS = [block(number) for number in range(1, 101)]
TRANSACTIONS = [
    tx(
        0,
        number,
        index,
        transaction_hash=_RNG.randbytes(32),
        input=_RNG.randbytes(2_000),
    )
    for number in range(1, 101)
    for index in range(20)
]
PAYLOAD_BYTES = sum(len(row["input"]) for row in TRANSACTIONS)


def measure_shuffle_bytes(spark, job):
    """Run a job in a local session and return its shuffle write size in bytes."""
    spark_context = spark._jsc.sc()

    def get_total_shuffle_write():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    job()
    return get_total_shuffle_write() - bytes_before
