"""Count hashed keys, such as shingles, across all distinct texts and look up the totals for each text.

A join with one row per key would shuffle several times the corpus size. Instead, texts are hash-partitioned into
blocks of a few megabytes. Each block pre-aggregates its keys and sends them, packed at four bytes each, to buckets that
sum the counts. A bucket responds only for the few keys that occur more than once. Skew is bounded: a hot key sends one
entry per block, and a hot text one per task.

There are as many buckets as blocks, so in a very large corpus each block-to-bucket message is tiny. Requests then go
through relays, an intermediate aggregation stage that merges the counts of many blocks for a range of buckets. The
counts are the same either way.

Keys are identified by their slot: the bucket plus 32 more bits. Hash collisions inflate about one count in several
thousand, at any corpus size, and counts are never underestimated.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.llm.batches import (
    Ragged,
    find_sorted,
    limit_arrow_batches,
    run_start_mask,
)
from chainhouse.llm.columns import digest, document_id, text_or_empty
from chainhouse.llm.tables import stored

BLOCK_BYTES = 4 * 2**20
MOST_BLOCKS_WITHOUT_RELAYS = 2**16

# A response keeps its request's sender and receiver. Buckets receive the low 32 bits of a slot, relays the full slot.
MESSAGE_SCHEMA = "sender long, receiver long, keys binary, counts binary"

# Maps an array of 64-bit keys to their corpus-wide counts.
CountLookup = Callable[[np.ndarray], np.ndarray]


def describe_distinct_texts(
    documents: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    describe: Callable[[pa.Array, CountLookup], dict[str, pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Count the keys from `extract_keys` across all distinct texts, then materialize `describe`'s output per text.

    The result has a unique id `node`, the text's `digest`, the minimum id `first_id` of the documents with
    that text, and the columns returned by `describe`, as declared in `output_schema`.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    n_bytes = documents.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    use_relays = n_blocks > MOST_BLOCKS_WITHOUT_RELAYS
    fan_out = math.isqrt(n_blocks) + 1

    def keys_to_slots(keys: np.ndarray) -> np.ndarray:
        buckets = ((keys >> 32) * n_blocks) >> 32
        return buckets << 32 | keys & 0xFFFFFFFF

    def request_counts(block: pa.Table) -> pa.Table:
        sender = block["block"][0].as_py()
        slots, counts = np.unique(
            keys_to_slots(extract_keys(block["text"].combine_chunks())),
            return_counts=True,
        )
        if use_relays:
            return _build_requests(
                sender,
                sender - sender % fan_out + (slots >> 32) // fan_out,
                slots,
                counts,
            )
        return _build_requests(sender, slots >> 32, slots.astype(np.uint32), counts)

    def describe_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_counts = _build_count_lookup(responses, from_relays=use_relays)
        described = describe(
            block["text"].combine_chunks(),
            lambda keys: lookup_counts(keys_to_slots(keys)),
        )
        return pa.table(
            {"digest": block["digest"], "first_id": block["first_id"], **described}
        )

    texts = documents.select(
        digest(text_or_empty()).alias("digest"),
        document_id(),
        text_or_empty().alias("text"),
    )
    blocks = (
        texts.mapInArrow(_deduplicate_texts, texts.schema)
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
        .repartition("block")
        .groupBy("block", "digest")
        .agg(F.min("doc_id").alias("first_id"), F.any_value("text").alias("text"))
        .groupBy("block")
    )
    requests = blocks.applyInArrow(request_counts, MESSAGE_SCHEMA)
    responses = (
        _aggregate_via_relays(requests)
        if use_relays
        else _aggregate_bucket_counts(requests)
    )
    # Both uses of `blocks` read the same shuffle output, so the texts are shuffled only once.
    cogrouped = blocks.cogroup(responses.groupBy("sender"))
    described = cogrouped.applyInArrow(
        describe_block, f"digest binary, first_id long, {output_schema}"
    )
    return stored(described.withColumn("node", F.monotonically_increasing_id()))


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a task, emitting each at most once per batch and again only with a smaller id."""
    min_ids: dict[bytes, float] = {}
    for batch in batches:
        selected_rows = {}
        for row_index, (text_digest, doc_id) in enumerate(
            zip(batch["digest"].to_pylist(), batch["doc_id"].to_pylist())
        ):
            rank = math.inf if doc_id is None else doc_id
            if text_digest not in min_ids or rank < min_ids[text_digest]:
                min_ids[text_digest], selected_rows[text_digest] = rank, row_index
        yield batch.take(pa.array(list(selected_rows.values()), pa.int64()))


def _aggregate_bucket_counts(requests: DataFrame) -> DataFrame:
    def sum_counts(bucket_requests: pa.Table) -> pa.Table:
        keys = Ragged.from_blobs(bucket_requests["keys"], np.uint32)
        # Sorting the keys with their indices packed into the low bits is several times faster than an argsort.
        packed = np.sort(
            keys.values.astype(np.uint64) << 32
            | np.arange(len(keys.values), dtype=np.uint64)
        )
        group_ids = np.empty(len(packed), np.int64)
        group_ids[packed.astype(np.uint32)] = np.cumsum(run_start_mask(packed >> 32))
        return _build_responses(
            bucket_requests,
            keys,
            np.bincount(group_ids, _decode_counts(bucket_requests))[group_ids],
        )

    return requests.groupBy("receiver").applyInArrow(sum_counts, MESSAGE_SCHEMA)


def _aggregate_via_relays(requests: DataFrame) -> DataFrame:
    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        slots, group_ids = np.unique(
            Ragged.from_blobs(relay_requests["keys"], np.uint64).values,
            return_inverse=True,
        )
        counts = np.bincount(group_ids, _decode_counts(relay_requests))
        return _build_requests(
            relay_requests["receiver"][0].as_py(),
            slots >> 32,
            slots.astype(np.uint32),
            counts,
        )

    def forward_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        slots = Ragged.from_blobs(relay_requests["keys"], np.uint64)
        return _build_responses(
            relay_requests,
            slots,
            _build_count_lookup(responses, from_relays=False)(slots.values),
        )

    relays = requests.groupBy("receiver")
    responses = _aggregate_bucket_counts(
        relays.applyInArrow(forward_requests, MESSAGE_SCHEMA)
    )
    return relays.cogroup(responses.groupBy("sender")).applyInArrow(
        forward_responses, MESSAGE_SCHEMA
    )


def _build_requests(
    sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one request per distinct receiver. `receivers` has one entry per key and must be sorted ascending."""
    receivers, lengths = np.unique(receivers, return_counts=True)
    return _build_messages(
        np.full(len(receivers), sender), receivers, Ragged(keys, lengths), counts
    )


def _build_responses(requests: pa.Table, keys: Ragged, totals: np.ndarray) -> pa.Table:
    repeated_keys = keys.where(totals > 1)
    responses = _build_messages(
        requests["sender"].to_numpy(),
        requests["receiver"].to_numpy(),
        repeated_keys,
        totals[totals > 1],
    )
    return responses.filter(repeated_keys.lengths > 0)


def _build_count_lookup(responses: pa.Table, from_relays: bool) -> CountLookup:
    """Build a slot-to-count lookup from the responses. Missing slots default to a count of 1."""
    keys = Ragged.from_blobs(responses["keys"], np.uint64 if from_relays else np.uint32)
    buckets = np.repeat(
        responses["receiver"].to_numpy().astype(np.uint64), keys.lengths
    )
    slots = keys.values if from_relays else buckets << 32 | keys.values
    order = np.argsort(slots)
    counts_with_default = np.append(_decode_counts(responses)[order], np.float32(1))
    return lambda targets: counts_with_default[find_sorted(slots[order], targets)]


def _decode_counts(messages: pa.Table) -> np.ndarray:
    return Ragged.from_blobs(messages["counts"], np.float32).values


def _build_messages(
    senders: np.ndarray, receivers: np.ndarray, keys: Ragged, counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "sender": pa.array(senders, pa.int64()),
            "receiver": pa.array(receivers, pa.int64()),
            "keys": keys.to_blobs(),
            "counts": Ragged(counts.astype(np.float32), keys.lengths).to_blobs(),
        }
    )
