"""Merge incoming rows into the serving tables.

Blocks are upserted by block number. Transactions and ledger entries are inserted only if their key is new, so
existing rows are never overwritten. All merges are therefore idempotent.

`incoming` transactions conform to the schema and include `block_timestamp`. `duplicate_filter` selects those that
may share a hash, so only these candidates are shuffled as full rows for deduplication.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.operators.constraints import (
    null_violations,
    find_duplicate_positions,
    count_violations,
)
from chainhouse.operators.joins import skew_join
from chainhouse.operators.ordering import deduplicate_by_key
from chainhouse.operators.serving import address_ledger, deduplicate_blocks
from chainhouse.operators.shortlists import (
    KeyFilter,
    find_mismatched_blocks,
    duplicate_hash_filter,
    shortlist,
)
from chainhouse.sources.indexed import TransactionTable, fingerprint
from chainhouse.sources.scratch import materialized
from chainhouse.sources.spans import Span
from chainhouse.sources.tables import RangePartitionedTable
from chainhouse.sources.warehouse import Warehouse

# Maximum number of hashes to broadcast: about 32 MB of keys.
BROADCAST_HASHES = 1_000_000

# The transaction columns from which ledger entries are derived.
_LEDGER_SOURCE_COLUMNS = [
    "from_address",
    "to_address",
    *(name for name in schemas.ADDRESS_TX.names if name in schemas.TX.names),
]


class ConstraintViolationError(Exception):
    """Raised when rows violate a serving table constraint. No rows are written."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{rule}={count}" for rule, count in violations.items() if count
        )
        super().__init__(f"Refused because of {details}")


def enforce_constraints(violations: DataFrame) -> None:
    """Collect the violation count of each rule and raise `ConstraintViolationError` if any is nonzero."""
    counts = dict(violations.collect())
    if any(counts.values()):
        raise ConstraintViolationError(counts)


def upsert_blocks(warehouse: Warehouse, blocks: DataFrame) -> None:
    """Upsert blocks by block number, overwriting all columns of existing rows."""
    enforce_constraints(
        null_violations(blocks, schemas.required_columns(schemas.BLOCKS))
    )
    warehouse.prepare().blocks.upsert(deduplicate_blocks(blocks), ["block_number"])


def append_transactions(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Append transactions with new hashes. Reject the whole batch if any would cause a position collision."""
    with known_hashes(
        warehouse.prepare().tx, incoming
    ) as existing_hashes, duplicate_hash_filter(incoming) as duplicate_filter:
        insert_positions = new_positions(incoming, existing_hashes, duplicate_filter)
        colliding_tx = warehouse.tx.within(warehouse.spans_of(incoming)).join(
            insert_positions, schemas.POSITION, "left_semi"
        )
        required = schemas.required_columns(schemas.TX)
        enforce_constraints(
            null_violations(incoming, required).union(
                position_violations(colliding_tx, insert_positions)
            )
        )
        store_transactions(warehouse, incoming, existing_hashes, duplicate_filter)


def append_address_ledger(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Append the transactions' new ledger entries, including those for an existing hash at a new position."""
    enforce_constraints(null_violations(incoming, schemas.required_columns(schemas.TX)))
    with duplicate_hash_filter(incoming) as duplicate_filter:
        store_entries(
            warehouse.prepare(),
            incoming,
            warehouse.spans_of(incoming),
            duplicate_filter,
        )


def incomplete_block_filter(
    table: RangePartitionedTable,
    keys: DataFrame,
    spans: Sequence[Span],
    duplicate_filter: KeyFilter,
) -> AbstractContextManager[KeyFilter]:
    """Build a filter for incoming blocks whose `keys`, including the hash, do not exactly match the stored keys."""
    if not table.partitions_within(spans):
        return nullcontext(KeyFilter())
    mismatched = find_mismatched_blocks(
        duplicate_filter.apply(keys, lambda df: df.distinct()), table.within(spans)
    )
    return shortlist(
        F.col("block_number"), mismatched.where("in_left").select("block_number")
    )


@contextmanager
def known_hashes(table: TransactionTable, incoming: DataFrame) -> Iterator[DataFrame]:
    """Yield a snapshot of the incoming hashes already stored, with `block_number`, valid inside the `with` block.

    A hash does not identify its block, so the table's fingerprint index is queried first to prune partitions.
    A small batch is broadcast, which avoids a shuffle in both joins. For a larger batch, only the hashes with
    matching fingerprints are shuffled.
    """
    hashes = incoming.select("transaction_hash")
    has_data = bool(table.partitions())
    use_broadcast = has_data and hashes.count() <= BROADCAST_HASHES

    def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(keys) if use_broadcast else keys.distinct(),
            keys.columns,
            "left_semi",
        )

    index = table.fingerprints
    index_hits = semi_join(index.read(index.partitions()), hashes.select(fingerprint()))
    candidate_filter = KeyFilter()
    with ExitStack() as stack:
        if has_data and not use_broadcast:
            index_hits = stack.enter_context(materialized(index_hits))
            candidate_filter = stack.enter_context(
                shortlist(fingerprint(), index_hits.select("fingerprint"))
            )
        candidate_partitions = index.partitions_of(index_hits)
        stored_hashes = table.read(candidate_partitions).select(
            "transaction_hash", "block_number"
        )
        matches = semi_join(
            candidate_filter.narrow(stored_hashes), candidate_filter.narrow(hashes)
        )
        yield (
            stack.enter_context(materialized(matches))
            if candidate_partitions
            else matches
        )


def new_positions(
    incoming: DataFrame, existing_hashes: DataFrame, duplicate_filter: KeyFilter
) -> DataFrame:
    """Return the position at which each new hash would be inserted, which is its lowest position in the batch."""
    return select_new_transactions(
        incoming.select(*schemas.CHAIN_ORDER).dropna(),
        existing_hashes,
        duplicate_filter,
    )


def position_violations(
    existing_tx: DataFrame, insert_positions: DataFrame
) -> DataFrame:
    """Count the positions that would have more than one hash after the insert."""
    all_positions = existing_tx.select(*schemas.POSITION).union(
        insert_positions.select(*schemas.POSITION)
    )
    return count_violations(
        find_duplicate_positions(all_positions), {"position_taken": F.count("*")}
    )


def select_new_transactions(
    incoming: DataFrame, existing_hashes: DataFrame, duplicate_filter: KeyFilter
) -> DataFrame:
    """Deduplicate incoming transactions by hash and drop those already stored."""
    deduplicated = duplicate_filter.apply(
        incoming, lambda df: deduplicate_by_key(df, ["transaction_hash"])
    )
    return deduplicated.join(existing_hashes, "transaction_hash", "left_anti")


def store_transactions(
    warehouse: Warehouse,
    incoming: DataFrame,
    existing_hashes: DataFrame,
    duplicate_filter: KeyFilter,
) -> None:
    """Append one row to `tx` for each incoming hash that is not already stored."""
    new_tx_with_duplicates = incoming.join(
        existing_hashes, "transaction_hash", "left_anti"
    )
    warehouse.tx.append(
        select_new_transactions(incoming, existing_hashes, duplicate_filter),
        new_tx_with_duplicates,
    )


def conflicting_block_filter(
    incoming: DataFrame,
    existing_blocks: DataFrame,
    existing_hashes: DataFrame,
    duplicate_filter: KeyFilter,
) -> AbstractContextManager[KeyFilter]:
    """Build a filter for `existing_blocks` and blocks with a hash that is already stored or has conflicting entries.

    For every other incoming block, the rows inserted into `tx` produce exactly the missing ledger entries.
    """
    versions = (
        duplicate_filter.narrow(incoming).select(*_LEDGER_SOURCE_COLUMNS).distinct()
    )
    conflicting_hashes = (
        versions.groupBy("transaction_hash").count().where(F.col("count") > 1)
    )
    conflict_blocks = skew_join(
        versions, conflicting_hashes, "transaction_hash", "left_semi"
    ).select("block_number")
    existing_hash_blocks = incoming.join(
        existing_hashes, "transaction_hash", "left_semi"
    ).select("block_number")
    return shortlist(
        F.col("block_number"),
        existing_blocks.union(conflict_blocks).union(existing_hash_blocks).distinct(),
    )


def store_entries(
    warehouse: Warehouse,
    incoming: DataFrame,
    spans: Sequence[Span],
    duplicate_filter: KeyFilter,
    conflict_free_tx: DataFrame | None = None,
) -> None:
    """Append one row per new ledger key of the incoming transactions, which must lie within `spans`.

    `conflict_free_tx` holds additional transactions, read from `tx`, whose entries are all new. They skip the shuffle.
    """
    # Sorting is fastest with the highest-cardinality column first.
    key = [
        "transaction_hash",
        *(name for name in schemas.LEDGER_KEY if name != "transaction_hash"),
    ]
    ledger = warehouse.address_tx
    entries = address_ledger(incoming)
    with ExitStack() as stack:
        incomplete_filter = stack.enter_context(
            incomplete_block_filter(
                ledger, entries.select(*key), spans, duplicate_filter
            )
        )
        deduplicated = duplicate_filter.apply(
            incomplete_filter.narrow(entries), lambda df: deduplicate_by_key(df, key)
        )
        existing_keys = ledger.within(spans).select(*key)
        if incomplete_filter.listed is not None:
            # Materialize so the planner sees how small this side is and avoids shuffling the new entries for the join.
            existing_keys = stack.enter_context(
                materialized(incomplete_filter.narrow(existing_keys))
            )
        new_entries = ledger.arrange(deduplicated.join(existing_keys, key, "left_anti"))
        if conflict_free_tx is not None:
            new_entries = new_entries.unionByName(address_ledger(conflict_free_tx))
        ledger.append(new_entries, rebalance=False)
