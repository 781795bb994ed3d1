"""Data quality audits for gaps in an export, rows that a load would skip and inconsistent records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.functions.amounts import MAX_AMOUNT_DIGITS
from chainhouse.functions.identifiers import WHITE_SPACE, has_invalid_length
from chainhouse.functions.numbers import or_zero
from chainhouse.operators.blocks import get_max_block_number
from chainhouse.operators.constraints import has_any_null, find_duplicate_positions
from chainhouse.operators.joins import skew_join
from chainhouse.operators.ordering import running_sums, with_previous
from chainhouse.operators.serving import address_ledger, filter_block_range
from chainhouse.operators.shortlists import (
    find_mismatched_blocks,
    build_persistent_key_filter,
)
from chainhouse.operators.transactions import deduplicate_transactions
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize_measured


def missing_block_ranges(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the gaps between an export's block numbers, with the count of transactions that fall in each gap."""
    block_markers = blocks.select(
        "block_number", F.lit(1).alias("present"), F.lit(0).alias("tx")
    )
    tx_markers = deduplicate_transactions(transactions, "block_number").select(
        "block_number", F.lit(0), F.lit(1)
    )
    heights = (
        block_markers.union(tx_markers)
        .groupBy("block_number")
        .agg(F.max("present").alias("present"), F.sum("tx").alias("tx"))
    )
    # Gaps and islands: heights in the same gap share a running block count. Each block borders two potential gaps.
    cumulative = running_sums(
        heights, [], ["block_number"], {"blocks_so_far": F.col("present")}
    )
    running_count = F.col("blocks_so_far")
    block_number = F.col("block_number")
    is_block = F.col("present") == 1
    gaps = (
        cumulative.withColumn(
            "gap",
            F.explode(F.sequence(running_count - F.col("present"), running_count)),
        )
        .groupBy("gap")
        .agg(
            F.max(
                F.when(is_block & (F.col("gap") == running_count), block_number + 1)
            ).alias("gap_start"),
            F.max(
                F.when(is_block & (F.col("gap") < running_count), block_number - 1)
            ).alias("gap_end"),
            or_zero(F.sum(F.when(~is_block, F.col("tx")))).alias("waiting_tx"),
        )
    )
    gap_size = F.col("gap_end") - F.col("gap_start") + 1
    return gaps.where(gap_size > 0).select(
        "gap_start", "gap_end", gap_size.alias("missing_blocks"), "waiting_tx"
    )


def unloadable_transactions(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the exported transactions that an initial load silently skips, with the reason."""
    loadable_blocks = filter_block_range(blocks, first=1)
    skipped = deduplicate_transactions(
        skew_join(transactions, loadable_blocks, "block_number", "left_anti"),
        *schemas.POSITION,
    )
    block_number = F.col("block_number")
    reason = (
        F.when(block_number <= 0, "before_first_block")
        .when(block_number > (get_max_block_number(blocks) or 0), "above_head")
        .otherwise("missing_block")
    )
    return skipped.withColumn("reason", reason)


def incomplete_blocks(chain: Chain) -> DataFrame:
    """Return blocks that have gaps in their transaction indexes or whose total gas used differs from the header."""
    valid_index = F.when(F.col("transaction_index") >= 0, F.col("transaction_index"))
    tx_stats = (
        chain.transactions(*schemas.POSITION, "gas_used")
        .groupBy("block_number")
        .agg(
            F.count("*").alias("tx_count"),
            (F.max(valid_index) - F.count_distinct(valid_index) + 1).alias(
                "missing_positions"
            ),
            F.sum("gas_used").alias("tx_gas_used"),
            F.count_if(F.isnull("gas_used")).alias("unknown_gas_tx"),
        )
    )
    headers = chain.blocks("block_number", "gas_used").withColumnRenamed(
        "gas_used", "header_gas_used"
    )
    return (
        headers.join(tx_stats, "block_number", "left")
        .fillna(0, subset=tx_stats.columns)
        .where(
            (F.col("missing_positions") > 0)
            | (F.col("header_gas_used") != F.col("tx_gas_used"))
        )
        .select(
            "block_number",
            "tx_count",
            "missing_positions",
            "header_gas_used",
            "tx_gas_used",
            "unknown_gas_tx",
        )
    )


def missed_late_rows(
    blocks: DataFrame,
    transactions: DataFrame,
    late_blocks: DataFrame,
    late_transactions: DataFrame,
) -> DataFrame:
    """Summarize, per block, the late-arriving changes at or below the head of the original export.

    An incremental load never reads these rows. A replay from `replay_checkpoint` picks them all up.
    """
    head = get_max_block_number(blocks) or 0
    header_changes = _detect_header_changes(
        blocks, filter_block_range(late_blocks, 1, head)
    )
    transaction_changes = _count_transaction_changes(
        transactions, filter_block_range(late_transactions, 1, head)
    )
    changes = (
        header_changes.join(transaction_changes, "block_number", "full")
        .fillna(False)
        .fillna(0)
    )
    missed, min_block = materialize_measured(changes, F.min("block_number"))
    return missed.withColumn("replay_checkpoint", F.lit(min_block - 1).cast("long"))


def ledger_discrepancies(chain: Chain) -> DataFrame:
    """Reconcile the ledger against the stored transactions and return the mismatched entries.

    An entry is `orphaned` if it has no source transaction, as when an existing hash is redelivered at a new
    position; `missing` if it is expected but not stored, as after an interrupted load; or `different` if its values
    differ. Row-level comparison is limited to blocks whose totals differ or that have null or duplicate keys.
    """

    def pack_values(entries: DataFrame, alias: str) -> DataFrame:
        return entries.select(
            *schemas.LEDGER_KEY,
            F.struct(*entries.drop(*schemas.LEDGER_KEY).columns).alias(alias),
        )

    expected_ledger = address_ledger(chain.transactions())
    stored_ledger = chain.ledger()
    tx_keys = chain.transactions(*schemas.CHAIN_ORDER, "from_address")
    candidate_dfs = (
        find_mismatched_blocks(expected_ledger, stored_ledger),
        find_duplicate_positions(tx_keys),
        tx_keys.where(has_any_null(tx_keys.columns)),
    )
    block_filter = build_persistent_key_filter(
        F.col("block_number"),
        reduce(
            DataFrame.union, (df.select("block_number") for df in candidate_dfs)
        ).distinct(),
    )
    expected = pack_values(block_filter.narrow(expected_ledger), "expected")
    stored = pack_values(block_filter.narrow(stored_ledger), "stored")
    issue = (
        F.when(F.isnull("expected"), "orphaned")
        .when(F.isnull("stored"), "missing")
        .when(F.col("expected") != F.col("stored"), "different")
    )
    joined = stored.join(expected, schemas.LEDGER_KEY, "full")
    return joined.select(*schemas.LEDGER_KEY, issue.alias("issue")).dropna(
        subset="issue"
    )


def nonce_gaps(chain: Chain) -> DataFrame:
    """Return transactions whose nonce is not exactly one more than the sender's previous nonce."""
    transactions = chain.transactions(
        "from_address", *schemas.CHAIN_ORDER, "nonce"
    ).dropna(subset="nonce")
    lagged = with_previous(transactions, ["from_address"], schemas.CHAIN_ORDER, "nonce")
    nonce = F.col("nonce")
    previous = F.col("previous_nonce")
    issue = (
        F.when(nonce > previous, "gap")
        .when(nonce == previous, "repeat")
        .otherwise("backwards")
    )
    delta = F.try_subtract(nonce, previous)
    return lagged.where(previous.isNotNull() & ~delta.eqNullSafe(1)).select(
        "transaction_hash",
        "from_address",
        "block_number",
        "previous_nonce",
        "nonce",
        issue.alias("issue"),
        F.when(nonce > previous, delta - 1).otherwise(0).alias("skipped"),
    )


def transaction_field_audit(transactions: DataFrame) -> DataFrame:
    """Return one row per exported transaction and violated validation rule. Null values violate no rule."""
    digit_count = F.length(
        F.regexp_extract(
            "value_string", rf"\A{WHITE_SPACE}*+([0-9]++){WHITE_SPACE}*+\z", 1
        )
    )
    rules = {
        "bad_length": has_invalid_length(),
        "bad_value": digit_count == 0,
        "oversized_value": digit_count > MAX_AMOUNT_DIGITS,
        "gas_over_limit": F.col("gas_used") > F.col("gas_limit"),
        "price_over_cap": F.col("gas_price") > F.col("max_fee_per_gas"),
        "input_counts": _has_input_count_mismatch(),
    }
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    # Duplicate rows violate the same rules, so deduplicate the violations to avoid shuffling the full input.
    violations = transactions.select(
        "transaction_hash", violated_rule.alias("rule"), "block_number"
    )
    return violations.dropna(subset="rule").distinct()


def _has_input_count_mismatch() -> Column:
    total_bytes = F.length("input")
    nonzero_bytes = F.octet_length(
        F.replace(F.col("input").cast("string"), F.lit("\0"))
    )
    return (
        (F.col("n_input_bytes") != total_bytes)
        | (F.col("n_input_zero_bytes") != total_bytes - nonzero_bytes)
        | (F.col("n_input_nonzero_bytes") != nonzero_bytes)
    )


def _detect_header_changes(existing: DataFrame, late: DataFrame) -> DataFrame:
    def pack_headers(blocks: DataFrame, alias: str) -> DataFrame:
        return blocks.select(
            "block_number", F.struct(*schemas.BLOCKS.names).alias(alias)
        ).distinct()

    joined = skew_join(
        pack_headers(late, "late"),
        pack_headers(existing, "known"),
        "block_number",
        "left",
    )
    changed = joined.where(~F.col("late").eqNullSafe(F.col("known")))
    flags = [
        F.isnull("known").alias("new_block"),
        F.isnotnull("known").alias("changed_header"),
    ]
    return changed.select("block_number", *flags).distinct()


def _count_transaction_changes(existing: DataFrame, late: DataFrame) -> DataFrame:
    position = F.struct(*schemas.POSITION)
    existing_positions = existing.select(
        "transaction_hash", position.alias("known")
    ).distinct()
    matched_positions = skew_join(
        existing_positions, late, "transaction_hash", "left_semi"
    )
    joined = skew_join(
        late.select(*schemas.CHAIN_ORDER).distinct(),
        matched_positions,
        "transaction_hash",
        "left",
    )
    changed = joined.where(~position.eqNullSafe(F.col("known")))
    changed_hashes = changed.select(
        "block_number", "transaction_hash", F.isnull("known").alias("is_new")
    ).distinct()
    return changed_hashes.groupBy("block_number").agg(
        F.count_if("is_new").alias("new_tx"),
        F.count_if(~F.col("is_new")).alias("moved_tx"),
    )
