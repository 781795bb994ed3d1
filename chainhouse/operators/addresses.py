"""Address queries. `addresses` is a single address, a DataFrame of addresses, or None for all addresses.

`tx_count` counts ledger entries, so a self-transfer counts twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhouse.functions.amounts import (
    fee_wei,
    high_limb,
    combine_limbs,
    low_limb,
    moved_wei,
)
from chainhouse.functions.numbers import or_zero
from chainhouse.operators.joins import join_groups, skew_join
from chainhouse.operators.ordering import running_sums, top_per_group
from chainhouse.operators.serving import explode_directions
from chainhouse.schemas import CHAIN_ORDER, RECEIVED, SENT
from chainhouse.sources.chain import Chain, Keys
from chainhouse.sources.scratch import materialize, materialize_measured

# Maximum number of entries per address to sort in a single task.
MAX_WINDOW_ENTRIES = 1_000_000


def summarize_entries(ledger: DataFrame) -> DataFrame:
    """Return each address's entry counts, by direction and in total, and its first and latest block."""
    return ledger.groupBy("address").agg(
        *counts_by_direction(),
        F.count("*").alias("tx_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("latest_block"),
    )


def counts_by_direction() -> list[Column]:
    """Return the `sent_count` and `received_count` aggregate expressions for ledger entries."""
    return [
        F.count_if(F.col("direction") == SENT).alias("sent_count"),
        F.count_if(F.col("direction") == RECEIVED).alias("received_count"),
    ]


def address_totals(chain: Chain, addresses: Keys = None) -> DataFrame:
    """Return each address's entry count and its first and latest block."""
    block_bounds = F.min("block_number").alias("first_block"), F.max(
        "block_number"
    ).alias("latest_block")
    return (
        chain.entry_counts(addresses)
        .groupBy("address")
        .agg(F.sum("entries").alias("tx_count"), *block_bounds)
    )


def find_address(chain: Chain, addresses: Keys = None) -> DataFrame:
    """Return the address fields shown in search results."""
    return address_totals(chain, addresses).drop("first_block")


def address_summary(chain: Chain, addresses: Keys = None) -> DataFrame:
    """Return each address's entry count and its latest and first block, with their timestamps."""
    summaries = address_totals(chain, addresses)
    timestamps = chain.blocks("block_number", "timestamp")
    for block_col in ("latest_block", "first_block"):
        summaries = skew_join(
            summaries,
            timestamps.toDF(block_col, f"{block_col}_timestamp"),
            block_col,
            "left",
        )
    return summaries.select(
        "address",
        "tx_count",
        "latest_block",
        "latest_block_timestamp",
        "first_block",
        "first_block_timestamp",
    )


def address_activity(
    chain: Chain, addresses: Keys = None, limit: int = 100
) -> DataFrame:
    """Return each address's latest entries, newest first. The sent side of a self-transfer comes first."""
    detail_cols = [
        "direction",
        "counterparty",
        "value_string",
        "success",
        "block_timestamp",
    ]
    entries = chain.ledger("address", *CHAIN_ORDER, *detail_cols, address=addresses)
    return top_per_group(
        entries, ["address"], [*map(F.desc, CHAIN_ORDER), "direction"], limit
    )


def top_counterparties(chain: Chain, limit: int = 10) -> DataFrame:
    """Return each address's top counterparties by transaction count in both directions, excluding itself."""
    entries = chain.ledger("address", "counterparty", "direction", "block_number")
    pairs = (
        entries.where(F.col("counterparty") != F.col("address"))
        .groupBy("address", "counterparty")
        .agg(*counts_by_direction(), F.max("block_number").alias("latest_block"))
    )
    tx_count = F.col("sent_count") + F.col("received_count")
    return top_per_group(pairs, ["address"], [tx_count.desc(), "counterparty"], limit)


def address_net_flows(chain: Chain) -> DataFrame:
    """Rank addresses by net flow: wei received minus wei sent and fees paid.

    Opening balances are unknown, so the net flow can be negative. Ties share a rank, and a net flow of more than
    38 digits is null and ranks last.
    """
    is_sent = F.col("direction") == SENT
    flows = {
        "received": F.when(~is_sent, F.col("moved")),
        "sent": F.when(is_sent, F.col("moved")),
        "fees": F.when(is_sent, F.col("fee")),
    }
    limb_fns = {"high": high_limb, "low": low_limb}
    limb_sums = (
        _entries_with_value_and_fee(chain)
        .groupBy("address")
        .agg(
            *(
                or_zero(F.sum(limb_fn(amount))).alias(f"{flow}_{limb}")
                for flow, amount in flows.items()
                for limb, limb_fn in limb_fns.items()
            )
        )
    )
    net_limbs = [
        F.col(f"received_{limb}") - F.col(f"sent_{limb}") - F.col(f"fees_{limb}")
        for limb in limb_fns
    ]
    totals = limb_sums.select(
        "address",
        *(
            combine_limbs(F.col(f"{flow}_high"), F.col(f"{flow}_low")).alias(
                f"{flow}_wei"
            )
            for flow in flows
        ),
        combine_limbs(*net_limbs).alias("net_wei"),
    )
    return _rank_by_net(materialize(totals))


def address_statements(
    chain: Chain, windowed_entries: int = MAX_WINDOW_ENTRIES
) -> DataFrame:
    """Return each address's numbered ledger entries with their balance change and exact running total.

    Most addresses are summed in a single window partition. Only hot keys, those with more than `windowed_entries`
    entries, are split across partitions.
    """
    delta = F.when(
        F.col("direction") == SENT, 0 - F.col("moved") - F.col("fee")
    ).otherwise(F.col("moved"))
    order_cols = [*CHAIN_ORDER, "direction"]
    entries = _entries_with_value_and_fee(chain, *CHAIN_ORDER).select(
        "address", *order_cols, delta.alias("delta_wei")
    )
    sum_exprs = {
        "entry_number": F.lit(1),
        "high": high_limb(F.col("delta_wei")),
        "low": low_limb(F.col("delta_wei")),
    }
    entry_counts = chain.with_strays().ledger("address").groupBy("address").count()
    hot_keys, hot_key_count = materialize_measured(
        entry_counts.where(F.col("count") > windowed_entries)
    )
    regular_entries = (
        skew_join(entries, hot_keys, "address", "left_anti")
        if hot_key_count
        else entries
    )
    window = (
        Window.partitionBy("address")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = regular_entries.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}
    )
    if hot_key_count:
        hot_key_totals = running_sums(
            skew_join(entries, hot_keys, "address", "left_semi"),
            ["address"],
            order_cols,
            sum_exprs,
        )
        running_totals = running_totals.unionByName(hot_key_totals)
    return running_totals.select(
        "address",
        "entry_number",
        "block_number",
        "transaction_hash",
        "direction",
        "delta_wei",
        combine_limbs(F.col("high"), F.col("low")).alias("running_wei"),
    )


def _entries_with_value_and_fee(chain: Chain, *columns: str) -> DataFrame:
    """Return both sides of each transaction with its transferred wei (`moved`) and `fee`, each 0 if unknown."""
    address_cols = ["from_address", "to_address"]
    transactions = chain.transactions(
        *address_cols, "value_string", "success", "gas_price", "gas_used", *columns
    )
    amounts = [or_zero(moved_wei()).alias("moved"), or_zero(fee_wei()).alias("fee")]
    return explode_directions(transactions.select(*address_cols, *columns, *amounts))


def _rank_by_net(totals: DataFrame) -> DataFrame:
    """Add `net_rank`. Many addresses can have the same net flow, so rank the distinct values and join them back."""
    # Wrapping the value in a struct makes the join null-safe and sorts null below every number.
    keyed = totals.withColumn("net", F.struct("net_wei"))
    cumulative_counts = running_sums(
        keyed.groupBy("net").count(), [], [F.desc("net")], {"so_far": F.col("count")}
    )
    ranks = cumulative_counts.select(
        "net", "count", (F.col("so_far") - F.col("count") + 1).alias("net_rank")
    )
    return join_groups(keyed, ranks, ["net"], "count").select(
        *totals.columns, "net_rank"
    )
