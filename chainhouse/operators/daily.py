"""Reports aggregated by local calendar day or week.

Blocks with a null timestamp are excluded, along with their transactions. Blocks with an out-of-range timestamp, such
as one in milliseconds, are grouped under a null date, which sorts last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhouse.functions.amounts import (
    exact_sum,
    fee_wei,
    high_limb,
    combine_limbs,
    low_limb,
    mean_price_gwei,
    moved_wei,
)
from chainhouse.functions.numbers import or_zero
from chainhouse.functions.times import local_date
from chainhouse.operators.addresses import counts_by_direction
from chainhouse.operators.ordering import calendar_window, top_per_group
from chainhouse.operators.serving import explode_directions
from chainhouse.schemas import CHAIN_ORDER
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize

UNKNOWN_TYPE = -1


def daily_chain_stats(chain: Chain) -> DataFrame:
    """Return daily totals of blocks, transactions, failures, contract creations, gas, fees and value transferred."""
    columns = [
        "block_number",
        "to_address",
        "value_string",
        "success",
        "gas_price",
        "gas_used",
    ]
    transactions = (
        chain.with_strays()
        .transactions(*columns)
        .withColumns({"fees": fee_wei(), "moved": moved_wei()})
    )
    count_aggs = {
        "tx_count": F.count("*"),
        "failed_tx": F.count_if(~F.col("success")),
        "creations": F.count_if(F.col("to_address").isNull()),
    }
    amount_cols = ["fees", "moved"]
    limb_aggs = {f"{name}_high": F.sum(high_limb(F.col(name))) for name in amount_cols}
    limb_aggs |= {f"{name}_low": F.sum(low_limb(F.col(name))) for name in amount_cols}
    block_stats = transactions.groupBy("block_number").agg(
        *(expr.alias(name) for name, expr in (count_aggs | limb_aggs).items())
    )

    totals = {name: or_zero(F.sum(name)) for name in count_aggs | limb_aggs}
    blocks = chain.blocks("block_number", "timestamp", "gas_used").dropna(
        subset="timestamp"
    )
    return (
        blocks.join(block_stats, "block_number", "left")
        .groupBy(local_date(F.col("timestamp")).alias("local_date"))
        .agg(
            F.count("*").alias("block_count"),
            F.count_if(F.col("tx_count").isNull()).alias("empty_blocks"),
            or_zero(F.sum("gas_used")).alias("block_gas_used"),
            *(totals[name].alias(name) for name in count_aggs),
            *(
                combine_limbs(totals[f"{name}_high"], totals[f"{name}_low"]).alias(
                    f"{name}_wei"
                )
                for name in amount_cols
            ),
        )
    )


def daily_active_addresses(chain: Chain) -> DataFrame:
    """Return exact counts of active, new and cumulative addresses per day."""
    entries = explode_directions(chain.dated_transactions("from_address", "to_address"))
    # Aggregate to one row per address and day so that high-volume addresses do not skew the window.
    activity = entries.groupBy("address", "local_date").agg(*counts_by_direction())
    activity = activity.withColumn(
        "first_date", F.min("local_date").over(Window.partitionBy("address"))
    )
    daily_counts = activity.groupBy("local_date").agg(
        F.count_if(F.col("sent_count") > 0).alias("senders"),
        F.count_if(F.col("received_count") > 0).alias("recipients"),
        F.count("*").alias("active_addresses"),
        F.count_if(F.col("local_date").eqNullSafe(F.col("first_date"))).alias(
            "new_addresses"
        ),
    )
    return daily_counts.withColumn(
        "total_addresses", F.sum("new_addresses").over(calendar_window("local_date"))
    )


def sender_retention(chain: Chain) -> DataFrame:
    """Return weekly sender retention, with cohorts defined by the week of each sender's first transaction."""
    week_start = F.date_sub("local_date", F.weekday("local_date"))
    # Deduplicate to one row per sender and week so that high-volume senders do not skew the window.
    sender_weeks = (
        chain.dated_transactions("from_address")
        .select("from_address", week_start.alias("week"))
        .distinct()
    )
    with_cohort = sender_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("from_address"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    active_counts = with_cohort.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_senders")
    )
    # Every sender is active in its cohort's first week, so the maximum count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active_senders").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_senders") / F.col("cohort_size")
    )


def top_gas_consumers(chain: Chain, limit: int = 20) -> DataFrame:
    """Return each day's top recipients by gas used, with their gas share and the fees paid."""
    transactions = chain.dated_transactions("to_address", "gas_used", "gas_price")
    recipient_totals = materialize(
        transactions.where(F.col("to_address").isNotNull() & (F.col("gas_used") > 0))
        .groupBy("local_date", "to_address")
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("gas_used").alias("gas_used"),
            exact_sum(fee_wei()).alias("fees_wei"),
        )
    )
    daily_totals = (
        recipient_totals.groupBy("local_date")
        .agg(F.sum("gas_used"))
        .toDF("day", "day_gas")
    )
    top_recipients = top_per_group(
        recipient_totals, ["local_date"], [F.desc("gas_used"), "to_address"], limit
    )
    return top_recipients.join(
        daily_totals, F.col("local_date").eqNullSafe(F.col("day"))
    ).select(
        "local_date",
        "position",
        "to_address",
        "tx_count",
        "gas_used",
        (F.col("gas_used") / F.col("day_gas")).alias("gas_share"),
        "fees_wei",
    )


def largest_daily_transfers(chain: Chain, limit: int = 20) -> DataFrame:
    """Return each day's largest successful transfers by exact value. Ties are broken by chain order, earliest first."""
    address_cols = ["from_address", "to_address"]
    transactions = chain.dated_transactions(
        *CHAIN_ORDER, *address_cols, "value_string", "success"
    )
    transfers = transactions.select(
        "local_date", *CHAIN_ORDER, *address_cols, moved_wei().alias("value_wei")
    )
    top_transfers = top_per_group(
        transfers.where(F.col("value_wei") > 0),
        ["local_date"],
        [F.desc("value_wei"), *CHAIN_ORDER],
        limit,
    )
    return top_transfers.select(
        "local_date",
        "position",
        "transaction_hash",
        "block_number",
        *address_cols,
        "value_wei",
    )


def transaction_type_mix(chain: Chain) -> DataFrame:
    """Return each transaction type's daily share, mean gas price, call data volume and gas limit utilization."""
    transactions = chain.dated_transactions(
        "transaction_type", "gas_price", "n_input_bytes", "gas_used", "gas_limit"
    ).fillna({"transaction_type": UNKNOWN_TYPE})
    gas_utilization = F.when(
        F.col("gas_limit") > 0, F.try_divide("gas_used", "gas_limit")
    )
    type_stats = transactions.groupBy("local_date", "transaction_type").agg(
        F.count("*").alias("tx_count"),
        mean_price_gwei().alias("avg_gas_price_gwei"),
        or_zero(F.sum("n_input_bytes")).alias("input_bytes"),
        F.avg(gas_utilization).alias("avg_limit_use"),
    )
    share = F.col("tx_count") / F.sum("tx_count").over(Window.partitionBy("local_date"))
    return type_stats.select(
        "local_date",
        "transaction_type",
        "tx_count",
        share.alias("share"),
        "avg_gas_price_gwei",
        "input_bytes",
        "avg_limit_use",
    )
