"""Token holdings and allowances, derived from successful standard token calls.

Amounts are exact, arbitrary-precision decimal strings. Internal contract transfers do not appear in call data,
and opening balances are unknown, so a net amount can be negative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.functions.call_data import WORD_BYTES, as_decimal_text
from chainhouse.functions.wide_integers import (
    to_wide_integer,
    propagate_carries,
    is_negative,
    wide_sum,
    format_wide_integer,
)
from chainhouse.operators.calls import token_calls
from chainhouse.operators.joins import skew_join
from chainhouse.operators.ordering import running_sums
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize

# By convention, an allowance of the maximum uint256 value is never decremented.
UNLIMITED_ALLOWANCE = b"\xff" * WORD_BYTES

_SIDE_SIGNS = {"payee": 1, "payer": -1}
_ALLOWANCE_KEY = ["token", "owner", "spender"]


def token_holdings(chain: Chain) -> DataFrame:
    """Return inbound and outbound transfer counts, `net_amount` and `holder_rank` for each token and address.

    A self-transfer counts in both directions. Ties share a rank and leave a gap, as in SQL `RANK`. Distinct amounts
    are ranked across range partitions, so the holders of a popular token are never sent to a single task.
    """
    side_structs = (
        F.struct(F.col(side).alias("address"), F.lit(sign).alias("sign"))
        for side, sign in _SIDE_SIGNS.items()
    )
    entries = token_calls(chain, "transfer", "transfer_from").select(
        "token", "amount", F.inline(F.array(*side_structs))
    )
    totals = entries.groupBy("token", "address").agg(
        F.count_if(F.col("sign") > 0).alias("transfers_in"),
        F.count_if(F.col("sign") < 0).alias("transfers_out"),
        wide_sum(to_wide_integer(F.col("amount"), F.col("sign"))).alias("net"),
    )
    holdings = materialize(
        totals.withColumns(
            {
                "net_amount": format_wide_integer(F.col("net")),
                "net": propagate_carries(F.col("net")),
            }
        )
    )

    holder_counts = holdings.groupBy("token", "net").count()
    cumulative_counts = running_sums(
        holder_counts, ["token"], [F.desc("net")], {"as_rich": F.col("count")}
    )
    rank = (F.col("as_rich") - F.col("count") + 1).alias("holder_rank")
    return skew_join(
        holdings, cumulative_counts.select("token", "net", rank), ["token", "net"]
    ).drop("net")


def token_allowances(chain: Chain) -> DataFrame:
    """Return the latest approval per token, owner and spender, with subsequent `withdrawals` and the `remaining_amount`.

    Approvals of 0 (revocations) are included. An `unlimited` allowance is never decremented, and all others are
    floored at 0. Withdrawals without a prior approval are ignored.
    """
    is_approval = F.col("method") == "approve"
    calls = materialize(
        token_calls(chain, "approve", "transfer_from").select(
            "token",
            F.col("payer").alias("owner"),
            F.when(is_approval, F.col("payee"))
            .otherwise(F.col("from_address"))
            .alias("spender"),
            F.struct(*schemas.CHAIN_ORDER, "amount").alias("call"),
            "method",
        )
    )
    latest_approvals = (
        calls.where(is_approval)
        .groupBy(*_ALLOWANCE_KEY)
        .agg(F.max("call").alias("approval"))
    )
    balances = (
        skew_join(calls, latest_approvals, _ALLOWANCE_KEY)
        .where(F.col("call") >= F.col("approval"))
        .groupBy(*_ALLOWANCE_KEY, "approval")
        .agg(
            F.count_if(~is_approval).alias("withdrawals"),
            wide_sum(
                to_wide_integer(
                    F.col("call.amount"), F.when(is_approval, 1).otherwise(-1)
                )
            ).alias("balance"),
        )
        .withColumn("approved_amount", as_decimal_text(F.col("approval.amount")))
    )
    is_unlimited = F.col("approval.amount") == F.lit(UNLIMITED_ALLOWANCE)
    balance = F.col("balance")
    remaining_amount = F.when(is_unlimited, F.col("approved_amount")).when(
        is_negative(balance), "0"
    )
    return balances.select(
        *_ALLOWANCE_KEY,
        "approval.transaction_hash",
        "approval.block_number",
        "approved_amount",
        is_unlimited.alias("unlimited"),
        "withdrawals",
        remaining_amount.otherwise(format_wide_integer(balance)).alias(
            "remaining_amount"
        ),
    )
