"""Smart contract activity: deployments, method calls, token transfers and sandwich attack candidates.

Call data can be 128 kB, so each job uses `Chain.deriving` to extract only the fields it needs before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.functions.amounts import WEI_TYPE
from chainhouse.functions.call_data import (
    extract_address,
    as_decimal_text,
    derive_contract_address,
    has_words,
    is_call,
    method_selector,
    argument_word,
)
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize

# Selector and argument word count for the ERC-20 methods transfer(payee, amount), approve(spender, amount) and
# transferFrom(payer, payee, amount).
TOKEN_METHODS = {
    "transfer": ("a9059cbb", 2),
    "approve": ("095ea7b3", 2),
    "transfer_from": ("23b872dd", 3),
}


def contract_deployments(chain: Chain) -> DataFrame:
    """Return successful contract creations with the derived contract address."""
    transactions = chain.deriving(
        code_bytes=F.length("input").cast("long")
    ).transactions(
        "transaction_hash",
        "block_number",
        "from_address",
        "to_address",
        "nonce",
        "success",
        "code_bytes",
    )
    return transactions.where(F.col("success") & F.col("to_address").isNull()).select(
        "transaction_hash",
        "block_number",
        F.col("from_address").alias("deployer"),
        "nonce",
        derive_contract_address(F.col("from_address"), F.col("nonce")).alias(
            "contract_address"
        ),
        "code_bytes",
    )


def method_usage(chain: Chain) -> DataFrame:
    """Aggregate calls, distinct senders, failures, mean gas and first and latest block per contract and method."""
    transactions = chain.deriving(
        selector=F.when(is_call(), method_selector())
    ).transactions(
        "to_address", "selector", "from_address", "success", "gas_used", "block_number"
    )
    mean_gas = F.try_divide(
        F.sum(F.col("gas_used").cast(WEI_TYPE)).cast("double"), F.count("gas_used")
    )
    return (
        transactions.dropna(subset="selector")
        .groupBy("to_address", "selector")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("from_address").alias("senders"),
            F.count_if(~F.col("success")).alias("failed_calls"),
            mean_gas.alias("avg_gas_used"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("latest_block"),
        )
    )


def token_calls(chain: Chain, *methods: str) -> DataFrame:
    """Decode successful calls to the given `TOKEN_METHODS`.

    Each row has the chain position, sender, `token`, `method`, `payer`, `payee` and `amount`.
    The amount is a 32-byte word. In an approval, the payer is the owner and the payee is the spender.
    """

    def match_method(method: str) -> Column:
        selector_hex, num_words = TOKEN_METHODS[method]
        return F.when(
            (method_selector() == F.lit(bytes.fromhex(selector_hex)))
            & has_words(num_words),
            method,
        )

    method = F.coalesce(*map(match_method, methods))
    is_transfer_from = match_method("transfer_from").isNotNull()
    payee_index = F.when(method.isNotNull(), is_transfer_from.cast("int"))
    decoded_cols = {
        "method": method,
        "payer": F.when(is_transfer_from, extract_address(argument_word(0))).when(
            method.isNotNull(), F.col("from_address")
        ),
        "payee": extract_address(argument_word(payee_index)),
        "amount": argument_word(payee_index + 1),
    }
    columns = [
        *schemas.CHAIN_ORDER,
        "from_address",
        "to_address",
        "success",
        *decoded_cols,
    ]
    calls = (
        chain.deriving(**decoded_cols)
        .transactions(*columns)
        .where("success")
        .dropna(subset=["to_address", "method"])
    )
    return calls.drop("success").withColumnRenamed("to_address", "token")


def token_transfer_calls(chain: Chain) -> DataFrame:
    """Return successful ERC-20 transfer calls with the payer, payee and full 256-bit amount as a decimal string."""
    amount = as_decimal_text(F.col("amount")).alias("token_amount")
    transfers = token_calls(chain, "transfer", "transfer_from")
    return transfers.select(
        "transaction_hash", "block_number", "token", "method", "payer", "payee", amount
    )


def sandwich_candidates(chain: Chain) -> DataFrame:
    """Find successful calls immediately preceded and followed by one other sender's calls to the same contract."""
    transactions = chain.deriving(is_call=is_call()).transactions(
        "transaction_hash",
        "block_number",
        "transaction_index",
        "from_address",
        "to_address",
        "success",
        "is_call",
    )
    calls = materialize(transactions.where(F.col("success") & F.col("is_call")))

    def select_for_role(
        role: str, offset_from_victim: int, sender_alias: str
    ) -> DataFrame:
        return calls.select(
            F.col("transaction_hash").alias(f"{role}_hash"),
            "block_number",
            (F.col("transaction_index") - offset_from_victim).alias("victim_index"),
            F.col("from_address").alias(sender_alias),
            F.col("to_address").alias("contract"),
        )

    join_keys = ["block_number", "victim_index", "contract"]
    front_back_pairs = select_for_role("front", -1, "actor").join(
        select_for_role("back", 1, "actor"), [*join_keys, "actor"]
    )
    return (
        front_back_pairs.join(select_for_role("victim", 0, "victim"), join_keys)
        .where(F.col("victim") != F.col("actor"))
        .select(
            "front_hash",
            "victim_hash",
            "back_hash",
            "block_number",
            "victim_index",
            "actor",
            "contract",
        )
    )
