"""Predict a transaction's gas usage from its recipient and call data, to suggest gas limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.models.methods import (
    featurize_transactions,
    write_group_stats,
    with_hierarchical_estimate,
)
from chainhouse.sources.chain import Chain

# Gas cost of a plain transfer. Gas is modeled as a multiple of this, defaulting to 1 without training data.
TRANSFER_GAS = 21_000

# Gas varies far less within a method than between methods, so even one example outweighs the parent group's estimate.
_PRIOR_EXAMPLES = 0.1
_SLOPE_PENALTY = 0.1
_STAT_COLUMNS = ["mean_size", "mean_log_gas", "slope"]


def filter_known_gas(transactions: DataFrame) -> DataFrame:
    """Keep successful transactions with positive `gas_used`, since only those show the full gas requirement."""
    return transactions.where(F.col("success") & (F.col("gas_used") > 0))


def train_gas_model(transactions: DataFrame, path: str) -> None:
    """Fit and save a ridge regression of log gas on log input length for each group of featurized transactions."""
    log_gas = F.log(F.col("gas_used") / TRANSFER_GAS)
    examples = F.count("*")
    slope = (
        examples
        * F.covar_pop("size", log_gas)
        / (examples * F.var_pop("size") + _SLOPE_PENALTY)
    )
    aggregates = dict(zip(_STAT_COLUMNS, (F.avg("size"), F.avg(log_gas), slope)))
    write_group_stats(filter_known_gas(transactions), path, aggregates)


def predict_gas(transactions: DataFrame, path: str) -> DataFrame:
    """Add `predicted_gas` to featurized transactions, using the saved model."""
    group_estimate = F.col("mean_log_gas") + F.col("slope") * (
        F.col("size") - F.col("mean_size")
    )
    examples = F.col("examples")
    smoothed_estimate = (
        examples * group_estimate + _PRIOR_EXAMPLES * F.col("log_gas")
    ) / (examples + _PRIOR_EXAMPLES)
    estimates = with_hierarchical_estimate(
        transactions, path, _STAT_COLUMNS, "log_gas", 0.0, smoothed_estimate
    )
    return estimates.withColumn("predicted_gas", TRANSFER_GAS * F.exp("log_gas")).drop(
        "log_gas"
    )


def estimate_gas_used(chain: Chain, cutoff_ts: int, path: str) -> DataFrame:
    """Train on transactions before the cutoff and return predicted and actual gas for the remaining successful ones."""
    transactions = featurize_transactions(chain, "success", "gas_used")
    is_train = F.col("block_timestamp") < cutoff_ts
    train_gas_model(transactions.where(is_train), path)
    test_df = filter_known_gas(transactions.where(~is_train))
    return predict_gas(test_df, path).select(
        "transaction_hash", "gas_used", "predicted_gas"
    )
