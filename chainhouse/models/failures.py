"""Predict a transaction's failure probability from features known before execution.

A logistic regression combines two signals: the method's historical failure rate, and whether the gas limit covers
the method's typical gas usage.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.numbers import or_zero
from chainhouse.models.gas_used import predict_gas, train_gas_model
from chainhouse.models.linear import LinearModel
from chainhouse.models.methods import (
    featurize_transactions,
    write_group_stats,
    with_hierarchical_estimate,
)
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize

# The prior failure rate, and the smoothing weight of the parent group's rate, in examples.
_PRIOR_RATE = 0.05
_PRIOR_EXAMPLES = 20
# Hinge features: how far log(gas limit / predicted gas) falls below each threshold.
_HEADROOM_THRESHOLDS = {"below_usual_gas": 0.0, "well_below_usual_gas": -0.3}
_MIN_HEADROOM = -1.0
_FEATURE_COLUMNS = ["method_log_odds", *_HEADROOM_THRESHOLDS]
_FEATURE_DECIMALS = 2
# The ridge penalty is divided by the number of examples, so regularization weakens as the training set grows.
_WEIGHT_PENALTY = 10.0
_LOG_ODDS_LIMIT = 12.0


def train_failure_model(transactions: DataFrame, path: str) -> None:
    """Train and save the model from featurized transactions with `gas_limit`, `gas_used` and a non-null `success`."""
    label = (~F.col("success")).cast("int")
    train_gas_model(transactions, f"{path}/gas")
    write_group_stats(transactions, f"{path}/rates", {"failures": F.sum(label)})

    # Rounded features have low cardinality, so the regression iterates over weighted groups, not transactions.
    rounded_features = [
        F.round(name, _FEATURE_DECIMALS).alias(name) for name in _FEATURE_COLUMNS
    ]
    features_df = _with_features(transactions, path, own_failure=label)
    train_df = materialize(
        features_df.groupBy(label.alias("label"), *rounded_features).count()
    )
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    if len(label_counts) == 2:
        reg_param = _WEIGHT_PENALTY / sum(label_counts.values())
        model = LinearModel.fit(
            LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4),
            train_df,
            _FEATURE_COLUMNS,
        )
    else:
        model = LinearModel(
            math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
        )
    model.save(transactions.sparkSession, f"{path}/log_odds")


def predict_failure(transactions: DataFrame, path: str) -> DataFrame:
    """Add `failure_probability` to featurized transactions with `gas_limit`, using the saved model."""
    log_odds = LinearModel.load(transactions.sparkSession, f"{path}/log_odds").value()
    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-_LOG_ODDS_LIMIT)), F.lit(_LOG_ODDS_LIMIT)
    )
    probability = (1 / (1 + F.exp(-clipped_log_odds))).alias("failure_probability")
    return _with_features(transactions, path).select(*transactions.columns, probability)


def predict_transaction_failure(chain: Chain, cutoff_ts: int, path: str) -> DataFrame:
    """Train on transactions before the cutoff and return predictions and actual outcomes for the rest."""
    featurized = featurize_transactions(chain, "success", "gas_limit", "gas_used")
    transactions = materialize(featurized.dropna(subset="success"))
    is_train = F.col("block_timestamp") < cutoff_ts
    train_failure_model(transactions.where(is_train), path)
    return predict_failure(transactions.where(~is_train), path).select(
        "transaction_hash", (~F.col("success")).alias("failed"), "failure_probability"
    )


def _with_features(
    transactions: DataFrame, path: str, own_failure: Column | None = None
) -> DataFrame:
    """Add the feature columns. A training row's label, `own_failure`, is excluded from its rates to avoid leakage."""
    failures = F.col("failures")
    examples = F.col("examples")
    rate = F.col("rate")
    if own_failure is not None:
        failures = failures - own_failure
        examples = examples - 1
    smoothed_rate = (failures + _PRIOR_EXAMPLES * rate) / (examples + _PRIOR_EXAMPLES)
    with_gas = predict_gas(transactions, f"{path}/gas")
    with_rate = with_hierarchical_estimate(
        with_gas, f"{path}/rates", ["failures"], "rate", _PRIOR_RATE, smoothed_rate
    )

    headroom = F.greatest(
        or_zero(F.log(F.col("gas_limit") / F.col("predicted_gas"))),
        F.lit(_MIN_HEADROOM),
    )
    shortfalls = {
        name: F.greatest(threshold - headroom, F.lit(0.0))
        for name, threshold in _HEADROOM_THRESHOLDS.items()
    }
    epsilon = math.exp(-_LOG_ODDS_LIMIT)
    return with_rate.withColumns(
        {
            "method_log_odds": F.log((rate + epsilon) / (1 - rate + epsilon)),
            **shortfalls,
        }
    )
