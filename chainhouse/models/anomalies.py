"""Score transactions by how far they deviate from sender and market baselines.

Each component score is a surprisal: a negative log probability, up to a constant. The three components are therefore
additive, and a difference of 1 means about 2.7 times less likely. Group statistics are leave-one-out, because an
outlier in a small group would otherwise mask itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.amounts import parse_wei
from chainhouse.functions.numbers import floor_to_multiple
from chainhouse.functions.times import HOUR
from chainhouse.operators.joins import join_groups, skew_join
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize

# Weight of the prior, in transactions, when smoothing a group's variance and a sender's one-off recipient rate.
_PRIOR_EXAMPLES = 2
# Amounts and prices are heavy-tailed. A Student's t distribution keeps one extreme component from dominating the score.
_DEGREES_OF_FREEDOM = 4
# Prevents zero variance when all values in the market are equal.
_MIN_VARIANCE = 1e-4


def unusual_transactions(chain: Chain) -> DataFrame:
    """Return each transaction's anomaly `score`, its three components and the name of the largest as `reason`.

    - `value_score`: the amount compared with the sender's other amounts, or 0 if no value was sent.
    - `price_score`: the gas price compared with other gas prices in the same hour.
    - `recipient_score`: a one-off recipient, for a sender who rarely has such recipients.
    """
    pair_keys = ["from_address", "to_address"]
    output_columns = ["transaction_hash", "block_number", *pair_keys]
    transactions = materialize(
        chain.transactions(
            *output_columns, "value_string", "gas_price", "block_timestamp"
        ).select(
            *output_columns,
            floor_to_multiple(F.col("block_timestamp"), HOUR).alias("hour_ts"),
            F.log(parse_wei()).alias("value"),
            F.log1p("gas_price").alias("price"),
        )
    )
    value_baseline, price_baseline = _Habit.of_market(transactions, "value", "price")

    value_aggs = value_baseline.sums()
    price_aggs = price_baseline.sums()
    pair_stats = materialize(
        transactions.groupBy(*pair_keys).agg(
            F.count("to_address").alias("pair_tx"), *value_aggs.values()
        )
    )
    sender_stats = pair_stats.groupBy("from_address").agg(
        F.sum("pair_tx").alias("sender_tx"),
        F.count_if(F.col("pair_tx") == 1).alias("one_offs"),
        *(F.sum(name).alias(name) for name in value_aggs),
    )
    hourly_stats = transactions.groupBy("hour_ts").agg(*price_aggs.values())
    enriched = (
        skew_join(transactions, materialize(hourly_stats), "hour_ts", "left")
        .transform(
            skew_join,
            pair_stats.select(*pair_keys, "pair_tx").where(F.col("pair_tx") == 1),
            pair_keys,
            "left",
        )
        .transform(
            join_groups, materialize(sender_stats), ["from_address"], "sender_tx"
        )
    )

    one_off_rate = (F.col("one_offs") - 1 + _PRIOR_EXAMPLES) / (
        F.col("sender_tx") - 1 + _PRIOR_EXAMPLES
    )
    components = {
        "value": value_baseline.surprise(),
        "price": price_baseline.surprise(),
        "recipient": F.when(F.col("pair_tx") == 1, F.log(1 / one_off_rate)),
    }
    scored = enriched.select(
        *output_columns,
        *(
            F.coalesce(score, F.lit(0.0)).alias(f"{name}_score")
            for name, score in components.items()
        ),
    )
    top_component = F.greatest(
        *(
            F.struct(F.col(f"{name}_score").alias("part"), F.lit(name).alias("name"))
            for name in components
        )
    )
    return scored.withColumns(
        {
            "score": sum(F.col(f"{name}_score") for name in components),
            "reason": F.when(top_component["part"] > 0, top_component["name"]),
        }
    )


@dataclass(frozen=True)
class _Habit:
    """Baseline for a measure that is compared within groups, with its market-wide variance as the prior."""

    measure: str
    market_variance: float

    @classmethod
    def of_market(cls, transactions: DataFrame, *measures: str) -> list["_Habit"]:
        """Build a baseline for each measure, computing all market-wide variances in one pass."""
        variances = transactions.agg(*map(F.var_pop, measures)).first()
        return [
            cls(measure, max(variance or 0.0, _MIN_VARIANCE))
            for measure, variance in zip(measures, variances)
        ]

    def sums(self) -> dict[str, Column]:
        """Return the per-group aggregate expressions that `surprise` requires, keyed by column name."""
        value = F.col(self.measure)
        aggs = {
            "count": F.count(value),
            "sum": F.sum(value),
            "squares": F.sum(value * value),
        }
        return {
            f"{self.measure}_{name}": agg.alias(f"{self.measure}_{name}")
            for name, agg in aggs.items()
        }

    def surprise(self) -> Column:
        """Return the surprisal under a leave-one-out Student's t distribution; null if the group has no other values."""
        value = F.col(self.measure)
        count = F.col(f"{self.measure}_count")
        n_others = F.when(count > 1, count - 1)
        mean = (F.col(f"{self.measure}_sum") - value) / n_others
        sum_of_squares = F.greatest(
            F.col(f"{self.measure}_squares") - value * value - n_others * mean * mean,
            F.lit(0.0),
        )
        variance = (sum_of_squares + _PRIOR_EXAMPLES * self.market_variance) / (
            n_others - 1 + _PRIOR_EXAMPLES
        )
        t_squared = (value - mean) ** 2 / (variance * (1 + 1 / n_others))
        return (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(t_squared / _DEGREES_OF_FREEDOM)
