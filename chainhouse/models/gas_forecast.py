"""Forecast the hourly median gas price from the time of day and preceding hours.

The log price is modeled as daily seasonality plus a deviation. Deviations are autocorrelated, so the last observed
one is carried forward with exponential decay.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.amounts import WEI_PER_GWEI
from chainhouse.functions.times import DAY, HOUR
from chainhouse.models.linear import LinearModel
from chainhouse.operators.gas_percentiles import hourly_percentiles
from chainhouse.operators.ordering import calendar_window
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize

_SEASONAL_FEATURES = ["day_sine", "day_cosine"]
# Each half-life produces one feature from the decayed previous deviation.
_HALF_LIVES = {"brief_deviation": 2 * HOUR, "lasting_deviation": 2 * DAY}
# One mistyped price can determine the median of a low-volume hour, so log deviations are clipped.
_MAX_DEVIATION = 2.0
# Weight of the ridge penalty, in hours of data. It stabilizes a short history and has little effect on a long one.
_PRIOR_HOURS = 1.0


def hourly_prices(chain: Chain) -> DataFrame:
    """Return the median positive gas price as `actual_gwei`, for each hour that has one."""
    transactions = chain.timed_transactions("gas_price").where(F.col("gas_price") > 0)
    medians = hourly_percentiles(transactions, {"median": 50})
    return medians.select(
        "hour_ts", (F.col("median") / WEI_PER_GWEI).alias("actual_gwei")
    )


def train_forecast_model(prices: DataFrame, path: str) -> None:
    """Fit the daily seasonality and autoregressive deviation models to hourly prices, and save both.

    With fewer than two hours there are no lagged values to fit, so the forecast falls back to the last price.
    """
    n_hours = prices.count()
    if n_hours < 2:
        seasonal_model = LinearModel(0.0)
        ar_model = LinearModel(0.0, {"last_log_price": 1.0})
    else:
        seasonal_model = LinearModel.fit(
            _build_regression("log_price", n_hours),
            _with_time_of_day(prices),
            _SEASONAL_FEATURES,
        )
        ar_model = LinearModel.fit(
            _build_regression("deviation", n_hours),
            _with_lag_features(prices, seasonal_model),
            list(_HALF_LIVES),
        )
    seasonal_model.save(prices.sparkSession, f"{path}/wave")
    ar_model.save(prices.sparkSession, f"{path}/persistence")


def forecast_prices(prices: DataFrame, path: str) -> DataFrame:
    """Return the naive forecast (the previous price) and the saved model's forecast for every hour but the first.

    To forecast the next hour, add a row for it with a null `actual_gwei`.
    """
    seasonal_model, ar_model = (
        LinearModel.load(prices.sparkSession, f"{path}/{name}")
        for name in ("wave", "persistence")
    )
    forecast = F.exp(seasonal_model.value() + ar_model.value()).alias("forecast_gwei")
    return _with_lag_features(prices, seasonal_model).select(
        "hour_ts", "actual_gwei", "naive_gwei", forecast
    )


def forecast_gas_price(chain: Chain, cutoff_ts: int, path: str) -> DataFrame:
    """Train on the hours before the cutoff and forecast the rest."""
    prices = materialize(hourly_prices(chain))
    is_train = F.col("hour_ts") < cutoff_ts
    train_forecast_model(prices.where(is_train), path)
    return forecast_prices(prices, path).where(~is_train)


def _build_regression(label_col: str, n_hours: int) -> LinearRegression:
    return LinearRegression(
        labelCol=label_col, solver="normal", regParam=_PRIOR_HOURS / n_hours
    )


def _with_time_of_day(prices: DataFrame) -> DataFrame:
    angle = F.pmod("hour_ts", F.lit(DAY)) * (2 * math.pi / DAY)
    return prices.withColumns(
        {
            "log_price": F.log("actual_gwei"),
            "day_sine": F.sin(angle),
            "day_cosine": F.cos(angle),
        }
    )


def _with_lag_features(prices: DataFrame, seasonal_model: LinearModel) -> DataFrame:
    deviation = F.least(
        F.greatest(F.col("log_price") - seasonal_model.value(), F.lit(-_MAX_DEVIATION)),
        F.lit(_MAX_DEVIATION),
    )
    previous = F.lag(F.struct("hour_ts", "actual_gwei", "log_price", "deviation")).over(
        calendar_window("hour_ts")
    )
    elapsed = F.col("hour_ts") - F.col("last.hour_ts")
    return (
        _with_time_of_day(prices)
        .withColumn("deviation", deviation)
        .withColumn("last", previous)
        .dropna(subset="last")
        .withColumns(
            {
                "naive_gwei": F.col("last.actual_gwei"),
                "last_log_price": F.col("last.log_price"),
                **{
                    name: F.col("last.deviation") * F.pow(0.5, elapsed / half_life)
                    for name, half_life in _HALF_LIVES.items()
                },
            }
        )
    )
