"""A linear model over named columns, fitted with MLlib, saved as Parquet and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MODEL_SCHEMA = "intercept double, weights map<string, double>"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an `intercept` and `weights` keyed by feature column name."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        feature_cols: Sequence[str],
    ) -> Self:
        """Fit the estimator to a DataFrame containing the feature columns and the estimator's label column."""
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(df)
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that must not already exist."""
        weights = F.create_map(
            *(F.lit(item) for entry in self.weights.items() for item in entry)
        )
        spark.range(1, numPartitions=1).select(
            F.lit(float(self.intercept)).alias("intercept"),
            weights.cast("map<string, double>").alias("weights"),
        ).write.parquet(path)

    def value(self) -> Column:
        """Return the linear predictor as a column expression."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
