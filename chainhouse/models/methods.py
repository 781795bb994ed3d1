"""Per-method statistics shared by the gas and failure models, with fallbacks for unseen methods.

Transactions are grouped at three increasingly specific levels: kind, selector, and selector plus recipient.
A model stores statistics for each group, and each group's estimate is shrunk toward that of its parent group,
more strongly the fewer examples it has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.call_data import is_call, method_selector
from chainhouse.operators.joins import skew_join
from chainhouse.sources.chain import Chain
from chainhouse.sources.folders import Folder

_GROUP_LEVELS = ["by_kind", "by_selector", "by_method"]


def featurize_transactions(chain: Chain, *columns: str) -> DataFrame:
    """Return timestamped transactions with the given columns, three group keys and `size`, the log input length."""
    kind = (
        F.when(F.isnull("to_address"), "creation")
        .when(is_call(), "call")
        .when(F.isnull("input"), "unknown")
        .otherwise("transfer")
    )
    method = F.coalesce(F.when(is_call(), F.hex(method_selector())), kind)
    features = {
        "by_kind": kind,
        "by_selector": method,
        "by_method": F.concat_ws(
            " ", method, F.when(kind != "transfer", F.hex("to_address"))
        ),
        "size": F.log1p(F.coalesce(F.length("input"), F.lit(0))),
    }
    return chain.deriving(**features).timed_transactions(
        "transaction_hash", *columns, *features
    )


def write_group_stats(
    transactions: DataFrame, path: str, aggregates: Mapping[str, Column]
) -> None:
    """Compute the `examples` count and given aggregates per group in one pass, and write them partitioned by level."""
    levels = F.explode(
        F.create_map(
            *(item for level in _GROUP_LEVELS for item in (F.lit(level), F.col(level)))
        )
    )
    group_stats = (
        transactions.select("*", levels.alias("level", "group"))
        .groupBy("level", "group")
        .agg(
            F.count("*").alias("examples"),
            *(agg.cast("double").alias(name) for name, agg in aggregates.items()),
        )
    )
    group_stats.write.partitionBy("level").parquet(path)
    for level in _GROUP_LEVELS:
        _level_folder(transactions, path, level).create()


def with_hierarchical_estimate(
    transactions: DataFrame,
    path: str,
    stat_cols: Sequence[str],
    output_col: str,
    prior: float,
    update_expr: Column,
) -> DataFrame:
    """Add `output_col`, initialized to `prior` and updated with `update_expr` at each level with a matching group.

    `update_expr` can reference the current estimate and the group's saved statistics. Each level is read separately
    so that the two coarser levels are small enough to broadcast.
    """
    schema = ", ".join(
        ["group string", "examples long", *(f"{name} double" for name in stat_cols)]
    )
    reader = transactions.sparkSession.read.schema(schema)
    estimates = transactions.withColumn(output_col, F.lit(prior))
    for level in _GROUP_LEVELS:
        group_stats = reader.parquet(
            _level_folder(transactions, path, level).path
        ).withColumnRenamed("group", level)
        joined = skew_join(estimates, group_stats, level, "left")
        estimates = joined.withColumn(
            output_col, F.coalesce(update_expr, output_col)
        ).drop("examples", *stat_cols)
    return estimates


def _level_folder(transactions: DataFrame, path: str, level: str) -> Folder:
    return Folder(transactions.sparkSession, path) / f"level={level}"
