"""Primary key, unique position and not-null checks for the serving tables, since Parquet enforces no constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse import schemas


def block_violations(blocks: DataFrame) -> DataFrame:
    """Count constraint `violations` per `rule` in the incoming blocks."""
    return _key_violations(
        blocks, "block_number", schemas.required_columns(schemas.BLOCKS)
    )


def transaction_violations(transactions: DataFrame) -> DataFrame:
    """Count constraint `violations` per `rule` in the incoming transactions."""
    required_cols = schemas.required_columns(schemas.TRANSACTIONS)
    tx_positions = transactions.select(*schemas.CHAIN_ORDER).dropna().distinct()
    return _key_violations(transactions, "transaction_hash", required_cols).unionByName(
        count_violations(
            find_duplicate_positions(tx_positions), {"shared_position": F.count("*")}
        )
    )


def find_duplicate_positions(transactions: DataFrame) -> DataFrame:
    """Return the positions shared by multiple transactions. The input must already be deduplicated."""
    return (
        transactions.groupBy(*schemas.POSITION)
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )


def has_any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null. Parquet null-count statistics let this filter skip whole files."""
    return reduce(or_, map(F.isnull, columns))


def null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Count the distinct rows with a null in each required column, reported as rule `<column>_null`."""
    invalid_rows = df.where(has_any_null(required_cols)).distinct()
    return count_violations(
        invalid_rows,
        {f"{name}_null": F.count_if(F.isnull(name)) for name in required_cols},
    )


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate one aggregate per rule and unpivot to `rule` and `violations` columns, including zero counts."""
    counts = df.agg(*(count_expr.alias(rule) for rule, count_expr in rules.items()))
    return counts.unpivot([], list(rules), "rule", "violations").fillna(0)


def _key_violations(
    df: DataFrame, key_col: str, required_cols: Sequence[str]
) -> DataFrame:
    null_checks = {f"{name}_null": F.isnull(name) for name in required_cols}
    key_stats = (
        with_digest(df)
        .groupBy(key_col)
        .agg(
            F.count("*").alias("rows"),
            F.expr("min(_high) != max(_high) OR min(_low) != max(_low)").alias(
                "differ"
            ),
            *(F.count_if(is_null).alias(rule) for rule, is_null in null_checks.items()),
        )
    )
    has_key = F.col(key_col).isNotNull()
    return count_violations(
        key_stats,
        {
            "repeated_key": F.count_if(has_key & (F.col("rows") > 1)),
            "conflicting_key": F.count_if(has_key & F.col("differ")),
            **{rule: F.sum(rule) for rule in null_checks},
        },
    )


def with_digest(df: DataFrame) -> DataFrame:
    """Add `_high` and `_low`, 120 bits of each row's SHA-256, to compare rows without shuffling their contents."""

    def serialize_column(name: str, dtype: str) -> str:
        if dtype in ("string", "binary"):
            return (
                f"coalesce(concat(octet_length(`{name}`), ':', string(`{name}`)), '')"
            )
        # Adding zero normalizes -0.0 to 0.0, so that these equal values hash the same.
        return f"coalesce(string(`{name}`{' + 0' if dtype == 'double' else ''}), '')"

    digest = F.expr(
        f"sha2(concat_ws(',', {', '.join(serialize_column(*column) for column in df.dtypes)}), 256)"
    )
    hex_parts = {"_high": "left(_digest, 15)", "_low": "right(_digest, 15)"}
    bigint_exprs = (
        f"bigint(conv({hex_expr}, 16, 10)) AS {name}"
        for name, hex_expr in hex_parts.items()
    )
    return df.withColumn("_digest", digest).selectExpr("*", *bigint_exprs)
