"""Joins for skewed keys, where a single block, address or duplicated hash can account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.operators.constraints import has_any_null

# Number of largest groups to broadcast. No remaining group can hold more than 0.1% of the rows.
LARGEST_GROUPS = 1_000


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of `rows` across tasks.

    Spark does not split a skewed join if an adjacent operator, such as an aggregation on the same key, shares its
    partitioning. Adding a hash of the keys as an extra join key prevents that reuse. The right side of a semi-join
    or anti-join cannot be split, so it is reduced to its distinct keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("left_semi", "left_anti"):
        other = other.select(*keys).distinct()
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_digest", key_hash).join(
        other.withColumn("_digest", key_hash), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def join_groups(
    members: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Left-join `members` to `groups`, which has one row per key and the group's size in the column named by `size`.

    The group sizes identify the hot keys up front. The rows of the largest groups are broadcast, and their members
    are salted to distribute them evenly in the shuffle.
    """
    keys = list(keys)
    value_cols = [name for name in groups.columns if name not in keys]
    largest_groups = groups.orderBy(F.desc(size), *keys).limit(LARGEST_GROUPS)
    hot_groups = F.broadcast(
        largest_groups.select(*keys, F.struct(*value_cols).alias("_hot"))
    )
    # Use a hash because the optimizer would remove a constant from the join keys.
    default_salt = F.hash(*keys)
    shuffled_groups = groups.select(
        *keys, default_salt.alias("_salt"), F.struct(*value_cols).alias("_other")
    )

    is_hot_or_null_key = F.isnotnull("_hot") | has_any_null(keys)
    joined = (
        members.join(hot_groups, keys, "left")
        .withColumn(
            "_salt",
            F.when(is_hot_or_null_key, F.hash(*members.columns)).otherwise(
                default_salt
            ),
        )
        .join(shuffled_groups, [*keys, "_salt"], "left")
    )
    return joined.select(
        *members.columns,
        *(F.coalesce("_hot", "_other")[name].alias(name) for name in value_cols),
    )
