"""Test that skew-aware operators match a plain window or join and split the hot key across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainhouse.operators import joins, ordering
from tests.rows import values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with about half of its rows in group 17."""
    row_id = F.col("id")
    group = F.when(row_id % 2 == 0, 17).otherwise(row_id % 41).alias("group")
    return spark.range(2_000).select(
        row_id, group, (F.hash(row_id) % 50).cast("long").alias("amount")
    )


def count_large_group_partitions(df):
    return len(
        {
            row.task
            for row in df.withColumn("task", F.spark_partition_id()).collect()
            if row.group == 17
        }
    )


@pytest.mark.parametrize("keys", [["group"], []])
def test_running_sums_match_plain_window(skewed, keys):
    amount = F.col("amount")
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "*",
        F.sum(amount).over(window.orderBy(F.desc("id"))),
        F.sum(amount).over(window),
    )
    result_df = ordering.running_sums(
        skewed, keys, [F.desc("id")], {"so_far": amount}, {"total": amount}
    )
    assert values(result_df) == values(expected_df)


def test_with_previous_matches_lag_across_slice_boundaries(skewed):
    expected_df = skewed.select(
        "*", F.lag("amount").over(Window.partitionBy("group").orderBy("id"))
    )
    assert values(
        ordering.with_previous(skewed, ["group"], ["id"], "amount")
    ) == values(expected_df)


def test_running_sums_split_hot_key_across_partitions(skewed):
    assert (
        count_large_group_partitions(
            ordering.running_sums(skewed, ["group"], ["id"], {"nth": F.lit(1)})
        )
        > 1
    )


def test_exact_percentiles_use_nearest_rank_method(skewed):
    percentiles = {"least": 0, "p10": 10, "median": 50, "p99": 99, "greatest": 100}
    expected = []
    for group, amounts in (
        skewed.groupBy("group").agg(F.sort_array(F.collect_list("amount"))).collect()
    ):
        ranks = [
            max(1, -(-percentile * len(amounts) // 100))
            for percentile in percentiles.values()
        ]
        expected.append((group, len(amounts), *(amounts[rank - 1] for rank in ranks)))
    counts_df = skewed.groupBy("group", "amount").count()
    assert values(
        ordering.exact_percentiles(counts_df, ["group"], "amount", percentiles)
    ) == sorted(expected)


def test_deduplication_compares_unsigned_bytes_and_sorts_nulls_last(spark):
    df = spark.sql(
        "VALUES (1, NULL, 1), (1, X'80', 2), (1, X'7F', NULL), (1, X'7F', 3), (2, NULL, NULL)"
    )
    assert values(ordering.deduplicate_by_key(df, ["col1"])) == [
        (1, b"\x7f", 3),
        (2, None, None),
    ]


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    ordering.top_per_group(skewed, ["group"], ["id"], 100).explain()
    assert "100, Partial" in capsys.readouterr().out


def test_join_groups_matches_left_join_and_distributes_hot_key(
    skewed, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "LARGEST_GROUPS", 3)
    members_df = skewed.withColumn("group", F.nullif("group", F.lit(5)))
    groups_df = members_df.where("group != 7").groupBy("group").count()
    joined_df = joins.join_groups(members_df, groups_df, ["group"], "count")
    assert values(joined_df) == values(
        members_df.join(groups_df, "group", "left"), *joined_df.columns
    )
    assert count_large_group_partitions(joined_df) == 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, capsys, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    row_id = F.col("id")
    df = spark.range(20_000, numPartitions=8).select(
        row_id, F.greatest(row_id % 100, F.lit(80)).alias("group")
    )
    counts_df = df.where("group < 90").groupBy("group").count()
    totals_df = joins.skew_join(df, counts_df, "group", how).groupBy("group").sum()
    assert values(totals_df) == values(
        df.join(counts_df, "group", how).groupBy("group").sum()
    )
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.usefixtures("many_tasks")
def test_top_per_group_ranks_in_slices_above_window_group_limit_threshold(spark):
    df = spark.range(3_000).withColumn("key", F.when(F.col("id") < 2_000, 1))
    top_df = ordering.top_per_group(df, ["key"], [F.desc("id")], 1_500)
    assert "_slice" in top_df._jdf.queryExecution().executedPlan().toString()
    expected = [(1, n, 2_000 - n) for n in range(1, 1_501)] + [
        (None, n, 3_000 - n) for n in range(1, 1_001)
    ]
    assert values(top_df) == expected
