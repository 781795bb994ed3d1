"""Skew-resistant ranks, running sums and percentiles.

A standard window processes each group in one task, and the busiest contract or hour can be a third of the chain.
These operators range-partition rows by the sort order into evenly sized *slices*, so a large group spans many tasks.
The window is evaluated within each slice and then adjusted by the carryover from preceding slices.

Group keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainhouse.functions.numbers import or_zero
from chainhouse.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


def top_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position`. Each task emits only its local top rows."""
    top_df = rows.orderBy(*order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with the keys, a 1-based `position` and the remaining columns.

    Spark applies limits up to `spark.sql.optimizer.windowGroupLimitThreshold` in each task before the shuffle.
    For higher limits, rows are ranked in slices. Neither path sends a whole large group to a single task.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        # Wrap the keys in a struct so that null keys are handled like any other value.
        ranked = running_sums(
            rows.withColumn("_group", F.struct(*keys)),
            ["_group"],
            order,
            {"position": F.lit(1)},
        )
    value_cols = [name for name in rows.columns if name not in keys]
    return ranked.where(F.col("position") <= limit).select(
        *keys, F.col("position").cast("int"), *value_cols
    )


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deterministically keep one row per key: the first when sorted by the other columns, ascending with nulls last."""
    order = [F.asc_nulls_last(name) for name in rows.columns if name not in key]
    return top_per_group(rows, key, order, 1).select(*rows.columns)


def calendar_window(column: str) -> WindowSpec:
    """Return an unpartitioned window for hourly or daily tables, which grow with time rather than data volume."""
    return Window.orderBy(F.asc_nulls_last(column))


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group sums: `running` up to and including the current row, and `totals` over the whole group.

    The sort key must be unique within a group and the summed values must not be null.
    """
    totals = totals or {}
    sliced = _slice(rows, keys, order)
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_slices_window = _cross_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )

    subtotals = {name: F.sum(value) for name, value in {**running, **totals}.items()}
    carryover_exprs = {
        name: F.sum(name).over(preceding_slices_window) for name in running
    }
    carryover_exprs |= {
        name: F.sum(name).over(Window.partitionBy(*keys)) - F.col(name)
        for name in totals
    }
    local_sums = {name: subtotals[name].over(running_window) for name in running}
    local_sums |= {name: subtotals[name].over(total_window) for name in totals}

    joined = sliced.withColumns(local_sums).join(
        _compute_slice_carryover(sliced, keys, subtotals, carryover_exprs),
        [_SLICE_COLUMN, *keys],
        "left",
    )
    sum_cols = [
        (F.col(name) + or_zero(F.col("_carried")[name])).alias(name)
        for name in local_sums
    ]
    return joined.select(*rows.columns, *sum_cols)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add `previous_<column>`, the lag of a non-null column within each group, in ascending order."""
    output_col = f"previous_{column}"
    sliced = _slice(rows, keys, order)
    local_lag = F.lag(column).over(
        Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)
    )
    last_value_agg = {output_col: F.max_by(column, F.struct(*order))}
    carryover = _compute_slice_carryover(
        sliced,
        keys,
        last_value_agg,
        {output_col: F.lag(output_col).over(_cross_slice_window(keys))},
    )
    joined = sliced.withColumn(output_col, local_lag).join(
        carryover, [_SLICE_COLUMN, *keys], "left"
    )
    return joined.select(
        *rows.columns,
        F.coalesce(output_col, F.col("_carried")[output_col]).alias(output_col),
    )


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute `sample_size` and the named percentiles per group, given one row per distinct value with its `count`.

    Uses the nearest-rank method, without interpolation: percentile p of n values is the value at ascending rank
    ceil(p * n / 100). Percentile 0 is the minimum.
    """
    count = F.col("count")
    ranked = running_sums(
        value_counts, keys, [value_col], {"rank": count}, {"sample_size": count}
    )
    percentile_cols = [
        F.min(
            F.when(
                F.col("rank") * 100 >= F.col("sample_size") * percentile,
                F.col(value_col),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.max("sample_size").alias("sample_size"), *percentile_cols
    )


def _slice(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition rows and add a slice ID. Bounds are sampled, so the result is materialized to keep them stable."""
    return materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    slice_aggs: Mapping[str, Column],
    carryover_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute the carryover into each slice of a group from the group's other slices, as the struct `_carried`.

    Only the first and last groups in a slice can span multiple slices, so the result has at most two rows per
    slice, regardless of data size.
    """
    partial_aggs = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *(value.alias(name) for name, value in slice_aggs.items())
    )
    carryover = partial_aggs.select(
        _SLICE_COLUMN,
        *keys,
        F.struct(*(value.alias(name) for name, value in carryover_exprs.items())).alias(
            "_carried"
        ),
        F.count("*").over(Window.partitionBy(*keys)).alias("_slices"),
    )
    return F.broadcast(carryover.where(F.col("_slices") > 1).drop("_slices"))
