"""Inclusive block number ranges, used to prune scans to the blocks that a batch covers."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.numbers import floor_to_multiple
from chainhouse.schemas import RANGE_BLOCKS

# A bound of None means unbounded.
Span = tuple[int | None, int | None]
UNBOUNDED_SPANS = ((None, None),)


def spans_of(df: DataFrame, width: int = RANGE_BLOCKS) -> list[Span]:
    """Return sorted spans that cover every `block_number` in `df`, skipping empty buckets of `width` blocks."""
    number = F.col("block_number")
    bounds_df = (
        df.where(number.isNotNull())
        .groupBy(floor_to_multiple(number, width))
        .agg(F.min(number), F.max(number))
    )
    spans = []
    for bucket_start, first, last in sorted(bounds_df.collect()):
        is_adjacent = spans and spans[-1][1] >= bucket_start - width
        spans.append((spans.pop()[0] if is_adjacent else first, last))
    return spans


def in_spans(number: Column, spans: Sequence[Span]) -> Column:
    """Return a predicate that is true if `number` falls within any of the spans."""
    return overlaps_spans(number, number, spans)


def overlaps_spans(lower: Column, upper: Column, spans: Sequence[Span]) -> Column:
    """Return a predicate that is true if the inclusive range from `lower` to `upper` overlaps any of the spans."""

    def overlaps(first: int | None, last: int | None) -> Column:
        return (F.lit(True) if first is None else upper >= first) & (
            F.lit(True) if last is None else lower <= last
        )

    return reduce(or_, (overlaps(*span) for span in spans), F.lit(False))
