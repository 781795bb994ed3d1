"""Integer arithmetic helpers for block heights, epoch seconds and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_multiple(number: Column, width: Column | int) -> Column:
    """Round down to the nearest multiple of `width`."""
    return number - F.pmod(number, F.lit(width))


def ceil_to_multiple(number: Column, width: Column | int) -> Column:
    """Round up to the nearest multiple of `width`."""
    return number + F.pmod(-number, F.lit(width))


def or_zero(number: Column | str) -> Column:
    """Replace null, such as the sum of an empty group, with 0."""
    return F.coalesce(number, F.lit(0))
