"""Exact signed sums of 256-bit words, which need about twice Spark's maximum decimal precision.

A wide integer is an array of eight base-2^32 limbs, most significant first. Limbs may be negative or exceed the base,
so words are summed limb by limb with ordinary partial aggregation, and carries are propagated only on the total.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainhouse.functions.call_data import PART_BYTES, WORD_BYTES, as_decimal_text

_PART_BASE = 256**PART_BYTES
_NUM_PARTS = WORD_BYTES // PART_BYTES
_CARRY_BYTES = 8
# Spark adds ten digits of precision when summing this type, which is enough for 10^18 words.
_PART_TYPE = "decimal(18,0)"


def to_wide_integer(word: Column, sign: Column | int = 1) -> Column:
    """Convert an unsigned big-endian word to a wide integer, multiplied by `sign` (1 or -1)."""
    limbs = (
        F.substring(word, start + 1, PART_BYTES)
        for start in range(0, WORD_BYTES, PART_BYTES)
    )
    return F.array(
        *(
            (F.conv(F.hex(limb), 16, 10).cast("long") * sign).cast(_PART_TYPE)
            for limb in limbs
        )
    )


def wide_sum(number: Column) -> Column:
    """Sum wide integers limb by limb. Each input must represent a single word."""
    return F.array(*(F.sum(number[index]) for index in range(_NUM_PARTS)))


def propagate_carries(number: Column) -> Column:
    """Return a struct of `high` (signed overflow) and `low` (the low 256 bits as hex) that sorts in numeric order."""

    def add_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc["high"]
        remainder = F.pmod(total, F.lit(_PART_BASE)).cast("long")
        low = F.concat(F.lpad(F.hex(remainder), 2 * PART_BYTES, "0"), acc["low"])
        return F.struct(
            F.call_function("div", total - remainder, F.lit(_PART_BASE)).alias("high"),
            low.alias("low"),
        )

    initial = F.struct(F.lit(0).cast("long").alias("high"), F.lit("").alias("low"))
    return F.aggregate(F.reverse(number), initial, add_limb)


def is_negative(number: Column) -> Column:
    """Check whether a wide integer is negative."""
    return propagate_carries(number)["high"] < 0


def format_wide_integer(number: Column) -> Column:
    """Format a wide integer as a decimal string without leading zeros, with a minus sign if negative."""

    def to_bytes(normalized: Column) -> Column:
        return F.unhex(
            F.concat(
                F.lpad(F.hex(normalized["high"]), 2 * _CARRY_BYTES, "0"),
                normalized["low"],
            )
        )

    magnitude = F.when(
        is_negative(number), F.transform(number, lambda limb: -limb)
    ).otherwise(number)
    # Wrap each intermediate result in a single-element array so it is evaluated once, however often it is referenced.
    binary = F.transform(F.array(propagate_carries(magnitude)), to_bytes)
    digits = F.transform(
        binary, lambda value: as_decimal_text(value, _CARRY_BYTES + WORD_BYTES)
    )[0]
    return F.concat(F.when(is_negative(number), "-").otherwise(""), digits)
