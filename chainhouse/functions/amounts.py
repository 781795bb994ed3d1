"""Exact parsing, arithmetic and formatting for wei amounts.

Values and fees can exceed 64 bits, so they are computed as 38-digit decimals, never as doubles. Malformed
input parses to null instead of failing the job.

Do not negate an amount or call `abs` on it: Spark keeps only 34 digits of either result. Subtract it from 0 instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainhouse.functions.identifiers import WHITE_SPACE
from chainhouse.functions.numbers import or_zero

WEI_TYPE = "decimal(38,0)"
# One digit below the type's precision, so adding a fee to an amount does not overflow.
MAX_AMOUNT_DIGITS = 37

# 1 ETH is 10^18 wei and is displayed to 8 decimal places; 1 Gwei is 10^9 wei and is displayed to 4.
ETH_DIGITS, ETH_PLACES = 18, 8
GWEI_DIGITS, GWEI_PLACES = 9, 4
WEI_PER_GWEI = float(10**GWEI_DIGITS)

_LONG_DECIMAL_TYPE = "decimal(19,0)"
_DECIMAL_AMOUNT_PATTERN = (
    rf"\A{WHITE_SPACE}*+([0-9]{{1,{MAX_AMOUNT_DIGITS}}}+){WHITE_SPACE}*+\z"
)
_HEX_AMOUNT_PATTERN = (
    rf"\A{WHITE_SPACE}*+(?:0[xX])?0*([0-9a-fA-F]{{1,32}}+){WHITE_SPACE}*+\z"
)
_LIMB_BASE = Decimal(10**24)


def parse_wei(text: Column | str = "value_string") -> Column:
    """Parse 1 to 37 ASCII digits as a wei amount, ignoring surrounding whitespace."""
    return F.regexp_extract(text, _DECIMAL_AMOUNT_PATTERN, 1).try_cast(WEI_TYPE)


def extract_hex_digits(text: Column | str) -> Column:
    """Extract up to 32 significant hex digits, ignoring case, prefix and padding; empty if there is no match."""
    return F.regexp_extract(text, _HEX_AMOUNT_PATTERN, 1)


def parse_hex_amount(digits: Column) -> Column:
    """Parse 1 to 32 hex digits as an amount; null for empty input or values of 10^37 and above.

    The argument is evaluated more than once, so it should be a plain column reference.
    """
    # `conv` is limited to 64 bits, so convert the two halves separately.
    high = F.conv(F.substring(F.lpad(digits, 32, "0"), 1, 16), 16, 10).cast(
        "decimal(20,0)"
    )
    low = F.conv(F.substring(digits, -16, 16), 16, 10).cast("decimal(20,0)")
    combined = F.try_add(F.try_multiply(high, F.lit(Decimal(2**64))), low).try_cast(
        f"decimal({MAX_AMOUNT_DIGITS},0)"
    )
    return F.when(F.octet_length(digits) <= 16, low).otherwise(combined).cast(WEI_TYPE)


def gas_cost(price: Column) -> Column:
    """Return the exact cost of a transaction's `gas_used` at the given price in wei."""
    return price.cast(_LONG_DECIMAL_TYPE) * F.col("gas_used").cast(_LONG_DECIMAL_TYPE)


def fee_wei() -> Column:
    """Return the transaction fee in wei; null if `gas_price` or `gas_used` is null."""
    return gas_cost(F.col("gas_price"))


def moved_wei() -> Column:
    """Return the transferred amount in wei; null unless `success` is true."""
    return F.when(F.col("success"), parse_wei())


def low_limb(amount: Column) -> Column:
    """Return the lowest 24 digits of an amount, preserving its sign.

    Summing high and low limbs separately avoids overflow regardless of row order. Use `combine_limbs` to
    recombine the sums.
    """
    return (
        F.when(_has_high_limb(amount), amount % F.lit(_LIMB_BASE))
        .otherwise(amount)
        .cast(WEI_TYPE)
    )


def high_limb(amount: Column) -> Column:
    """Return the digits of an amount above the lowest 24, preserving its sign."""
    quotient = (amount - amount % F.lit(_LIMB_BASE)) / F.lit(_LIMB_BASE)
    return F.when(_has_high_limb(amount), quotient.cast(WEI_TYPE)).otherwise(0)


def combine_limbs(high: Column, low: Column) -> Column:
    """Combine summed limbs into one amount; null if and only if the result exceeds 38 digits."""
    high_with_carry = high + high_limb(low)
    # Borrow one unit from the high limb so that the product overflows only if the total does.
    borrow = F.signum(high_with_carry).cast("int")
    total = F.try_add(
        F.try_multiply(high_with_carry - borrow, F.lit(_LIMB_BASE)),
        low_limb(low) + borrow * F.lit(_LIMB_BASE),
    )
    return F.when(high == 0, low).otherwise(total).cast(WEI_TYPE)


def exact_sum(amount: Column) -> Column:
    """Sum amounts exactly, skipping nulls. Return 0 for empty input and null if the total exceeds 38 digits."""
    return combine_limbs(
        or_zero(F.sum(high_limb(amount))), or_zero(F.sum(low_limb(amount)))
    )


def sum_gas_price() -> Column:
    """Sum `gas_price` as a decimal, which avoids overflow and is independent of row order."""
    return F.sum(F.col("gas_price").cast(_LONG_DECIMAL_TYPE))


def gwei_per_unit(total_wei: Column, units: Column) -> Column:
    """Divide a wei total by a unit count and convert to Gwei; null if the count is zero."""
    return F.try_divide(total_wei.cast("double"), units.cast("double")) / WEI_PER_GWEI


def mean_price_gwei() -> Column:
    """Compute the unweighted mean of the non-null gas prices, in Gwei."""
    return gwei_per_unit(sum_gas_price(), F.count("gas_price"))


def format_eth(wei: Column, places: int = ETH_PLACES, suffix: str = " ETH") -> Column:
    """Format wei as ETH, e.g. `1,234.5 ETH`, rounding half-even and dropping trailing fractional zeros."""
    return _format_units(wei, ETH_DIGITS, places, suffix)


def gwei_text(wei: Column, places: int = GWEI_PLACES, suffix: str = " Gwei") -> Column:
    """Show wei like `1,234.5679 Gwei`: rounded half-even, without trailing fractional zeros."""
    return _format_units(wei, GWEI_DIGITS, places, suffix)


def _has_high_limb(amount: Column) -> Column:
    return ~amount.between(F.lit(1 - _LIMB_BASE), F.lit(_LIMB_BASE - 1))


def _format_units(wei: Column, unit_digits: int, places: int, suffix: str) -> Column:
    if not 0 <= places <= unit_digits:
        raise ValueError(f"places must be between 0 and {unit_digits}, got {places}")
    # Dividing a 38-digit decimal keeps only six decimal places. Scaling with an exponent loses no precision.
    units = F.concat(wei.cast("string"), F.lit(f"E-{unit_digits}")).cast(
        f"decimal(38,{unit_digits})"
    )
    pattern = f"#,##0.{'#' * places}" if places else "#,##0"
    return F.concat(
        F.call_function("format_number", units, F.lit(pattern)), F.lit(suffix)
    )
