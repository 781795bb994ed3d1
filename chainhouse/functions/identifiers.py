"""Parse, validate and format block numbers, hashes and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainhouse.schemas import ADDRESS_BYTES, HASH_BYTES

# Unicode whitespace, including tabs, line breaks and no-break spaces but not zero-width characters.
WHITE_SPACE = r"\p{IsWhite_Space}"

# The lookbehind tries each whitespace run only once, which avoids quadratic time on long malformed input.
_PADDING_AND_PREFIX_PATTERN = (
    rf"\A{WHITE_SPACE}*+(?:0x)?|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
)


def normalize(text: Column | str) -> Column:
    """Normalize a hex string: trim whitespace, convert to lowercase and strip one leading `0x`."""
    return F.regexp_replace(F.lower(text), _PADDING_AND_PREFIX_PATTERN, "")


def is_digits(text: Column | str) -> Column:
    """Check whether a string is non-empty and contains only ASCII digits."""
    return F.rlike(text, F.lit(r"\A[0-9]++\z"))


def is_hex_digits(normalized: Column | str) -> Column:
    """Check whether a normalized string is non-empty and contains only hex digits."""
    return F.rlike(normalized, F.lit(r"\A[0-9a-f]++\z"))


def parse_block_number(text: Column) -> Column:
    """Parse ASCII digits as a block number, without trimming; null for other input or on 64-bit overflow."""
    return F.when(is_digits(text), text.try_cast("long"))


def decode_key(normalized: Column | str, n_bytes: int) -> Column:
    """Decode a normalized hex string into a key of `n_bytes` bytes; null if its length or characters are invalid."""
    return F.when(
        (F.length(normalized) == 2 * n_bytes) & is_hex_digits(normalized),
        F.unhex(normalized),
    )


def format_hex(value: Column | str, prefix: str = "") -> Column:
    """Format bytes as lowercase hex, preserving nulls."""
    digits = F.lower(F.hex(value))
    return F.concat(F.lit(prefix), digits) if prefix else digits


def recipient() -> Column:
    """Return a raw transaction's `to_address`, mapping the empty bytes of a contract creation to null."""
    return F.when(F.length("to_address") > 0, F.col("to_address"))


def has_invalid_length() -> Column:
    """Check whether a transaction's hash, sender or recipient has an invalid byte length."""
    return (
        (F.length("transaction_hash") != HASH_BYTES)
        | (F.length("from_address") != ADDRESS_BYTES)
        | ~F.length("to_address").isin(0, ADDRESS_BYTES)
    )
