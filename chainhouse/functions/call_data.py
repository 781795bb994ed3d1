"""Decode call data (a 4-byte selector followed by 32-byte words) and derive contract addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainhouse.functions.amounts import parse_hex_amount
from chainhouse.functions.keccak import keccak256
from chainhouse.schemas import ADDRESS_BYTES

SELECTOR_BYTES = 4
WORD_BYTES = 32

# RLP prefix offsets: a short string or list is prefixed with its offset plus the payload length.
_RLP_STRING, _RLP_LIST = 0x80, 0xC0

# Nearly all words have at most this many significant bytes, so they fit in a Spark decimal.
_DECIMAL_BYTES = 15
# Larger words are converted from 32-bit limbs to groups of eight decimal digits.
PART_BYTES, _GROUP_DIGITS = 4, 8


def is_call() -> Column:
    """Check whether a transaction has a recipient and its `input` is long enough to hold a selector."""
    return F.col("to_address").isNotNull() & (F.length("input") >= SELECTOR_BYTES)


def method_selector() -> Column:
    """Extract the 4-byte method selector from `input`."""
    return F.substring("input", 1, SELECTOR_BYTES)


def has_words(count: int) -> Column:
    """Check whether `input` contains at least `count` complete argument words."""
    return F.length("input") >= SELECTOR_BYTES + count * WORD_BYTES


def argument_word(index: Column | int) -> Column:
    """Extract the argument word at a zero-based index from `input`."""
    return F.substring(
        "input", F.lit(index * WORD_BYTES + SELECTOR_BYTES + 1), F.lit(WORD_BYTES)
    )


def extract_address(value: Column) -> Column:
    """Extract the address from the trailing bytes of a word or digest."""
    return F.substring(value, -ADDRESS_BYTES, ADDRESS_BYTES)


def as_decimal_text(value: Column, n_bytes: int = WORD_BYTES) -> Column:
    """Convert an unsigned integer of up to ten 32-bit limbs to a decimal string, even beyond Spark's decimal range.

    Uses long multiplication: each limb is multiplied by the digit groups of its place value, the products are
    summed per group, and carries propagate from the least significant group to the most significant.
    """
    base = 10**_GROUP_DIGITS
    place_values = [256**place for place in reversed(range(0, n_bytes, PART_BYTES))]
    n_groups = len(str(256**n_bytes)) // _GROUP_DIGITS + 1
    place_groups = [
        [place // base**group % base for place in place_values]
        for group in range(n_groups)
    ]
    limbs = F.transform(
        F.regexp_extract_all(F.hex(value), F.lit(".{8}"), 0),
        lambda hex_limb: F.conv(hex_limb, 16, 10).cast("long"),
    )

    def add_group(acc: Column, multipliers: Column) -> Column:
        total = F.aggregate(
            F.zip_with(limbs, multipliers, lambda a, b: a * b),
            acc["carry"],
            lambda a, b: a + b,
        )
        digits = F.lpad((total % base).cast("string"), _GROUP_DIGITS, "0")
        carry = F.call_function("div", total, F.lit(base))
        return F.struct(
            F.concat(digits, acc["text"]).alias("text"), carry.alias("carry")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("carry"))
    padded = F.aggregate(F.lit(place_groups), initial, add_group)["text"]
    fits_in_decimal = F.substring(value, 1, n_bytes - _DECIMAL_BYTES) == F.lit(
        bytes(n_bytes - _DECIMAL_BYTES)
    )
    decimal_value = parse_hex_amount(
        F.hex(F.substring(value, -_DECIMAL_BYTES, _DECIMAL_BYTES))
    )
    return F.when(fits_in_decimal, decimal_value.cast("string")).otherwise(
        F.ltrim(padded, F.lit("0"))
    )


def derive_contract_address(sender: Column, nonce: Column) -> Column:
    """Derive the address of the contract a sender creates at a given nonce; null if either is malformed.

    The address is the last 20 bytes of the Keccak-256 digest of the RLP-encoded list `[sender, nonce]`.
    """
    nonce_bytes = F.when(nonce == 0, F.lit(b"")).otherwise(F.unhex(F.hex(nonce)))
    encoded_nonce = F.when(nonce.between(1, _RLP_STRING - 1), nonce_bytes).otherwise(
        _rlp_encode(_RLP_STRING, nonce_bytes)
    )
    encoded = _rlp_encode(
        _RLP_LIST, F.concat(_rlp_encode(_RLP_STRING, sender), encoded_nonce)
    )
    return extract_address(
        keccak256(F.when((nonce >= 0) & (F.length(sender) == ADDRESS_BYTES), encoded))
    )


def _rlp_encode(prefix_offset: int, payload: Column) -> Column:
    return F.concat(F.unhex(F.hex(F.length(payload) + prefix_offset)), payload)
