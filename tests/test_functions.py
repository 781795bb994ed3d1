"""Test column expressions against known values and Python's arbitrary-precision arithmetic."""

import random
from datetime import datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainhouse.functions import amounts, call_data, identifiers, times
from chainhouse.functions.keccak import keccak256
from chainhouse.functions.numbers import ceil_to_multiple, floor_to_multiple

WEI_TYPE = pa.decimal128(38, 0)


def apply(spark, column_fn, inputs, arrow_type):
    """Evaluate a column function on each input and return a dict mapping inputs to results."""
    df = spark.createDataFrame(
        pa.table({"x": pa.array(list(inputs), arrow_type)})
    ).coalesce(1)
    return dict(
        zip(inputs, (row[0] for row in df.select(column_fn(F.col("x"))).collect()))
    )


def test_formats_decimal_wei_as_eth_with_half_even_rounding(spark):
    expected = {
        "0": "0 ETH",
        "5000000000": "0 ETH",
        "5000000001": "0.00000001 ETH",
        "15000000000": "0.00000002 ETH",
        "25000000000": "0.00000002 ETH",
        "999999995000000000": "1 ETH",
        "\t100000000000000000000\u00a0": "100 ETH",
        "1234567890123456789012": "1,234.56789012 ETH",
        "1000000000000000000000000005000000001": "1,000,000,000,000,000,000.00000001 ETH",
        "9" * 37: "10,000,000,000,000,000,000 ETH",
    } | dict.fromkeys(
        [None, "", "  ", "1.5", "1e3", "-1", "+1", "abc", "9" * 38, "\u0661"]
    )
    assert (
        apply(
            spark,
            lambda x: amounts.format_eth(amounts.parse_wei(x)),
            expected,
            pa.string(),
        )
        == expected
    )


def test_zero_decimal_places_preserves_trailing_integer_zeros(spark):
    assert apply(
        spark, lambda x: amounts.gwei_text(x, places=0), [10**11], pa.int64()
    ) == {10**11: "100 Gwei"}


def test_formats_prices_as_gwei(spark):
    expected = {
        50_000: "0 Gwei",
        150_000: "0.0002 Gwei",
        250_000: "0.0002 Gwei",
        1234567890123: "1,234.5679 Gwei",
    }
    assert apply(spark, amounts.gwei_text, expected, pa.int64()) == expected


def test_parses_hex_wei_exactly_up_to_37_digits(spark):
    numbers = [0, 1, 2**64 - 1, 2**64, 10**21, 10**37 - 1]
    expected = {
        template.format(number): number
        for number in numbers
        for template in ("{:x}", " 0X{:064X}\n")
    }
    expected |= dict.fromkeys(
        [None, "", "0x", "0x0x1", "-1", "12g4", f"{10**37:x}", "f" * 32, "1" + "0" * 32]
    )
    assert (
        apply(
            spark,
            lambda x: amounts.parse_hex_amount(amounts.extract_hex_digits(x)),
            expected,
            pa.string(),
        )
        == expected
    )


def test_max_fee_does_not_lose_precision(spark):
    max_long = 2**63 - 1
    df = spark.range(1).select(
        F.lit(max_long).alias("gas_price"), F.lit(max_long).alias("gas_used")
    )
    fee, formatted_fee = df.select(
        amounts.fee_wei(), amounts.format_eth(amounts.fee_wei())
    ).first()
    assert fee == max_long**2
    assert formatted_fee == "85,070,591,730,234,615,847.39690778 ETH"


def test_exact_sum_is_null_only_when_total_exceeds_38_digits(spark):
    max_decimal = 10**38 - 1
    groups = [
        [max_decimal],
        [max_decimal, 1],
        [-max_decimal, -1],
        [max_decimal, max_decimal, -max_decimal],
        [max_decimal, 10**24, -(10**24)],
        [None],
        [5, -7, None],
    ]
    pairs = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    table = pa.table(
        {
            "group": [pair[0] for pair in pairs],
            "x": pa.array([pair[1] for pair in pairs], WEI_TYPE),
        }
    )
    sums = dict(
        spark.createDataFrame(table)
        .groupBy("group")
        .agg(amounts.exact_sum(F.col("x")))
        .collect()
    )
    assert [sums[group_id] for group_id in range(len(groups))] == [
        max_decimal,
        None,
        None,
        max_decimal,
        max_decimal,
        0,
        Decimal(-2),
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_time_matches_zoneinfo_for_full_year(spark, configure, session_zone):
    configure("spark.sql.session.timeZone", session_zone)
    epoch_col = F.col("id")
    df = spark.range(1_672_531_200, 1_704_067_200, 1_800).select(
        epoch_col,
        times.format_local_time(epoch_col),
        times.local_date(epoch_col),
        times.local_hour(epoch_col),
    )
    for epoch_seconds, formatted_time, local_date, local_hour in df.collect():
        expected = datetime.fromtimestamp(epoch_seconds, ZoneInfo("CET"))
        assert (formatted_time, local_date, local_hour) == (
            expected.strftime("%Y-%m-%d %H:%M:%S %Z"),
            expected.date(),
            expected.hour,
        )


def test_other_time_zones_use_utc_offset_and_invalid_timestamps_return_null(spark):
    expected = {0: "1969-12-31 20:30:00 -03:30", None: None, 2**63 - 1: None}
    assert (
        apply(
            spark,
            lambda x: times.format_local_time(x, "America/St_Johns"),
            expected,
            pa.int64(),
        )
        == expected
    )


def test_floor_and_ceil_to_multiple_handle_negative_and_positive_values(spark):
    assert apply(
        spark, lambda x: floor_to_multiple(x, 60), [-1, 0, 119], pa.int64()
    ) == {-1: -60, 0: 0, 119: 60}
    assert apply(
        spark, lambda x: ceil_to_multiple(x, 60), [-61, 60, 61], pa.int64()
    ) == {-61: -60, 60: 60, 61: 120}


def test_normalize_trims_whitespace_and_strips_one_hex_prefix(spark):
    long_input = "a" + " " * 200_000 + "b"
    expected = {
        "\u30000XAb\r\n": "ab",
        "0x0xab": "0xab",
        "0x a b ": " a b",
        "\u200bab": "\u200bab",
        " \t": "",
    }
    expected |= {"0x\n": "", None: None, long_input: long_input}
    assert apply(spark, identifiers.normalize, expected, pa.string()) == expected


def test_keccak_matches_published_test_vectors(spark):
    expected = {
        b"": "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
        None: None,
        b"abc": "4e03657aea45a94fc7d47ba826c8d667c0d1e6e33a64a036ec44f58fa12d6c45",
    }
    assert (
        apply(
            spark, lambda x: identifiers.format_hex(keccak256(x)), expected, pa.binary()
        )
        == expected
    )
    assert apply(spark, keccak256, [None], pa.binary()) == {None: None}


def test_contract_addresses_match_published_example(spark):
    sender = F.lit(bytes.fromhex("6ac7ea33f8831ea9dcc53393aaa88b25a785dbf0"))
    expected = {
        0: "cd234a471b72ba2f1ccf0a70fcaba648a5eecd8d",
        1: "343c43a37d37dff08ae8c4a11544c718abb4fcf8",
    }
    expected |= {-1: None, None: None}
    actual = apply(
        spark,
        lambda x: identifiers.format_hex(call_data.derive_contract_address(sender, x)),
        expected,
        pa.int64(),
    )
    assert actual == expected


def test_large_nonces_are_rlp_encoded_with_length_prefix(spark):
    sender = bytes(range(20))
    encoded_nonces = {
        127: "7f",
        128: "8180",
        256: "820100",
        2**63 - 1: "887fffffffffffffff",
    }
    rlp_lists = [
        bytes([0xD5 + len(nonce_hex) // 2, 0x94]) + sender + bytes.fromhex(nonce_hex)
        for nonce_hex in encoded_nonces.values()
    ]
    contract_addresses = apply(
        spark,
        lambda x: call_data.derive_contract_address(F.lit(sender), x),
        encoded_nonces,
        pa.int64(),
    )
    assert list(contract_addresses.values()) == [
        digest[12:]
        for digest in apply(spark, keccak256, rlp_lists, pa.binary()).values()
    ]


def test_converts_uint256_words_to_exact_decimal_strings(spark):
    rng = random.Random(1)
    numbers = [
        0,
        2**64 - 1,
        2**64,
        10**72,
        2**256 - 1,
        *(rng.getrandbits(bits) for bits in range(1, 257)),
    ]
    expected = {number.to_bytes(32): str(number) for number in numbers}
    assert apply(spark, call_data.as_decimal_text, expected, pa.binary()) == expected
