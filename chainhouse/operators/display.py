"""Format raw result columns for display. Each transform tolerates missing input columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.amounts import (
    format_eth,
    fee_wei,
    gwei_text,
    parse_hex_amount,
    extract_hex_digits,
    parse_wei,
)
from chainhouse.functions.identifiers import format_hex, is_hex_digits, normalize
from chainhouse.functions.times import LOCAL_ZONE, local_datetime, format_local_time

HEX_SUFFIX = "_hex"


def encode_identifiers(rows: DataFrame, prefix: str = "") -> DataFrame:
    """Replace every binary column with a lowercase hex string column, `<name>_hex`, with an optional prefix."""
    binary_cols = [name for name, dtype in rows.dtypes if dtype == "binary"]
    return _replace_columns(
        rows,
        {
            name: format_hex(name, prefix).alias(name + HEX_SUFFIX)
            for name in binary_cols
        },
    )


def decode_identifiers(rows: DataFrame) -> DataFrame:
    """Decode every `<name>_hex` column to binary. Invalid or odd-length hex strings become null."""
    hex_cols = [name for name in rows.columns if name.endswith(HEX_SUFFIX)]
    normalized_df = rows.withColumns({name: normalize(name) for name in hex_cols})

    def decode_column(name: str) -> Column:
        is_valid_hex = (F.col(name) == "") | (
            is_hex_digits(name) & (F.length(name) % 2 == 0)
        )
        return F.when(is_valid_hex, F.unhex(name)).alias(name.removesuffix(HEX_SUFFIX))

    return _replace_columns(
        normalized_df, {name: decode_column(name) for name in hex_cols}
    )


def localize_timestamps(
    rows: DataFrame, zone: str = LOCAL_ZONE, suffix: str = "_cet"
) -> DataFrame:
    """Replace every epoch-seconds column whose name ends in `timestamp` with a formatted local time string."""
    timestamp_cols = [name for name in rows.columns if name.endswith("timestamp")]
    return _replace_columns(
        rows,
        {
            name: format_local_time(F.col(name), zone).alias(name + suffix)
            for name in timestamp_cols
        },
    )


def localize_buckets(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `bucket_time`, the bucket start `bucket_ts` as a local timestamp, for use on chart axes."""
    if "bucket_ts" not in rows.columns:
        return rows
    return rows.withColumn("bucket_time", local_datetime(F.col("bucket_ts"), zone))


def values_in_eth(rows: DataFrame) -> DataFrame:
    """Replace `value_string`, a decimal string in wei, with `value_eth`."""
    return _replace_columns(
        rows, {"value_string": format_eth(parse_wei()).alias("value_eth")}
    )


def hex_values_in_eth(rows: DataFrame, source: str = "value_binary_hex") -> DataFrame:
    """Add `value_eth`, without a unit suffix, from hex-encoded wei. It is null if the `source` column is missing."""
    digits_df = rows.withColumn(
        "value_eth", extract_hex_digits(source) if source in rows.columns else F.lit("")
    )
    return digits_df.withColumn(
        "value_eth", format_eth(parse_hex_amount(F.col("value_eth")), suffix="")
    )


def fees_in_eth(rows: DataFrame) -> DataFrame:
    """Add `transaction_fee_eth` if the `gas_price` and `gas_used` columns are present."""
    if not {"gas_price", "gas_used"} <= set(rows.columns):
        return rows
    return rows.withColumn("transaction_fee_eth", format_eth(fee_wei()))


def gas_prices_in_gwei(
    rows: DataFrame, prices: Sequence[str] = ("gas_price",)
) -> DataFrame:
    """Replace each column in `prices` with `<name>_gwei`."""
    return _replace_columns(
        rows, {name: gwei_text(F.col(name)).alias(f"{name}_gwei") for name in prices}
    )


def format_for_display(rows: DataFrame) -> DataFrame:
    """Format identifiers as hex, values and fees in ETH, gas prices in Gwei and timestamps in local time."""
    transforms = (
        encode_identifiers,
        values_in_eth,
        fees_in_eth,
        gas_prices_in_gwei,
        localize_timestamps,
        localize_buckets,
    )
    for transform in transforms:
        rows = transform(rows)
    return rows


def _replace_columns(rows: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    return rows.select(*(replacements.get(name, name) for name in rows.columns))
