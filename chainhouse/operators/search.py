"""Resolve search terms to blocks, transactions and addresses.

Each public function takes a DataFrame with `term_id` and `term`. Lookups resolve all terms in a batch, with one join
per identifier kind.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.identifiers import (
    decode_key,
    is_digits,
    is_hex_digits,
    normalize,
    parse_block_number,
)
from chainhouse.operators.addresses import address_summary, find_address
from chainhouse.operators.blocks import block_detail, find_block
from chainhouse.operators.joins import skew_join
from chainhouse.operators.transactions import find_transaction, transaction_detail
from chainhouse.schemas import ADDRESS_BYTES, HASH_BYTES
from chainhouse.sources.chain import Chain


def normalize_identifiers(terms: DataFrame) -> DataFrame:
    """Add `normalized`: the term trimmed, lowercased and stripped of its `0x` prefix."""
    return terms.withColumn("normalized", normalize("term"))


def classify_identifiers(terms: DataFrame) -> DataFrame:
    """Classify each term by identifier kind, validate its format and parse its lookup key.

    The block number check runs first, on the raw text. An all-digit address therefore needs its `0x` prefix,
    and a number with surrounding whitespace is unsupported.
    """
    length = F.length("normalized")
    kind = (
        F.when(is_digits("term"), "block")
        .when(length == 2 * HASH_BYTES, "transaction")
        .when(length == 2 * ADDRESS_BYTES, "address")
        .otherwise("unsupported")
    )
    is_decodable = F.col("kind").isin("transaction", "address") & is_hex_digits(
        "normalized"
    )
    return (
        normalize_identifiers(terms)
        .withColumn("kind", kind)
        .select(
            "term_id",
            "normalized",
            "kind",
            ((F.col("kind") == "block") | is_decodable).alias("valid"),
            parse_block_number(F.col("term")).alias("block_number"),
            F.when(is_decodable, F.unhex("normalized")).alias("key_bytes"),
        )
    )


def requested_blocks(terms: DataFrame) -> DataFrame:
    """Parse each term as a `block_number`, dropping invalid terms."""
    return terms.select(
        parse_block_number(F.col("term")).alias("block_number")
    ).dropna()


def requested_hashes(terms: DataFrame) -> DataFrame:
    """Parse each term as a `transaction_hash`, dropping invalid terms."""
    return terms.select(
        decode_key(normalize("term"), HASH_BYTES).alias("transaction_hash")
    ).dropna()


def requested_addresses(terms: DataFrame) -> DataFrame:
    """Parse each term as an `address`, dropping invalid terms."""
    return terms.select(
        decode_key(normalize("term"), ADDRESS_BYTES).alias("address")
    ).dropna()


def search(chain: Chain, terms: DataFrame) -> DataFrame:
    """Return each term's kind, status and, if found, a summary of the matching record.

    The status is `found`, `not_found`, `invalid` or `unsupported`. Block hashes are not searched.
    """
    classified = classify_identifiers(terms)

    def select_keys(kind: str, source_col: str, output_col: str) -> DataFrame:
        return classified.where(F.col("kind") == kind).select(
            F.col(source_col).alias(output_col)
        )

    blocks = find_block(
        chain, select_keys("block", "block_number", "block_number")
    ).select(
        _search_key(F.lit("block"), F.col("block_number").cast("string")),
        F.col("block_hash").alias("match"),
        "block_number",
        "timestamp",
    )
    transactions = find_transaction(
        chain, select_keys("transaction", "key_bytes", "transaction_hash")
    ).select(
        _search_key(F.lit("transaction"), F.hex("transaction_hash")),
        F.col("transaction_hash").alias("match"),
        "block_number",
        F.col("block_timestamp").alias("timestamp"),
        "transaction_index",
        "value_string",
    )
    addresses = find_address(
        chain, select_keys("address", "key_bytes", "address")
    ).select(
        _search_key(F.lit("address"), F.hex("address")),
        F.col("address").alias("match"),
        F.col("latest_block").alias("block_number"),
        "tx_count",
    )
    matches = blocks.unionByName(transactions, allowMissingColumns=True).unionByName(
        addresses, allowMissingColumns=True
    )

    lookup_key = F.coalesce(F.col("block_number").cast("string"), F.hex("key_bytes"))
    keyed_terms = classified.select(
        "term_id", "kind", "valid", _search_key(F.col("kind"), lookup_key)
    )
    status = (
        F.when(F.col("kind") == "unsupported", "unsupported")
        .when(~F.col("valid"), "invalid")
        .when(F.col("match").isNull(), "not_found")
        .otherwise("found")
    )
    record_cols = matches.drop("search_key").columns
    joined = skew_join(keyed_terms, matches, "search_key", "left")
    return joined.select("term_id", "kind", status.alias("status"), *record_cols)


def look_up_blocks(chain: Chain, terms: DataFrame) -> DataFrame:
    """Return the full block header for each term, with status `found`, `not_found` or `invalid`."""
    requests = terms.select(
        "term_id",
        parse_block_number(F.col("term")).alias("sought"),
        F.when(is_digits("term"), None).otherwise("invalid").alias("fault"),
    )
    return _resolve_requests(
        requests,
        "block_number",
        lambda block_numbers: block_detail(chain, block_numbers),
    )


def look_up_transactions(chain: Chain, terms: DataFrame) -> DataFrame:
    """Return the full transaction for each term, with status `found`, `not_found`, `not_hex` or `bad_length`."""
    requests = _parse_hex_requests(terms, HASH_BYTES)
    return _resolve_requests(
        requests, "transaction_hash", lambda hashes: transaction_detail(chain, hashes)
    )


def look_up_addresses(chain: Chain, terms: DataFrame) -> DataFrame:
    """Return the address summary for each term, with status `found`, `not_found`, `not_hex` or `bad_length`."""
    requests = _parse_hex_requests(terms, ADDRESS_BYTES)
    return _resolve_requests(
        requests, "address", lambda addresses: address_summary(chain, addresses)
    )


def _search_key(kind: Column, identifier: Column) -> Column:
    return F.concat(kind, F.lit(":"), identifier).alias("search_key")


def _parse_hex_requests(terms: DataFrame, num_bytes: int) -> DataFrame:
    has_valid_length = F.length("normalized").eqNullSafe(2 * num_bytes)
    return normalize_identifiers(terms).select(
        "term_id",
        decode_key("normalized", num_bytes).alias("sought"),
        F.when(~has_valid_length, "bad_length")
        .when(~is_hex_digits("normalized"), "not_hex")
        .alias("fault"),
    )


def _resolve_requests(
    requests: DataFrame, key_col: str, fetch_records: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Left-join requests to their records on the `sought` key. The status reports any validation error in `fault`."""
    records = fetch_records(requests.select(F.col("sought").alias(key_col)))
    status = F.coalesce(
        "fault", F.when(F.col(key_col).isNull(), "not_found").otherwise("found")
    )
    joined = skew_join(
        requests, records.withColumn("sought", F.col(key_col)), "sought", "left"
    )
    return joined.select("term_id", status.alias("status"), *records.columns)
