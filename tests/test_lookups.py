"""Test that lookups on the handwritten chain return the same results from a raw export and from a warehouse."""

from datetime import UTC, date, datetime

import pytest

from chainhouse import schemas
from chainhouse.operators import (
    addresses,
    blocks,
    display,
    gas,
    requests,
    search,
    transactions,
)
from chainhouse.plans.load import load_delivery
from chainhouse.sources.chain import open_chain
from chainhouse.sources.hex_files import read_hex_files, write_hex_files
from chainhouse.sources.warehouse import Warehouse
from tests.rows import (
    A,
    B,
    C,
    block_hash,
    create_batch,
    create_df,
    tx_hash,
    values,
    write_data_folder,
)
from tests.small_chain import BLOCKS, TRANSACTIONS


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    tables = {"source_blocks": BLOCKS * 2, "source_transactions": TRANSACTIONS * 3}
    return open_chain(
        spark, write_data_folder(tmp_path_factory.mktemp("export"), **tables)
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    load_delivery(
        Warehouse(spark, path, range_blocks=2),
        *create_batch(spark, BLOCKS, TRANSACTIONS),
    )
    return open_chain(spark, path)


@pytest.fixture(params=["exported", "stored"])
def chain(request):
    return request.getfixturevalue(request.param)


def column(df, name):
    return [row[name] for row in df.collect()]


def test_recent_rows_are_sorted_newest_first(chain):
    assert column(blocks.recent_blocks(chain), "block_number") == [6, 5, 3, 2, 1]
    assert column(transactions.recent_transactions(chain, 3), "transaction_hash") == [
        *map(tx_hash, (7, 5, 4))
    ]


def test_block_lookup_by_number(chain):
    assert values(blocks.find_block(chain, 2)) == [(2, 1_679_785_200, block_hash(2))]
    assert column(blocks.block_transactions(chain, 2, limit=2), "transaction_hash") == [
        tx_hash(2),
        tx_hash(3),
    ]
    assert blocks.block_detail(chain, 0).isEmpty()


def test_transaction_lookup_normalizes_hash_input(chain):
    detail_df = transactions.transaction_detail(
        chain, f" 0X{tx_hash(5).hex().upper()}\n"
    )
    (row,) = display.format_for_display(detail_df).collect()
    assert (row.value_eth, row.gas_price_gwei) == ("1,234.56789012 ETH", "500,000 Gwei")
    assert (row.transaction_fee_eth, row.block_timestamp_cet) == (
        "10.5 ETH",
        "2023-03-26 03:00:00 CEST",
    )
    assert transactions.find_transaction(chain, "z" * 64).isEmpty()


def test_self_transfer_counts_twice(chain):
    summary_df = addresses.address_summary(chain)
    assert values(summary_df, "address", "tx_count", "first_block", "latest_block") == [
        (A, 4, 1, 3),
        (B, 4, 1, 6),
        (C, 2, 3, 6),
    ]
    activity = values(
        addresses.address_activity(chain, A),
        "position",
        "transaction_hash",
        "direction",
    )
    assert activity == [
        (1, tx_hash(5), 1),
        (2, tx_hash(2), 0),
        (3, tx_hash(2), 1),
        (4, tx_hash(1), 0),
    ]


def test_blocks_by_date_handles_dst_transition(spark, chain):
    request = requests.build_date_request(spark, date(2023, 3, 26))
    by_date = values(
        blocks.blocks_by_date(chain, request), "block_number", "avg_gas_price_gwei"
    )
    assert by_date == [(2, 20.0), (3, 500_000.0), (5, None)]
    assert column(
        blocks.blocks_in_range(chain, 1_679_785_200, 1_679_867_999, limit=2),
        "block_number",
    ) == [5, 3]


def test_gas_buckets_align_to_epoch_and_bounds_are_inclusive(spark, chain):
    start, end = 1_679_785_199, 1_679_868_000
    assert gas.gas_series(chain, start, end, 300).collect() == [
        (1_679_784_900, 20.0, 1),
        (1_679_785_200, 20.0, 3),
        (1_679_792_400, 500_000.0, 1),
        (1_679_868_000, 40.0, 1),
    ]
    request = requests.build_custom_gas_request(
        spark, datetime.fromtimestamp(start, UTC), datetime(2023, 3, 26, 22)
    )
    assert values(gas.gas_summary(chain, request)) == [
        (1, 300, 4, 40.0, 20.0, 500_000.0)
    ]


def test_single_invalid_request_raises_value_error(spark):
    with pytest.raises(ValueError, match="must end after"):
        requests.build_custom_gas_request(
            spark, datetime(2023, 1, 1), datetime(2023, 1, 1)
        )
    with pytest.raises(ValueError, match="Last 24 hours"):
        requests.build_preset_gas_request(spark, "Last year")
    with pytest.raises(ValueError, match="max_rows"):
        requests.build_date_request(spark, date(2023, 1, 1), max_rows=9)


def test_search_classifies_and_resolves_each_term(spark, chain):
    expected = {
        "2": ("block", "found"),
        "4": ("block", "not_found"),
        "1" * 40: ("block", "not_found"),
        f" 0X{tx_hash(1).hex().upper()} ": ("transaction", "found"),
        block_hash(2).hex(): ("transaction", "not_found"),
        "z" * 64: ("transaction", "invalid"),
        f"0x{A.hex()}": ("address", "found"),
        "z" * 40: ("address", "invalid"),
    } | dict.fromkeys([" 2", "-1", "0x12", "", None], ("unsupported", "unsupported"))
    terms_df = create_df(
        spark,
        [{"term_id": n, "term": term} for n, term in enumerate(expected)],
        schemas.SEARCH_TERMS,
    )
    actual = values(search.search(chain, terms_df), "term_id", "kind", "status")
    assert [row[1:] for row in actual] == list(expected.values())


def test_hex_export_of_block_range_round_trips(spark, chain, tmp_path):
    path = str(tmp_path / "export")
    write_hex_files(chain.between(2, 6).between(last=3), path)
    decoded_df = display.decode_identifiers(read_hex_files(spark, path))
    assert values(decoded_df) == values(
        chain.transactions(*decoded_df.columns).where("block_number IN (2, 3)")
    )


def test_display_formatting_skips_missing_columns(spark):
    assert values(display.format_for_display(spark.range(1))) == [(0,)]
    assert values(display.hex_values_in_eth(spark.range(1))) == [(0, None)]


def test_hash_lookup_pushes_down_filter_and_prunes_columns(chain, capsys):
    transactions.find_transaction(chain, f"0x{tx_hash(1).hex()}").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(transaction_hash" in plan
    assert "input:binary" not in plan


@pytest.mark.parametrize(("copies", "filtered"), [(1, True), (200, False)])
def test_small_key_table_is_pushed_down_and_large_one_is_joined(
    spark, stored, capsys, copies, filtered
):
    keys_df = create_df(
        spark,
        [{"address": address} for address in (A, C, None)] * copies,
        schemas.WATCHLIST,
    )
    result_df = addresses.find_address(stored, keys_df)
    result_df.explain("formatted")
    assert ("In(address" in capsys.readouterr().out) == filtered
    assert values(result_df) == [(A, 4, 3), (C, 2, 6)]


def test_small_key_table_is_semi_joined_before_deduplication_shuffle(
    spark, exported, capsys
):
    keys_df = create_df(spark, [{"address": A}], schemas.WATCHLIST)
    exported.ledger("address", "block_timestamp", address=keys_df).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(transaction_hash") < plan.index(
        "LeftSemi"
    )


def test_stored_block_lookup_reads_one_partition_without_shuffle(stored, capsys):
    detail_df = blocks.block_detail(stored, 3)
    detail_df.explain("formatted")
    scanned_partitions = {file.rpartition("/")[0] for file in detail_df.inputFiles()}
    assert len(scanned_partitions) == 1 < len(stored.warehouse.blocks.partitions())
    assert "Exchange" not in capsys.readouterr().out


def test_time_range_filter_is_pushed_down(chain, capsys):
    gas.gas_series(chain, 100, BLOCKS[2]["timestamp"], 60).explain("formatted")
    assert "timestamp,100)" in capsys.readouterr().out
    assert not gas.gas_series(chain, 100, 200, 60).inputFiles()
