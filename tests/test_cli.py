"""End-to-end CLI tests, from loading landing files to querying the warehouse."""

import pytest

from chainhouse.cli import main
from tests.rows import A, block, write_landing_files, tx, tx_hash, values
from tests.small_chain import BLOCKS, TRANSACTIONS


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    assert (
        main(
            [
                "load",
                write_landing_files(base_dir / "landing", BLOCKS, TRANSACTIONS),
                str(base_dir / "warehouse"),
            ]
        )
        == 0
    )
    return str(base_dir / "warehouse")


@pytest.mark.parametrize(
    ("command", "arguments", "expected"),
    [
        ("search", ["3", "0x12"], ["2023-03-26 03:00:00 CEST", "unsupported"]),
        ("block", ["2"], ["2023-03-26 00:00:00 CET", "0.00000002 ETH"]),
        ("tx", [f"0x{tx_hash(1).hex()}"], ["1 ETH", "20 Gwei", "0.00042 ETH"]),
        ("address", [A.hex()], ["2023-03-25 23:59:59 CET", "1,234.56789012 ETH"]),
        ("days", ["2023-03-26"], ["2023-03-26 23:59:59 CEST", "500000.0"]),
        (
            "gas",
            ["--timeframe", "Last 1 hour", "--now", "2023-03-26T22:30"],
            ["2023-03-27 00:00:00 CEST", "40.0"],
        ),
    ],
)
def test_commands_print_formatted_values(
    warehouse, capsys, command, arguments, expected
):
    assert main([command, warehouse, *arguments]) == 0
    stdout = capsys.readouterr().out
    assert [text for text in expected if text not in stdout] == []


@pytest.mark.parametrize(
    ("command", "term", "reason"),
    [
        ("tx", "0x12", "wrong length"),
        ("tx", "z" * 64, "not hexadecimal"),
        ("tx", "0" * 64, "not found"),
        ("address", "z" * 40, "not hexadecimal"),
        ("address", "0" * 40, "not found"),
        ("block", "4", "not found"),
    ],
)
def test_failed_lookup_logs_reason(warehouse, caplog, command, term, reason):
    assert main([command, warehouse, term]) == 1
    assert reason in caplog.text


def test_report_accepts_parameters_and_writes_parquet(spark, warehouse, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        main(["--output", output_path, "report", "recent_blocks", warehouse, "limit=2"])
        == 0
    )
    assert values(spark.read.parquet(output_path), "block_number") == [(5,), (6,)]


@pytest.mark.usefixtures("spark")
def test_rejected_load_fails_and_logs_reason(tmp_path, caplog):
    landing_dir = write_landing_files(
        tmp_path / "landing", [block(1)], [tx(1, 1, 0), tx(2, 1, 0)]
    )
    assert main(["load", landing_dir, str(tmp_path / "warehouse")]) == 1
    assert "position_taken=1" in caplog.text


@pytest.mark.usefixtures("spark")
def test_refresh_timestamps_does_not_create_missing_warehouse(tmp_path):
    assert main(["refresh-timestamps", str(tmp_path / "mistyped")]) == 1
    assert not (tmp_path / "mistyped").exists()
