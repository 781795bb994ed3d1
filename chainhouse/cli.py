"""Command-line interface. See `python -m chainhouse --help`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.operators import addresses, audits, blocks, gas, requests, search
from chainhouse.operators.display import format_for_display
from chainhouse.plans import compaction, load, publish, quarantine, repairs, summaries
from chainhouse.plans.merges import ConstraintViolationError
from chainhouse.reports.catalog import REPORTS
from chainhouse.session import build_session
from chainhouse.sources.chain import Chain, open_chain
from chainhouse.sources.database import Database
from chainhouse.sources.exports import scan_blocks, scan_transactions
from chainhouse.sources.scratch import cached
from chainhouse.sources.warehouse import Warehouse
from chainhouse.streaming import events, sessions, views
from chainhouse.streaming.feed import Feed
from chainhouse.streaming.load import stream_blocks

log = logging.getLogger("chainhouse")

VIEWS = {
    "gas-series": views.follow_gas_series,
    "address-summaries": views.follow_address_summaries,
    "recent-transactions": views.follow_recent_transactions,
    "sender-sessions": sessions.follow_sender_sessions,
}

LOOKUP_ERROR_MESSAGES = {
    "bad_length": "has the wrong length: a hash has 64 hex digits and an address 40",
    "not_hex": "is not hexadecimal",
    "invalid": "is not a block number",
    "not_found": "was not found",
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the data or the request is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (ConstraintViolationError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the blocks after the checkpoint from a landing directory."""
    load.incremental_load(spark, args.landing, args.warehouse, args.last_block)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reset the checkpoint and reload all blocks after it."""
    load.replay_from_block(spark, args.landing, args.warehouse, args.block)


def _set_checkpoint(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set the checkpoint so that the next load starts after the given block."""
    Warehouse(spark, args.warehouse).prepare().set_checkpoint(args.block)


def _refresh_timestamps(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Propagate corrected block timestamps to stored transactions and ledger entries."""
    return format_for_display(
        repairs.refresh_stale_timestamps(_open_warehouse(spark, args))
    )


def _reorganise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the stored blocks that a newer fetch supersedes."""
    fetched = scan_blocks(spark, args.landing), scan_transactions(spark, args.landing)
    return format_for_display(
        repairs.repair_reorganised_blocks(_open_warehouse(spark, args), *fetched)
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate fetched transactions, load the valid ones and quarantine the rest."""
    fetched = scan_transactions(spark, args.landing)
    return (
        quarantine.quarantine_transactions(_open_warehouse(spark, args), fetched)
        .groupBy("verdict")
        .count()
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the ledger entries that do not match the stored transactions."""
    return format_for_display(
        audits.ledger_discrepancies(open_chain(spark, args.warehouse))
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files produced by frequent loads."""
    compaction.compact_warehouse(_open_warehouse(spark, args))


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the address summary table up to the checkpoint."""
    table = summaries.summary_table(spark, args.summary)
    loaded_chain = open_chain(spark, args.warehouse).between(
        last=_open_warehouse(spark, args).checkpoint()
    )
    summaries.merge_address_summaries(table, loaded_chain)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish new and reorganised rows from the serving tables to a SQL database."""
    database = Database(spark, args.jdbc_url)
    log.info(
        "Published %s",
        publish.publish_warehouse(
            _open_warehouse(spark, args), database, args.first_block
        ),
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look up block numbers, transaction hashes and addresses."""
    terms = spark.createDataFrame(
        list(enumerate(args.terms, start=1)), "term_id long, term string"
    )
    return format_for_display(
        search.search(open_chain(spark, args.warehouse), terms)
    ).orderBy("term_id")


def _block(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a block's header and its first transactions."""
    chain = open_chain(spark, args.warehouse)
    _show_lookup_result(spark, chain, search.look_up_blocks, "block", str(args.number))
    return format_for_display(blocks.block_transactions(chain, args.number)).orderBy(
        "transaction_index"
    )


def _transaction(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a transaction with its value, gas price and fee."""
    _show_lookup_result(
        spark,
        open_chain(spark, args.warehouse),
        search.look_up_transactions,
        "hash",
        args.hash,
    )


def _address(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show an address's summary and its latest activity."""
    chain = open_chain(spark, args.warehouse)
    _show_lookup_result(spark, chain, search.look_up_addresses, "address", args.address)
    return format_for_display(addresses.address_activity(chain, args.address)).orderBy(
        "position"
    )


def _days(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the latest blocks for a local date or date range."""
    request = requests.build_date_request(
        spark, args.first_day, args.last_day, args.max_rows
    )
    matching_blocks = blocks.blocks_by_date(open_chain(spark, args.warehouse), request)
    return format_for_display(matching_blocks.drop("request_id")).orderBy(
        "block_number", ascending=False
    )


def _gas(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the gas price trend for a preset timeframe or a custom time range."""
    if args.between:
        request = requests.build_custom_gas_request(spark, *args.between)
    else:
        request = requests.build_preset_gas_request(spark, args.timeframe, args.now)
    chain = open_chain(spark, args.warehouse)
    _show_record(gas.gas_summary(chain, request).drop("request_id"))
    series = (
        gas.gas_trend(chain, request)
        .drop("request_id", "bucket_s")
        .orderBy("bucket_ts")
    )
    return format_for_display(series.withColumnRenamed("bucket_ts", "timestamp"))


def _show_lookup_result(
    spark: SparkSession,
    chain: Chain,
    lookup_fn: Callable[[Chain, DataFrame], DataFrame],
    kind: str,
    term: str,
) -> None:
    """Show the record matching a search term, or raise `ValueError` explaining why the lookup failed."""
    terms = spark.range(1, numPartitions=1).select(
        F.col("id").alias("term_id"), F.lit(term).alias("term")
    )
    with cached(lookup_fn(chain, terms)) as result:
        status = result.first().status
        if status != "found":
            raise ValueError(f"The {kind} {term} {LOOKUP_ERROR_MESSAGES[status]}")
        _show_record(result.drop("term_id", "status"))


def _show_record(record: DataFrame) -> None:
    format_for_display(record).show(truncate=False, vertical=True)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on a data directory or a warehouse."""
    return REPORTS[args.name](spark, args.folder, **dict(args.settings))


def _follow_blocks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream incoming block files into a warehouse."""
    stream_blocks(_create_feed(spark, args), Warehouse(spark, args.warehouse))


def _follow_matches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Join the transaction stream with the block stream."""
    return format_for_display(events.stream_block_matches(_create_feed(spark, args)))


def _follow_watchlist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Emit alerts for the addresses in a Parquet watchlist."""
    return format_for_display(
        events.follow_watchlist(
            _create_feed(spark, args), spark.read.parquet(args.watchlist)
        )
    )


def _follow_view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a derived table as transaction files arrive."""
    return format_for_display(VIEWS[args.view](_create_feed(spark, args)))


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if not Warehouse.exists(spark, args.warehouse):
        raise ValueError(f"There is no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse)


def _create_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return Feed(spark, args.landing, args.job_dir, interval=args.interval)


def _parse_setting(text: str) -> tuple[str, int | float | str]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chainhouse", description="Load, search and analyse a blockchain."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=100, help="how many rows to show")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    def add_stream_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command, "landing", "job_dir", *positional_args)
        subparser.add_argument(
            "--interval", help="keep watching for files, for example every '30 seconds'"
        )
        return subparser

    add_command("load", _load, "landing", "warehouse").add_argument(
        "--last-block", type=int
    )
    add_command("replay", _replay, "landing", "warehouse").add_argument(
        "block", type=int
    )
    add_command("set-checkpoint", _set_checkpoint, "warehouse").add_argument(
        "block", type=int
    )
    add_command("refresh-timestamps", _refresh_timestamps, "warehouse")
    add_command("reorganise", _reorganise, "landing", "warehouse")
    add_command("quarantine", _quarantine, "landing", "warehouse")
    add_command("verify", _verify, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("summarize", _summarize, "warehouse", "summary")
    add_command("publish", _publish, "warehouse", "jdbc_url").add_argument(
        "--first-block", type=int
    )

    add_command("search", _search, "warehouse").add_argument("terms", nargs="+")
    add_command("block", _block, "warehouse").add_argument("number", type=int)
    add_command("tx", _transaction, "warehouse", "hash")
    add_command("address", _address, "warehouse", "address")
    days_parser = add_command("days", _days, "warehouse")
    days_parser.add_argument("first_day", type=date.fromisoformat)
    days_parser.add_argument("last_day", type=date.fromisoformat, nargs="?")
    days_parser.add_argument("--max-rows", type=int, default=blocks.DEFAULT_DATE_ROWS)
    gas_parser = add_command("gas", _gas, "warehouse")
    gas_parser.add_argument(
        "--timeframe", choices=gas.TIMEFRAMES, default=gas.DEFAULT_TIMEFRAME
    )
    gas_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="where the timeframe ends"
    )
    gas_parser.add_argument(
        "--between", type=datetime.fromisoformat, nargs=2, metavar=("START", "END")
    )
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of %(choices)s"
    )
    report_parser.add_argument("folder")
    report_parser.add_argument(
        "settings", nargs="*", type=_parse_setting, metavar="parameter=value"
    )

    add_stream_command("follow-blocks", _follow_blocks, "warehouse")
    add_stream_command("follow-matches", _follow_matches)
    add_stream_command("follow-watchlist", _follow_watchlist, "watchlist")
    add_stream_command("follow-view", _follow_view).add_argument(
        "view", choices=sorted(VIEWS)
    )
    return parser
