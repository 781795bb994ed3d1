"""Compact the small files that frequent loads leave in a warehouse, and re-sort their rows for lookups."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.numbers import floor_to_multiple, or_zero
from chainhouse.plans.load import ProgressCallback, log_progress
from chainhouse.sources.scratch import materialize
from chainhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each serving table to its variable-length column.
_PAYLOAD_COLUMNS = {"blocks": "extra_data", "tx": "input", "address_tx": "counterparty"}
_RANGE_KEY = ["table_name", "range_start"]


def compact_warehouse(
    warehouse: Warehouse, progress: ProgressCallback = log_progress
) -> dict[str, list[int]]:
    """Compact the three serving tables and return the rewritten partitions of each.

    The data and the checkpoint are unchanged. Partitions are selected from file listings alone, so a rerun reads
    and writes no data. The next writer completes an interrupted run.
    """
    warehouse.prepare()
    rewritten = {}
    for name in _PAYLOAD_COLUMNS:
        rewritten[name] = getattr(warehouse, name).compact()
        log.info("Compacted the partitions %s of %s", rewritten[name], name)
        progress(name)
    return rewritten


def compact_and_compare(warehouse: Warehouse) -> DataFrame:
    """Compact a warehouse and return its `file_inventory`, with file counts before and after."""
    before = materialize(
        file_inventory(warehouse.prepare()).select(
            *_RANGE_KEY, F.col("files").alias("files_before")
        )
    )
    compact_warehouse(warehouse)
    after = (
        file_inventory(warehouse)
        .withColumnRenamed("files", "files_after")
        .join(before, _RANGE_KEY, "left")
    )
    return after.select(
        *_RANGE_KEY,
        "row_count",
        "payload_bytes",
        "files_before",
        "files_after",
        "stored_bytes"
    )


def file_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count, payload size, file count and total file size per table and block range."""
    table_dfs = [
        getattr(warehouse, name)
        .read()
        .select(
            F.lit(name).alias("table_name"),
            floor_to_multiple(F.col("block_number"), warehouse.range_blocks).alias(
                "range_start"
            ),
            or_zero(F.length(payload_column)).alias("payload_bytes"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        for name, payload_column in _PAYLOAD_COLUMNS.items()
    ]
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy(*_RANGE_KEY, "file_path", "file_size")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .groupBy(*_RANGE_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("stored_bytes"),
        )
    )
