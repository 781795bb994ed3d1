"""Readers for raw Parquet exports.

A *landing folder* contains `blocks/*.parquet` and `transactions/*.parquet` and grows as files arrive.
A *data folder* contains one `<name>.parquet` file or folder for each table in `TABLES` that a job needs.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from chainhouse import schemas
from chainhouse.sources.spans import UNBOUNDED_SPANS, Span, in_spans, overlaps_spans

# Pickle the footer reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# `source` is the initial export, `late` is late-arriving data and `fork` is data fetched from another node.
TABLES = {
    "source_blocks": schemas.BLOCKS,
    "source_transactions": schemas.TRANSACTIONS_WITH_HEX_VALUE,
    "late_blocks": schemas.BLOCKS,
    "late_transactions": schemas.TRANSACTIONS,
    "fork_blocks": schemas.BLOCKS,
    "fork_transactions": schemas.TRANSACTIONS,
    "search_terms": schemas.SEARCH_TERMS,
    "date_requests": schemas.DATE_REQUESTS,
    "gas_requests": schemas.GAS_REQUESTS,
    "watchlist": schemas.WATCHLIST,
    "ingestion_meta": schemas.INGESTION_META,
}

PARQUET_FILES = "*.parquet"

_FOOTER_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("names", ArrayType(StringType())),
        StructField("decimals", MapType(StringType(), StringType())),
        *schemas.long_fields("lowest", "highest"),
    ]
)
_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")
_LONG_RANGE = (-(2**63), 2**63 - 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data folder. Narrower integer types are widened on read."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_delivery(
    spark: SparkSession, data_dir: str, delivery: str
) -> tuple[DataFrame, DataFrame]:
    """Read the blocks and transactions of the `source`, `late` or `fork` delivery."""
    return (
        read_table(spark, data_dir, f"{delivery}_blocks"),
        read_table(spark, data_dir, f"{delivery}_transactions"),
    )


def scan_blocks(
    spark: SparkSession, landing_dir: str, spans: Sequence[Span] = UNBOUNDED_SPANS
) -> DataFrame:
    """Read blocks from a landing folder, optionally restricted to the given block spans."""
    return read_files(
        spark,
        _list_landing_files(spark, f"{landing_dir}/blocks"),
        schemas.BLOCKS,
        spans,
    )


def scan_transactions(
    spark: SparkSession, landing_dir: str, spans: Sequence[Span] = UNBOUNDED_SPANS
) -> DataFrame:
    """Read transactions from a landing folder, optionally restricted to the given block spans."""
    return read_files(
        spark,
        _list_landing_files(spark, f"{landing_dir}/transactions"),
        schemas.TRANSACTIONS,
        spans,
    )


def read_files(
    spark: SparkSession,
    files_df: DataFrame,
    schema: StructType,
    spans: Sequence[Span] = UNBOUNDED_SPANS,
) -> DataFrame:
    """Read the schema's columns from each export file listed in the `path` column of `files_df`.

    Columns are selected by name and integers are read as 64-bit, so files may have extra columns or different
    integer widths. However, Spark can only read unsigned 64-bit integers as decimals, so the executors read every
    footer and each group of files with the same column types is scanned separately. Footer statistics are also
    used to skip files with no blocks in `spans`. Raises `ValueError` if any file is missing a column.
    """
    footers_df = files_df.select("path").mapInArrow(_read_footers, _FOOTER_SCHEMA)
    footers_df = footers_df.withColumn(
        "missing", F.array_except(F.lit(schema.names), "names")
    )
    is_candidate = overlaps_spans(F.col("lowest"), F.col("highest"), spans) | ~F.size(
        "missing"
    ).eqNullSafe(0)
    paths_by_schema = defaultdict(list)
    for raw_path, missing, decimals in (
        footers_df.where(is_candidate).select("path", "missing", "decimals").collect()
    ):
        path = _GLOB_METACHARACTERS.sub(r"\\\g<0>", raw_path)
        if missing is None:
            dtypes = dict(spark.read.parquet(path).dtypes)
            missing = [column for column in schema.names if column not in dtypes]
            decimals = {
                column: dtype
                for column, dtype in dtypes.items()
                if dtype.startswith("decimal")
            }
        if missing:
            raise ValueError(
                f"The rows of {raw_path} lack the columns {', '.join(missing)}"
            )
        column_defs = (
            f"`{field.name}` {decimals.get(field.name, field.dataType.simpleString())}"
            for field in schema
        )
        paths_by_schema[", ".join(column_defs)].append(path)
    scans = (
        spark.read.schema(ddl).parquet(*paths) for ddl, paths in paths_by_schema.items()
    )
    # Filter before casting, since the cast would prevent predicate pushdown.
    dfs = [
        conform_to_schema(scan.where(in_spans(F.col("block_number"), spans)), schema)
        for scan in scans
    ]
    return (
        reduce(lambda acc, df: acc.union(df), dfs)
        if dfs
        else empty_dataframe(spark, schema)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder, pathGlobFilter=PARQUET_FILES)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_read_footer, batch["path"].to_pylist())),
            to_arrow_schema(_FOOTER_SCHEMA),
        )


def _read_footer(path: str) -> dict[str, object]:
    """Return a file's column names, the types of columns Spark reads as decimals, and its min and max block number.

    If Arrow cannot open the file, only the path is returned. The caller then infers the types with Spark, file by file.
    """
    try:
        file_system, location = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", path), safe="/:@")
        )
        metadata = pq.read_metadata(location, filesystem=file_system)
    except (OSError, pa.ArrowException):
        return {"path": path}

    arrow_schema = metadata.schema.to_arrow_schema()
    dtypes = {
        field.name: pa.decimal128(20) if field.type == pa.uint64() else field.type
        for field in arrow_schema
    }
    decimals = {
        name: f"decimal({dtype.precision},{dtype.scale})"
        for name, dtype in dtypes.items()
        if pa.types.is_decimal(dtype)
    }
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    chunks = (
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    )
    block_stats = [
        chunk.statistics for chunk in chunks if chunk.path_in_schema == "block_number"
    ]
    min_block, max_block = _LONG_RANGE
    if block_stats and all(stats and stats.has_min_max for stats in block_stats):
        min_block = min(max_block, *(int(stats.min) for stats in block_stats))
        max_block = min(max_block, max(int(stats.max) for stats in block_stats))
    return {
        "path": path,
        "names": arrow_schema.names,
        "decimals": decimals,
        "lowest": min_block,
        "highest": max_block,
    }
