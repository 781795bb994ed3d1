"""The warehouse: three serving tables and the checkpoints of the pipelines that load them."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainhouse import schemas
from chainhouse.sources.folders import Folder
from chainhouse.sources.indexed import TimeIndexedTable, TransactionTable
from chainhouse.sources.spans import Span, spans_of
from chainhouse.sources.tables import RangePartitionedTable, Table

# Checkpoint key of the pipeline that loads the serving tables.
SERVING_PIPELINE_NAME = "serving_tables_v1"

# A directory containing a single marker file, whose name is the partition width.
_LAYOUT_FILE = "_range_blocks"

# Hashes are uniformly distributed, so min/max statistics cannot skip any data. Use Bloom filters instead.
_HASH_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#transaction_hash": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    # Each candidate is half the size of the previous one. With Parquet's default of five, the smallest is 64 kB.
    "parquet.bloom.filter.candidates.number#transaction_hash": "10",
}


class Warehouse:
    """The `blocks`, `tx` and `address_tx` tables, partitioned by block range, plus `ingestion_meta`.

    `range_blocks` sets the partition width of a new warehouse. An existing warehouse uses its stored width.
    """

    def __init__(
        self, spark: SparkSession, path: str, range_blocks: int = schemas.RANGE_BLOCKS
    ):
        if range_blocks <= 0:
            raise ValueError(f"range_blocks must be positive, got {range_blocks}")
        self.spark = spark
        self.folder = folder = Folder(spark, path)
        width_markers = (folder / _LAYOUT_FILE).names()
        self.range_blocks = int(width_markers[0]) if width_markers else range_blocks

        width = self.range_blocks
        self.blocks = TimeIndexedTable(folder / "blocks", schemas.BLOCKS, width=width)
        self.tx = TransactionTable(
            folder / "tx",
            schemas.TX,
            width=width,
            order=schemas.CHAIN_ORDER,
            write_options=_HASH_BLOOM_FILTER,
        )
        self.address_tx = self.ranged_table(
            "address_tx", schemas.ADDRESS_TX, schemas.LEDGER_KEY
        )
        self.ingestion_meta = Table(
            folder / "ingestion_meta",
            schemas.INGESTION_META,
            "pipeline_name",
            F.col("pipeline_name"),
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a warehouse exists at `path`."""
        return (Folder(spark, path) / _LAYOUT_FILE).exists()

    def prepare(self) -> Self:
        """Create missing tables and complete interrupted writes. Every writer must call this first."""
        (self.folder / _LAYOUT_FILE).mark(str(self.range_blocks))
        for table in (self.blocks, self.tx, self.address_tx, self.ingestion_meta):
            table.prepare()
        return self

    def ranged_table(
        self, name: str, schema: StructType, sort_columns: Sequence[str] = ()
    ) -> RangePartitionedTable:
        """Return a table in this warehouse that is partitioned by block range."""
        return RangePartitionedTable(
            self.folder / name, schema, width=self.range_blocks, order=sort_columns
        )

    def spans_of(self, df: DataFrame) -> list[Span]:
        """Return spans that cover the block numbers in `df` and overlap only the partitions of those blocks."""
        return spans_of(df, self.range_blocks)

    def create_views(self) -> None:
        """Register the current contents of the four tables as temporary views for `spark.sql`."""
        for name in ("blocks", "tx", "address_tx", "ingestion_meta"):
            getattr(self, name).read().createOrReplaceTempView(name)

    def checkpoint(self, load: str = SERVING_PIPELINE_NAME) -> int:
        """Return the last block ingested by the pipeline named `load`, or 0 if it has never run."""
        return get_checkpoint(self.ingestion_meta.read(), load)

    def set_checkpoint(
        self, block_number: int, load: str = SERVING_PIPELINE_NAME
    ) -> None:
        """Move a pipeline's checkpoint forward or back. Its next run starts at the block after `block_number`."""
        checkpoint_df = self.spark.range(1, numPartitions=1).select(
            F.lit(load).alias("pipeline_name"),
            F.lit(block_number).cast("long").alias("last_ingested_block"),
            F.current_timestamp().alias("updated_at"),
        )
        self.ingestion_meta.replace(checkpoint_df)


def get_checkpoint(ingestion_meta: DataFrame, load: str = SERVING_PIPELINE_NAME) -> int:
    """Return a pipeline's checkpoint from `ingestion_meta`, or 0 if it has none."""
    rows = (
        ingestion_meta.where(F.col("pipeline_name") == load)
        .select("last_ingested_block")
        .take(1)
    )
    return rows[0][0] if rows else 0
