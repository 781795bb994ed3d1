"""Shared infrastructure for streaming jobs: file sources, the job directory and micro-batch execution."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainhouse import schemas
from chainhouse.operators.joins import skew_join
from chainhouse.operators.serving import deduplicate_blocks
from chainhouse.sources.chain import Chain, ExportedChain
from chainhouse.sources.exports import PARQUET_FILES, read_files
from chainhouse.sources.folders import Folder
from chainhouse.sources.spans import Span, spans_of
from chainhouse.sources.tables import RangePartitionedTable

HEADERS_SCHEMA = schemas.select_fields(
    schemas.BLOCKS, "block_number", "timestamp", "base_fee_per_gas"
)
BATCH_ID_FIELD = StructField("batch_id", LongType())

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A job's streaming source over a landing directory. Rerunning with the same `job_dir` resumes the job.

    By default, a job stops after processing the files available at startup. With a trigger `interval` such as
    "30 seconds", it keeps polling. After a restart, the last batch may be replayed with the same ID and rows.
    """

    spark: SparkSession
    landing_dir: str
    job_dir: str
    files_per_batch: int = 1_000
    interval: str | None = None

    @property
    def folder(self) -> Folder:
        """The directory that holds the job's checkpoint and tables."""
        return Folder(self.spark, self.job_dir)

    def for_each_batch(
        self,
        datasets: Sequence[str],
        batch_handler: Callable[[DataFrame, DataFrame, int], None],
    ) -> None:
        """Stream "blocks", "transactions" or both, calling `batch_handler(blocks_df, transactions_df, batch_id)`.

        The stream carries file paths, so column types may differ between files. Only blocks numbered above 0 are
        read, and duplicates are kept. A handler exception stops the query and is re-raised without Spark's wrapper.
        """
        errors = []

        def process_files(files_df: DataFrame, batch_id: int) -> None:
            try:
                blocks_df = read_files(
                    self.spark,
                    files_df.where("kind = 'blocks'"),
                    schemas.BLOCKS,
                    [(1, None)],
                )
                transactions_df = read_files(
                    self.spark,
                    files_df.where("kind = 'transactions'"),
                    schemas.TRANSACTIONS,
                )
                batch_handler(blocks_df, transactions_df, batch_id)
            except Exception as error:
                errors.append(error)
                raise

        file_stream = reduce(lambda acc, df: acc.union(df), map(self._files, datasets))
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = file_stream.writeStream.foreachBatch(process_files).trigger(**trigger)
        query = writer.option(
            "checkpointLocation", (self.folder / "progress").path
        ).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()

    def for_each_chain(
        self,
        columns: Sequence[str],
        batch_handler: Callable[[Chain, Sequence[Span], int], None],
    ) -> None:
        """Call `batch_handler(chain, spans, batch_id)` with the given columns of each batch's matched transactions.

        A transaction is matched once its block has also arrived. Until then it is buffered in the `waiting` table.
        Block headers are stored in the `headers` table so that late transactions can be joined to them.
        """
        required_columns = {"transaction_hash", "block_number", "to_address", *columns}
        pending_schema = StructType(
            [field for field in schemas.TRANSACTIONS if field.name in required_columns]
        )
        headers_table = RangePartitionedTable(
            self.folder / "headers", HEADERS_SCHEMA
        ).prepare()
        pending_table = RangePartitionedTable(
            self.folder / "waiting", pending_schema
        ).prepare()

        def match_transactions(
            blocks_df: DataFrame, transactions_df: DataFrame, batch_id: int
        ) -> None:
            incoming_df = transactions_df.where(F.col("block_number") > 0).select(
                *pending_schema.names
            )
            spans = spans_of(
                blocks_df.select("block_number").union(
                    incoming_df.select("block_number")
                )
            )
            if not spans:
                return
            headers_table.append_unseen(
                deduplicate_blocks(blocks_df), ["block_number"], spans
            )
            headers_df = headers_table.within(spans)
            batch_handler(
                ExportedChain(
                    headers_df, incoming_df.union(pending_table.within(spans))
                ),
                spans,
                batch_id,
            )
            # Update the buffer last, so that a batch replayed after an earlier failure still sees the pending rows.
            partitions = pending_table.partitions_within(spans)
            unmatched_df = skew_join(
                incoming_df.union(pending_table.read(partitions)),
                headers_df,
                "block_number",
                "left_anti",
            )
            pending_table.replace(unmatched_df.distinct(), partitions)

        self.for_each_batch(["blocks", "transactions"], match_transactions)

    def for_each_first_sighting(
        self, columns: Sequence[str], batch_handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Deduplicate matched transactions across batches, passing each to `batch_handler` in its first batch only.

        The `seen` table records that batch's ID, so a replayed batch yields the same transactions.
        """
        transaction_schema = schemas.select_fields(
            schemas.TX, "transaction_hash", "block_number", *columns
        )
        seen_table = RangePartitionedTable(
            self.folder / "seen", StructType([*transaction_schema, BATCH_ID_FIELD])
        ).prepare()

        def deduplicate_batch(
            chain: Chain, spans: Sequence[Span], batch_id: int
        ) -> None:
            incoming_df = chain.transactions(*transaction_schema.names).withColumn(
                "batch_id", F.lit(batch_id)
            )
            seen_table.append_unseen(incoming_df, ["transaction_hash"], spans)
            batch_handler(
                seen_table.within(spans).where(F.col("batch_id") == batch_id), batch_id
            )

        self.for_each_chain(columns, deduplicate_batch)

    def _files(self, dataset: str) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        files_df = reader.load(
            f"{self.landing_dir}/{dataset}", pathGlobFilter=PARQUET_FILES
        )
        return files_df.select("path", F.lit(dataset).alias("kind"))
