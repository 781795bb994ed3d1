"""Sessionize each sender's transactions as they arrive.

Spark's session windows require a watermark, which would drop late rows. Each batch is merged into a persisted
sessions table instead, so a late transaction can still extend a session or merge two sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainhouse import schemas
from chainhouse.functions.numbers import floor_to_multiple
from chainhouse.functions.times import MINUTE, WEEK
from chainhouse.sources.tables import RangePartitionedTable
from chainhouse.streaming.feed import BATCH_ID_FIELD, Feed

# `batch_id` is the last batch that updated the session. It is used to skip replayed batches that are already applied.
SESSIONS_SCHEMA = StructType(
    [
        schemas.TX["from_address"],
        *schemas.long_fields("start_ts", "end_ts", "tx_count", "failed_tx"),
        BATCH_ID_FIELD,
    ]
)


def follow_sender_sessions(feed: Feed, gap_s: int = 30 * MINUTE) -> DataFrame:
    """Maintain the `sessions` table. A session ends when its sender is inactive for more than `gap_s` seconds.

    The table is partitioned by the week in which a session ends, so a batch of recent transactions reads and
    rewrites only the last one or two partitions.
    """
    sessions_table = RangePartitionedTable(
        feed.folder / "sessions", SESSIONS_SCHEMA, "end_ts", WEEK, ["from_address"]
    ).prepare()

    def process_batch(transactions_df: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = transactions_df.agg(
            F.min("block_timestamp"), F.max("block_timestamp")
        ).first()
        if min_ts is None:
            return
        candidates_df = sessions_table.between(first=min_ts - gap_s).where(
            F.col("start_ts") <= max_ts + gap_s
        )
        if candidates_df.where(F.col("batch_id") == batch_id).count():
            return
        partial_sessions_df = _aggregate_by_time_slot(
            transactions_df.dropna(subset="block_timestamp"), gap_s
        ).withColumn("batch_id", F.lit(batch_id))
        # A merged session takes its `end_ts` from one of its inputs, so it stays within these partitions.
        partitions = sessions_table.partitions_of(
            candidates_df.unionByName(partial_sessions_df)
        )
        sessions_table.replace(
            _merge_nearby_spans(
                sessions_table.read(partitions).unionByName(partial_sessions_df), gap_s
            ),
            partitions,
        )

    feed.for_each_first_sighting(
        ["from_address", "block_timestamp", "success"], process_batch
    )
    return sessions_table.read().drop("batch_id")


def _aggregate_by_time_slot(transactions_df: DataFrame, gap_s: int) -> DataFrame:
    """Pre-aggregate each sender's transactions into slots of `gap_s` seconds, which cannot contain a session boundary.

    The result has at most one row per sender and slot, regardless of transaction volume.
    """
    timestamp = F.col("block_timestamp")
    return (
        transactions_df.groupBy(
            "from_address", floor_to_multiple(timestamp, gap_s).alias("slot")
        )
        .agg(
            F.min(timestamp).alias("start_ts"),
            F.max(timestamp).alias("end_ts"),
            F.count("*").alias("tx_count"),
            F.count_if(~F.col("success")).alias("failed_tx"),
        )
        .drop("slot")
    )


def _merge_nearby_spans(sessions_df: DataFrame, gap_s: int) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most `gap_s` seconds apart."""
    sender_window = Window.partitionBy("from_address").orderBy("start_ts", "end_ts")
    previous_end = F.max("end_ts").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn("after_pause", F.col("start_ts") - previous_end > gap_s)
        .withColumn("session", F.count_if("after_pause").over(sender_window))
        .groupBy("from_address", "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("failed_tx").alias("failed_tx"),
            F.max("batch_id").alias("batch_id"),
        )
        .drop("session")
    )
