"""Intermediate tables stored in the cluster's shared folder, so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainhouse.sources.folders import Folder, TemporaryFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Codec for stored tables and the batches staged for them. It compresses call data better than Snappy.
COMPRESSION = "zstd"

# A materialized DataFrame and one aggregate metric over its rows (0 if it is empty).
MeasuredResult = tuple[DataFrame, int | float]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Folder:
    """Return the shared folder under the checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="chainhouse-"))
        path = context.getCheckpointDir()
    return Folder(spark, path) / "chainhouse"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for persistent output when the caller specifies no location."""
    path = (shared_folder(spark) / f"{label}-{uuid4().hex}").path
    log.info("Storing the %s in %s", label, path)
    return path


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty subfolder of the shared folder that is deleted when the application ends."""
    folder = TemporaryFolder(shared_folder(spark))
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back. The files are kept until the application ends.

    This truncates lineage like `checkpoint()`. It also enables downstream column pruning and gives the planner
    accurate size statistics, so the table is broadcast only if it is small.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession))


def materialize_measured(
    rows: DataFrame, measure: Column | None = None
) -> MeasuredResult:
    """Materialize the rows and compute one aggregate (the row count by default) in the same pass."""
    return _write_and_measure(rows, measure, scratch_folder(rows.sparkSession))


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, rows: DataFrame, measure: Column) -> MeasuredResult:
        """Checkpoint the next iteration and compute `measure`. Invalidates DataFrames from the previous iteration."""
        previous, self._latest = self._latest, scratch_folder(rows.sparkSession)
        result = _write_and_measure(rows, measure, self._latest)
        if previous:
            previous.remove()
        return result


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union materialized DataFrames with the same schema in a single scan, keeping the plan size constant."""
    folders = {file.rpartition("/")[0] for df in dfs for file in df.inputFiles()}
    return (
        dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*map(unquote, folders))
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows for the duration of a `with` block, so long-running jobs do not accumulate files."""
    folder = TemporaryFolder(shared_folder(rows.sparkSession))
    try:
        yield _write_and_reload(rows, folder, COMPRESSION)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows on the executors for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(
    rows: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(folder.path, compression=compression)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _write_and_measure(
    rows: DataFrame, measure: Column | None, folder: Folder
) -> MeasuredResult:
    observation = Observation()
    measure = F.count(F.lit(1)) if measure is None else measure
    materialized_df = _write_and_reload(
        rows.observe(observation, measure.alias("measure")), folder
    )
    return materialized_df, observation.get["measure"] or 0
