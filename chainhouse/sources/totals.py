"""Incremental per-key aggregates whose update cost scales with the batch size rather than the table size."""

from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chainhouse import schemas
from chainhouse.sources.folders import Folder
from chainhouse.sources.scratch import materialized
from chainhouse.sources.tables import Table

# An aggregate function that merges partial aggregates.
MergeFunction = Callable[[str], Column]

# Each layer has more than this many times the rows of the next newer one, so the layer count stays logarithmic.
_LAYER_RATIO = 2


class LayeredAggregateTable:
    """An LSM-style table that stores partial aggregates in layers and merges them on read.

    Each batch becomes the newest layer and is compacted only with layers that are not much larger than itself. Its
    `version` is stored in the same rows as its aggregates, so the two stay consistent after a crash.
    """

    def __init__(
        self,
        folder: Folder,
        key: StructField,
        merge_functions: Mapping[str, MergeFunction],
    ):
        self._key = key.name
        self._totals = merge_functions
        schema = StructType(
            [key, *schemas.long_fields(*merge_functions, "version", "layer")]
        )
        self._layers = Table(
            folder / "layers", schema, "layer", F.col("layer"), [key.name]
        )

    def prepare(self) -> Self:
        """Create the table if it does not exist and complete any interrupted write."""
        self._layers.prepare()
        return self

    def read(self) -> DataFrame:
        """Return one row of aggregates per key. Filters on the key are pushed down to every layer's scan."""
        return self._fold(self._layers.read())

    def version(self) -> int | None:
        """Return the version of the last non-empty batch, or None if there is none."""
        version_rows = (
            self._layers.read([layer]).select("version").first()
            for layer in reversed(self._layers.partitions())
        )
        return next((row.version for row in version_rows if row), None)

    def add(self, aggregates_df: DataFrame, version: int) -> None:
        """Merge a batch's aggregates into the table, unless this version or a later one has already been applied."""
        current_version = self.version()
        if current_version is not None and current_version >= version:
            return
        with materialized(aggregates_df) as batch_df:
            row_count = batch_df.count()
            if not row_count:
                return
            layer_sizes = [
                count
                for _, count in sorted(
                    self._layers.read().groupBy("layer").count().collect()
                )
            ]
            layer = len(layer_sizes)
            while layer and layer_sizes[layer - 1] <= _LAYER_RATIO * row_count:
                layer -= 1
                row_count += layer_sizes[layer]
            layers_to_merge = range(layer, len(layer_sizes))
            merged_df = self._fold(
                self._layers.read(layers_to_merge).unionByName(
                    batch_df, allowMissingColumns=True
                )
            )
            self._layers.replace(
                merged_df.withColumns(
                    {"version": F.lit(version), "layer": F.lit(layer)}
                ),
                layers_to_merge,
            )

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._key).agg(
            *(merge_fn(name).alias(name) for name, merge_fn in self._totals.items())
        )
