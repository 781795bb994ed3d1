"""Propagate labels (`mark`) from seed addresses along edges until each reachable address has its minimum label."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.operators.joins import skew_join
from chainhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_measured,
    union_materialized,
)

# Payment graphs are shallow, so a traversal that has not converged after this many steps has hit long chains.
PLAIN_STEPS = 24

# Compact the results of this many steps into one table, so that a deep traversal does not accumulate small files.
_STEPS_PER_TABLE = 8

# Bypassing a relay cross-joins its outgoing and incoming edges. Relays above this in-degree are traversed normally.
_MAX_RELAY_IN_DEGREE = 64


@dataclass(frozen=True, eq=False)
class GraphTraversal:
    """A traversal over edges with `src`, `dst` and `path`. Both expressions return null for a non-traversable path.

    `onward` computes the destination's mark from an edge's `path` and the `mark` at its source. `joined` concatenates
    an `earlier` path and `path` into a single path. Among concatenated paths that end with the same edge, the maximum
    must be traversable by every mark that can traverse any of them.
    """

    onward: Column
    joined: Column

    def least_marks(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return the minimum `mark` of every `address` reachable from the marked seeds, at any depth."""
        marks, converged = self._spread(edges, seeds, PLAIN_STEPS)
        if not converged:
            marks, _ = self._spread(self._bypass_relays(edges, seeds), marks)
        return marks

    def _spread(
        self, edges: DataFrame, marks: DataFrame, max_steps: int | None = None
    ) -> tuple[DataFrame, bool]:
        """Propagate marks from the frontier of just-improved addresses. Return the marks and whether they converged."""
        frontier, frontier_size = materialize_measured(marks)
        results = [frontier]
        for step in count():
            if not frontier_size or step == max_steps:
                break
            if len(results) > _STEPS_PER_TABLE:
                results = [
                    materialize(_min_mark_per_address(union_materialized(results)))
                ]
            candidates = (
                edges.join(frontier.toDF("src", "mark"), "src")
                .select("dst", self.onward.alias("mark"))
                .dropna()
            )
            visited = union_materialized(results).toDF("known_address", "known_mark")
            not_improved = (F.col("address") == F.col("known_address")) & (
                F.col("mark") >= F.col("known_mark")
            )
            frontier, frontier_size = materialize_measured(
                _min_mark_per_address(candidates).join(
                    visited, not_improved, "left_anti"
                )
            )
            results.append(frontier)
        return _min_mark_per_address(union_materialized(results)), not frontier_size

    def _bypass_relays(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Compress paths by moving each edge's source past its upstream relays, so one step crosses a whole chain.

        A relay is an address with a single payer, such as a link in a laundering chain. Edges into relays are
        rewritten too, so every iteration doubles the distance covered (pointer jumping).
        """
        is_relay = (F.min("src") == F.max("src")) & (
            F.count("*") <= _MAX_RELAY_IN_DEGREE
        )
        payees = edges.groupBy("dst").agg(is_relay.alias("into_relay"))
        relays = payees.where("into_relay").join(
            seeds.select(F.col("address").alias("dst")), "dst", "left_anti"
        )
        edges = materialize(
            skew_join(edges, relays, "dst", "left").withColumn(
                "edge", F.monotonically_increasing_id()
            )
        )
        moved_count = None
        checkpointer = IterationCheckpointer()
        while True:
            relay_in_paths = (
                edges.where("into_relay")
                .groupBy("dst", "src")
                .agg(F.collect_list("path"))
            )
            with_in_paths = skew_join(
                edges, relay_in_paths.toDF("src", "start", "ways_in"), "src", "left"
            )
            is_moved = F.isnotnull("start")
            extended = (
                with_in_paths.withColumn("earlier", F.explode_outer("ways_in"))
                .groupBy(
                    "edge",
                    F.coalesce("start", "src").alias("src"),
                    "dst",
                    "into_relay",
                    is_moved.alias("moved"),
                )
                .agg(
                    F.max(F.when(is_moved, self.joined).otherwise(F.col("path"))).alias(
                        "path"
                    )
                )
            )
            prev_moved_count = moved_count
            edges, moved_count = checkpointer.advance(
                extended.dropna(subset="path"), F.count_if("moved")
            )
            # Edges that never stop moving descend from a cycle of relays, which is unreachable from the seeds.
            if moved_count in (0, prev_moved_count):
                return edges


def _min_mark_per_address(marks: DataFrame) -> DataFrame:
    return (
        marks.toDF("address", "mark")
        .groupBy("address")
        .agg(F.min("mark").alias("mark"))
    )
