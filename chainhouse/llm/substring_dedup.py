"""Remove passages that also occur in a document with a smaller id, using difference-cover anchors.

A difference cover modulo `period` is a set of residues whose differences produce every residue. For any two
occurrences of a window, regardless of offset, some position in its first `period` words is therefore on the cover in
both. Short anchors are hashed only at cover positions (about a fifth of the words) and counted across the corpus.
Only repeated anchors are expanded to their enclosing windows, which are then grouped by hash. No candidate pairs are
generated.
"""

from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.llm.batches import Ragged, concat_ranges, window_hashes, word_hashes
from chainhouse.llm.census import CountLookup, describe_distinct_texts
from chainhouse.llm.columns import (
    WORD_PATTERN,
    digest,
    document_id,
    let,
    find_matches,
    uncovered_slices,
    text_or_empty,
)
from chainhouse.llm.tables import stored
from chainhouse.operators.joins import skew_join

WINDOW_WORDS = 50
# 31 has a perfect difference cover of six residues and allows 20-word anchors in a 50-word window.
COVER_PERIOD = 31
MAX_DOC_ID = 2**63 - 1


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are taken from the original input and compared by 96-bit hashes. Returns one row per input row with
    `doc_id`, `n_words`, the `removed` spans (`start` and exclusive `end`, in words) and `text`, the remaining words
    joined by spaces.

    Null and empty texts have no words. Rows with the same id, including duplicate rows, are not deduplicated against
    each other, and a null id is treated as the largest. Long texts are searched in full, and an empty input returns
    no rows. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts_df = _find_candidate_windows(documents, window_words).withColumn(
        "first_id", F.coalesce("first_id", F.lit(MAX_DOC_ID))
    )
    spans_df = stored(_find_repeated_spans(texts_df, window_words))
    spans_by_digest_df = texts_df.join(spans_df, "node", "left").select(
        "digest", "first_id", "spans"
    )

    keyed_df = documents.select(
        document_id(),
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    is_later_copy = F.coalesce("doc_id", F.lit(MAX_DOC_ID)) > F.col("first_id")
    full_span = F.array(_span(F.lit(0), F.size("words")))
    removed_spans = F.when(
        is_later_copy & (F.size("words") >= window_words), full_span
    ).otherwise(F.col("spans"))
    return (
        skew_join(keyed_df, spans_by_digest_df, "digest")
        .withColumn("words", find_matches(F.col("text"), WORD_PATTERN))
        .withColumn("removed", F.coalesce(removed_spans, F.array()))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "removed",
            F.array_join(
                F.flatten(uncovered_slices(F.col("words"), F.col("removed"))), " "
            ).alias("text"),
        )
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose differences modulo `period` produce every residue."""
    candidates = (
        (0, *others)
        for size in count()
        for others in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _find_candidate_windows(documents: DataFrame, window_words: int) -> DataFrame:
    """For each distinct text, return the start offsets and two-part hashes of windows containing a repeated anchor."""
    period = min(COVER_PERIOD, max(1, 2 * window_words // 3))
    anchor_words = window_words - period + 1
    on_cover = np.isin(np.arange(period), difference_cover(period))

    def hash_anchors(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        n_positions = np.maximum(words.lengths - anchor_words + 1, 0)
        positions = concat_ranges(words.offsets[:-1], n_positions)[
            on_cover[concat_ranges(0, n_positions) % period]
        ]
        return positions, window_hashes(words.values, anchor_words)[positions]

    def expand_anchors(
        texts: pa.Array, lookup_counts: CountLookup
    ) -> dict[str, pa.Array]:
        words = word_hashes(texts)
        positions, hashes = hash_anchors(words)
        cumulative_repeats = np.cumsum(
            np.bincount(
                positions[lookup_counts(hashes) > 1] + 1,
                minlength=len(words.values) + 1,
            )
        )
        n_windows = np.maximum(words.lengths - window_words + 1, 0)
        window_offsets = concat_ranges(words.offsets[:-1], n_windows)
        is_candidate = (
            cumulative_repeats[window_offsets + period]
            > cumulative_repeats[window_offsets]
        )
        starts = Ragged(concat_ranges(0, n_windows).astype(np.int32), n_windows).where(
            is_candidate
        )
        high, low = (
            window_hashes(words.values, window_words, seed)[
                window_offsets[is_candidate]
            ]
            for seed in (1, 2)
        )
        return {
            "start": starts.to_lists(),
            "high": Ragged(high.astype(np.int64), starts.lengths).to_lists(),
            "low": Ragged(low.astype(np.int32), starts.lengths).to_lists(),
        }

    schema = "start array<int>, high array<long>, low array<int>"
    return describe_distinct_texts(
        documents,
        lambda texts: hash_anchors(word_hashes(texts))[1],
        expand_anchors,
        schema,
    )


def _find_repeated_spans(texts_df: DataFrame, window_words: int) -> DataFrame:
    """For each `node` with words to remove, return the `spans` covered by windows that also occur under a smaller id."""
    windows_df = texts_df.select(
        "node", "first_id", F.inline(F.arrays_zip("start", "high", "low"))
    )
    first_occurrences_df = (
        windows_df.groupBy("high", "low")
        .agg(F.min("first_id").alias("owner"), F.max("first_id").alias("last"))
        .where(F.col("owner") < F.col("last"))
        .drop("last")
    )
    duplicates_df = skew_join(windows_df, first_occurrences_df, ["high", "low"]).where(
        F.col("first_id") > F.col("owner")
    )

    def merge_windows(starts: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(start: Column, i: Column) -> Column:
                return F.coalesce(
                    F.abs(F.get(starts, i + offset) - start) > window_words, F.lit(True)
                )

            return F.filter(starts, is_boundary)

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: _span(first, last + window_words),
        )

    return duplicates_df.groupBy("node").agg(
        let(F.sort_array(F.collect_list("start")), merge_windows).alias("spans")
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
