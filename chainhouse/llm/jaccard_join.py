"""Exact self-join of documents on the Jaccard similarity of their word shingles (PPJoin+, Xiao et al., 2008).

A text's shingle set holds its distinct sequences of `shingle_words` words, with ASCII letters lowercased; a shorter
text becomes a single shingle. Two documents match if their Jaccard similarity is at least `percent` percent.
A null text, or one without words, has an empty set and matches nothing, not even its exact duplicates.

Exact duplicates are removed first. Shingles are sorted by ascending corpus frequency, and texts are joined only on
the prefix that must contain the first shared shingle of any match. Length, positional and bitmap filters prune the
join, a suffix filter prunes the candidate pairs, and each remaining pair is verified once. Shingles are compared by
56-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.graph.clusters import connected_components
from chainhouse.llm.batches import Ragged, concat_ranges, window_hashes, word_hashes
from chainhouse.llm.census import CountLookup, describe_distinct_texts
from chainhouse.llm.columns import digest, document_id, row_key, text_or_empty
from chainhouse.llm.tables import pack_rows_with_key, join_lookup_table, stored
from chainhouse.operators.joins import skew_join

SHINGLE_WORDS = 5
JACCARD_THRESHOLD_PERCENT = 75

# A token is a shingle hash with its frequency bucket in the high bits, so sorting tokens puts rare shingles first.
HASH_BITS = 56
SIZE_CLASSES_PER_DOUBLING = 3
SUFFIX_PARTS = 64
BITMAP_WORDS = 2


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `representative_id` for every input row, including duplicates.

    `component_id` is the smallest id in the connected component, and `representative_id` the smallest id with
    identical text. Both are the document's own id if it has no words, and null only if no such document has an id.
    Long texts are not truncated, and empty input returns no rows. Other columns are ignored.
    """
    members_df = _assign_groups(documents, shingle_words, percent)

    def use_doc_id_if_empty(column: str) -> Column:
        return F.when(F.col("size") > 0, F.col(column)).otherwise(F.col("doc_id"))

    return members_df.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        use_doc_id_if_empty("leader.first_id").alias("component_id"),
        use_doc_id_if_empty("first_id").alias("representative_id"),
    )


def similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return every matching pair of distinct texts: their representatives' `left_id` and `right_id`, and `jaccard`.

    A group of n near-duplicates can produce O(n^2) pairs. `near_duplicate_groups` finds the group without listing them.
    """
    texts_df = _shingle_sets(documents, shingle_words, percent)
    matches_df = _verify(
        _cross_group_candidate_pairs(
            texts_df.withColumn("group", F.col("node")), percent
        ),
        texts_df,
        percent,
    ).dropna()
    for endpoint in ("src", "dst"):
        matches_df = skew_join(
            matches_df,
            texts_df.select(
                F.col("node").alias(endpoint), F.col("first_id").alias(f"{endpoint}_id")
            ),
            endpoint,
        )
    sorted_ids = F.array_sort(F.array("src_id", "dst_id"))
    return matches_df.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns.

    Rows without words belong to no group and are always kept. Ties are broken by content, not by row order.
    """
    is_leader = (F.col("digest") == F.col("leader.digest")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("first_id"))
    duplicate_keys_df = (
        _assign_groups(documents, shingle_words, percent)
        .where(F.col("size") > 0)
        .groupBy(row_key(F.col("digest")).alias("row_key"), is_leader.alias("leads"))
        .count()
        .where(~F.col("leads") | (F.col("count") > 1))
    )
    flagged_df = join_lookup_table(
        pack_rows_with_key(documents),
        duplicate_keys_df.drop("count"),
        "row_key",
        "left",
    )
    deduplicated_leaders_df = (
        flagged_df.where("leads")
        .groupBy("row_key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return (
        flagged_df.where(F.isnull("leads"))
        .select("row.*")
        .union(deduplicated_leaders_df.select("row.*"))
    )


def overlap_if_enough(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Return the intersection size of two sorted token sets, or 0 if it is below `min_overlap`.

    The suffix filter provides an upper bound for exiting early: both sets are partitioned at the same pivot tokens,
    and the overlap within each partition is at most the size of its smaller side.
    """
    if min(len(left), len(right)) < min_overlap:
        return 0
    prefix_length = len(left) - min_overlap
    left_splits = np.arange(
        prefix_length, len(left), max(1, min_overlap // SUFFIX_PARTS)
    )
    right_splits = np.searchsorted(right, left[left_splits])
    prefix_overlap = len(
        np.intersect1d(
            left[:prefix_length], right[: right_splits[0]], assume_unique=True
        )
    )
    if (
        prefix_overlap
        + np.minimum(
            np.diff(left_splits, append=len(left)),
            np.diff(right_splits, append=len(right)),
        ).sum()
        < min_overlap
    ):
        return 0
    overlap = prefix_overlap + len(
        np.intersect1d(
            left[prefix_length:], right[right_splits[0] :], assume_unique=True
        )
    )
    return overlap if overlap >= min_overlap else 0


def _assign_groups(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each row's `doc_id`, `digest`, `size` and `first_id`, with its group's canonical text as `leader`."""
    texts_df = _shingle_sets(documents, shingle_words, percent)
    grouped_df = texts_df.join(_find_connected_groups(texts_df, percent), "node")
    leader_sort_key = F.struct(
        F.isnull("first_id").alias("lacks_id"), "first_id", "digest"
    )
    leaders_df = grouped_df.groupBy("group").agg(F.min(leader_sort_key).alias("leader"))
    node_leaders_df = skew_join(grouped_df.select("node", "group"), leaders_df, "group")
    leader = F.coalesce("leader", leader_sort_key)
    text_leaders_df = texts_df.join(node_leaders_df, "node", "left").select(
        "digest", "size", "first_id", leader.alias("leader")
    )
    return skew_join(
        documents.select(document_id(), digest(text_or_empty()).alias("digest")),
        text_leaders_df,
        "digest",
    )


def _find_connected_groups(texts_df: DataFrame, percent: int) -> DataFrame:
    """Return the connected component (`group`) of every `node` that could have a match.

    A first pass verifies two likely candidates per text, which connects most of a near-duplicate group with linear
    work. The exhaustive join then only has to consider pairs from different groups.
    """
    pivot_pairs_df = stored(
        _verify(_pivot_candidate_pairs(texts_df, percent), texts_df, percent)
    )
    initial_groups_df = stored(
        connected_components(pivot_pairs_df.dropna()).toDF("node", "group")
    )
    eligible_df = texts_df.where(F.col("n_tokens") > 0)
    grouped_df = eligible_df.join(initial_groups_df, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )

    unverified_pairs_df = _cross_group_candidate_pairs(grouped_df, percent).join(
        pivot_pairs_df, ["src", "dst"], "left_anti"
    )
    group_edges_df = _verify(unverified_pairs_df, texts_df, percent).dropna()
    membership_df = grouped_df.select("node", "group")
    for endpoint in ("src", "dst"):
        group_edges_df = (
            skew_join(group_edges_df, membership_df.toDF(endpoint, "group"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    merged_groups_df = connected_components(stored(group_edges_df)).toDF(
        "group", "merged"
    )
    final_group = F.coalesce("merged", "group").alias("group")
    return stored(
        skew_join(membership_df, merged_groups_df, "group", "left").select(
            "node", final_group
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> Ragged:
    words = word_hashes(pc.ascii_lower(texts))
    word_offsets = words.offsets[:-1]
    n_full_shingles = np.maximum(words.lengths - width + 1, 0)
    n_shingles = np.maximum(n_full_shingles, words.lengths > 0)
    shingles = Ragged(np.empty(n_shingles.sum(), np.uint64), n_shingles)
    shingle_offsets = shingles.offsets[:-1]
    shingles.values[concat_ranges(shingle_offsets, n_full_shingles)] = window_hashes(
        words.values, width
    )[concat_ranges(word_offsets, n_full_shingles)]
    for n_words in range(1, width):
        is_short = words.lengths == n_words
        short_text_words = words.values[
            concat_ranges(word_offsets[is_short], words.lengths[is_short])
        ]
        shingles.values[shingle_offsets[is_short]] = window_hashes(
            short_text_words, n_words, seed=n_words
        )[::n_words]
    return shingles.sorted_sets()


def _shingle_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each distinct text's shingle set `size`, plus its `tokens` and `prefix` if it could have a match.

    Shingles unique to one text sort first and match nothing, so they count toward `size` but are not stored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent must lie between 1 and 100"
        )

    def build_token_columns(
        texts: pa.Array, lookup_counts: CountLookup
    ) -> dict[str, pa.Array]:
        shingle_sets = _hash_shingles(texts, shingle_words)
        counts = lookup_counts(shingle_sets.values)
        min_overlap = -(-shingle_sets.lengths * percent // 100)
        can_match = shingle_sets.where(counts > 1).lengths >= min_overlap
        keep_mask = (counts > 1) & np.repeat(can_match, shingle_sets.lengths)
        shared_shingles = shingle_sets.where(keep_mask)
        frequency_buckets = np.ceil(
            SIZE_CLASSES_PER_DOUBLING
            * np.log2(counts[keep_mask] + 0.5, dtype=np.float64)
        ).astype(np.uint64)
        tokens = (
            frequency_buckets << HASH_BITS | shared_shingles.values >> (64 - HASH_BITS)
        ).astype(np.int64)
        tokens = Ragged(tokens, shared_shingles.lengths).sorted_sets()
        prefix_lengths = tokens.lengths - min_overlap + 1
        prefix = tokens.where(
            concat_ranges(0, tokens.lengths) < np.repeat(prefix_lengths, tokens.lengths)
        )
        return {
            "size": shingle_sets.lengths,
            "n_tokens": tokens.lengths,
            "prefix": prefix.to_lists(),
            "parity": _parity_bitmaps(tokens).to_lists(),
            "tokens": tokens.to_blobs(),
        }

    schema = "size long, n_tokens long, prefix array<long>, parity array<long>, tokens binary"
    return describe_distinct_texts(
        documents,
        lambda texts: _hash_shingles(texts, shingle_words).values,
        build_token_columns,
        schema,
    )


def _parity_bitmaps(tokens: Ragged) -> Ragged:
    """Build an XOR bitmap for each set, in which each token flips one bit."""
    bitmap_words = np.zeros(len(tokens.lengths) * BITMAP_WORDS, np.int64)
    word_indices = tokens.rows * BITMAP_WORDS + (tokens.values >> 6) % BITMAP_WORDS
    np.bitwise_xor.at(bitmap_words, word_indices, 1 << (tokens.values & 63))
    return Ragged(bitmap_words, np.full(len(tokens.lengths), BITMAP_WORDS))


def _build_postings(
    texts_df: DataFrame, percent: int, *extra_columns: str
) -> DataFrame:
    """Return one row per prefix token. `reach` is the largest set size that can match if this is the first shared token."""
    postings_df = texts_df.select(
        "node",
        "size",
        "n_tokens",
        *extra_columns,
        F.posexplode("prefix").alias("position", "token"),
    )
    remaining_tokens = F.col("n_tokens") - F.col("position")
    max_match_size = F.floor(remaining_tokens * (100 + percent) / percent) - F.col(
        "size"
    )
    return postings_df.withColumn("reach", max_match_size)


def _build_prefix_index(postings_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Index the shorter prefix that suffices for the smaller set of a pair, packing each posting into struct `other`."""
    posting = F.struct("size", "node", "reach", *extra_columns)
    return postings_df.where(F.col("reach") >= F.col("size")).withColumn(
        "other", posting
    )


def _passes_filters(percent: int) -> Column:
    sizes = F.col("size"), F.col("other.size")
    length_filter = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    positional_filter = (F.col("reach") >= F.col("other.size")) & (
        F.col("other.reach") >= F.col("size")
    )
    return length_filter & positional_filter


def _passes_bitmap_filter(percent: int) -> Column:
    """Check the overlap bound given by the Hamming distance between two bitmaps (Sandes et al., 2020).

    Each differing bit implies a token that is in only one of the sets. Within a group of near-duplicates, whose
    prefixes are similar, this prunes most pairs just below the threshold before the shuffle.
    """
    xor_words = (
        F.col("parity")[i].bitwiseXOR(F.col("other.parity")[i])
        for i in range(BITMAP_WORDS)
    )
    twice_max_overlap = (
        F.col("n_tokens") + F.col("other.n_tokens") - sum(map(F.bit_count, xor_words))
    )
    return twice_max_overlap * (100 + percent) >= 2 * percent * (
        F.col("size") + F.col("other.size")
    )


def _distinct_pairs(rows: DataFrame, other_node_column: str) -> DataFrame:
    return rows.select(
        F.least("node", other_node_column).alias("src"),
        F.greatest("node", other_node_column).alias("dst"),
    ).distinct()


def _pivot_candidate_pairs(texts_df: DataFrame, percent: int) -> DataFrame:
    """Pair each text with the pivot of each kind that it co-occurs with most often.

    Each token has two pivots: the text with the fewest rarer shingles, and a random text in case that one is an outlier.
    """
    postings_df = _build_postings(texts_df, percent)
    sort_keys = F.struct(F.col("size") / F.col("reach"), "node"), F.xxhash64("node")
    pivots_df = (
        _build_prefix_index(postings_df)
        .groupBy("token")
        .agg(
            F.array(*(F.min_by("other", sort_key) for sort_key in sort_keys)).alias(
                "pivots"
            )
        )
        .select("token", F.posexplode("pivots").alias("kind", "other"))
    )
    top_pivots_df = (
        skew_join(postings_df, pivots_df, "token")
        .where((F.col("node") != F.col("other.node")) & _passes_filters(percent))
        .groupBy("node", "kind", F.col("other.node").alias("pivot"))
        .count()
        .groupBy("node", "kind")
        .agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    )
    return _distinct_pairs(top_pivots_df, "pivot")


def _cross_group_candidate_pairs(texts_df: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs whose texts differ in `group`.

    Postings are first joined to one summary row per token and group, so pairs within a group are never generated.
    If a summary covers a single text, all filters are applied at that stage.
    """
    postings_df = _build_postings(texts_df, percent, "group", "parity")
    index_df = _build_prefix_index(postings_df, "n_tokens", "parity").select(
        "token", F.col("group").alias("other_group"), "other"
    )
    summaries_df = index_df.groupBy("token", "other_group").agg(
        F.min("other.size").alias("smallest"),
        F.max("other.reach").alias("farthest"),
        F.when(F.count("*") == 1, F.any_value("other")).alias("other"),
    )
    is_smaller = F.expr("other.size < size OR other.size = size AND other.node < node")
    is_candidate = (
        is_smaller & _passes_filters(percent) & _passes_bitmap_filter(percent)
    )
    may_contain_candidate = (F.col("smallest") <= F.least("size", "reach")) & (
        F.col("farthest") >= F.col("size")
    )
    should_probe = F.when(F.isnull("other"), may_contain_candidate).otherwise(
        is_candidate
    )
    probes_df = skew_join(postings_df, summaries_df, "token").where(
        (F.col("group") != F.col("other_group")) & should_probe
    )
    joined_df = skew_join(probes_df.drop("other"), index_df, ["token", "other_group"])
    return _distinct_pairs(joined_df.where(is_candidate), "other.node")


def _verify(pairs_df: DataFrame, texts_df: DataFrame, percent: int) -> DataFrame:
    """Add each pair's `jaccard` similarity, which is null if the pair is below the threshold."""
    pairs_df = stored(pairs_df)
    token_sets_df = texts_df.where(F.col("n_tokens") > 0).select(
        "node", "size", "tokens"
    )
    for endpoint in ("src", "dst"):
        pairs_df = skew_join(
            pairs_df,
            token_sets_df.toDF(endpoint, f"{endpoint}_size", f"{endpoint}_tokens"),
            endpoint,
        )
    return pairs_df.mapInArrow(
        partial(_compute_similarities, percent=percent),
        "src long, dst long, jaccard double",
    )


def _compute_similarities(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total_sizes = batch["src_size"].to_numpy() + batch["dst_size"].to_numpy()
        min_overlaps = -(-total_sizes * percent // (100 + percent))
        token_sets = (
            Ragged.from_blobs(batch[column], np.int64)
            for column in ("src_tokens", "dst_tokens")
        )
        left, right = (np.split(side.values, side.offsets[1:-1]) for side in token_sets)
        overlaps = np.fromiter(
            map(overlap_if_enough, left, right, min_overlaps.tolist()), np.int64
        )
        jaccard = pa.array(overlaps / (total_sizes - overlaps), mask=overlaps == 0)
        yield pa.record_batch(
            {"src": batch["src"], "dst": batch["dst"], "jaccard": jaccard}
        )
