"""Detect benchmark contamination in a corpus with a prefix-filtered containment join.

Each benchmark item is split into sliding windows, and each window is a set of word shingles. A text that contains the
window contains all of its shingles, so the prefix filter needs only the rarest one by corpus-wide frequency. That
shingle is the join key. Its offset gives the candidate window position, which is verified by exact word comparison.

Full texts are never shuffled. If the benchmark is too large to broadcast, only the few words around each candidate are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.llm.bloom import BloomFilter
from chainhouse.llm.columns import (
    document_id,
    lower_ascii,
    find_matches,
    row_key,
    text_or_empty,
)
from chainhouse.llm.tables import pack_rows_with_key, join_lookup_table, stored
from chainhouse.operators.joins import skew_join

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Java matches a character class that lists
# its characters many times faster than one made of several ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report which words of each document match a benchmark window, and which benchmark items they match.

    A window is `window_words` consecutive words of an item, or all words of a shorter item. Matching ignores
    punctuation and ASCII case. Returns `doc_id`, `n_words`, `hit_words` (0-based positions, ascending) and `item_ids`
    (sorted strings), with one row per input row, including duplicates and rows with a null id.

    Null and empty texts, on either side, have no words and match nothing. An item with a null `item_id` produces hits
    but is not listed, and duplicate items count once. Long texts are not truncated. An empty corpus produces no rows
    and an empty benchmark no hits. Other columns are ignored.
    """
    windows = stored(_benchmark_windows(benchmark, window_words))
    occurrences = stored(_find_window_occurrences(documents, windows, window_words))

    hit_positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    hits = occurrences.groupBy("row_key").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words")
    )
    matched_items = (
        skew_join(occurrences.select("row_key", "window").distinct(), windows, "window")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    word_counts = documents.select(
        document_id(), row_key().alias("row_key"), n_words.alias("n_words")
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return skew_join(
        word_counts, hits.join(matched_items, "row_key"), "row_key", "left"
    ).select("doc_id", "n_words", *array_cols)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    occurrences = _find_window_occurrences(
        documents, stored(_benchmark_windows(benchmark, window_words)), window_words
    )
    return join_lookup_table(
        pack_rows_with_key(documents),
        occurrences.select("row_key").distinct(),
        "row_key",
        "left_anti",
    ).select("row.*")


def _words() -> Column:
    return find_matches(lower_ascii(text_or_empty()), WORD_PATTERN)


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return every distinct `window` of every item, with its `length` in words and its shingle `width`."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), _words().alias("words")
    )
    length = F.least(F.size("words"), F.lit(window_words))
    starts = items.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"),
    )
    windows = starts.select(
        "item_id",
        F.array_join(F.slice("words", F.col("start"), length), " ").alias("window"),
        length.alias("length"),
        F.when(length >= SHINGLE_WORDS, SHINGLE_WORDS).otherwise(1).alias("width"),
    )
    return windows.where(F.col("length") > 0).distinct()


def _shingle_hash(position: Column) -> Column:
    """Hash the shingle of `width` words that starts at `position` in the `words` column."""
    words = (
        F.when(F.col("width") > i, F.get("words", position + i))
        for i in range(SHINGLE_WORDS)
    )
    return F.xxhash64("width", *words)


def _find_window_occurrences(
    documents: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the `row_key`, `start`, `length` and `window` of every window occurrence in the documents."""
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [SHINGLE_WORDS]
    position = F.col("position")
    context_start = F.greatest(position - window_words + 1, F.lit(0))
    corpus_shingles = (
        documents.select(row_key().alias("row_key"), _words().alias("words"))
        # A non-outer explode would make Spark tokenize the text a second time to filter out rows without words.
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .select(
            "row_key",
            "position",
            _shingle_hash(position).alias("shingle"),
            F.size("words").alias("n_words"),
            F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
        )
    )
    start = position - F.col("offset")
    in_bounds = (F.col("length") <= F.col("n_words")) & start.between(
        0, F.col("n_words") - F.col("length")
    )
    candidate_text = F.array_join(
        F.slice("context", start - context_start + 1, F.col("length")), " "
    )
    candidates = join_lookup_table(
        corpus_shingles, _select_rarest_shingles(corpus_shingles, windows), "shingle"
    )
    verified = candidates.where(F.when(in_bounds, candidate_text == F.col("window")))
    return verified.select("row_key", start.alias("start"), "length", "window")


def _select_rarest_shingles(
    corpus_shingles: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return each window's rarest `shingle` and its `offset`. Drop windows with a shingle absent from the corpus."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    shingles = (
        windows.drop("item_id")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn("offset", offsets)
        .select(
            "window",
            "length",
            "offset",
            _shingle_hash(F.col("offset")).alias("shingle"),
        )
    )
    benchmark_filter = BloomFilter.of(
        stored(shingles.select("shingle").distinct()), "shingle"
    )
    counts = (
        benchmark_filter.possible_members(corpus_shingles.select("shingle"))
        .groupBy("shingle")
        .count()
    )
    rarest = F.min(
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    )
    return (
        skew_join(shingles, counts, "shingle", "left")
        .groupBy("window", "length")
        .agg(rarest.alias("rarest"))
        .where(F.col("rarest.count") > 0)
        .select("window", "length", "rarest.shingle", "rarest.offset")
    )
