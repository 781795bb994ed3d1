"""Document quality rules with cutoffs calibrated to guarantee a maximum false rejection rate.

The calibration follows Learn then Test (Angelopoulos et al., 2021). A candidate filter is a set of rules and one
scale factor applied to their nominal limits. All candidates are fixed in advance, so every labelled document is held
out. A candidate is certified for a stratum if the exact binomial bound on its false rejection rate there is within
the allowed rate. A Bonferroni correction is applied across strata and rule sets. The scale factors of one rule set
give nested filters, so they use fixed-sequence testing and need no further correction.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhouse.llm.columns import (
    WORD_PATTERN,
    document_id,
    let,
    find_matches,
    text_or_empty,
)
from chainhouse.llm.tables import stored
from chainhouse.operators.joins import skew_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule caps a ratio of two counts: (numerator column, denominator column, nominal limit).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.3),
    "repeated_word_share": ("n_repeat_words", "n_words", 0.2),
    "characters_per_word": ("word_chars", "n_words", 10.0),
    "words_per_character": ("n_words", "word_chars", 1 / 3),
}
RULE_SETS = [
    rules for size in range(1, len(RULES) + 1) for rules in combinations(RULES, size)
]

# At level n, every limit is its nominal value times 2 ** (n / LEVELS_PER_DOUBLING).
LEVELS_PER_DOUBLING = 8
MIN_LEVEL = -64


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute quality signals for every document, calibrate cutoffs on the labelled ones and apply them.

    Returns `doc_id`, the counts from `quality_signals`, `base_failed`, `kept` and the calibrated `failed_rules` for
    every input row, including duplicates and null ids. Null and empty texts fail the base rules. Null is treated as
    its own stratum. If a stratum has too few labels for a guarantee, only the base rules apply. Long texts are not
    truncated, and empty input returns no rows. Other columns are ignored.
    """
    signals_df = stored(quality_signals(documents, stratum_column))
    cutoffs_df = stored(
        calibrate_cutoffs(signals_df, labels, max_false_rejection, confidence)
    )
    null_safe_key = F.to_json(F.array("stratum")).alias("key")
    joined_df = skew_join(
        signals_df.select("*", null_safe_key),
        cutoffs_df.select(null_safe_key, "level", "rules"),
        "key",
        "left",
    )
    violations = [
        F.when(
            F.array_contains("rules", rule)
            & (_min_passing_level(rule) > F.col("level")),
            rule,
        )
        for rule in RULES
    ]
    failed_rules = F.array_compact(F.array(*violations))
    passes_all_rules = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_all_rules.alias("kept"),
        failed_rules.alias("failed_rules")
    )


def quality_signals(documents: DataFrame, stratum_column: str = "lang") -> DataFrame:
    """Compute the per-row counts used by the quality rules, without a shuffle.

    `word_chars` counts the code points in words, `n_lines` the lines containing a word, `n_dup_lines` those that
    duplicate an earlier line, and `n_repeat_words` the words in any trigram that occurs more than once. `base_failed`
    flags texts with fewer than 50 words and those in which over half of the words are repeated.
    """
    text = text_or_empty()

    def compute_word_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def compute_line_stats(lines: Column) -> Column:
        n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            n_duplicates.cast("long").alias("n_dup_lines"),
        )

    counts_df = documents.select(
        document_id(),
        F.col(stratum_column).cast("string").alias("stratum"),
        F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        let(find_matches(text, WORD_PATTERN), compute_word_stats).alias("words"),
        let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_stats,
        ).alias("lines"),
    ).select("doc_id", "stratum", "text_hash", "n_symbols", "words.*", "lines.*")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    signals_df: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a filter for each stratum and return its `rules`, `cutoffs`, `level` and holdout metrics.

    With probability `confidence`, simultaneously across all strata, the filters reject at most `max_false_rejection`
    of the good documents that pass the base rules. The certified filter with the highest gain (bad minus good
    rejections) is selected; ties go to the widest margin around the cutoff. Strata with no positive gain are omitted.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad; other values and null ids are ignored. Duplicate
    texts are not independent samples, so they count once, as good if any of them is labelled good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    level_counts_df = stored(_count_holdout_by_level(signals_df, labels))
    n_test_sequences = max(
        1, level_counts_df.select("stratum", "rules").distinct().count()
    )

    rule_set_window = Window.partitionBy("stratum", "rules")
    level_desc_window = rule_set_window.orderBy(F.desc("level"))
    candidates_df = level_counts_df.select(
        "stratum",
        "rules",
        # All cutoffs between two observed levels give the same holdout result; the midpoint leaves a margin on both sides.
        F.floor((F.col("level") + F.lead("level").over(level_desc_window)) / 2).alias(
            "level"
        ),
        (F.col("level") - F.lead("level").over(level_desc_window)).alias("room"),
        F.sum("good").over(rule_set_window).alias("n_good"),
        F.sum("good").over(level_desc_window).alias("good_rejected"),
        F.sum("bad").over(level_desc_window).alias("bad_rejected"),
    )
    false_rejections = F.col("good_rejected")
    trials = F.col("n_good")
    gain = F.col("bad_rejected") - false_rejections
    p_value = F.when(
        false_rejections < trials * max_false_rejection,
        binomial_cdf(false_rejections, trials, max_false_rejection),
    )
    certified_df = candidates_df.withColumn("p_value", p_value).where(
        F.col("p_value") <= (1 - confidence) / n_test_sequences
    )

    ranking_window = Window.partitionBy("stratum").orderBy(
        gain.desc(), F.desc("room"), F.size("rules"), "rules", "level"
    )
    best_filters_df = (
        certified_df.where(gain > 0)
        .withColumn("rank", F.row_number().over(ranking_window))
        .where("rank = 1")
    )
    nominal_limits = F.create_map(
        *(
            F.lit(item)
            for rule, (_, _, limit) in RULES.items()
            for item in (rule, limit)
        )
    )
    scale_factor = F.pow(F.lit(2), F.col("level") / LEVELS_PER_DOUBLING)
    return best_filters_df.drop("rank", "room").withColumn(
        "cutoffs",
        F.transform("rules", lambda rule: nominal_limits[rule] * scale_factor),
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability P(X <= `successes`), summed in log space to avoid underflow.

    The result is at most d if and only if the Clopper-Pearson upper bound at confidence 1 - d is at most `probability`.
    """
    log_odds = math.log(probability / (1 - probability))

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log((trials - k + 1) / k) + log_odds
        log_cdf = F.greatest(log_pmf, acc["sum"]) + F.log1p(
            F.exp(-F.abs(log_pmf - acc["sum"]))
        )
        return F.struct(log_pmf.alias("term"), log_cdf.alias("sum"))

    log_pmf_zero = trials * math.log1p(-probability)
    success_counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.exp(
        F.aggregate(
            success_counts,
            F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("sum")),
            add_term,
        )["sum"]
    )


def _count_holdout_by_level(signals_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count good and bad texts by stratum, rule set and the lowest level at which they pass."""
    valid_labels_df = (
        labels.where(F.col("quality").isin(0, 1))
        .select(document_id(), "quality")
        .distinct()
    )
    passing_df = signals_df.where(~F.col("base_failed"))
    levels_df = passing_df.select(
        "doc_id",
        "stratum",
        "text_hash",
        *(_min_passing_level(rule).alias(rule) for rule in RULES)
    )
    labelled_df = skew_join(levels_df, valid_labels_df, "doc_id")
    deduplicated_df = labelled_df.groupBy("stratum", "text_hash", *RULES).agg(
        F.max("quality").alias("good")
    )
    rule_set_levels = [
        F.struct(
            F.lit(list(rules)).alias("rules"),
            F.array_max(F.array(*rules)).alias("level"),
        )
        for rules in RULE_SETS
    ]
    return (
        deduplicated_df.select("stratum", "good", F.inline(F.array(*rule_set_levels)))
        .groupBy("stratum", "rules", "level")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )


def _min_passing_level(rule: str) -> Column:
    """Return the lowest level at which a document passes the rule."""
    numerator, denominator, limit = RULES[rule]
    log2_ratio = F.log2(F.try_divide(numerator, denominator) / limit)
    return F.greatest(F.ceil(LEVELS_PER_DOUBLING * log2_ratio), F.lit(MIN_LEVEL))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("words"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_duplicate_starts(current: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            return F.when(
                current["words"] == previous["words"],
                F.array(previous["start"], current["start"]),
            )

        starts = F.flatten(
            F.array_compact(F.transform(sorted_trigrams, get_duplicate_starts))
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    return F.when(
        F.size(words) > 3, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
