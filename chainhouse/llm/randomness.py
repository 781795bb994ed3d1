"""Statistical tests that distinguish random keys from words, paths and identifiers.

A token is interpreted in the smallest encoding that covers its characters. Four tests then each produce a z-score
that is near 0 for a random string: chi-squared uniformity over the alphabet's symbols and over its character
classes, a runs test on the alphabet's lower and upper halves, and the serial correlation of adjacent symbols.

Passing these tests is weak evidence, because short words pass them too. The null hypothesis is therefore reversed:
the token is ordinary text, whose z-scores grow with the square root of its length. A token is flagged as random if
its z-scores are too small for ordinary text of that length.
"""

import re
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainhouse.llm.columns import let, total

# Alphabets from smallest to largest, each ordered as digits, uppercase, lowercase, punctuation.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "-_",
    "mixed_base64": digits + ascii_uppercase + ascii_lowercase + "+/-_",
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")

# The mean sum of squared z-scores for a random token, and its minimum increase per character of ordinary text.
MAX_RANDOM_DEVIATION = 2.0
DEVIATION_PER_CHARACTER = 0.5


def count_character_classes(token: Column) -> Column:
    """Count the character classes that occur in a token."""
    return reduce(
        add, (token.rlike(pattern).cast("int") for pattern in CHARACTER_CLASSES)
    )


def infer_alphabet(token: Column) -> Column:
    """Return the alphabet of the first encoding that contains every character of the token."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{re.escape(chars)}]+$"), chars)
            for chars in ENCODINGS.values()
        )
    )


def randomness_z_scores(token: Column) -> Column:
    """Return the `symbols`, `classes`, `runs` and `serial` z-scores for a token of at least two characters."""

    def compute_z_scores(alphabet: Column) -> Column:
        size = F.length(alphabet)
        n_pairs = F.length(token) - 1
        stddev = F.sqrt((size * size - 1) / 12)
        values = F.transform(
            F.split(token, ""),
            lambda char: (F.position(char, alphabet) - (size + 1) / 2) / stddev,
        )
        products = let(
            values,
            lambda x: F.zip_with(
                F.slice(x, 1, n_pairs), F.slice(x, 2, n_pairs), lambda a, b: a * b
            ),
        )
        n_sign_changes = F.size(F.filter(products, lambda product: product < 0))
        return F.struct(
            _chi_squared_to_z_score(
                _symbol_chi_squared(token, alphabet), size - 1
            ).alias("symbols"),
            _chi_squared_to_z_score(
                _class_chi_squared(token, alphabet),
                count_character_classes(alphabet) - 1,
            ).alias("classes"),
            ((2 * n_sign_changes - n_pairs) / F.sqrt(n_pairs)).alias("runs"),
            (total(products) / F.sqrt(n_pairs)).alias("serial"),
        )

    return let(infer_alphabet(token), compute_z_scores)


def ordinary_text_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of the same length looks at least as random as the token."""

    def combine_z_scores(z_scores: Column) -> Column:
        symbols, classes = (
            F.greatest(z_scores[name], F.lit(0.0)) for name in ("symbols", "classes")
        )
        # Runs and serial correlation mostly measure the same dependence, so together they count as one test.
        return F.sqrt(
            symbols**2
            + classes**2
            + (z_scores["runs"] ** 2 + z_scores["serial"] ** 2) / 2
        )

    expected = F.sqrt(MAX_RANDOM_DEVIATION + DEVIATION_PER_CHARACTER * F.length(token))
    return let(
        let(randomness_z_scores(token), combine_z_scores) - expected, _normal_cdf
    )


def select_random_tokens(candidates: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs to those whose `value` field is a random token.

    Applies the weighted Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, 2006) to the array, weighting
    each token by the logarithm of its length.
    """

    def weight(candidate: Column) -> Column:
        return F.log(F.length(candidate["value"]))

    def score_candidate(candidate: Column) -> Column:
        weighted_p = ordinary_text_p_value(candidate["value"]) / weight(candidate)
        return F.struct(
            weighted_p.alias("p"),
            weight(candidate).alias("weight"),
            candidate.alias("candidate"),
        )

    def apply_step_up(ranked: Column) -> Column:
        def find_cutoff_rank(step: Column) -> Column:
            return F.array_max(
                F.transform(
                    ranked, lambda test, i: F.when(test["p"] <= (i + 1) * step, i + 1)
                )
            )

        cutoff_rank = let(
            F.try_divide(F.lit(false_discovery_rate), total(ranked["weight"])),
            find_cutoff_rank,
        )
        return F.slice(ranked["candidate"], 1, F.coalesce(cutoff_rank, F.lit(0)))

    return let(F.sort_array(F.transform(candidates, score_candidate)), apply_step_up)


def _symbol_chi_squared(token: Column, alphabet: Column) -> Column:
    length = F.length(token)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda char: F.pow(length - F.length(F.replace(token, char)), 2),
    )
    return total(squared_counts) * F.length(alphabet) / length - length


def _class_chi_squared(token: Column, alphabet: Column) -> Column:
    def class_term(pattern: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(pattern))
            / F.length(alphabet)
            * F.length(token)
        )
        residual = F.regexp_count(token, F.lit(pattern)) - expected
        return F.coalesce(F.try_divide(F.pow(residual, 2), expected), F.lit(0.0))

    return reduce(add, map(class_term, CHARACTER_CLASSES))


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(chi_squared / dof) - 1 + variance) / F.sqrt(variance)


def _normal_cdf(score: Column) -> Column:
    """Compute the standard normal CDF with Page's logistic approximation (absolute error below 0.0002)."""
    return 1 / (1 + F.exp(-1.5976 * score - 0.070566 * F.pow(score, 3)))
