"""Detect and redact credentials by matching known patterns and testing long tokens for randomness.

All logic is built from row-level column expressions, so a scan needs no shuffle and no Python UDFs.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.llm.columns import (
    document_id,
    let,
    find_matches,
    prefix_scan,
    uncovered_slices,
    text_or_empty,
)
from chainhouse.llm.randomness import count_character_classes, select_random_tokens

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

FALSE_DISCOVERY_RATE = 0.05


def scan_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return `doc_id` and the `spans` from `secret_spans` for every row, including duplicates and null ids.

    Null and empty texts have no spans, and long texts are scanned in full. An empty input returns no rows. Other
    columns are ignored.
    """
    return documents.select(
        document_id(),
        secret_spans(text_or_empty(), false_discovery_rate).alias("spans"),
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in `text`, or each group of overlapping secrets, with the placeholder.

    All rows are retained. Other columns and null texts are left unchanged.
    """

    def redact(spans: Column) -> Column:
        segments = F.transform(
            uncovered_slices(F.split("text", ""), spans),
            lambda chars: F.array_join(chars, ""),
        )
        return F.when(F.size(spans) > 0, F.array_join(segments, placeholder)).otherwise(
            F.col("text")
        )

    return documents.withColumn(
        "text", let(secret_spans(text_or_empty(), false_discovery_rate), redact)
    )


def secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return secrets as structs of `kind`, `start` and exclusive `end` in code points, sorted by start and kind.

    - `assign`: a keyword such as "password" together with its assigned value of six or more characters.
    - `access`: a cloud access key id.
    - `hex`: 24 or more lowercase hex digits.
    - `random`: a token of 20 or more characters from at least two classes that the randomness tests flag as random.
      The false discovery rate is controlled per text, so results do not depend on the rest of the corpus.

    Spans of the same kind never overlap; spans of different kinds may.
    """
    assignments = F.filter(
        _find_match_spans(text, ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_VALUE_LENGTH,
    )
    tokens = F.filter(
        _find_match_spans(text, LONG_TOKEN_PATTERN),
        lambda match: count_character_classes(match["value"]) > 1,
    )
    tagged_spans = F.concat(
        _tag_spans(assignments, "assign"),
        _tag_spans(_find_match_spans(text, ACCESS_KEY_PATTERN), "access"),
        _tag_spans(_find_match_spans(text, HEX_KEY_PATTERN), "hex"),
        _tag_spans(select_random_tokens(tokens, false_discovery_rate), "random"),
    )
    return F.transform(F.sort_array(tagged_spans), lambda tagged: tagged["span"])


def _tag_spans(matches: Column, kind: str) -> Column:
    def to_sortable_span(match: Column) -> Column:
        span = F.struct(
            F.lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        )
        return F.struct(
            match["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            span.alias("span"),
        )

    return F.transform(matches, to_sortable_span)


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's `start`, `end` and `value`. Offsets are cumulative sums of the match and gap lengths."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(find_matches(text, pattern), with_offsets)
