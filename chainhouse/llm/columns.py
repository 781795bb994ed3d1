"""Shared column expressions for texts and arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"\S+"


def document_id() -> Column:
    """Return the `doc_id` column as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256, used as its join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_key(text_digest: Column | None = None) -> Column:
    """Return a non-null key that two rows share only if they have the same id and the same text."""
    return F.concat(
        digest(text_or_empty()) if text_digest is None else text_digest,
        text_or_empty("doc_id").cast("binary"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a regular expression as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Within a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(F.lit(2), n).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def uncovered_slices(items: Column, spans: Column) -> Column:
    """Return the slices of the array `items` before, between and after `spans`, as an array of arrays.

    `spans` holds structs with `start` and exclusive `end`, sorted by start. Overlapping or adjacent spans are merged.
    """

    def slice_gaps(array: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
        ends = F.concat(spans["start"], F.array(F.size(array)))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("size")
            ),
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(spans))
        )
        return F.transform(
            valid_gaps, lambda gap: F.slice(array, gap["start"] + 1, gap["size"])
        )

    return let(items, slice_gaps)
