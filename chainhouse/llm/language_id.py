"""Identify a text's language with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share their hash functions and are interleaved,
with one bit per language in every slot, so the AND of an n-gram's slots is a bitmask of the languages that contain
it. A text's hits are counted per language and corrected for each filter's false-positive rate, and the
highest-scoring language is predicted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhouse.llm.batches import (
    Ragged,
    code_points,
    valid_utf8_text,
    limit_arrow_batches,
    slice_by_bytes,
    window_hashes,
)
from chainhouse.llm.columns import document_id
from chainhouse.llm.tables import stored

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 4)
N_HASHES = 3
SLOTS_PER_NGRAM = 10
MAX_LANGUAGES = 512
SLICE_BYTES = 2**18

# An n-gram is typical of a language if its frequency there is at least MIN_FREQUENCY, and at least
# MIN_RELATIVE_FREQUENCY times its highest frequency in any language. MIN_FREQUENCY caps a filter at 100,000 n-grams.
MIN_FREQUENCY = 1e-5
MIN_RELATIVE_FREQUENCY = 0.2

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters: the languages, one row of mask bytes per slot, and each language's false-positive rate."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and the estimated fraction of its n-grams typical of that language."""
        hits = np.zeros((len(texts), self.masks.shape[1], 8))
        ngram_counts = np.zeros(len(texts))
        for ngrams in _hash_ngrams(texts):
            base_hash, stride = ngrams.values & 0xFFFFFFFF, ngrams.values >> 32
            slots = (
                ((base_hash + i * stride) & (len(self.masks) - 1)).view(np.int64)
                for i in range(N_HASHES)
            )
            language_masks = np.bitwise_and.reduce(
                [self.masks.take(slot, axis=0) for slot in slots]
            )
            bin_offsets = ngrams.rows * 256
            for byte_index, mask_bytes in enumerate(language_masks.T):
                histograms = np.bincount(
                    bin_offsets + mask_bytes, minlength=len(texts) * 256
                ).reshape(-1, 256)
                hits[:, byte_index] += histograms @ _BYTE_TO_BITS
            ngram_counts += ngrams.lengths
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        corrected_rates = (hit_rates - self.false_positives) / (
            1 - self.false_positives
        )
        # The last column is UNDETERMINED. It is selected only if the text has no letters or no language was trained.
        corrected_rates = np.column_stack(
            [corrected_rates, np.where(ngram_counts > 0, -np.inf, np.inf)]
        )
        best_indices = corrected_rates.argmax(axis=1)
        scores = np.where(
            best_indices < len(self.languages),
            corrected_rates.max(axis=1).clip(0, 1),
            0.0,
        )
        return np.array([*self.languages, UNDETERMINED], object)[best_indices], scores


def train_language_filters(documents: DataFrame) -> LanguageFilters:
    """Build the filters from the n-gram counts of all rows with a non-null `lang` and at least one letter in `text`.

    Duplicate rows are counted each time. The result has at most `MAX_LANGUAGES` languages, each using up to 128 kB.
    """
    limit_arrow_batches(documents.sparkSession)
    labelled_df = documents.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    counts_df = labelled_df.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts_df = stored(counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in totals]

    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    frequency = (
        F.col("n")
        / F.lit([row.total for row in totals]).cast("array<long>")[language_index]
    )
    threshold = F.greatest(
        MIN_RELATIVE_FREQUENCY * F.max("share").over(Window.partitionBy("gram")),
        F.lit(MIN_FREQUENCY),
    )
    frequencies_df = counts_df.select(
        "gram", language_index.alias("language"), frequency.alias("share")
    )
    typical_ngrams_df = stored(
        frequencies_df.withColumn("least", threshold)
        .where("share >= least")
        .select("gram", "language")
    )

    masks = _build_bit_sliced_filters(typical_ngrams_df, len(languages))
    fill_ratios = [
        np.bincount(mask_bytes, minlength=256) @ _BYTE_TO_BITS / len(masks)
        for mask_bytes in masks.T
    ]
    return LanguageFilters(
        tuple(languages),
        masks,
        np.concatenate(fill_ratios)[: len(languages)] ** N_HASHES,
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for every row, including duplicates and null ids.

    The prediction uses only the text, without truncation. It is "und", with score 0, if the text is null or has no
    letters, or if no language was trained. Ties go to the language with the most training text. Empty input returns
    no rows.
    """

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = map(
                np.concatenate,
                zip(*map(filters.identify, slice_by_bytes(batch["text"], SLICE_BYTES))),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(languages),
                    "score": scores,
                }
            )

    limit_arrow_batches(documents.sparkSession)
    texts_df = documents.select(document_id(), valid_utf8_text().alias("text"))
    return texts_df.mapInArrow(
        identify_batches, "doc_id long, lang_pred string, score double"
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the n-gram hashes of each length, from lowercased texts with one separator around and between words."""
    chars = code_points(pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", ""))
    letter_lookup = np.bincount(chars.values) > 0
    letter_lookup[letter_lookup] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(letter_lookup)
    ]
    is_letter = letter_lookup[chars.values]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[chars.offsets[:-1]] = True
    normalized = Ragged(chars.values * is_letter, chars.lengths).where(keep_mask)
    remaining_chars = np.repeat(normalized.offsets[1:], normalized.lengths) - np.arange(
        len(normalized.values)
    )
    for width in NGRAM_LENGTHS:
        yield Ragged(window_hashes(normalized.values, width), normalized.lengths).where(
            remaining_chars >= width
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            hashes = np.concatenate(
                [
                    ngrams.values
                    for chunk in slice_by_bytes(texts, SLICE_BYTES)
                    for ngrams in _hash_ngrams(chunk)
                ]
            )
            ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _build_bit_sliced_filters(
    typical_ngrams_df: DataFrame, n_languages: int
) -> np.ndarray:
    """Set each language's bit in the slots of its n-grams, aggregating the bits into 64-bit words in Spark."""
    max_ngrams = (
        typical_ngrams_df.groupBy("language").count().agg(F.max("count")).first()[0]
        or 1
    )
    n_slots = 2 ** math.ceil(math.log2(SLOTS_PER_NGRAM * max_ngrams))
    bytes_per_slot = max(1, math.ceil(n_languages / 8))
    base_hash = F.col("gram").bitwiseAND(0xFFFFFFFF)
    stride = F.shiftrightunsigned("gram", 32)
    bit_positions = F.array(
        *(
            (base_hash + i * stride) % n_slots * 8 * bytes_per_slot + F.col("language")
            for i in range(N_HASHES)
        )
    )
    bitmap_words = (
        typical_ngrams_df.select(F.explode(bit_positions).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_slots * bytes_per_slot // 8, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8).reshape(n_slots, bytes_per_slot)
