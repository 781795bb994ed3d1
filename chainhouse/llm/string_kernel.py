"""The gap-weighted subsequence kernel (Lodhi et al., 2002) for words, and for sentences represented as word sets.

Two words are similar if they share three-character subsequences, each down-weighted by the size of its gaps. This
keeps "stuupid" and "stxupid" close to "stupid". The kernel of two sentences is the sum of their word kernels.
"""

import math
import re
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainhouse.llm.batches import (
    Ragged,
    code_points,
    find_sorted_low_cardinality,
    concat_ranges,
    run_start_mask,
    mix64,
    slice_by_bytes,
)

# Each skipped character multiplies a subsequence's weight by GAP_DECAY. At most MAX_SKIPPED_CHARS may be skipped.
GAP_DECAY = 0.5
MAX_SKIPPED_CHARS = 3
# The normalized kernel is raised to this power so that a few shared letters contribute almost nothing.
KERNEL_DEGREE = 3

MAX_WORD_LENGTH = 1_000
MAX_SENTENCE_WORDS = 40
MIN_SPACED_LETTERS = 3
_GATHER_BATCH_ROWS = 1024
_KEY_BITS = 38


class Sentences(NamedTuple):
    """Texts split into sentences, each stored as a set of indices into the deduplicated `vocabulary`."""

    vocabulary: pa.Array
    words: Ragged
    text: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Sentences":
        """Split texts into sentences at line breaks, after ".", "!" and "?", and after 40 words.

        Words are lowercased and stripped of non-alphanumeric characters; s p a c e d letters are joined.
        """
        token_lists = _split_on_whitespace(pc.replace_substring(texts, "\n", ". "))
        tokens = token_lists.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
        )
        ends_sentence = pc.match_substring_regex(
            tokens.dictionary, r"[.!?][^\pL\pN]*$"
        ).to_numpy(zero_copy_only=False)
        indices = tokens.indices.to_numpy()
        text_ids = pc.list_parent_indices(token_lists).to_numpy()
        starts_sentence = run_start_mask(text_ids) | np.roll(ends_sentence[indices], 1)

        normalized, indices, keep_mask = _join_spaced_letters(
            normalized, indices, starts_sentence
        )
        lengths = np.bincount(np.cumsum(starts_sentence)[keep_mask])
        starts = np.flatnonzero(concat_ranges(0, lengths) % MAX_SENTENCE_WORDS == 0)
        encoded = normalized.dictionary_encode()
        words = Ragged(
            encoded.indices.to_numpy()[indices[keep_mask]],
            np.diff(starts, append=lengths.sum()),
        )
        packed = np.sort(words.rows << 32 | words.values)
        word_sets = Ragged(packed.astype(np.int32), words.lengths).where(
            run_start_mask(packed)
        )
        return Sentences(encoded.dictionary, word_sets, text_ids[keep_mask][starts])

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per vocabulary word, over each sentence."""
        return np.bincount(
            self.words.rows, word_values[self.words.values], len(self.text)
        )


class Landmarks:
    """The landmark words of a Nyström approximation, against which all other words are compared."""

    def __init__(self, words: pa.Array):
        self.words = words
        keys, weights = _subsequence_features(words)
        self._keys, key_indices = np.unique(keys.values, return_inverse=True)
        self._table = np.zeros((len(self._keys), len(words)), np.float32)
        self._table[key_indices, keys.rows] = weights

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        keys, weights = _subsequence_features(words)
        key_indices = find_sorted_low_cardinality(self._keys, keys.values)
        shared = Ragged(key_indices, keys.lengths).where(key_indices >= 0)
        weights = weights[key_indices >= 0]

        products = np.zeros((len(words), len(self.words)), np.float32)
        offsets = shared.offsets
        # Group words by how many subsequences they share with the landmarks to get dense batches of vector-matrix products.
        for length in np.unique(shared.lengths[shared.lengths > 0]):
            word_ids = np.flatnonzero(shared.lengths == length)
            for batch in np.array_split(
                word_ids, 1 + len(word_ids) * length // _GATHER_BATCH_ROWS
            ):
                entries = offsets[batch, None] + np.arange(length)
                products[batch] = (
                    weights[entries][:, None] @ self._table[shared.values[entries]]
                )[:, 0]
        return math.prod([products] * KERNEL_DEGREE)

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each word's kernel values, computed in chunks to bound memory use."""
        return np.concatenate(
            [
                [],
                *(
                    self.kernel(chunk) @ coefficients
                    for chunk in slice_vocabulary(words)
                ),
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel rows to Nyström features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )


def slice_vocabulary(words: pa.Array) -> list[pa.Array]:
    """Split a vocabulary into chunks whose kernel matrices take a few megabytes each."""
    return list(slice_by_bytes(words, 2**14))


def code_points_with_boundaries(words: pa.Array) -> Ragged:
    """Return each word's code points, wrapped in start and end markers."""
    return code_points(pc.binary_join_element_wise("^", words, "$", ""))


def _subsequence_features(words: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each word's hashed subsequences and their L2-normalized weights."""
    word_chars = code_points_with_boundaries(words)
    chars = word_chars.values.astype(np.uint64)
    word_ids = word_chars.rows.astype(np.uint64)
    packed = []
    for second, third in combinations(range(1, 3 + MAX_SKIPPED_CHARS), 2):
        first = np.flatnonzero(word_ids[:-third] == word_ids[third:])
        keys = mix64(
            chars[first] << 42 | chars[first + second] << 21 | chars[first + third]
        ) >> (64 - _KEY_BITS)
        packed.append((word_ids[first] << _KEY_BITS | keys) << 4 | (third - 2))
    packed = np.sort(np.concatenate(packed))

    is_first = run_start_mask(packed >> 4)
    weights = np.bincount(
        np.cumsum(is_first) - 1,
        (GAP_DECAY ** np.arange(16))[packed.astype(np.uint8) & 15],
    )
    distinct = (packed[is_first] >> 4).view(np.int64)
    rows = distinct >> _KEY_BITS
    weights = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    return Ragged(
        distinct & (2**_KEY_BITS - 1), np.bincount(rows, minlength=len(words))
    ), weights.astype(np.float32)


def _split_on_whitespace(texts: pa.Array) -> pa.Array:
    """Tokenize each text on whitespace. Overlong tokens are split into chunks to bound the kernel's memory use."""
    token_lists = pc.utf8_split_whitespace(texts)
    if (
        pc.max(pc.binary_length(token_lists.flatten())).as_py() or 0
    ) <= MAX_WORD_LENGTH:
        return token_lists
    return pa.array(
        [re.findall(rf"\S{{1,{MAX_WORD_LENGTH}}}", text) for text in texts.to_pylist()],
        token_lists.type,
    )


def _join_spaced_letters(
    vocabulary: pa.Array, indices: np.ndarray, starts_sentence: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each run of single letters into a new vocabulary word, referenced by the run's first token.

    Returns the extended vocabulary, the updated token indices and a mask of the tokens to keep.
    """
    token_lengths = pc.utf8_length(vocabulary).to_numpy()[indices]
    letter_positions = np.flatnonzero(token_lengths == 1)
    run_lengths = np.bincount(
        np.cumsum(
            (np.diff(letter_positions, prepend=-2) > 1)
            | starts_sentence[letter_positions]
        )
    )
    is_word = run_lengths >= MIN_SPACED_LETTERS
    runs = Ragged(
        letter_positions[np.repeat(is_word, run_lengths)], run_lengths[is_word]
    )
    joined_words = pc.binary_join(
        Ragged(vocabulary.take(indices[runs.values]), runs.lengths).to_lists(), ""
    )

    indices = indices.copy()
    keep_mask = token_lengths > 0
    run_starts = runs.values[runs.offsets[:-1]]
    keep_mask[runs.values] = False
    keep_mask[run_starts], indices[run_starts] = True, len(vocabulary) + np.arange(
        len(run_starts)
    )
    return pa.concat_arrays([vocabulary, joined_words]), indices, keep_mask
