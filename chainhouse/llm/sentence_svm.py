"""A support vector machine that classifies toxic sentences using Nyström features of the subsequence kernel.

The decision function is a sum over a sentence's words, so scoring a corpus evaluates the kernel once per distinct
word. A label may apply to one sentence or a whole text, so training uses multiple-instance learning (Andrews et al.,
2002): every sentence of a clean text is a negative, only the highest-scoring sentences of a toxic text are
positives, and that selection is refined with each fit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chainhouse.llm.batches import Ragged, concat_ranges, window_hashes
from chainhouse.llm.string_kernel import (
    Landmarks,
    Sentences,
    code_points_with_boundaries,
    slice_vocabulary,
)

N_LANDMARKS = 192
N_FITS = 2
SUBSTRING_LENGTHS = range(4, 9)
CANDIDATES_PER_TEXT = 8
CLEAN_SENTENCES_PER_FIT = 3_000
SVM_PENALTY = 1.0
CALIBRATION_PENALTY = 0.3


@dataclass(frozen=True)
class SentenceSVM:
    """An SVM whose sentence margin is `bias` plus the word weights, each a kernel expansion over the landmarks."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_weights(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""
        return self.landmarks.expansion(words, self.coefficients)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM with a logistic calibration that maps a text's sentence margins to a probability."""

    machine: SentenceSVM
    calibration: np.ndarray

    def probabilities(
        self, sentences: Sentences, word_weights: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        features = _text_features(
            sentences, sentences.totals(word_weights) + self.machine.bias, n_texts
        )
        return _sigmoid(features @ self.calibration) * (
            np.bincount(sentences.text, minlength=n_texts) > 0
        )


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float
) -> ToxicityModel:
    """Fit a model on labelled texts, calibrated for a corpus whose toxic fraction is `toxic_prior`.

    If either class has no text with words, the model predicts the prior for every text that has words.
    """
    sentences = Sentences.of(texts)
    if len(set(is_toxic[sentences.text])) < 2:
        prior = np.clip(toxic_prior, 1e-6, 1 - 1e-6)
        constant_svm = SentenceSVM(
            Landmarks(pa.array([], pa.string())), np.zeros(0), -1.0
        )
        return ToxicityModel(
            constant_svm, np.array([0, 0, np.log(prior / (1 - prior))])
        )

    weights = _initial_word_weights(sentences, is_toxic)
    in_toxic_text = is_toxic[sentences.text]
    clean_indices = np.flatnonzero(~in_toxic_text)
    rng = np.random.default_rng(0)
    negatives = rng.permutation(clean_indices)[:CLEAN_SENTENCES_PER_FIT]
    for _ in range(N_FITS):
        candidates = _select_candidate_words(sentences, is_toxic, weights)
        landmarks, similarity = _select_landmarks(
            sentences, is_toxic, sentences.words.values[candidates], weights
        )
        positives = np.unique(sentences.words.rows[candidates])
        for word_scores in (weights, similarity):
            hardest_first = np.argsort(
                -sentences.totals(word_scores.clip(0) ** 2)[clean_indices],
                kind="stable",
            )
            negatives = np.union1d(
                negatives, clean_indices[hardest_first[: CLEAN_SENTENCES_PER_FIT // 2]]
            )
        svm = _fit_svm(sentences, positives, negatives, landmarks)
        weights = svm.word_weights(sentences.vocabulary)

    features = _text_features(
        sentences, sentences.totals(weights) + svm.bias, len(texts)
    )
    sample_weights = np.where(
        is_toxic,
        toxic_prior / is_toxic.mean(),
        (1 - toxic_prior) / (1 - is_toxic.mean()),
    )
    return ToxicityModel(svm, _fit_logistic(features, is_toxic, sample_weights))


def _text_features(
    sentences: Sentences, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Build per-text features: the excess over the clean margin, in total and per 1,000 words, and an intercept."""
    margin_excess = np.bincount(
        sentences.text, ((margins + 1) / 2).clip(0) ** 2, n_texts
    )
    n_words = np.bincount(sentences.text, sentences.words.lengths, n_texts)
    return np.column_stack(
        [
            np.log(margin_excess + 0.1),
            np.sqrt(1000 * margin_excess / (n_words + 50)),
            np.ones(n_texts),
        ]
    )


def _document_frequencies(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the toxic texts and the clean texts that contain each word."""
    n_words = np.bincount(
        sentences.text, sentences.words.lengths, len(is_toxic)
    ).astype(np.int64)
    word_sets = Ragged(sentences.words.values, n_words).sorted_sets()
    mask = np.repeat(is_toxic, word_sets.lengths)
    size = len(sentences.vocabulary)
    return np.bincount(word_sets.values[mask], minlength=size), np.bincount(
        word_sets.values[~mask], minlength=size
    )


def _initial_word_weights(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word by the highest toxic-to-clean frequency ratio among its character n-grams."""
    toxic_counts, clean_counts = _document_frequencies(sentences, is_toxic)
    expected = clean_counts * (toxic_counts.sum() / clean_counts.sum())
    chars = code_points_with_boundaries(sentences.vocabulary)
    max_ratios = np.zeros(len(toxic_counts))
    for width in SUBSTRING_LENGTHS:
        n_windows = np.maximum(chars.lengths - width + 1, 0)
        ngrams = Ragged(
            window_hashes(chars.values, width)[
                concat_ranges(chars.offsets[:-1], n_windows)
            ],
            n_windows,
        )
        word_ids = ngrams.rows
        ngram_ids = pa.array(ngrams.values).dictionary_encode().indices.to_numpy()
        ratios = np.bincount(ngram_ids, toxic_counts[word_ids]) / (
            np.bincount(ngram_ids, expected[word_ids]) + 2
        )
        np.maximum.at(max_ratios, word_ids, ratios[ngram_ids])
    return max_ratios


def _select_candidate_words(
    sentences: Sentences, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the positions of the highest-weighted words in each toxic text.

    A candidate needs at least half of its text's top weight and a quarter of the median top weight across toxic
    texts. A text with no high-weight words, such as a mislabelled one, therefore contributes no candidates.
    """
    text_ids = sentences.text[sentences.words.rows]
    positions = np.flatnonzero(is_toxic[text_ids])
    positions = positions[
        np.lexsort((-weights[sentences.words.values[positions]], text_ids[positions]))
    ]
    scores = weights[sentences.words.values[positions]]
    rank = concat_ranges(0, np.bincount(text_ids[positions]))
    thresholds = np.maximum(
        scores[np.arange(len(positions)) - rank] / 2, np.median(scores[rank == 0]) / 4
    )
    return positions[
        (rank < CANDIDATES_PER_TEXT) & (scores >= np.minimum(thresholds, scores.max()))
    ]


def _select_landmarks(
    sentences: Sentences,
    is_toxic: np.ndarray,
    candidate_ids: np.ndarray,
    weights: np.ndarray,
) -> tuple[Landmarks, np.ndarray]:
    """Select the most frequent candidate words and the clean words most similar to them as landmarks.

    Also returns each vocabulary word's maximum similarity to the selected candidates.
    """
    word_ids, counts = np.unique(candidate_ids, return_counts=True)
    toxic_ids = word_ids[
        np.lexsort((-weights[word_ids], -counts))[: 2 * N_LANDMARKS // 3]
    ]
    toxic_landmarks = Landmarks(sentences.vocabulary.take(toxic_ids))
    similarity = np.concatenate(
        [
            toxic_landmarks.kernel(chunk).max(axis=1)
            for chunk in slice_vocabulary(sentences.vocabulary)
        ]
    )
    hard_negative_scores = similarity * np.log1p(
        _document_frequencies(sentences, is_toxic)[1]
    )
    hard_negative_scores[toxic_ids] = 0
    landmark_ids = np.union1d(
        toxic_ids,
        np.argsort(-hard_negative_scores, kind="stable")[
            : N_LANDMARKS - len(toxic_ids)
        ],
    )
    return Landmarks(sentences.vocabulary.take(landmark_ids)), similarity


def _fit_svm(
    sentences: Sentences,
    positives: np.ndarray,
    negatives: np.ndarray,
    landmarks: Landmarks,
) -> SentenceSVM:
    train_indices = np.concatenate([positives, negatives])
    lengths = sentences.words.lengths[train_indices]
    word_ids = sentences.words.values[
        concat_ranges(sentences.words.offsets[train_indices], lengths)
    ]
    unique_ids, inverse = np.unique(word_ids, return_inverse=True)
    word_kernel = np.concatenate(
        [
            landmarks.kernel(chunk)
            for chunk in slice_vocabulary(sentences.vocabulary.take(unique_ids))
        ]
    )
    kernel = np.array(
        [
            word_kernel[sentence].sum(axis=0)
            for sentence in np.split(inverse, np.cumsum(lengths)[:-1])
        ]
    )
    whitening = landmarks.whitening()
    features = kernel @ whitening
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    coef = _fit_squared_hinge(
        np.column_stack([features, np.ones(len(train_indices))]), labels
    )
    return SentenceSVM(landmarks, whitening @ coef[:-1], coef[-1])


def _fit_squared_hinge(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by primal Newton iteration (Chapelle, 2007): least squares on the support vectors until that set is stable."""
    support = np.ones(len(labels), bool)
    penalty = SVM_PENALTY * np.eye(features.shape[1])
    for _ in range(30):
        support_vectors = features[support]
        coef = np.linalg.solve(
            support_vectors.T @ support_vectors + penalty,
            support_vectors.T @ labels[support],
        )
        support, previous_support = labels * (features @ coef) < 1, support
        if np.array_equal(support, previous_support):
            break
    return coef


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    coef = np.zeros(features.shape[1])
    penalty = CALIBRATION_PENALTY * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (sample_weights * (probs - labels)) + penalty @ coef
        coef -= np.linalg.solve(
            features.T * (sample_weights * probs * (1 - probs)) @ features + penalty,
            gradient,
        )
    return coef


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
