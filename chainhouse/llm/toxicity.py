"""Score a corpus for toxicity with a string-kernel support vector machine trained on a bounded sample."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhouse.llm.batches import (
    WordCache,
    valid_utf8_text,
    limit_arrow_batches,
    iter_and_release_memory,
)
from chainhouse.llm.columns import document_id, row_key
from chainhouse.llm.sentence_svm import ToxicityModel, fit_model
from chainhouse.llm.string_kernel import Sentences
from chainhouse.llm.tables import stored
from chainhouse.operators.joins import skew_join
from chainhouse.sources.scratch import materialize_measured

TOXICITY_THRESHOLD = 0.3
TEXTS_PER_LABEL = 2_000
BYTES_PER_LABEL = 3 * 2**20


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
) -> ToxicityModel:
    """Train the model on documents or single sentences, joined on `doc_id` to a `toxic` value of 1 or 0 in `labels`.

    Training uses a pseudo-random stratified sample of whole texts, capped at `texts_per_label` texts and
    `bytes_per_label` bytes per label. The toxic class prior is computed over all labeled documents. Other label values
    and null ids are ignored, duplicate rows count once, and an id with both labels is treated as toxic.
    """
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy(document_id())
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    matched_labels = skew_join(
        valid_labels, documents.select(document_id()), "doc_id", "left_semi"
    )
    matched_labels, toxic_prior = materialize_measured(
        matched_labels, F.avg(F.col("toxic").cast("int"))
    )

    def sample_per_label(df: DataFrame, key: str) -> DataFrame:
        hash_ordered = (
            df.where(F.col("toxic") == label).orderBy(F.xxhash64(key), key)
            for label in (True, False)
        )
        toxic_df, non_toxic_df = (
            label_df.limit(texts_per_label) for label_df in hash_ordered
        )
        return toxic_df.union(non_toxic_df)

    texts = documents.select(document_id(), valid_utf8_text().alias("text"))
    candidates = texts.join(
        F.broadcast(sample_per_label(matched_labels, "doc_id")), "doc_id"
    )
    candidates = stored(candidates.withColumn("key", row_key()))
    sizes = candidates.select(
        "key", "toxic", F.octet_length("text").alias("size")
    ).where(F.col("size") <= bytes_per_label)
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy(F.xxhash64("key"), "key")
    )
    sampled_keys = sample_per_label(sizes.distinct(), "key").withColumn(
        "fits", cumulative_bytes <= bytes_per_label
    )
    sample = (
        candidates.join(F.broadcast(sampled_keys.where("fits").select("key")), "key")
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    return fit_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), toxic_prior
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, including duplicates and rows with a null id.

    The score depends only on the text, which is processed sentence by sentence without truncation. A text that is null
    or has no words scores 0. Empty input returns no rows.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(document_id(), valid_utf8_text().alias("text"))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in iter_and_release_memory(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scorer(batch["text"])}
            )

    return texts.mapInArrow(score_batches, "doc_id long, score double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is below the threshold, preserving all columns."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Scorer(model), iter_and_release_memory(batches))

    limit_arrow_batches(documents.sparkSession)
    return documents.where(
        F.arrow_udf(score_batches, "double")(valid_utf8_text()) < threshold
    )


class _Scorer:
    """Per-task scorer that caches word weights across batches."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._weights = WordCache(pa.float64(), slice_bytes=2**20)

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        weights = self._weights.apply(
            lambda words: pa.array(self._model.machine.word_weights(words)),
            sentences.vocabulary,
        )
        return pa.array(
            self._model.probabilities(sentences, weights.to_numpy(), len(texts))
        )
