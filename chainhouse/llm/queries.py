"""Report queries for the operators. Each takes `(spark, data_dir)` and returns one row per document."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.llm.archive import Archive
from chainhouse.llm.columns import total
from chainhouse.llm.decontamination import find_contamination
from chainhouse.llm.jaccard_join import near_duplicate_groups
from chainhouse.llm.language_id import identify_languages, train_language_filters
from chainhouse.llm.quality import evaluate_quality
from chainhouse.llm.secret_scan import PATTERN_KINDS, scan_secrets
from chainhouse.llm.sentence_svm import ToxicityModel
from chainhouse.llm.substring_dedup import remove_repeated_passages
from chainhouse.llm.tables import read_table
from chainhouse.llm.tokenization import encode_documents, load_vocabulary
from chainhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    score_toxicity,
)
from chainhouse.llm.warc import (
    build_warc_records,
    read_warc_files,
    warc_field,
    write_warc_files,
)
from chainhouse.sources.scratch import scratch_folder


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 25% holdout split, which is excluded from all model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as "kind:start:end", with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds calibrated for its language."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return encode_with_round_trip_check(read_table(spark, data_dir, "documents"))


def encode_with_round_trip_check(documents: DataFrame) -> DataFrame:
    """Tokenize with the default model and return `doc_id`, `n_tokens`, `token_ids` and the `round_trip` result."""
    encoded_df = encode_documents(documents, load_vocabulary())
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word duplicates of earlier documents, and hash the remaining text."""
    n_removed = total(F.transform("removed", lambda span: span["end"] - span["start"]))
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_removed.cast("long").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout split."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~held_out())
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with `predicted` set to 1 if it reaches the drop threshold."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, load them into a scratch archive, and summarize the reconstructed records."""
    staging_dir = scratch_folder(spark)
    write_warc_files(
        build_warc_records(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        (staging_dir / "crawl").path,
    )
    archive = Archive(spark, scratch_folder(spark).path)
    archive.add(read_warc_files(spark, (staging_dir / "crawl").path))
    staging_dir.remove()
    return archive.records().select(
        warc_field("Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        warc_field("WARC-Type").alias("record_type"),
        warc_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained on the documents outside the holdout split."""
    documents = read_table(spark, data_dir, "documents")
    filters = train_language_filters(documents.where(~held_out()))
    return identify_languages(documents, filters).select(
        "doc_id", held_out(), "lang_pred", "score"
    )
