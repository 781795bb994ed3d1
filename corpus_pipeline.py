"""Corpus preprocessing pipeline: drop toxic, duplicate and contaminated documents, redact secrets, and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `documents`, `labels` and
`benchmark`. All stages except the last preserve their input columns, including extra ones. Rows with null or empty
text pass every filter and produce no tokens; duplicate rows that contain words are reduced to one. Long texts are
not truncated, and empty input produces empty output.

Run it as `python corpus_pipeline.py <data folder> <output folder>`, or with spark-submit.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.llm.decontamination import drop_contaminated
from chainhouse.llm.jaccard_join import drop_near_duplicates
from chainhouse.llm.queries import encode_with_round_trip_check, build_toxicity_model
from chainhouse.llm.secret_scan import redact_secrets
from chainhouse.llm.tables import read_table, stored
from chainhouse.llm.toxicity import drop_toxic
from chainhouse.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact secrets from each document and recompute `n_chars` if that column is present."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check the token IDs with a round-trip decode."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("secrets", with_secrets_redacted),
    ("sentencepiece", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write its token ids as Parquet."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
