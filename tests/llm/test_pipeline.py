"""Test the pipeline on a corpus with one injected case per stage. The toxic texts and password are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainhouse.llm.tables import read_table, stored
from chainhouse.llm.tokenization import decode_documents, load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_words

BENCHMARK_TEXT = " ".join(random_words("item", 20))
CLEAN_ROWS = [(i, " ".join(random_words(i, 60))) for i in range(60)] + [
    (60, " ".join(random_words(60, 50_000)))
]
TOXIC_ROWS = [
    (i, " ".join([*random_words(i, 15), "worthless", *random_words(-i, 15), "stupid"]))
    for i in range(100, 140)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1]),
    (201, CLEAN_ROWS[1][1] + " again"),
    EDGE_CASE_ROWS[4],
]
CONTAMINATED_ROWS = [(300, " ".join(random_words(300, 40)) + " " + BENCHMARK_TEXT)]
SECRET = (400, "log in with password=abcdef123 now")
REDACTED = (400, "log in with [REDACTED] now")
RETAINED_ROWS = CLEAN_ROWS + list(dict.fromkeys(EDGE_CASE_ROWS))


def create_documents_with_lengths(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS[:50]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS[:30]
    ]
    create_documents_with_lengths(
        spark,
        [*RETAINED_ROWS, SECRET, *CONTAMINATED_ROWS, *DUPLICATE_ROWS, *TOXIC_ROWS],
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    expected = [
        [SECRET, *CONTAMINATED_ROWS, *DUPLICATE_ROWS],
        [SECRET, *CONTAMINATED_ROWS],
        [SECRET],
        [REDACTED],
    ]
    docs_df = read_table(spark, data_dir, "documents")
    for (name, stage), remaining_rows in zip(corpus_pipeline.STAGES, expected):
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes, name
        assert to_multiset(docs_df, "*") == to_multiset(
            create_documents_with_lengths(spark, RETAINED_ROWS + remaining_rows), "*"
        ), name


def test_output_decodes_to_cleaned_corpus(spark, data_dir):
    decoded_df = decode_documents(
        corpus_pipeline.run(spark, data_dir), load_vocabulary()
    )
    expected = Counter(
        (doc_id, text or "", True) for doc_id, text in [*RETAINED_ROWS, REDACTED]
    )
    assert to_multiset(decoded_df, "doc_id", "text", "round_trip") == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stored(
        stage(spark, create_documents_with_lengths(spark, []), data_dir)
    ).isEmpty(), name
