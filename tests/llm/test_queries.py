"""Test the corpus reports on sample data using reference SQL, held-out labels and physical plan checks."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from chainhouse.llm import queries
from chainhouse.llm.definitions import load_report_definitions
from chainhouse.llm.tables import read_table
from tests.llm.corpus import to_multiset, get_physical_plan


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("name", load_report_definitions())
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        relation = conn.sql(load_report_definitions()[name])
        columns = relation.columns
        expected = sorted(relation.fetchall())
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == columns
    assert sorted(map(tuple, result_df.collect())) == expected


def test_language_accuracy_on_held_out_set(spark, sample_dir):
    ground_truth_df = read_table(spark, sample_dir, "documents")
    predictions_df = queries.predicted_languages(spark, sample_dir).join(
        ground_truth_df, "doc_id"
    )
    assert (
        fraction_matching(predictions_df.where("held_out"), "lang_pred = lang") > 0.95
    )


def test_toxicity_f1_on_held_out_set(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion = to_multiset(scores_df.where("held_out"), "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.8
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores, scores_after_flip = (
        to_multiset(queries.toxicity_scores(spark, str(path)), "*")
        for path in (sample_dir, tmp_path)
    )
    assert scores == scores_after_flip


def test_cutoffs_reject_low_quality_and_keep_high_quality_documents(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        fraction_matching(verdicts_df.where("not base_failed and quality = 1"), "kept")
        >= 0.95
    )
    assert (
        fraction_matching(verdicts_df.where("not base_failed and quality = 0"), "kept")
        < 0.6
    )


def test_tokenization_round_trips_every_document(spark, sample_dir):
    n_documents = read_table(spark, sample_dir, "documents").count()
    assert to_multiset(queries.token_ids(spark, sample_dir), "round_trip") == {
        (True,): n_documents
    }


def test_secret_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(queries.secret_findings(spark, sample_dir)),
    )
