"""Tests for the corpus report CLI. The password is fake test data."""

import pytest
from pyspark.errors import AnalysisException

from chainhouse.llm.__main__ import main
from tests.llm.corpus import to_multiset, documents


def test_writes_report_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, [(1, "use password=abcdef"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["secret_findings", str(tmp_path), f"{tmp_path}/findings"]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert to_multiset(spark.read.parquet(args[-1]), "doc_id", "spans") == {
        (1, "assign:4:19"): 1,
        (2, ""): 1,
    }
