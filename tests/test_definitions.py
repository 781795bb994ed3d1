"""Test that each report with a SQL definition returns the same rows as that query."""

import pytest

from chainhouse.operators.addresses import address_statements
from chainhouse.operators.display import encode_identifiers
from chainhouse.plans.load import load_delivery
from chainhouse.reports.catalog import REPORTS
from chainhouse.reports.definitions import list_sql_reports, get_report_sql
from chainhouse.sources.chain import open_chain
from chainhouse.sources.exports import read_delivery
from chainhouse.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", list_sql_reports())
def test_report_matches_sql_definition(spark, sample_dir, name):
    assert_matches_sql(
        REPORTS[name](spark, sample_dir), get_report_sql(name), sample_dir
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("name", list_sql_reports())
def test_report_matches_sql_definition_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        REPORTS[name](spark, awkward_dir), get_report_sql(name), awkward_dir
    )


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    load_delivery(Warehouse(spark, path), *read_delivery(spark, awkward_dir, "source"))
    return path


@pytest.mark.usefixtures("many_tasks")
def test_statements_match_sql_definition_when_skewed_addresses_are_split(
    spark, sample_dir
):
    statements_df = address_statements(
        open_chain(spark, sample_dir), windowed_entries=50
    )
    assert_matches_sql(
        encode_identifiers(statements_df),
        get_report_sql("address_statements"),
        sample_dir,
    )
