"""Boundary condition tests for gas statistics."""

import pytest

from chainhouse.functions.times import HOUR
from chainhouse.operators import gas, gas_percentiles
from chainhouse.reports.definitions import get_report_sql
from chainhouse.sources.chain import open_chain
from tests.comparison import assert_matches_sql
from tests.rows import block, create_chain, tx, values


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("listed_tips", [0, 50])
def test_tip_suggestions_match_sql_definition_when_blocks_exceed_list_limit(
    spark, awkward_dir, listed_tips
):
    tips_df = gas_percentiles.tip_suggestions(
        open_chain(spark, awkward_dir), listed_tips=listed_tips
    )
    assert_matches_sql(tips_df, get_report_sql("tip_suggestions"), awkward_dir)


def test_gas_spike_must_strictly_exceed_threshold_and_ends_at_empty_hour(spark):
    prices_by_hour = {1: 100, 2: 150, 3: 900, 4: 900, 6: 5_000, 31: 90_000}
    blocks = [block(hour, timestamp=hour * HOUR) for hour in prices_by_hour]
    chain = create_chain(
        spark,
        blocks,
        [tx(hour, hour, 0, gas_price=price) for hour, price in prices_by_hour.items()],
    )
    assert values(gas_percentiles.gas_spikes(chain)) == [
        (3 * HOUR, 5 * HOUR, 3 * HOUR, 900, 2),
        (6 * HOUR, 7 * HOUR, 6 * HOUR, 5_000, 1),
    ]


def test_gas_series_rejects_zero_bucket_width(spark):
    with pytest.raises(ValueError, match="bucket_s"):
        gas.gas_series(create_chain(spark, [], []), None, None, 0)
