"""Test that models beat simple baselines on held-out data, avoid target leakage and handle insufficient data."""

import math
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainhouse.functions.times import HOUR
from chainhouse.models import anomalies, failures, gas_forecast, gas_used, segments
from chainhouse.reports.estimates import CUTOFF_TS
from chainhouse.sources.chain import ExportedChain, open_chain
from tests.awkward_chain import DST_TRANSITION_TS
from tests.rows import (
    ETH,
    GWEI,
    A,
    B,
    C,
    block,
    create_chain,
    read_served_transactions,
    tx,
    tx_hash,
    values,
)


@pytest.fixture(scope="module")
def chain(spark, sample_dir):
    return open_chain(spark, sample_dir)


@pytest.fixture(scope="module")
def past(sample_dir):
    return [
        row
        for row in read_served_transactions(sample_dir)
        if row["time"] is not None and row["time"] < CUTOFF_TS
    ]


def alter_future_transactions(chain, cutoff_ts, **overrides):
    future_blocks = [
        row[0]
        for row in chain.blocks().where(F.col("timestamp") >= cutoff_ts).collect()
    ]
    is_future = F.expr(f"block_number IN ({', '.join(map(str, future_blocks))})")
    altered_columns = {
        name: F.when(is_future, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return ExportedChain(
        chain.block_rows, chain.transaction_rows.withColumns(altered_columns)
    )


def log_loss(outcomes):
    return mean(
        -math.log(probability if failed else 1 - probability)
        for failed, probability in outcomes
    )


def test_failure_model_beats_base_rate_without_leakage(chain, past, tmp_path):
    predictions = values(
        failures.predict_transaction_failure(chain, CUTOFF_TS, str(tmp_path / "model"))
    )
    base_rate = mean(not row["success"] for row in past if row["success"] is not None)
    assert log_loss(row[1:] for row in predictions) < 0.9 * log_loss(
        (row[1], base_rate) for row in predictions
    )

    altered_chain = alter_future_transactions(
        chain, CUTOFF_TS, success=~F.col("success"), gas_used=F.lit(1)
    )
    rerun = values(
        failures.predict_transaction_failure(
            altered_chain, CUTOFF_TS, str(tmp_path / "again")
        )
    )
    assert [row[2] for row in rerun] == pytest.approx([row[2] for row in predictions])


def test_gas_used_model_beats_median_without_leakage(chain, past, tmp_path):
    predictions = values(
        gas_used.estimate_gas_used(chain, CUTOFF_TS, str(tmp_path / "model"))
    )
    median_gas = median(
        row["gas_used"] for row in past if row["success"] and row["gas_used"]
    )
    model_error = mean(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    )
    assert model_error < 0.4 * mean(
        abs(math.log(median_gas / actual)) for _, actual, _ in predictions
    )

    altered_chain = alter_future_transactions(
        chain, CUTOFF_TS, gas_used=F.col("gas_used") * 3, gas_limit=F.lit(1)
    )
    rerun = values(
        gas_used.estimate_gas_used(altered_chain, CUTOFF_TS, str(tmp_path / "again"))
    )
    assert [row[2] for row in rerun] == pytest.approx([row[2] for row in predictions])


def test_gas_price_forecast_beats_naive_baseline_without_leakage(chain, tmp_path):
    forecasts = values(
        gas_forecast.forecast_gas_price(chain, CUTOFF_TS, str(tmp_path / "model"))
    )
    assert [row[2] for row in forecasts[1:]] == [row[1] for row in forecasts[:-1]]
    naive_error, model_error = (
        mean(abs(math.log(row[column] / row[1])) for row in forecasts)
        for column in (2, 3)
    )
    assert model_error < naive_error

    altered_chain = alter_future_transactions(
        chain, forecasts[10][0], gas_price=F.col("gas_price") * 5
    )
    rerun = values(
        gas_forecast.forecast_gas_price(
            altered_chain, CUTOFF_TS, str(tmp_path / "again")
        )
    )
    assert [row[3] for row in rerun[:11]] == pytest.approx(
        [row[3] for row in forecasts[:11]]
    )


@pytest.mark.parametrize("training_hours", [2, 10])
def test_forecast_model_fits_on_short_history(spark, tmp_path, training_hours):
    hours = range(1, training_hours + 3)
    headers = [block(hour, timestamp=hour * HOUR) for hour in hours]
    chain = create_chain(
        spark,
        headers,
        [tx(hour, hour, 0, gas_price=(10 + hour % 2 * 10) * 10**9) for hour in hours],
    )
    rows = values(
        gas_forecast.forecast_gas_price(
            chain, (training_hours + 1) * HOUR, str(tmp_path / "model")
        )
    )
    assert len(rows) == 2
    assert all(
        1 < forecast < 100 and forecast != pytest.approx(naive)
        for _, _, naive, forecast in rows
    )


@pytest.mark.parametrize(
    ("job", "highest"),
    [
        (failures.predict_transaction_failure, 1),
        (gas_used.estimate_gas_used, math.inf),
        (gas_forecast.forecast_gas_price, math.inf),
    ],
)
def test_predictions_for_edge_case_rows_are_in_range(
    spark, awkward_dir, tmp_path, job, highest
):
    predictions = values(
        job(
            open_chain(spark, awkward_dir),
            DST_TRANSITION_TS + 20 * HOUR,
            str(tmp_path / "model"),
        )
    )
    assert predictions
    assert all(0 < row[-1] < highest for row in predictions)


@pytest.mark.parametrize(
    ("job", "fallback"),
    [
        (failures.predict_transaction_failure, [0.5, 0.5]),
        (gas_used.estimate_gas_used, [21_000, 21_000]),
        (gas_forecast.forecast_gas_price, [1]),
    ],
)
def test_models_use_fallback_without_training_data(spark, tmp_path, job, fallback):
    chain = create_chain(
        spark, [block(1), block(9)], [tx(1, 1, 0, gas_used=5), tx(2, 9, 0, gas_price=7)]
    )
    assert [
        row[-1] for row in values(job(chain, 0, str(tmp_path / "model")))
    ] == fallback


def test_segments_have_low_inertia_and_converge(chain, tmp_path):
    result = np.array(
        [
            row[1:]
            for row in segments.address_segments(
                chain, str(tmp_path / "centres")
            ).collect()
        ]
    )
    points = np.log1p(result[:, :4])
    labels = result[:, 4]
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    assert ((points - centroids[labels]) ** 2).sum() < 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_address_behaviour_counts_are_exact(spark, awkward_dir):
    sent = defaultdict(list)
    received = defaultdict(list)
    for row in read_served_transactions(awkward_dir):
        sent[row["from_address"]].append(row)
        received[row["to_address"]].append(row["from_address"])
    expected = [
        (
            address,
            len(sent[address]),
            len(received[address]),
            len(
                {*received[address], *(row["to_address"] for row in sent[address])}
                - {None}
            ),
            sum(bool(row["input"]) for row in sent[address]),
        )
        for address in sorted({*sent, *received} - {None})
    ]
    assert (
        values(segments.address_behaviour(open_chain(spark, awkward_dir))) == expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([tx(1, 1, 0, A, C), tx(2, 1, 1, B, C)], [0, 0, 1])],
)
def test_segmentation_handles_fewer_points_than_clusters(
    spark, tmp_path, rows, expected
):
    segments_df = segments.address_segments(
        create_chain(spark, [block(1)], rows), str(tmp_path / "centres")
    )
    assert [row[-1] for row in values(segments_df)] == expected


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    normal = [
        tx(
            n,
            1,
            n,
            value_string=str(ETH + n * ETH // 100),
            gas_price=(100 + n % 9) * GWEI,
        )
        for n in range(100)
    ]
    outliers = {
        "value": normal[50]
        | {"transaction_hash": tx_hash(101), "value_string": str(10**6 * ETH)},
        "price": normal[50]
        | {"transaction_hash": tx_hash(102), "gas_price": 10**6 * GWEI},
        "recipient": normal[50] | {"transaction_hash": tx_hash(103), "to_address": C},
    }
    scored_df = anomalies.unusual_transactions(
        create_chain(spark, [block(1)], [*normal, *outliers.values()])
    )
    top_anomalies = {
        row.reason: row.transaction_hash
        for row in scored_df.orderBy(F.desc("score")).take(3)
    }
    assert top_anomalies == {
        reason: row["transaction_hash"] for reason, row in outliers.items()
    }


def test_every_edge_case_transaction_has_finite_anomaly_score(spark, awkward_dir):
    scores = values(
        anomalies.unusual_transactions(open_chain(spark, awkward_dir)),
        "transaction_hash",
        "score",
    )
    assert [row[0] for row in scores] == sorted(
        row["transaction_hash"] for row in read_served_transactions(awkward_dir)
    )
    assert all(0 <= score < math.inf for _, score in scores)
