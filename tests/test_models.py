"""Tests that the models outperform a constant baseline on held-out data without label leakage."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallylake.plans.payments.risk import correction_risk_model
from tallylake.plans.trips.tips import tip_feature_importance, tip_per_mile_model
from tests.support import (
    assert_rows,
    january,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

VALID_TRIP_FILTER = "isfinite(trip_distance) AND trip_distance > 0 AND isfinite(tip_amount) AND tip_amount >= 0"
LATEST_MONTH_FILTER = "source_month = (SELECT max(source_month) FROM taxi_trips)"


def query_scalar(data_dir, statement: str):
    return run_sql(data_dir, statement)[0][0].as_py()


def test_risk_model_meets_minimum_holdout_auc(spark, data_root):
    predictions = correction_risk_model(spark, str(data_root / "sf0.1")).toArrow()
    scores = predictions["risk"].to_numpy()
    is_corrected = predictions["corrected"].to_numpy()
    negative_scores = np.sort(scores[~is_corrected])
    concordant_counts = (
        np.searchsorted(negative_scores, scores[is_corrected], "left")
        + np.searchsorted(negative_scores, scores[is_corrected], "right")
    ) / 2
    assert concordant_counts.mean() / len(negative_scores) >= 0.6


def test_risk_model_scores_every_holdout_sale(spark, data_dir):
    holdout_sales_sql = """
        SELECT transaction_id, min(dt) FILTER (status = 'COMPLETED') AS sold,
               bool_or(status IN ('REFUNDED', 'CHARGEBACK')) AS corrected
        FROM payment_events WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING sold >= '2026-01-21'
    """
    scored_df = correction_risk_model(spark, data_dir).filter("risk BETWEEN 0 AND 1")
    expected = [
        row.values() for row in run_sql(data_dir, holdout_sales_sql).to_pylist()
    ]
    assert_rows(scored_df.select("transaction_id", "dt", "corrected"), expected)


def test_risk_scores_do_not_depend_on_holdout_corrections(spark, data_root, tmp_path):
    rows = pq.read_table(data_root / "sf0.001" / "payment_events.parquet").to_pylist()
    filtered_rows = [
        row for row in rows if row["dt"] < january(21) or row["status"] == "COMPLETED"
    ]
    assert_rows(
        correction_risk_model(
            spark, write_inputs(tmp_path, payment_events=filtered_rows)
        ).select("transaction_id", "risk"),
        collect_sorted_rows(
            correction_risk_model(spark, str(data_root / "sf0.001")),
            "transaction_id",
            "risk",
        ),
    )


def test_tip_model_scores_all_valid_holdout_trips_without_label_leakage(
    spark, odd_dir, tmp_path
):
    scored_df = tip_per_mile_model(spark, odd_dir).drop("tip_per_mile")
    valid_trip_count = query_scalar(
        odd_dir,
        f"SELECT count(*) FROM taxi_trips WHERE {VALID_TRIP_FILTER} AND {LATEST_MONTH_FILTER}",
    )
    assert (
        np.isfinite(scored_df.toArrow()["predicted_tip_per_mile"].to_numpy()).sum()
        == valid_trip_count
    )

    trips = pq.read_table(f"{odd_dir}/taxi_trips.parquet").to_pylist()
    for trip in trips:
        trip["total_amount"] = 1.0
        if trip["source_month"] == "2021-06" and trip["tip_amount"]:
            trip["tip_amount"] *= 3
    rescored_df = tip_per_mile_model(spark, write_inputs(tmp_path, taxi_trips=trips))
    assert_rows(rescored_df.drop("tip_per_mile"), collect_sorted_rows(scored_df))


@pytest.mark.parametrize(("training_trips", "prediction"), [(0, 0.0), (1, 1.0)])
def test_tip_model_handles_empty_or_single_row_training_set(
    spark, tmp_path, training_trips, prediction
):
    trip = {"trip_distance": 2.0, "fare_amount": 10.0, "tip_amount": 2.0}
    trips = [
        {**trip, "source_month": month}
        for month in ["2021-04"] * training_trips + ["2021-05"]
    ]
    scored_df = tip_per_mile_model(spark, write_inputs(tmp_path, taxi_trips=trips))
    assert_rows(scored_df.select("predicted_tip_per_mile"), [(prediction,)])


def test_feature_importance_ranks_informative_features_first(spark, tmp_path):
    rng = np.random.default_rng(3)
    trips = [
        {
            "payment_type": int(payment_type),
            "tolls_amount": tolls,
            "tip_amount": (5 + tolls) * (payment_type == 1),
            "trip_distance": rng.uniform(1, 9),
            "fare_amount": rng.choice([np.nan, 5.0, 50.0]),
            "source_month": "2021-04",
        }
        for payment_type, tolls in zip(rng.integers(1, 3, 600), rng.uniform(0, 9, 600))
    ]
    ranking = tip_feature_importance(
        spark, write_inputs(tmp_path, taxi_trips=trips)
    ).collect()
    assert [(row.feature, row.importance_rank) for row in ranking[:2]] == [
        ("payment_type", 1),
        ("tolls_amount", 2),
    ]
    assert sum(row.importance for row in ranking) == pytest.approx(1.0)


def test_feature_importance_is_zero_for_empty_input(spark, tmp_path):
    assert {
        row.importance
        for row in tip_feature_importance(spark, write_inputs(tmp_path)).collect()
    } == {0.0}
