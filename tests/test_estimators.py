"""Test that the models beat naive baselines on the held-out year and return valid predictions for any record."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest

from lodgeline.queries import costs, estimates
from tests import by_hand
from tests.building import record, write_tables
from tests.comparing import assert_same_rows

CUTOFF = date(2025, 1, 1)


def is_before_cutoff(row) -> bool:
    return row.lodged is not None and row.lodged < CUTOFF


def relative_mae(pairs: list[tuple[float, float]], baseline: float) -> float:
    """Return the mean absolute error of (estimate, actual) pairs divided by that of a constant baseline."""
    return fmean(abs(estimate - actual) for estimate, actual in pairs) / fmean(
        abs(baseline - actual) for _, actual in pairs
    )


def test_cost_estimates_beat_median_baseline(spark, sample_dir):
    baseline = median(
        row.cost
        for row in by_hand.read_raw_records(sample_dir)
        if is_before_cutoff(row) and by_hand.is_valid_cost(row.cost)
    )
    rows = estimates.estimate_missing_cost(spark, sample_dir).collect()
    pairs = [
        (math.log(estimate), math.log(cost))
        for _, cost, estimate in rows
        if by_hand.is_valid_cost(cost)
    ]
    assert relative_mae(pairs, math.log(baseline)) <= 0.6


def test_decision_days_estimates_beat_median_baseline(spark, sample_dir):
    durations = [
        (row.decided - row.lodged).days
        for row in by_hand.read_raw_records(sample_dir)
        if is_before_cutoff(row) and row.decided
    ]
    rows = estimates.estimate_decision_days(spark, sample_dir).collect()
    pairs = [
        (math.log1p(estimate), math.log1p(days))
        for _, _, days, estimate in rows
        if days is not None
    ]
    assert (
        relative_mae(pairs, math.log1p(median(days for days in durations if days >= 0)))
        <= 0.9
    )


def test_category_predictions_beat_majority_class_baseline(spark, sample_dir):
    categories = by_hand.read_allowed_labels(sample_dir, "category")
    class_counts = Counter(
        row.category
        for row in by_hand.read_raw_records(sample_dir)
        if is_before_cutoff(row) and row.category in categories
    )
    rows = estimates.estimate_missing_category(spark, sample_dir).collect()
    labelled = [
        (predicted, category)
        for _, category, predicted, _ in rows
        if category in categories
    ]
    baseline_errors = sum(
        category != class_counts.most_common(1)[0][0] for _, category in labelled
    )
    assert (
        sum(predicted != category for predicted, category in labelled)
        <= 0.6 * baseline_errors
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    monthly_counts = Counter(
        (row.council, row.lodged.replace(day=1))
        for row in by_hand.read_raw_records(sample_dir)
        if row.lodged
    )
    rows = estimates.forecast_monthly_volume(spark, sample_dir).collect()
    assert all(
        actual == monthly_counts[council, month] for council, month, actual, _ in rows
    )
    naive_error = sum(
        abs(actual - monthly_counts[council, month.replace(year=2024)])
        for council, month, actual, _ in rows
    )
    assert (
        sum(abs(row.actual_count - row.forecast_count) for row in rows)
        <= 0.95 * naive_error
    )


def test_forecast_preserves_seasonality_and_ignores_held_out_data(spark, tmp_path):
    months = [
        date(year, month, 1) for year in range(2021, 2025) for month in range(1, 13)
    ]
    history = [
        record(LodgementDate=month.isoformat())
        for month in months
        for _ in range(month.month)
    ]
    held_out = [
        record(council=council, LodgementDate="2025-03-09")
        for council in ("Alder", "Birch")
        for _ in range(40)
    ]
    allowed = [
        {"field_name": "council", "label": council} for council in ("Alder", "Birch")
    ]
    data_dir = write_tables(
        tmp_path, raw_applications=history + held_out, allowed_labels=allowed
    )
    expected = [
        ("Alder", date(2025, month, 1), 40 if month == 3 else 0, float(month))
        for month in range(1, 13)
    ]
    assert_same_rows(estimates.forecast_monthly_volume(spark, data_dir), expected)


def test_every_non_training_record_gets_a_valid_estimate(spark, data_dir):
    records = by_hand.read_raw_records(data_dir)
    categories = by_hand.read_allowed_labels(data_dir, "category")

    rows = estimates.estimate_missing_cost(spark, data_dir).collect()
    non_training = [
        (row.number, row.cost)
        for row in records
        if not (is_before_cutoff(row) and by_hand.is_valid_cost(row.cost))
    ]
    assert_same_rows([row[:2] for row in rows], non_training)
    assert all(by_hand.is_valid_cost(row.estimated_cost) for row in rows)

    rows = estimates.estimate_missing_category(spark, data_dir).collect()
    non_training = [
        (row.number, row.category)
        for row in records
        if not (is_before_cutoff(row) and row.category in categories)
    ]
    assert_same_rows([row[:2] for row in rows], non_training)
    assert all(
        row.predicted_category in categories and 0 <= row.confidence <= 1
        for row in rows
    )

    rows = estimates.estimate_decision_days(spark, data_dir).collect()
    held_out = [
        (row.number, row.lodged)
        for row in records
        if row.lodged and not is_before_cutoff(row)
    ]
    assert_same_rows([row[:2] for row in rows], held_out)
    assert all(0 <= row.estimated_days < math.inf for row in rows)


def test_models_train_on_a_single_record(spark, tmp_path):
    training_record = record(
        cost=50,
        DevelopmentCategory="Rural",
        LodgementDate="2024-01-01",
        DeterminationDate="2024-01-08",
    )
    unlabelled_record = record(
        "new", None, None, None, None, None, None, None, LodgementDate="2025-01-01"
    )
    allowed = [{"field_name": "category", "label": "Rural"}]
    data_dir = write_tables(
        tmp_path,
        raw_applications=[training_record, unlabelled_record],
        allowed_labels=allowed,
    )
    assert estimates.estimate_missing_cost(
        spark, data_dir
    ).first().estimated_cost == pytest.approx(50)
    assert estimates.estimate_decision_days(
        spark, data_dir
    ).first().estimated_days == pytest.approx(7)
    assert (
        estimates.estimate_missing_category(spark, data_dir).first().predicted_category
        == "Rural"
    )


def assert_clusters_converged(spark, data_dir):
    councils = by_hand.read_allowed_labels(data_dir, "council")
    dev_types = sorted(by_hand.read_allowed_labels(data_dir, "development_type"))
    type_counts = Counter(
        (row.council, dev_type)
        for row in by_hand.read_raw_records(data_dir)
        for dev_type in row.types
    )
    count_vectors = {
        council: np.array([type_counts[council, dev_type] for dev_type in dev_types])
        for council in councils
    }
    mixes = {
        council: vector / vector.sum()
        for council, vector in count_vectors.items()
        if vector.any()
    }
    rows = estimates.council_mix_clusters(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(council, int(count_vectors[council].sum())) for council in mixes],
    )

    members = defaultdict(list)
    for row in rows:
        members[row.cluster_id].append(row.council_name)
    assert len(members) == min(4, len({tuple(mix) for mix in mixes.values()}))
    centroids = {
        cluster_id: np.mean([mixes[council] for council in cluster], axis=0)
        for cluster_id, cluster in members.items()
    }
    for row in rows:
        distances = {
            cluster_id: np.linalg.norm(mixes[row.council_name] - centroid)
            for cluster_id, centroid in centroids.items()
        }
        assert row.cluster_id == min(members[row.cluster_id])
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-9)
        assert row.distance <= min(distances.values()) + 1e-6


def test_council_clusters_converge(spark, data_dir):
    assert_clusters_converged(spark, data_dir)


@pytest.mark.parametrize("distinct_mixes", [2, 5])
def test_council_clusters_with_few_distinct_mixes(spark, tmp_path, distinct_mixes):
    records = [
        record(council=f"C{i}", types=["Pool", *["Shed"] * (i % distinct_mixes) ** 5])
        for i in range(30)
    ]
    labels = [("council", f"C{i}") for i in range(30)] + [
        ("development_type", dev_type) for dev_type in ("Pool", "Shed")
    ]
    allowed = [{"field_name": field, "label": label} for field, label in labels]
    assert_clusters_converged(
        spark, write_tables(tmp_path, raw_applications=records, allowed_labels=allowed)
    )


def test_anomalous_combinations_score_highest(spark, tmp_path):
    def make_application(
        number, dev_type, cost, storeys, determination_date="2024-03-01"
    ):
        dates = {"LodgementDate": "2024-01-10", "DeterminationDate": determination_date}
        return record(
            number, types=[dev_type], cost=cost, NumberOfStoreys=storeys, **dates
        )

    inliers = [
        make_application("usual", "Shed", 9000, 1),
        make_application("usual", "Tower", 9e7, 30),
    ] * 50
    anomalies = [
        make_application("cost", "Shed", 9e7, 1),
        make_application("storeys", "Shed", 9000, 30),
        make_application(
            "days_to_decision", "Shed", 9000, 1, determination_date="2023-01-01"
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_applications=[
            *inliers,
            *anomalies,
            make_application("usual", "Shed", None, None, None),
        ],
    )
    for row in estimates.score_unusual_records(spark, data_dir).collect():
        if row.application_number == "usual":
            assert (row.anomaly_score, row.oddest_aspect) == (0, None)
        else:
            assert row.anomaly_score > 3 and row.oddest_aspect == row.application_number


def test_every_record_gets_a_finite_score(spark, data_dir):
    rows = estimates.score_unusual_records(spark, data_dir).collect()
    assert Counter(row.application_number for row in rows) == Counter(
        row.number for row in by_hand.read_raw_records(data_dir)
    )
    assert all(0 <= row.anomaly_score < math.inf for row in rows)


def test_cost_outliers_rank_among_top_anomalies(spark, sample_dir):
    scored_df = estimates.score_unusual_records(spark, sample_dir)
    outliers_df = scored_df.join(
        costs.audit_cost_outliers(spark, sample_dir), "application_number", "left_semi"
    )
    median_outlier_score = median(row.anomaly_score for row in outliers_df.collect())
    assert (
        fmean(row.anomaly_score >= median_outlier_score for row in scored_df.collect())
        < 0.03
    )


def test_cost_model_distinguishes_councils_at_high_cardinality(spark, tmp_path):
    costs_by_council = {f"Council {index:03}": 1e5 for index in range(698)} | {
        "Yew": 1e7,
        "Zelkova": 1e3,
    }
    training_records = [
        record("A", name, cost=cost, LodgementDate="2024-05-01")
        for name, cost in costs_by_council.items()
    ]
    unlabelled_records = [record(name, name, cost=None) for name in ("Yew", "Zelkova")]
    estimates_df = estimates.estimate_missing_cost(
        spark,
        write_tables(
            tmp_path, raw_applications=training_records * 10 + unlabelled_records
        ),
    )
    estimated_costs = {
        row.application_number: row.estimated_cost for row in estimates_df.collect()
    }
    assert estimated_costs["Yew"] > 1e6 and estimated_costs["Zelkova"] < 1e4
