"""Tests for ML models: output rows, holdout accuracy and absence of label leakage."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from civiclake.models.peer_groups import entity_peer_groups
from civiclake.models.predictions import (
    kpi_miss_risk_model,
    recommend_model,
    training_completion_model,
)
from civiclake.sources.feeds import ASPECT_SCORES, ASPECTS
from tests import made_up
from tests.support import assert_same_rows, group_rows

HOLDOUT_START_DATE = date(2025, 1, 1)


def is_learnable(dataset: str, rows: list) -> bool:
    """Return whether to check accuracy: "awkward" data is noise, small samples are unreliable."""
    return dataset != "awkward" and len(rows) >= 500


def area_under_curve(labeled_scores: list[tuple[bool, float]]) -> float:
    is_positive = np.array([label for label, _ in labeled_scores])
    ranks = pd.Series([score for _, score in labeled_scores]).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.job("recommend_model")
def test_recommendations(result, sql, dataset):
    holdout_rows = sql.rows("cleaned_surveys", "year >= 2025")
    assert_same_rows(
        [row[:3] for row in result.rows],
        [
            (row.survey_id, row.survey_date, row.would_recommend_flag)
            for row in holdout_rows
        ],
    )
    assert all(0 <= row.probability <= 1 for row in result.rows)
    labeled_scores = [
        row[2:] for row in result.rows if row.would_recommend_flag is not None
    ]
    if is_learnable(dataset, labeled_scores):
        assert area_under_curve(labeled_scores) >= 0.8


@pytest.mark.job("kpi_miss_risk_model")
def test_miss_risk(result, sql, dataset):
    points_by_series = group_rows(
        sql.rows("judged_points"), "indicator_id", "entity_id"
    )
    expected = [
        (*series_key, point.measurement_date, point.missed)
        for series_key, points in points_by_series.items()
        for point in sorted(points, key=lambda point: point.measurement_date)[1:]
        if point.measurement_date >= HOLDOUT_START_DATE
    ]
    assert_same_rows([row[:4] for row in result.rows], expected)
    assert all(0 <= row.risk <= 1 for row in result.rows)
    if is_learnable(dataset, expected):
        assert area_under_curve(result.values("missed", "risk")) >= 0.8


@pytest.mark.job("training_completion_model")
def test_completion_rates(result, sql, dataset):
    condition = (
        "lower(training_status) = 'completed' AND completion_rate BETWEEN 0 AND 1"
    )
    holdout_rows = sql.rows("cleaned_courses", f"{condition} AND year >= 2025")
    assert_same_rows(
        [row[:3] for row in result.rows],
        [
            (row.training_id, row.start_date, row.completion_rate)
            for row in holdout_rows
        ],
    )
    assert all(0 <= row.predicted_rate <= 1 for row in result.rows)
    if is_learnable(dataset, holdout_rows):
        train_rows = sql.rows("cleaned_courses", f"{condition} AND year < 2025")
        baseline = np.mean([row.completion_rate for row in train_rows])
        actual, predicted = np.array(
            result.values("completion_rate", "predicted_rate")
        ).T
        assert (
            np.abs(actual - predicted).mean() <= 0.85 * np.abs(actual - baseline).mean()
        )


@pytest.mark.parametrize(
    "model, table, changed_if, change",
    [
        (
            recommend_model,
            "beneficiary_satisfaction",
            lambda row: (row["survey_date"] or date.min) >= HOLDOUT_START_DATE,
            {"would_recommend": "no"},
        ),
        (
            training_completion_model,
            "training_programs",
            lambda row: (row["start_date"] or date.min) >= HOLDOUT_START_DATE
            and 0
            <= (row["number_completed"] or -1)
            <= (row["number_of_participants"] or -1),
            {"number_completed": 0},
        ),
        (
            kpi_miss_risk_model,
            "performance_measurements",
            lambda row: (row["measurement_date"] or date.min) >= date(2025, 12, 1)
            and np.isfinite(row["actual_value"] or np.nan),
            {"actual_value": -1000.0},
        ),
    ],
    ids=["recommend", "completion", "miss risk"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, folder_of, tmp_path, model, table, changed_if, change
):
    rows = [
        row | change if changed_if(row) else row for row in made_up.awkward()[table]
    ]
    modified_df = model(
        spark, made_up.write_tables(tmp_path, {table: rows}), str(tmp_path / "out")
    )
    original_df = model(spark, folder_of("awkward"))
    label_col = original_df.columns[-2]
    assert_same_rows(modified_df.drop(label_col), original_df.drop(label_col))
    assert len(list(tmp_path.glob("out/models/*/*/metadata"))) == 1


@pytest.mark.job("entity_peer_groups")
def test_peer_groups(result, sql, dataset):
    condition = " AND ".join(
        f"{name} NOTNULL" for name in ("entity_id", *ASPECT_SCORES)
    )
    expected = [
        (
            entity,
            len(rows),
            *(sum(row[n] for row in rows) / len(rows) for n in ASPECT_SCORES),
        )
        for (entity,), rows in group_rows(
            sql.rows("cleaned_surveys", condition), "entity_id"
        ).items()
        if len(rows) >= 10
    ]
    assert_same_rows([row[:-1] for row in result.rows], expected)
    if not expected:
        return
    assert list(dict.fromkeys(row.peer_group for row in sorted(result.rows))) == [
        1,
        2,
        3,
        4,
    ]
    means = np.array(result.values(*ASPECTS))
    groups = np.array(result.values("peer_group"))[:, 0]
    profiles = means - means.mean(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[groups == group].mean(axis=0) for group in range(1, 5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == groups).mean() >= 0.99
    if dataset != "awkward":
        assert (
            distances.min(axis=1).sum()
            <= 0.35 * len(profiles) * profiles.var(axis=0).sum()
        )


@pytest.mark.parametrize(
    "peaks, groups", [([0], [1]), ([2, 0, 2, 2, 0], [1, 2, 1, 1, 2])]
)
def test_peer_group_count_is_capped_by_distinct_profiles(
    spark, tmp_path, peaks, groups
):
    surveys = [
        {"survey_id": "S", "entity_id": f"E{n}", "_ingest_ts": datetime(2024, 1, 1)}
        | dict.fromkeys(ASPECT_SCORES, 3.0)
        | {ASPECT_SCORES[peak]: 8.0}
        for n, peak in enumerate(peaks)
    ]
    folder = made_up.write_tables(tmp_path, {"beneficiary_satisfaction": surveys * 10})
    assert [
        row.peer_group for row in sorted(entity_peer_groups(spark, folder).collect())
    ] == groups
