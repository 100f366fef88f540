"""Tests that validate the models against direct solutions, simple baselines and held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from rosterlake.analytics.facilities import PROFILE
from rosterlake.models import queries
from rosterlake.models.clusters import assign_peer_groups
from rosterlake.models.forecast import forecast_hours
from rosterlake.models.regression import fit_hprd
from rosterlake.models.risk import predict_citation_risk
from rosterlake.models.seasons import estimate_seasonal_effects
from rosterlake.plans.layers import Layers
from rosterlake.specs import load_spec
from tests.builders import columns, count_values
from tests.comparison import run_in_duckdb

CUTOFF = date(2024, 6, 1)
DAY_BEFORE_CUTOFF = CUTOFF - timedelta(1)


def least_squares_census(staffing_pdf: pd.DataFrame) -> pd.Series:
    """Compute the adjusted census from a full design matrix. Assumes all months are connected."""
    months = pd.to_datetime(staffing_pdf.workdate).dt.strftime("%Y-%m").rename("month")
    monthly_pdf = staffing_pdf.groupby(["ccn", months]).mdscensus.mean().reset_index()
    month_dummies = pd.get_dummies(monthly_pdf.month)
    facility_dummies = pd.get_dummies(monthly_pdf.ccn)
    coefficients = np.linalg.lstsq(
        np.hstack([month_dummies, facility_dummies]).astype(float),
        monthly_pdf.mdscensus,
    )[0]
    effects = pd.Series(coefficients[: month_dummies.shape[1]], month_dummies.columns)
    return monthly_pdf.mdscensus.mean() + effects - effects.mean()


def adjusted_census(staffing_df) -> dict[str, float]:
    return dict(
        estimate_seasonal_effects(staffing_df)
        .select("year_month", "adjusted_avg_census")
        .collect()
    )


def test_seasonal_effects_match_least_squares(spark, awkward_dir):
    staffing_df = Layers(spark, awkward_dir).staffing
    expected = least_squares_census(staffing_df.toPandas()).to_dict()
    assert adjusted_census(staffing_df) == pytest.approx(expected, rel=1e-9)


def test_seasonal_effects_match_least_squares_for_sparsely_connected_months(spark):
    facility_months = [(n, n + step) for n in range(15) for step in (0, 1)]
    facility_months += [(100 + n, step) for n in range(200) for step in (0, 1)]
    staffing_df = columns(
        spark,
        ccn=[str(n) for n, _ in facility_months],
        workdate=[
            date(2020 + month // 12, month % 12 + 1, 1) for _, month in facility_months
        ],
        mdscensus=np.random.default_rng(1)
        .integers(0, 200, len(facility_months))
        .astype(float),
    )
    expected = least_squares_census(staffing_df.toPandas()).to_dict()
    assert adjusted_census(staffing_df) == pytest.approx(expected, rel=1e-8)


def test_seasonal_effects_sum_to_zero_per_connected_component(spark):
    workdate = [date(2024, month, 1) for month in (1, 2, 3, 4, 5)]
    staffing_df = columns(
        spark, ccn="aabbc", workdate=workdate, mdscensus=[10.0, 20, 100, 102, 18]
    )
    assert list(adjusted_census(staffing_df).values()) == pytest.approx(
        [45, 55, 49, 51, 50]
    )


@pytest.mark.parametrize(
    "share, hprd, expected",
    [
        ([0.0, 1, 0, 5], [2.1, 2.7, 2.3, 4.9], (2, 0.01, 0.5, 1)),
        ([0.0, 1, 0, 5], [3.3] * 4, (3.3, 0, 0, None)),
        ([0.1] * 4, [1.0, 2, 4, 3], (None,) * 4),
        ([0.1, 0.2, 0.3, 0.4], [1.0, 2, 4, 3], (None,) * 4),
    ],
)
def test_regression_on_exact_constant_and_singular_data(spark, share, hprd, expected):
    monthly_df = columns(
        spark,
        avg_daily_census=[1] * 4,
        occupancy_rate_pct=[10.0, 20, 30, 40],
        contractor_hour_pct=share,
        monthly_hprd=hprd,
    )
    assert tuple(fit_hprd(monthly_df).first()) == pytest.approx((4, *expected))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_is_no_worse_than_baselines_on_held_out_surveys(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    surveys_pdf = run_in_duckdb(
        load_spec("staffing_before_survey"), data_dir
    ).to_pandas()
    surveys_pdf = surveys_pdf.dropna(subset="hprd")
    train_pdf = surveys_pdf[surveys_pdf.survey_date < CUTOFF]
    scored_pdf = (
        queries.serious_citation_risk(spark, data_dir).toPandas().merge(surveys_pdf)
    )
    assert len(scored_pdf) == len(surveys_pdf) - len(train_pdf)
    assert (scored_pdf.had_serious == (scored_pdf.serious_count > 0)).all()

    labels = scored_pdf.had_serious
    linear_baseline = np.polyval(
        np.polyfit(train_pdf.hprd, train_pdf.serious_count > 0, 1), scored_pdf.hprd
    ).clip(0, 1)
    assert area_under_curve(scored_pdf.risk, labels) >= area_under_curve(
        -scored_pdf.hprd, labels
    )
    assert ((scored_pdf.risk - labels) ** 2).mean() <= (
        (linear_baseline - labels) ** 2
    ).mean()


def compute_risk_scores(spark, *surveys) -> list[float]:
    survey_date, hprd, serious_count = zip(*surveys)
    surveys_df = columns(
        spark,
        ccn=range(len(surveys)),
        survey_date=survey_date,
        hprd=hprd,
        serious_count=serious_count,
    ).selectExpr("*", "double(NULL) AS contractor_hour_pct")
    return [
        row.risk for row in sorted(predict_citation_risk(surveys_df, CUTOFF).collect())
    ]


def test_risk_with_empty_or_single_class_training_data(spark):
    assert compute_risk_scores(spark, (CUTOFF, 3.0, 1)) == [0.5]
    assert compute_risk_scores(
        spark,
        (DAY_BEFORE_CUTOFF, 2.0, 0),
        (DAY_BEFORE_CUTOFF, 4.0, 0),
        (CUTOFF, 3.0, 1),
    ) == [0.25]


def test_risk_has_no_label_leakage_and_is_robust_to_outliers(spark):
    train_rows = [
        (DAY_BEFORE_CUTOFF, 2.0, 1),
        (DAY_BEFORE_CUTOFF, 3.0, 0),
        (DAY_BEFORE_CUTOFF, 3.5, 1),
        (DAY_BEFORE_CUTOFF, 1e12, 0),
    ]
    scores = compute_risk_scores(
        spark, *train_rows, (CUTOFF, -5.0, 0), (CUTOFF, 9.0, 3)
    )
    flipped_label_scores = compute_risk_scores(
        spark, *train_rows, (CUTOFF, -5.0, 3), (CUTOFF, 9.0, 0)
    )
    assert (
        scores == pytest.approx(flipped_label_scores)
        and 1 >= scores[0] > 0.5 > scores[1] >= 0
    )


def test_clusters_are_locally_optimal_and_independent_of_row_order(spark, data_root):
    clusters_df = queries.staffing_profile_clusters(spark, str(data_root / "sf0.01"))
    clusters_pdf = clusters_df.toPandas()
    features = clusters_pdf[list(PROFILE)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clusters_pdf.cluster_id).mean()
    nearest_cluster = (
        ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_cluster == clusters_pdf.cluster_id).mean() >= 0.98

    shuffled_df = spark.createDataFrame(
        clusters_pdf.drop(columns="cluster_id").sample(frac=1, random_state=1)
    )
    assert count_values(assign_peer_groups(shuffled_df, PROFILE)) == count_values(
        clusters_df
    )


@pytest.mark.parametrize(
    "sizes", [[5.0] * 3, [1.0, 2.0, 2.0], [1.0] * 200 + [1.001, 1.002, 900.0]]
)
def test_few_distinct_profiles_form_separate_clusters(spark, sizes):
    profiles_df = columns(
        spark, ccn=range(len(sizes)), size=sizes, constant=[7.0] * len(sizes)
    )
    cluster_counts = count_values(
        assign_peer_groups(profiles_df, ["size", "constant"]), "cluster_id", "size"
    )
    assert sorted(cluster_counts) == list(enumerate(sorted(set(sizes))))


def test_forecast_uses_only_history_of_active_facilities(spark):
    rows = [
        ("one", -28, 40.0),
        ("one", 0, 999.0),
        ("minus", -1, -8.0),
        ("silent", -29, 5.0),
    ]
    ccn, offsets, hours = zip(*rows, ("new", 3, 5.0))
    workdate = [CUTOFF + timedelta(offset) for offset in offsets]
    staffing_df = columns(spark, ccn=ccn, workdate=workdate, total_nurse_hours=hours)
    assert count_values(
        forecast_hours(staffing_df, CUTOFF), "ccn", "predicted_hours", "actual_hours"
    ) == {
        ("one", 40, 999): 1,
        ("one", 40, None): 27,
        ("minus", 0, None): 28,
    }


def test_models_do_not_overflow_on_extreme_values(spark):
    extreme_hours = [float("inf"), 1e308, 5.0]
    staffing_df = columns(
        spark,
        ccn="abc",
        workdate=[DAY_BEFORE_CUTOFF] * 3,
        total_nurse_hours=extreme_hours,
    )
    assert np.isfinite(
        forecast_hours(staffing_df, CUTOFF).toPandas().predicted_hours
    ).all()
    clusters_df = assign_peer_groups(staffing_df, ["total_nurse_hours"], groups=2)
    assert dict(clusters_df.select("ccn", "cluster_id").collect()) == {
        "a": 1,
        "b": 1,
        "c": 0,
    }


def test_models_do_not_clip_values(spark):
    staffing_df = columns(
        spark, ccn="a", workdate=[DAY_BEFORE_CUTOFF], total_nurse_hours=[250_016.0]
    )
    assert count_values(forecast_hours(staffing_df, CUTOFF), "predicted_hours") == {
        250_016: 28
    }

    train_rows = [
        (DAY_BEFORE_CUTOFF, 2.0, 1),
        (DAY_BEFORE_CUTOFF, 3.0, 0),
        (DAY_BEFORE_CUTOFF, 3.5, 1),
        (DAY_BEFORE_CUTOFF, 5.0, 0),
    ]
    scores = compute_risk_scores(
        spark, *train_rows, *((CUTOFF, hprd, 0) for hprd in (-2.0, -1.0, 25.0, 30.0))
    )
    assert scores == sorted(set(scores), reverse=True)

    clusters_df = assign_peer_groups(
        columns(spark, ccn="abc", size=[1e150, 2e150, 1e200]), ["size"], groups=2
    )
    assert dict(clusters_df.select("ccn", "cluster_id").collect()) == {
        "a": 0,
        "b": 0,
        "c": 1,
    }
