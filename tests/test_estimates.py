"""Test sketches and model-based imputation against brute force or by prediction accuracy."""

from datetime import timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import sigma_clipped_baseline
from tests.support import (
    assert_same_rows,
    date_at_offset,
    make_feed_rows,
    rows,
    run_sql,
    run_concurrently,
    read_parquet_rows,
    write_tables,
)
from vitalsieve.models import bmi, regression
from vitalsieve.plans import cleaning, estimates, quality
from vitalsieve.plans.shared_sql import (
    DEDUPLICATED_STORE,
    FEED,
    STORE,
    WHOLE_HOUR,
    cap_rows,
)
from vitalsieve.schema import MEASURES
from vitalsieve.sources.tables import read_feed

JOBS = [
    cleaning.approx_quartile_fences,
    quality.approx_weekly_bands,
    quality.approx_active_wearers,
    estimates.iterative_sigma_clip,
    estimates.wearer_hour_effects_fill,
    estimates.joint_normal_fill,
    estimates.multivariate_anomaly_scores,
    estimates.classify_wearer_bmi,
    estimates.cluster_activity_rhythms,
    estimates.forecast_daily_steps,
    estimates.predict_missing_bpm,
]
CAPPED_FEED = f"(SELECT reading_no, {', '.join(MEASURES)} FROM {cap_rows(FEED, '0')})"


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark):
    """Return a cached job result lookup; the first call for a data directory runs all jobs on it."""

    @cache
    def run_all(data_dir):
        return run_concurrently(lambda job: job(spark, data_dir).toArrow(), JOBS)

    return lambda job, data_dir: run_all(data_dir)[job].result()


def table(source: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM {source}", data_dir).to_pandas()


def write_synthetic_feed(directory, readings) -> str:
    return write_tables(directory, hourly_readings=make_feed_rows(readings))


def assert_near_rank(estimate, values: pd.Series, level: float, error: float):
    if values.empty:
        assert estimate is None
    else:
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (level + error) * len(values)
        assert (values <= estimate).sum() >= (level - error) * len(values) - 1


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(results, empty_dir, job):
    assert results(job, empty_dir).num_rows == 0


def test_approx_quartiles_are_within_rank_error(results, data_dir):
    batches = table(FEED, data_dir).groupby("batch_id")
    fences = results(cleaning.approx_quartile_fences, data_dir).to_pylist()
    assert len(fences) == 3 * len(batches)
    for row in fences:
        values = batches.get_group(row["batch_id"])[row["measure"]].dropna()
        assert row["n"] == len(values)
        assert_near_rank(row["q1"], values, 0.25, error=0.01)
        assert_near_rank(row["q3"], values, 0.75, error=0.01)


def test_weekly_percentiles_are_within_rank_error(results, data_dir):
    feed = table(f"{FEED} WHERE date IS NOT NULL", data_dir)
    bands = results(quality.approx_weekly_bands, data_dir).to_pylist()
    assert len(bands) == len(MEASURES) * feed.date.nunique()
    for row in bands:
        in_window = feed.date.between(row["date"] - timedelta(days=6), row["date"])
        values = feed[row["measure"]][in_window].dropna()
        assert row["n"] == len(values)
        for column, level in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_rank(row[column], values, level, error=0.02)


def test_approx_distinct_wearer_counts_are_within_tolerance(results, data_dir):
    union_sql = f"(SELECT id, date FROM {FEED} UNION ALL SELECT id, date FROM {STORE})"
    readings = table(union_sql, data_dir).dropna()
    counts = results(quality.approx_active_wearers, data_dir).to_pylist()
    assert {row["date"]: row["readings"] for row in counts} == dict(
        readings.date.value_counts()
    )
    for row in counts:
        for period, days in (("day", 0), ("week", 6), ("ever", 99_999)):
            in_window = readings.date.between(
                row["date"] - timedelta(days=days), row["date"]
            )
            expected = readings.id[in_window].nunique()
            assert row[f"wearers_{period}"] == pytest.approx(expected, rel=0.02)


def test_sigma_clipping_iterates_until_convergence(any_spark, tmp_path):
    bpm_by_wearer = {
        "nested spikes": [60.0, 61.0, 62.0] * 10 + [90.0, 400.0, 9_000.0],
        "on both sides": [60.0, 61.0, 62.0] * 20 + [-9_999.0, 0.0, 120.0],
        "constant": [0.1] * 30,
        "constant after one spike": [0.1] * 30 + [5.0],
        "single": [70.0],
    }
    expected = [
        {"id": wearer, **sigma_clipped_baseline(values)}
        for wearer, values in bpm_by_wearer.items()
    ]
    invalid_cases = {"no pulse": [None, float("nan")], "NaN": [60.0]}
    readings = [
        {"id": w, "bpm": x}
        for w, values in {**bpm_by_wearer, **invalid_cases}.items()
        for x in values
    ]
    clipped_df = estimates.iterative_sigma_clip(
        any_spark, write_synthetic_feed(tmp_path, readings)
    )
    assert expected[0]["rounds"] == 3
    assert_same_rows(rows(clipped_df), expected)


def test_clipped_baselines_match_brute_force(results, data_dir):
    bpm_by_wearer = table(FEED, data_dir).dropna(subset=["id", "bpm"]).groupby("id").bpm
    expected = [
        {"id": wearer, **sigma_clipped_baseline(values.tolist())}
        for wearer, values in bpm_by_wearer
    ]
    assert_same_rows(
        results(estimates.iterative_sigma_clip, data_dir).to_pylist(), expected
    )


def test_wearer_and_hour_effects_match_least_squares_fit(results, data_dir):
    source_sql = f"(SELECT reading_no, id, {WHOLE_HOUR} AS slot, bpm FROM {FEED})"
    feed = (
        table(source_sql, data_dir)
        .dropna(subset=["id", "slot"])
        .set_index("reading_no")
    )
    design = pd.get_dummies(feed[["id", "slot"]].astype(str)).astype(float)
    has_bpm = feed.bpm.notna()
    expected = design[~has_bpm] @ np.linalg.lstsq(design[has_bpm], feed.bpm[has_bpm])[0]
    expected[~feed.id[~has_bpm].isin(feed.id[has_bpm])] = np.nan

    imputed = results(estimates.wearer_hour_effects_fill, data_dir).to_pandas()
    assert sorted(imputed.reading_no) == sorted(expected.index)
    np.testing.assert_allclose(
        imputed.bpm_estimate, expected[imputed.reading_no], rtol=1e-7
    )


def test_estimate_is_null_when_wearer_and_hour_are_disconnected(spark, tmp_path):
    observed = [("a", 1, 60.0), ("b", 1, 70.0), ("b", 2, 75.0), ("c", 9, 50.0)]
    missing = [("a", 2, None), ("a", 9, None), ("c", 20, None)]
    readings = [
        {"id": w, "hour": float(hour), "bpm": bpm}
        for w, hour, bpm in observed + missing
    ]
    imputed_df = estimates.wearer_hour_effects_fill(
        spark, write_synthetic_feed(tmp_path, readings)
    )
    actual = [row["bpm_estimate"] for row in rows(imputed_df.orderBy("reading_no"))]
    assert actual == [pytest.approx(65.0), None, None]


def test_joint_imputation_matches_row_level_expectation_maximization(results, data_dir):
    feed = table(CAPPED_FEED, data_dir).set_index("reading_no")
    values = feed.to_numpy()
    is_missing = feed.isna().to_numpy()
    patterns = [
        (mask, (is_missing == mask).all(axis=1))
        for mask in np.unique(is_missing, axis=0)
        if mask.any()
    ]
    mean = np.nanmean(values, axis=0)
    covariance = np.diag(np.nanvar(values, axis=0))
    for _ in range(500):
        completed = values.copy()
        cov_correction = np.zeros_like(covariance)
        for missing_cols, row_mask in patterns:
            cross_cov = covariance[np.ix_(~missing_cols, missing_cols)]
            slopes = np.linalg.solve(
                covariance[np.ix_(~missing_cols, ~missing_cols)], cross_cov
            )
            centered = values[np.ix_(row_mask, ~missing_cols)] - mean[~missing_cols]
            completed[np.ix_(row_mask, missing_cols)] = (
                mean[missing_cols] + centered @ slopes
            )
            residual_cov = (
                covariance[np.ix_(missing_cols, missing_cols)] - cross_cov.T @ slopes
            )
            cov_correction[np.ix_(missing_cols, missing_cols)] += (
                residual_cov * row_mask.mean()
            )
        mean = completed.mean(axis=0)
        covariance = np.cov(completed.T, ddof=0) + cov_correction

    imputed = results(estimates.joint_normal_fill, data_dir).to_pandas()
    indices = feed.index.get_indexer(imputed.reading_no), feed.columns.get_indexer(
        imputed.measure
    )
    assert len(imputed) == is_missing.sum() and is_missing[indices].all()
    assert (imputed.known_measures == (~is_missing).sum(axis=1)[indices[0]]).all()
    assert (
        abs(imputed.estimate - completed[indices])
        < 1e-4 * np.sqrt(np.diag(covariance))[indices[1]]
    ).all()


def test_joint_fit_excludes_zero_variance_measures(spark, tmp_path):
    readings = [{"steps": n, "distance": 2.0 * n, "bpm": 60.0} for n in range(10)] + [
        {"steps": 4}
    ]
    imputed_df = estimates.joint_normal_fill(
        spark, write_synthetic_feed(tmp_path, readings)
    )
    assert dict(
        imputed_df.filter("reading_no = 10").select("measure", "estimate").collect()
    ) == {
        **{"temperature": 0.0, "calories": 0.0, "bpm": 60.0},
        "distance": pytest.approx(8.0),
    }


def test_anomaly_scores_are_squared_mahalanobis_distances(results, data_dir):
    complete_cases = table(CAPPED_FEED, data_dir).set_index("reading_no").dropna()
    centered = complete_cases - complete_cases.mean()
    expected = (
        centered.to_numpy() @ np.linalg.inv(complete_cases.cov()) * centered
    ).sum(axis=1)
    scores = results(estimates.multivariate_anomaly_scores, data_dir).to_pandas()
    assert sorted(scores.reading_no) == sorted(expected.index)
    np.testing.assert_allclose(scores.score, expected[scores.reading_no], rtol=1e-7)
    assert (scores.flagged == (scores.score > 20.515)).all()


def test_anomaly_scores_are_null_for_collinear_measures(spark, tmp_path):
    readings = [
        {
            "temperature": n % 3,
            "calories": n % 5,
            "bpm": n % 7,
            "steps": n,
            "distance": n * 0.7,
        }
        for n in range(40)
    ]
    scores = rows(
        estimates.multivariate_anomaly_scores(
            spark, write_synthetic_feed(tmp_path, readings)
        )
    )
    assert [(row["score"], row["flagged"]) for row in scores] == [(None, None)] * 40


def test_forecasts_use_smoothing_factor_with_lowest_error(results, data_dir):
    daily_sql = f"""(SELECT id, time::DATE AS date, sum(steps) AS steps FROM {DEDUPLICATED_STORE}
        WHERE steps IS NOT NULL GROUP BY 1, 2) ORDER BY date"""
    expected = []
    for wearer, days in table(daily_sql, data_dir).groupby("id"):
        fits = []
        for alpha_tenths in range(1, 10):
            level, sse = days.steps.iloc[0], 0.0
            for steps in days.steps:
                error = steps - level
                level = level + alpha_tenths / 10 * error
                sse = sse + error**2
            fits.append((sse, alpha_tenths / 10, level))
        sse, alpha, level = next(
            fit for fit in fits if fit[0] <= min(fits)[0] * (1 + 1e-9)
        )
        if len(days) >= 3:
            forecast = {
                "forecast_date": days.date.max() + timedelta(1),
                "forecast_steps": level,
            }
            fit_stats = {"alpha": alpha, "rmse": (sse / (len(days) - 1)) ** 0.5}
            expected.append({"id": wearer, "days": len(days), **fit_stats, **forecast})
    assert_same_rows(
        results(estimates.forecast_daily_steps, data_dir).to_pylist(), expected
    )


def test_activity_clusters_are_compact_and_assign_nearest_centroid(results, data_dir):
    readings = table(
        f"(SELECT id, {WHOLE_HOUR} AS slot, steps FROM {FEED})", data_dir
    ).dropna()
    means = readings[readings.steps >= 0].pivot_table(
        "steps", "id", "slot", fill_value=0.0
    )
    profiles = means.div(means.sum(axis=1), axis=0).dropna()

    actual = results(estimates.cluster_activity_rhythms, data_dir).to_pandas()
    actual = actual.set_index("id").sort_index()
    centroids = profiles.groupby(actual.cluster_no).mean()
    sq_distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(actual.index) == list(profiles.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
    ]
    assert (actual.peak_hour == profiles.idxmax(axis=1)).all()
    assert (sq_distances.argmin(axis=1) == actual.cluster_no).all()
    np.testing.assert_allclose(actual.sq_distance, sq_distances.min(axis=1), atol=1e-12)
    assert (
        actual.sq_distance.sum()
        < 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(("rhythms", "copies"), [(1, 0), (1, 50), (4, 50)])
def test_up_to_k_distinct_activity_profiles_get_separate_clusters(
    spark, tmp_path, rhythms, copies
):
    hours = [0] * copies + list(range(rhythms))
    readings = [
        {"id": f"w{n}", "hour": float(hour), "steps": 9} for n, hour in enumerate(hours)
    ]
    actual = rows(
        estimates.cluster_activity_rhythms(
            spark, write_synthetic_feed(tmp_path, readings)
        )
    )
    assert len({row["cluster_no"] for row in actual}) == rhythms
    assert {row["sq_distance"] for row in actual} == {0.0}


def test_bmi_classifier_beats_majority_baseline_without_label_leakage(
    spark, results, larger_dir
):
    predictions = results(estimates.classify_wearer_bmi, larger_dir).to_pandas()
    labelled = predictions.dropna(subset="known_bmi")
    baseline_accuracy = labelled.known_bmi.value_counts(normalize=True).max()
    assert (
        labelled.predicted_bmi == labelled.known_bmi
    ).mean() > baseline_accuracy + 0.1
    assert (
        predictions.predicted_bmi.isin(bmi.BANDS).all()
        and predictions.confidence.between(0, 1).all()
    )

    wearer = labelled[labelled.known_bmi != "<19"].iloc[0]
    relabelled_bmi = when(col("id") == wearer.id, "<19").otherwise(col("bmi"))
    new_predictions_df = bmi.predict_bands(
        read_feed(spark, larger_dir).withColumn("bmi", relabelled_bmi)
    )
    [row] = rows(new_predictions_df.filter(col("id") == wearer.id))
    assert (row["known_bmi"], row["predicted_bmi"]) == ("<19", wearer.predicted_bmi)
    assert row["confidence"] == pytest.approx(wearer.confidence)


def test_bmi_prediction_requires_another_labelled_wearer(spark, tmp_path):
    readings = [{"id": "a", "bmi": band} for band in (">=30", "19-21", "nan", "nan")]
    readings.append({"id": "b"})
    predictions_df = estimates.classify_wearer_bmi(
        spark, write_synthetic_feed(tmp_path, readings)
    )
    assert set(map(tuple, predictions_df.collect())) == {
        ("a", "19-21", None, None),
        ("b", None, "19-21", 1),
    }


def test_heart_rate_model_beats_mean_baseline_on_holdout_week(
    spark, larger_dir, tmp_path
):
    predictions = (
        estimates.predict_missing_bpm(spark, larger_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    [metrics] = read_parquet_rows(tmp_path / "errors")
    assert metrics["model_mae"] == pytest.approx(
        (test.bpm - test.bpm_estimate).abs().mean()
    )
    assert metrics["mean_mae"] == pytest.approx(
        (test.bpm - train.bpm.mean()).abs().mean()
    )
    assert metrics["model_mae"] < 0.85 * metrics["mean_mae"]


def test_held_out_heart_rates_do_not_affect_estimates(spark, awkward_dir):
    feed_df = read_feed(spark, awkward_dir)
    shift = when(col("date") >= date_at_offset(2), 40).otherwise(0)
    baseline, shifted = (
        regression.estimate_bpm(df, test_days=2)
        .sort("reading_no")
        .toArrow()
        .to_pandas()
        for df in (feed_df, feed_df.withColumn("bpm", col("bpm") + shift))
    )
    assert (
        set(baseline.role) == {"train", "test", "fill"}
        and np.isfinite(baseline.bpm_estimate).all()
    )
    np.testing.assert_allclose(baseline.bpm_estimate, shifted.bpm_estimate)
