"""Test that models match brute-force optima or outperform naive baselines on held-out data."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from feedgauge.functions.periods import DAY, filter_before, utc
from feedgauge.models import churn, ctr_camps, ctr_prior, forecast, segments, uplift
from feedgauge.operators.events import union_service_logs
from feedgauge.queries import experiments_sql, inputs, predictions, predictions_sql
from tests.support import (
    make_feed_row,
    assert_matches_sql,
    assert_rows_equal,
    make_feed_df,
    make_messages_df,
    to_pandas,
    to_records,
    rows,
    run_sql,
    make_units_df,
)

log_gamma = np.vectorize(math.lgamma)


def beta_binomial_log_likelihood(likes, views, alpha, beta):
    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    return np.mean(
        log_beta(likes + alpha, views - likes + beta) - log_beta(alpha, beta)
    )


def assert_best_prior(fit, counts):
    likes, views = np.array(counts, dtype=float).T
    log_likelihood = beta_binomial_log_likelihood(
        likes, views, fit["alpha"], fit["beta"]
    )
    assert fit["n"] == len(likes) and fit["mean_log_likelihood"] == approx(
        log_likelihood, abs=1e-7
    )
    alphas, betas = (
        np.clip(
            [
                *np.geomspace(0.01, 10_000, 13),
                fit[name] * 0.97,
                fit[name],
                fit[name] * 1.03,
            ],
            0.01,
            10_000,
        )
        for name in ("alpha", "beta")
    )
    assert (
        0.01 <= min(fit["alpha"], fit["beta"])
        and max(fit["alpha"], fit["beta"]) <= 10_000
    )
    grid_log_likelihoods = [
        beta_binomial_log_likelihood(likes, views, a, b) for a in alphas for b in betas
    ]
    assert log_likelihood > max(grid_log_likelihoods) - 1e-5


def test_priors_maximize_likelihood_for_logged_arms(spark, datasets):
    units = run_sql(experiments_sql.EXPERIMENT_UNITS, datasets["sample"]).to_pandas()
    units = units[(units.views > 0) & (units.likes <= units.views)]
    fits = to_records(predictions.ctr_prior_fit(spark, datasets["sample"]))
    assert len(fits) == units.exp_group.nunique()
    for fit in fits:
        assert_best_prior(
            fit, units.loc[units.exp_group == fit["exp_group"], ["likes", "views"]]
        )


def test_priors_maximize_likelihood_at_parameter_bounds(spark):
    arms = {
        0: [(0, 50)] * 5,
        1: [(9, 9), (4, 4)],
        2: [(0, 30), (30, 30)],
        3: [(20, 100)] * 20,
        4: [(1, 1)],
        5: [(3, 10), (1, 12), (100, 1_000_000)],
    }
    fits = to_records(
        ctr_prior.fit_ctr_prior(make_units_df(spark, arms | {6: [(3, 2), (0, 0)]}))
    )
    assert len(fits) == len(arms)
    for fit in fits:
        assert_best_prior(fit, arms[fit["exp_group"]])


def mixture_log_terms(likes, views, low_rate, high_rate, high_share):
    low_rate, high_rate, high_share = np.clip(
        [low_rate, high_rate, high_share], 1e-12, 1 - 1e-12
    )
    return np.array(
        [
            math.log(weight)
            + likes * math.log(rate)
            + (views - likes) * math.log1p(-rate)
            for weight, rate in ((1 - high_share, low_rate), (high_share, high_rate))
        ]
    )


def assert_best_mixture(result, *true_rates):
    users = to_pandas(result)
    likes = users.likes.to_numpy()
    views = users.views.to_numpy()
    (fitted_params,) = set(zip(users.low_rate, users.high_rate, users.high_share))
    log_terms = mixture_log_terms(likes, views, *fitted_params)
    assert fitted_params[0] <= fitted_params[1]
    assert users.p_high.to_numpy() == approx(
        np.exp(log_terms[1] - np.logaddexp(*log_terms)), abs=1e-8
    )
    assert ((users.camp == "high") == (users.p_high > 0.5)).all()
    for initial_rates in [*true_rates, *combinations(np.linspace(0.001, 0.999, 9), 2)]:
        em_params = (*initial_rates, 0.5)
        for _ in range(150):
            em_log_terms = mixture_log_terms(likes, views, *em_params)
            posteriors = np.exp(em_log_terms - np.logaddexp(*em_log_terms)) + 1e-300
            em_params = (
                *(posteriors @ likes / (posteriors @ views)),
                posteriors[1].mean(),
            )
        assert (
            np.logaddexp(*log_terms).mean() > np.logaddexp(*em_log_terms).mean() - 1e-4
        )


@pytest.mark.parametrize("dataset", ["large", "odd"])
def test_mixture_maximizes_likelihood_for_treated_users(spark, datasets, dataset):
    assert_best_mixture(predictions.ctr_two_camps(spark, datasets[dataset]))


@pytest.mark.parametrize(
    "counts",
    [
        [(1, 3)],
        [(0, 9)] * 4,
        [(0, 9), (9, 9)],
        [(1, 20)] * 30 + [(12, 20)] * 30 + [(30_000, 100_000)],
    ],
)
def test_mixture_handles_degenerate_arms_and_high_volume_outlier(spark, counts):
    assert_best_mixture(
        ctr_camps.assign_mixture_components(make_units_df(spark, {2: counts}))
    )


@pytest.mark.parametrize(
    ("rates", "views"),
    [((0.002, 0.01), (1000, 3000)), ((0.201, 0.219), (100_000, 100_001))],
)
def test_mixture_separates_components_with_low_or_close_rates(spark, rates, views):
    rng = np.random.default_rng(0)
    views = rng.integers(*views, size=400)
    units = make_units_df(spark, {2: zip(rng.binomial(views, rates * 200), views)})
    assert_best_mixture(ctr_camps.assign_mixture_components(units), rates)


def test_mixture_fits_two_noiseless_components_below_two_percent_ctr(spark):
    units = make_units_df(spark, {2: [(1, 1000), (19, 1000)] * 50})
    assert_best_mixture(ctr_camps.assign_mixture_components(units), (0.001, 0.019))


def test_models_raise_on_non_convergence(spark, datasets, monkeypatch):
    with pytest.raises(RuntimeError, match="converge"):
        ctr_camps.assign_mixture_components(
            make_units_df(spark, {2: [(1, 9), (5, 9)]}), max_passes=1
        )
    monkeypatch.setattr(segments, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="converge"):
        segments.segment_users(inputs.read_events(spark, datasets["odd"]))


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, datasets, dataset):
    result = predictions.user_behaviour_segments(spark, datasets[dataset])
    assert_matches_sql(
        result.drop("segment"), predictions_sql.USAGE_FEATURES, datasets[dataset]
    )
    users = to_pandas(result)
    points = np.log1p(users[list(segments.SEGMENT_FEATURES)].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    rng = np.random.default_rng(0)
    restart_inertias = []
    for _ in range(60):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        restart_inertias.append(compute_inertia(labels))
    assert set(users.segment) == set(range(5))
    assert compute_inertia(users.segment.to_numpy()) <= 1.05 * min(restart_inertias)
    sizes = rows(segments.segment_summary(result), "segment", "users")
    assert sizes == sorted(users.segment.value_counts().items())


@pytest.mark.parametrize("views", [[1, 400, 401, 402, 403, 403], [3, 3, 7], [2]])
def test_each_distinct_point_gets_own_segment_when_k_is_large_enough(spark, views):
    feed = make_feed_df(
        spark,
        [
            make_feed_row(user_id, "2023-01-02")
            for user_id, n in enumerate(views)
            for _ in range(n)
        ],
    )
    actual = set(
        rows(segments.segment_users(union_service_logs(feed)), "views", "segment")
    )
    assert actual == {(n, segment) for segment, n in enumerate(sorted(set(views)))}


@pytest.mark.parametrize("dataset", ["sample", "large"])
def test_churn_model_is_competitive_with_baselines_on_held_out_week(
    spark, datasets, dataset
):
    result = predictions.churn_prediction(spark, datasets[dataset])
    assert_matches_sql(
        result.drop("p_gone"), predictions_sql.CHURN_OUTCOMES, datasets[dataset]
    )
    users = to_pandas(result)
    metrics = {row["predictor"]: row for row in to_records(churn.churn_quality(result))}
    margins = (
        users.p_gone[users.gone].to_numpy()[:, None]
        - users.p_gone[~users.gone].to_numpy()
    )
    assert metrics["model"]["auc"] == approx((np.sign(margins).mean() + 1) / 2)
    assert metrics["model"]["auc"] > metrics["fewest_active_days"]["auc"] - 0.02
    assert (
        metrics["model"]["mean_squared_error"]
        < metrics["constant"]["mean_squared_error"]
    )


def test_churn_predictions_do_not_leak_future_data(spark, datasets):
    logs = inputs.read_logs(spark, datasets["odd"])
    full_result = churn.predict_churn(*logs, "2023-02-06")
    truncated_result = churn.predict_churn(
        *(filter_before(log, "2023-02-13") for log in logs), "2023-02-06"
    )
    assert_rows_equal(full_result.drop("gone"), truncated_result.drop("gone"))


def test_churn_training_includes_oldest_week_with_point_in_time_features(spark):
    visits = [
        make_feed_row(1, "2021-02-08", source="organic"),
        make_feed_row(1, "2021-02-15"),
        make_feed_row(1, "2023-02-06"),
    ]
    logs = make_feed_df(spark, visits), make_messages_df(spark)
    examples = churn.build_weekly_examples(*logs, "2023-02-06")
    assert rows(examples, "week", "gone", "is_new", "from_ads") == [
        (-104, False, 1, 0),
        (-103, True, 0, 1),
        (0, True, 0, 1),
    ]
    all_churned_result = churn.predict_churn(
        make_feed_df(spark, visits[::2]), logs[1], "2023-02-06"
    )
    assert rows(all_churned_result, "p_gone") == [(approx(2 / 3),)]


def test_churn_probability_is_one_half_without_history(spark, datasets):
    messages = inputs.messages(spark, datasets["empty"])
    result = churn.predict_churn(
        make_feed_df(spark, [make_feed_row(1, "2023-02-06")]), messages, "2023-02-06"
    )
    assert rows(result) == [(1, 1, True, 0.5)]


@pytest.mark.parametrize("dataset", ["sample", "large"])
def test_forecast_outperforms_baseline(spark, datasets, dataset):
    result = predictions.slot_views_forecast(spark, datasets[dataset])
    assert_matches_sql(
        result.drop("forecast"), predictions_sql.SLOT_VIEWS, datasets[dataset]
    )
    errors = dict(rows(forecast.forecast_errors(result), "predictor", "rmse"))
    assert errors["forecast"] < errors["baseline"]


def test_forecast_captures_weekly_seasonality_and_ignores_outage_and_future_data(spark):
    days = [
        utc("2023-01-02 12:00") + offset * DAY for offset in range(28) if offset != 24
    ]
    history = [
        make_feed_row(1, day)
        for day in days
        for _ in range(30 if day.weekday() == 5 else 10)
    ]
    future = [make_feed_row(1, "2023-01-30")] * 99
    slots = to_pandas(
        forecast.forecast_slot_views(
            make_feed_df(spark, history + future), "2023-01-30"
        )
    )
    daily_totals = slots.groupby(slots.slot_start.dt.date).forecast.sum().to_numpy()
    assert daily_totals == approx([10, 10, 10, 10, 10, 30, 10])


def test_forecast_uses_oldest_day_of_history(spark):
    recent_rows = [
        make_feed_row(1, utc("2023-01-16 12:00") + offset * DAY) for offset in range(14)
    ]
    feed = make_feed_df(spark, [make_feed_row(1, "2022-01-03 03:00"), *recent_rows])
    slots = dict(
        rows(forecast.forecast_slot_views(feed, "2023-01-30"), "slot_start", "forecast")
    )
    assert slots[utc("2023-01-30 03:00")] > slots[utc("2023-01-30 06:00")] == 0


def test_uplift_identifies_users_with_higher_treatment_effect(spark, datasets):
    result = predictions.treatment_uplift_model(spark, datasets["large"])
    assert_matches_sql(
        result.drop("uplift"), predictions_sql.MAIN_PAIR_CTRS, datasets["large"]
    )
    effects = dict(rows(uplift.uplift_check(result, 2), "predicted", "observed_effect"))
    assert effects["high"] > effects["low"] + 0.03


def test_uplift_prediction_does_not_leak_own_outcome(spark, datasets):
    feed = inputs.feed(spark, datasets["odd"])
    null_profile = dict.fromkeys(("gender", "age", "os", "source", "city"))
    likes = make_feed_df(
        spark, [make_feed_row(5, "2023-01-03", "like", **null_profile)] * 500
    )
    original, perturbed = (
        to_pandas(uplift.predict_uplift(log, 1, 2, inputs.AB_WEEK)).set_index(
            ["user_id", "exp_group"]
        )
        for log in (feed, feed.unionByName(likes))
    )
    assert perturbed.ctr[5, 1] > original.ctr[5, 1]
    assert perturbed.uplift[5, 1] == original.uplift[5, 1]
    assert (
        np.isfinite(perturbed.uplift).all()
        and perturbed.uplift.sum() != original.uplift.sum()
    )


def test_models_handle_empty_logs(spark, datasets):
    for query in (
        predictions.ctr_prior_fit,
        predictions.ctr_two_camps,
        predictions.churn_prediction,
        predictions.treatment_uplift_model,
        predictions.user_behaviour_segments,
    ):
        assert query(spark, datasets["empty"]).isEmpty()
    slots = predictions.slot_views_forecast(spark, datasets["empty"])
    assert rows(slots.groupBy("views", "baseline", "forecast").agg(F.count("*"))) == [
        (0, 0, 0, 672)
    ]
