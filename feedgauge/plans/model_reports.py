"""Jobs that fit a model and write its ``predictions`` and evaluation metrics (``quality``)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from feedgauge.experiments.units import Period
from feedgauge.functions.periods import Moment
from feedgauge.models import churn, forecast, segments, uplift
from feedgauge.operators.events import union_service_logs
from feedgauge.plans.sections import ReportFolder, Sections


def write_churn_report(
    feed: DataFrame, messages: DataFrame, week_start: Moment, folder: ReportFolder
) -> Sections:
    """Predict churn for a week's active users and evaluate on the following holdout week."""
    return _write_model_report(
        folder, churn.predict_churn(feed, messages, week_start), churn.churn_quality
    )


def write_forecast_report(
    feed: DataFrame, first_day: Moment, folder: ReportFolder
) -> Sections:
    """Forecast a week of views and report the forecast and baseline errors."""
    return _write_model_report(
        folder, forecast.forecast_slot_views(feed, first_day), forecast.forecast_errors
    )


def write_uplift_report(
    feed: DataFrame, control: int, treatment: int, period: Period, folder: ReportFolder
) -> Sections:
    """Predict per-user uplift and report observed effects for high and low predicted uplift."""
    predictions = uplift.predict_uplift(feed, control, treatment, period)
    return _write_model_report(
        folder, predictions, partial(uplift.uplift_check, treatment=treatment)
    )


def write_segment_report(
    feed: DataFrame, messages: DataFrame, folder: ReportFolder, num_segments: int = 5
) -> Sections:
    """Cluster users into ``num_segments`` behaviour segments and report their sizes and means."""
    user_segments = segments.segment_users(
        union_service_logs(feed, messages), num_segments
    )
    return _write_model_report(folder, user_segments, segments.segment_summary)


def _write_model_report(
    folder: ReportFolder,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> Sections:
    stored_predictions = folder.write("predictions", predictions)
    return {
        "predictions": stored_predictions,
        "quality": folder.write("quality", evaluate(stored_predictions)),
    }
