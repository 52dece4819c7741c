"""Queries that fit models. Predictive models also write an evaluation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments.units import experiment_units
from feedgauge.models.ctr_camps import assign_mixture_components
from feedgauge.models.ctr_prior import fit_ctr_prior
from feedgauge.plans import model_reports
from feedgauge.queries import inputs
from feedgauge.queries.inputs import AB_WEEK, MAIN_PAIR

# The latest weeks whose outcomes are fully observed in the logs.
CHURN_WEEK_START = "2023-02-06"
FORECAST_WEEK_START = "2023-02-15"


def ctr_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a beta prior for true user CTR in each arm of the A/B week."""
    return fit_ctr_prior(experiment_units(inputs.feed(spark, data_dir), AB_WEEK))


def ctr_two_camps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users in the main pair's treatment arm to a low-CTR or high-CTR mixture component."""
    _, treatment = MAIN_PAIR
    return assign_mixture_components(
        experiment_units(inputs.feed(spark, data_dir), AB_WEEK, [treatment])
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual next-week churn for one week's active feed users."""
    logs = inputs.read_logs(spark, data_dir)
    folder = inputs.create_report_folder(spark, "churn")
    return model_reports.write_churn_report(*logs, CHURN_WEEK_START, folder)[
        "predictions"
    ]


def slot_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a week of actual and forecast feed views per 15-minute slot, with a 14-day mean baseline."""
    feed_df = inputs.feed(spark, data_dir)
    folder = inputs.create_report_folder(spark, "forecast")
    return model_reports.write_forecast_report(feed_df, FORECAST_WEEK_START, folder)[
        "predictions"
    ]


def treatment_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the new ranker's CTR uplift for each user in the main pair."""
    feed_df = inputs.feed(spark, data_dir)
    folder = inputs.create_report_folder(spark, "uplift")
    return model_reports.write_uplift_report(feed_df, *MAIN_PAIR, AB_WEEK, folder)[
        "predictions"
    ]


def user_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's usage features and assignment to one of five behaviour segments."""
    logs = inputs.read_logs(spark, data_dir)
    folder = inputs.create_report_folder(spark, "segments")
    return model_reports.write_segment_report(*logs, folder)["predictions"]
