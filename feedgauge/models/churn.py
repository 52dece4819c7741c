"""Next-week churn prediction for feed users, using logistic regression on activity features.

The logs are aggregated to one row per user and week, so the number of weeks bounds the size of
every per-user window. A week's features use only that week and earlier ones.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.significance import mann_whitney_test
from feedgauge.functions.measures import IS_FEED, IS_MESSAGE
from feedgauge.functions.periods import (
    DAY,
    WEEK,
    Moment,
    filter_before,
    to_event_date,
    utc_date,
)
from feedgauge.operators.events import union_service_logs
from feedgauge.runtime import materialize

# Weekly exponential decay applied to a user's earlier active days.
_DECAY_FACTOR = 0.8

_FEATURES = {
    "active_days": "feed_days",
    "log_active_days": "ln(feed_days)",
    "days_since_visit": "bit_count((feed_mask & -feed_mask) - 1)",
    "log_actions": "ln(actions)",
    "log_days_week_before": "log1p(days_week_before)",
    "log_days_earlier": "log1p(feed_days_earlier)",
    "is_new": "int(is_new)",
    "log_message_days": "log1p(message_days)",
    "log_message_days_earlier": "log1p(message_days_earlier)",
    "from_ads": "int(from_ads)",
}

# L2 regularization strength, in pseudo-examples. Its effect shrinks as the training set grows.
_PRIOR_EXAMPLES = 10


def predict_churn(
    feed: DataFrame, messages: DataFrame, week_start: Moment
) -> DataFrame:
    """Return ``p_gone`` and the actual outcome per feed user in the seven days from ``week_start``.

    To avoid leakage, the model trains only on earlier weeks, each labelled by the week that
    followed it. Rows after the target week are used only for its ``gone`` label.
    """
    examples = materialize(build_weekly_examples(feed, messages, week_start))
    probability_sql = _fit(examples.filter("week < 0"))
    return examples.filter("week = 0").selectExpr(
        "user_id", "active_days", "gone", f"round({probability_sql}, 9) AS p_gone"
    )


def build_weekly_examples(
    feed: DataFrame, messages: DataFrame, week_start: Moment
) -> DataFrame:
    """Build features and ``gone`` per user and ``week`` with feed activity; the target week is 0."""
    user_window = "PARTITION BY user_id ORDER BY week"

    def decayed_sum_sql(column: str, lag_weeks: int) -> str:
        frame = (
            f"{user_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_weeks} PRECEDING"
        )
        weight = f"pow({_DECAY_FACTOR}, -week)"
        return f"coalesce(try_divide(sum({column} * {weight}) OVER ({frame}), {weight}), 0)"

    prev_week_window = f"{user_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    histories = _aggregate_weekly_activity(feed, messages, week_start).selectExpr(
        "*",
        f"NOT lead(if(actions > 0, week, NULL)) OVER ({user_window}) <=> week + 1 AS gone",
        f"coalesce(sum(feed_days) OVER ({prev_week_window}), 0) AS days_week_before",
        f"{decayed_sum_sql('feed_days', 2)} AS feed_days_earlier",
        f"{decayed_sum_sql('message_days', 1)} AS message_days_earlier",
        f"sum(actions) OVER ({user_window}) = actions AS is_new",
        f"bool_or(saw_ads) OVER ({user_window}) AS from_ads",
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    active_weeks = histories.filter("actions > 0 AND week <= 0")
    return active_weeks.selectExpr("user_id", "week", "gone", *feature_exprs)


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Compare the model with two naive baselines by ROC AUC and mean squared error."""
    scores = predictions.selectExpr(
        "gone",
        "p_gone AS model",
        "double(-active_days) AS fewest_active_days",
        "0D AS constant",
    ).unpivot("gone", None, "predictor", "value")
    auc_scores = mann_whitney_test(scores, ["predictor"], "gone").selectExpr(
        "predictor",
        "n_a AS gone_users",
        "n_b AS staying_users",
        "try_divide(u_a, u_a + u_b) AS auc",
    )
    errors = predictions.selectExpr(
        "avg(pow(p_gone - int(gone), 2)) AS model", "var_pop(int(gone)) AS constant"
    ).unpivot([], None, "predictor", "mean_squared_error")
    return auc_scores.join(errors, "predictor", "left")


def _fit(training: DataFrame) -> str:
    """Fit the model and return churn probability as SQL; a constant unless both classes occur."""
    num_examples, num_churned = training.selectExpr(
        "count(*)", "count_if(gone)"
    ).first()
    if num_churned in (0, num_examples):
        return f"{(num_churned + 1) / (num_examples + 2)}D"
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    labelled = assembler.transform(training).selectExpr(
        "features", "double(gone) AS label"
    )
    penalty = _PRIOR_EXAMPLES / num_examples
    model = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, tol=1e-4
    ).fit(labelled)
    terms = (
        f"{weight}D * {name}" for weight, name in zip(model.coefficients, _FEATURES)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def _aggregate_weekly_activity(
    feed: DataFrame, messages: DataFrame, week_start: Moment
) -> DataFrame:
    """Aggregate activity through the week after the target. A mask's lowest bit is the latest day."""
    last_day = utc_date(week_start) + WEEK - DAY
    events = filter_before(union_service_logs(feed, messages), last_day + DAY + WEEK)
    day_bit = "1 << pmod(days_back, 7)"
    return (
        events.withColumn("days_back", F.datediff(F.lit(last_day), to_event_date()))
        .groupBy("user_id", F.expr("-floor(days_back / 7) AS week"))
        .agg(
            F.expr(f"bit_or(if({IS_FEED}, {day_bit}, 0)) AS feed_mask"),
            F.expr(
                f"bit_count(bit_or(if({IS_MESSAGE}, {day_bit}, 0))) AS message_days"
            ),
            F.expr(f"count_if({IS_FEED}) AS actions"),
            F.expr("bool_or(source <=> 'ads') AS saw_ads"),
        )
        .withColumn("feed_days", F.bit_count("feed_mask"))
    )
