"""DuckDB SQL fragments shared by the reference queries.

The reference SQL favors easily verified correctness over performance, so it uses the self-joins,
correlated subqueries and unpartitioned windows that the Spark code has to avoid.
"""

from __future__ import annotations

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"


def _build_utc_log_sql(table: str) -> str:
    return f"""
    SELECT *, time::DATE AS event_date, date_trunc('week', time)::DATE AS week_start,
           time_bucket(INTERVAL 15 MINUTE, time) AS slot_start
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                            make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM {table})"""


# Leading WITH clause that defines the CTEs ``feed``, ``messages`` and their union, ``acts``.
WITH_LOGS = f"""
WITH RECURSIVE feed AS ({_build_utc_log_sql("feed_actions")}),
messages AS ({_build_utc_log_sql("message_actions")}),
acts AS (SELECT 'feed' AS service, * FROM feed
         UNION ALL BY NAME SELECT 'message' AS service, * FROM messages)"""

DAILY_MESSAGE_ACTIVITY = """
message_activity AS (
    SELECT event_date, user_id,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
           coalesce(messages_received, 0) AS messages_received,
           coalesce(users_received, 0) AS users_received
    FROM (SELECT event_date, user_id, count(receiver_id) AS messages_sent,
                 count(DISTINCT receiver_id) AS users_sent
          FROM messages GROUP BY ALL)
    FULL JOIN (SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
                      count(DISTINCT messages.user_id) AS users_received
               FROM messages WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
    USING (event_date, user_id))"""


def build_upper_tail_sql(log_density: str, lower_bound: str) -> str:
    """Build SQL that integrates a density in ``x`` from ``lower_bound`` to infinity.

    Uses double-exponential quadrature.
    """
    offset = "exp(pi() / 2 * sinh(k / 64))"
    return f"""list_sum(list_transform(range(-290, 291), lambda k:
        list_transform([{lower_bound} + {offset}], lambda x: exp({log_density}))[1]
        * {offset} * pi() / 2 * cosh(k / 64) / 64))"""


def build_normal_tail_sql(z: str) -> str:
    """Build SQL for the standard normal survival function, P(Z >= z)."""
    upper_tail = build_upper_tail_sql("-x * x / 2 - ln(2 * pi()) / 2", f"abs({z})")
    return f"abs((({z}) < 0)::INT - {upper_tail})"


def build_sample_moments_sql(value: str, predicate_a: str, predicate_b: str) -> str:
    """Build SQL aggregate expressions for the size, mean and variance of two samples."""
    return ", ".join(
        f"""count({value}) FILTER ({predicate}) AS n_{suffix},
        avg({value}) FILTER ({predicate}) AS mean_{suffix},
        var_samp({value}) FILTER ({predicate})
            * (max({value}) FILTER ({predicate}) - min({value}) FILTER ({predicate}) > 1e-13)::INT
            AS var_{suffix}"""
        for suffix, predicate in (("a", predicate_a), ("b", predicate_b))
    )


def build_welch_test_sql(moments_query: str) -> str:
    """Build a subquery that adds Welch's t-test results (a minus b) to ``moments_query``.

    ``moments_query`` must select the columns produced by ``build_sample_moments_sql``.
    """
    log_density = """lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2
                     - (df + 1) / 2 * ln(1 + x * x / df)"""
    return f"""(
    SELECT *, mean_a - mean_b AS mean_diff, 2 * beyond AS p_two_sided,
           if(t < 0, beyond, 1 - beyond) AS p_less, if(t < 0, 1 - beyond, beyond) AS p_greater
    FROM (SELECT *, {build_upper_tail_sql(log_density, "abs(t)")} AS beyond
          FROM (SELECT *, nullif(var_a / n_a + var_b / n_b, 0) AS squared_error,
                       (mean_a - mean_b) / sqrt(squared_error) AS t,
                       squared_error ^ 2 / ((var_a / n_a) ^ 2 / (n_a - 1)
                                            + (var_b / n_b) ^ 2 / (n_b - 1)) AS df
                FROM ({moments_query}))))"""
