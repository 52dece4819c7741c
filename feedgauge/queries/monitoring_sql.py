"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from __future__ import annotations

from feedgauge.queries.shared_sql import CTR, LIKES, VIEWS, WITH_LOGS

_CHECKED_SLOT = "TIMESTAMP '2023-02-22 11:45'"
_IN_CHECK_WINDOW = (
    "slot_start::TIME = '11:45' AND event_date BETWEEN '2023-02-08' AND '2023-02-22'"
)


def metric_rows_sql(source: str, keys: str) -> str:
    """Build a query that aggregates ``source`` by service and ``keys``, with one row per metric."""
    return f"""
    SELECT service, {keys},
           unnest(if(service = 'feed', ['users', 'views', 'likes', 'ctr'], ['users', 'messages']))
               AS metric,
           unnest(if(service = 'feed', [count(DISTINCT user_id), {VIEWS}, {LIKES}, {CTR}],
                     [count(DISTINCT user_id), count(*)])) AS value
    FROM {source} GROUP BY service, {keys}"""


def iqr_fences_sql(history_expr: str, coef: str = "1.5") -> str:
    """Build aggregate expressions for the count and rounded IQR fences of ``history_expr``."""
    q1, q3 = (f"quantile_cont({history_expr}, {quantile})" for quantile in (0.25, 0.75))
    return f"""count({history_expr}) AS history_n, round({q1} - {coef} * ({q3} - {q1}), 9) AS lower_fence,
               round({q3} + {coef} * ({q3} - {q1}), 9) AS upper_fence"""


def _with_status(fences_query: str) -> str:
    return f"""
    SELECT *, CASE WHEN value IS NULL THEN 'no_data' WHEN history_n = 0 THEN 'no_history'
                   WHEN value BETWEEN lower_fence AND upper_fence THEN 'ok'
                   ELSE 'alert' END AS status
    FROM ({fences_query})"""


_SLOT_VALUE_CTES = f"""
slot_values AS ({metric_rows_sql("acts", "os, slot_start")}),
compared AS (
    SELECT now.*, past.slot_start AS past_slot, past.value AS past_value
    FROM slot_values AS now
    LEFT JOIN (SELECT *, slot_start + to_days(unnest(range(1, 15))) AS later
               FROM slot_values) AS past
      ON (past.service, past.metric, later) = (now.service, now.metric, now.slot_start)
     AND past.os IS NOT DISTINCT FROM now.os AND past.value IS NOT NULL),
scored AS ({_with_status(f'''
    SELECT service, os, slot_start, metric, round(value, 9) AS value, {iqr_fences_sql("past_value")}
    FROM compared GROUP BY ALL''')})"""

FEED_SLOT_METRICS = f"""{WITH_LOGS}
SELECT os, slot_start, count(DISTINCT user_id) AS users, {LIKES} AS likes, {VIEWS} AS views,
       {CTR} AS ctr
FROM feed GROUP BY ALL"""

MESSAGE_SLOT_METRICS = f"""{WITH_LOGS}
SELECT os, slot_start, count(DISTINCT user_id) AS users, count(*) AS messages
FROM messages GROUP BY ALL"""

NOON_CHECK = WITH_LOGS + _with_status(
    f"""
SELECT service, os, metric, {_CHECKED_SLOT} AS slot_start,
       round(max(value) FILTER (event_date = '2023-02-22'), 9) AS value,
       {iqr_fences_sql("if(event_date < '2023-02-22', value, NULL)")}
FROM ({metric_rows_sql(f"acts WHERE {_IN_CHECK_WINDOW}", "os, event_date")}) GROUP BY ALL"""
)

SCORED_SLOTS = f"{WITH_LOGS}, {_SLOT_VALUE_CTES} SELECT * FROM scored"

ALERTS_WITH_TIME_SERIES = f"""{WITH_LOGS}, {_SLOT_VALUE_CTES}
SELECT * EXCLUDE (history_n) FROM (
    SELECT service, os, slot_start, metric, round(value, 9) AS value, {iqr_fences_sql("past_value")},
           list({{'label': strftime(past_slot, '%d.%m'), 'value': past_value}} ORDER BY past_slot)
           || [{{'label': strftime(slot_start, '%d.%m'), 'value': round(compared.value, 9)}}]
               AS series
    FROM compared GROUP BY service, os, slot_start, metric, compared.value)
WHERE value NOT BETWEEN lower_fence AND upper_fence"""

ALERT_EPISODES = f"""{WITH_LOGS}, {_SLOT_VALUE_CTES},
alerts AS (
    SELECT *, lag(slot_start) OVER w IS DISTINCT FROM slot_start - INTERVAL 15 MINUTE AS opens
    FROM (SELECT *, if(value < lower_fence, 'low', 'high') AS direction
          FROM scored WHERE status = 'alert')
    WINDOW w AS (PARTITION BY service, os, metric, direction ORDER BY slot_start))
SELECT service, os, metric, episode_start, max(slot_start) + INTERVAL 15 MINUTE AS episode_end,
       direction, count(*) AS slots
FROM (SELECT *, max(slot_start) FILTER (opens)
                OVER (PARTITION BY service, os, metric ORDER BY slot_start) AS episode_start
      FROM alerts)
GROUP BY ALL"""

COEFFICIENT_SWEEP = f"""{WITH_LOGS}, {_SLOT_VALUE_CTES},
trials AS (
    SELECT *, unnest([1, 1.5, 2, 3]::DOUBLE[]) AS coef
    FROM (VALUES ('feed', 'users'), ('feed', 'views'), ('feed', 'likes'), ('feed', 'ctr'),
                 ('message', 'users'), ('message', 'messages')) AS metrics(service, metric)),
fenced AS (
    SELECT service, os, slot_start, metric, coef, round(value, 9) AS value,
           {iqr_fences_sql("past_value", "coef")}
    FROM compared JOIN trials USING (service, metric) WHERE past_value IS NOT NULL
    GROUP BY service, os, slot_start, metric, coef, compared.value)
SELECT service, metric, coef, count(value) AS scored,
       count(*) FILTER (value < lower_fence) AS low_alerts,
       count(*) FILTER (value > upper_fence) AS high_alerts,
       (low_alerts + high_alerts) / nullif(count(value), 0) AS alert_rate
FROM trials LEFT JOIN fenced USING (service, metric, coef) GROUP BY service, metric, coef"""

ACTIVITY_GAPS = f"""{WITH_LOGS},
counts AS (SELECT service, os, slot_start, count(*) AS n FROM acts GROUP BY ALL),
gaps AS (
    SELECT service, os, slot_start + INTERVAL 15 MINUTE AS gap_start,
           lead(slot_start) OVER (PARTITION BY service, os ORDER BY slot_start) AS gap_end
    FROM counts QUALIFY gap_end > gap_start)
SELECT gaps.*, date_diff('minute', gap_start, gap_end) // 15 AS slots,
       coalesce(sum(n), 0)::BIGINT AS rows_week_before
FROM gaps LEFT JOIN counts
  ON counts.service = gaps.service AND counts.os IS NOT DISTINCT FROM gaps.os
 AND slot_start + INTERVAL 7 DAY >= gap_start AND slot_start + INTERVAL 7 DAY < gap_end
GROUP BY ALL"""

VIEW_DRILLDOWN = f"""{WITH_LOGS}
SELECT os, dimension, dimension_value, count(*) FILTER (slot_start = {_CHECKED_SLOT}) AS views,
       (count(*) - views) / 14 AS usual_views, views - usual_views AS excess
FROM (SELECT os, slot_start, unnest(['gender', 'source', 'city', 'exp_group']) AS dimension,
             unnest([gender::VARCHAR, source, city, exp_group::VARCHAR]) AS dimension_value
      FROM feed WHERE action = 'view' AND {_IN_CHECK_WINDOW})
GROUP BY os, dimension, dimension_value"""

_STATUS_CTES = ", ".join(f"""{snapshot} AS ({_with_status(f'''
    SELECT os, checked, max(nullif({snapshot}_views, 0)) FILTER (slot_start = checked) AS value,
           {iqr_fences_sql(f"if(slot_start < checked, nullif({snapshot}_views, 0), NULL)")}
    FROM counts GROUP BY ALL''')})""" for snapshot in ("live", "complete"))

LATE_DATA_STATUS_CHANGES = f"""{WITH_LOGS},
counts AS (
    SELECT os, checked, slot_start, count(*) AS complete_views,
           count(*) FILTER (loaded_at <= checked + INTERVAL 15 MINUTE) AS live_views
    FROM (SELECT *, slot_start + to_days(unnest(range(15))) AS checked
          FROM feed WHERE action = 'view')
    GROUP BY ALL), {_STATUS_CTES}
SELECT live.os, live.checked AS slot_start, coalesce(live.value, 0) AS live_views,
       complete.value AS final_views, live.status AS live_status, complete.status AS final_status
FROM live JOIN complete
  ON live.os IS NOT DISTINCT FROM complete.os AND live.checked = complete.checked
WHERE complete.value > 0 AND live.status != complete.status"""
