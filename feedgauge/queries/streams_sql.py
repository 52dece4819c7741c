"""DuckDB reference SQL for the queries in ``streams`` that have no batch equivalent."""

from __future__ import annotations

from feedgauge.queries.monitoring_sql import iqr_fences_sql, metric_rows_sql
from feedgauge.queries.shared_sql import CTR, LIKES, VIEWS, WITH_LOGS

DAILY_KPIS = f"""{WITH_LOGS}
SELECT event_date, count(DISTINCT user_id) FILTER (service = 'feed') AS feed_dau,
       {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr,
       count(DISTINCT user_id) FILTER (service = 'message') AS message_dau,
       count(*) FILTER (service = 'message') AS messages,
       count(*) FILTER (service = 'message') / nullif(message_dau, 0) AS messages_per_user
FROM acts GROUP BY event_date"""

DAILY_USERS_PER_OS = f"""{WITH_LOGS}
SELECT event_date, os, count(*) AS actions, count(DISTINCT user_id) AS users
FROM feed GROUP BY ALL"""

SHARED_AUDIENCE = f"""{WITH_LOGS}
SELECT event_date, user_id FROM feed INTERSECT SELECT event_date, user_id FROM messages"""

_SLOT_METRICS = f"""
SELECT service, os, slot_start, count(DISTINCT user_id) AS users,
       if(service = 'feed', {LIKES}, NULL) AS likes, if(service = 'feed', {VIEWS}, NULL) AS views,
       {CTR} AS ctr, if(service = 'message', count(*), NULL) AS messages"""

CLOSED_SLOTS = f"""{WITH_LOGS} {_SLOT_METRICS}
FROM acts WHERE loaded_at <= slot_start + INTERVAL 30 MINUTE GROUP BY service, os, slot_start"""

WATERMARKED_SLOTS = f"""{WITH_LOGS},
delivered AS (SELECT *, date_trunc('week', loaded_at) AS delivery FROM acts),
watermarks AS (
    SELECT service, delivery, max(mark) OVER (PARTITION BY service) AS final_mark,
           max(mark) OVER (PARTITION BY service ORDER BY delivery
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM (SELECT service, delivery, max(time) - INTERVAL 15 MINUTE AS mark
          FROM delivered GROUP BY ALL))
{_SLOT_METRICS}
FROM delivered JOIN watermarks USING (service, delivery)
WHERE slot_start + INTERVAL 15 MINUTE <= final_mark
  AND (slot_start + INTERVAL 15 MINUTE <= mark_before) IS NOT TRUE
GROUP BY service, os, slot_start"""

LIVE_ALERTS = f"""{WITH_LOGS},
visible AS (
    SELECT * FROM (SELECT *, slot_start + to_days(unnest(range(15))) AS checked FROM acts)
    WHERE loaded_at <= checked + INTERVAL 15 MINUTE)
SELECT service, os, checked AS slot_start, metric, value, lower_fence, upper_fence
FROM (SELECT service, os, checked, metric,
             round(max(value) FILTER (slot_start = checked), 9) AS value,
             {iqr_fences_sql("if(slot_start < checked, value, NULL)")}
      FROM ({metric_rows_sql("visible", "os, checked, slot_start")}) GROUP BY ALL)
WHERE value NOT BETWEEN lower_fence AND upper_fence"""

# Deduplication keeps the first record to arrive; in load order, it has the earliest ``loaded_at``.
DISTINCT_FEED_EVENTS = f"""{WITH_LOGS}
SELECT user_id, post_id, time, action, gender, age, os, source, city, exp_group, event_date,
       min(loaded_at) AS loaded_at
FROM feed GROUP BY ALL"""
