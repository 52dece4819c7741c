"""DuckDB reference SQL for the queries in ``product``."""

from __future__ import annotations

from feedgauge.queries.shared_sql import CTR, LIKES, VIEWS, WITH_LOGS

_BEFORE_REPORT = "time < '2023-02-22 10:59'"

_FEED_KPIS = f"""
    SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
           {CTR} AS ctr, likes / dau AS likes_per_user, views / dau AS views_per_user
    FROM feed GROUP BY event_date"""

_MESSAGE_KPIS = """
    SELECT event_date, count(DISTINCT user_id) AS dau, count(*) AS messages,
           count(*) / dau AS messages_per_user
    FROM messages GROUP BY event_date"""

_KPI_SERIES = f"""
series AS (
    SELECT 'feed' AS service, event_date,
           unnest(['dau', 'views', 'likes', 'ctr', 'likes_per_user', 'views_per_user']) AS metric,
           unnest([dau, views, likes, ctr, likes_per_user, views_per_user]) AS value
    FROM ({_FEED_KPIS})
    UNION ALL
    SELECT 'message', event_date, unnest(['dau', 'messages', 'messages_per_user']),
           unnest([dau, messages, messages_per_user])
    FROM ({_MESSAGE_KPIS}))"""

_SERVICE_DAYS = """
visits AS (SELECT service, event_date, user_id FROM acts
           UNION SELECT 'app', event_date, user_id FROM acts)"""

_DEMOGRAPHICS = f"""
people AS (
    SELECT *, if(gender = 0, 'female', 'male') AS gender_label,
           CASE WHEN age <= 18 THEN (min(age::BIGINT) OVER () - 1) || '-18'
                WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '25-35' WHEN age <= 50 THEN '35-50'
                WHEN age > 50 THEN '50-' || max(age) OVER () END AS age_group
    FROM (SELECT DISTINCT user_id, age, gender, os, source FROM feed WHERE {_BEFORE_REPORT}))"""


def _build_retention_sql(table: str) -> str:
    return f"""{WITH_LOGS},
    visits AS (SELECT DISTINCT user_id, week_start AS date_visit FROM {table} WHERE {_BEFORE_REPORT}),
    starts AS (SELECT user_id, min(date_visit) AS date_start FROM visits GROUP BY ALL)
    SELECT date_start, date_visit,
           (rank() OVER (PARTITION BY date_start ORDER BY date_visit) - 1)::INT AS period_index,
           ((date_visit - date_start) // 7)::INT AS week_offset, count(*) AS users,
           count(*) / any_value(size) AS retention
    FROM visits JOIN starts USING (user_id)
    JOIN (SELECT date_start, count(*) AS size FROM starts GROUP BY ALL) USING (date_start)
    GROUP BY date_start, date_visit"""


FEED_DAILY_KPIS = WITH_LOGS + _FEED_KPIS

MESSAGE_DAILY_KPIS = WITH_LOGS + _MESSAGE_KPIS

APP_KPI_SERIES = f"""{WITH_LOGS}, {_KPI_SERIES}
SELECT service, event_date, metric, strftime(event_date, '%d-%m') AS label, value
FROM series WHERE event_date BETWEEN '2023-01-22' AND '2023-02-21'"""

KPI_PERIOD_CHANGES = f"""{WITH_LOGS}, {_KPI_SERIES}
SELECT now.*, day.value AS day_before, week.value AS week_before,
       now.value / nullif(day.value, 0) AS day_ratio,
       now.value / nullif(week.value, 0) AS week_ratio
FROM series AS now
LEFT JOIN series AS day
  ON (day.service, day.metric, day.event_date + 1) = (now.service, now.metric, now.event_date)
LEFT JOIN series AS week
  ON (week.service, week.metric, week.event_date + 7) = (now.service, now.metric, now.event_date)
WHERE now.metric NOT LIKE '%per_user'"""

LIFETIME_FEED_KPIS = f"""{WITH_LOGS},
firsts AS (SELECT min(event_date) AS first_date FROM feed GROUP BY user_id)
SELECT event_date, dau,
       (SELECT count(*) FROM firsts WHERE first_date = event_date) AS new_users, views, likes, ctr,
       (SELECT count(*) FROM firsts WHERE first_date <= event_date) AS total_users,
       (sum(views) OVER so_far)::BIGINT AS total_views,
       (sum(likes) OVER so_far)::BIGINT AS total_likes,
       total_likes / nullif(total_views, 0) AS total_ctr
FROM ({_FEED_KPIS}) WINDOW so_far AS (ORDER BY event_date)"""

TODAY_FEED_ACTIVITY = f"""{WITH_LOGS},
today AS (SELECT * FROM feed WHERE time >= '2023-02-22' AND time < '2023-02-22 12:00')
SELECT *, (SELECT count(DISTINCT user_id) FROM today WHERE today.slot_start <= slots.slot_start)
           AS users_so_far
FROM (SELECT slot_start, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
             {CTR} AS ctr
      FROM today GROUP BY ALL) AS slots"""

DAILY_AUDIENCE = f"""{WITH_LOGS}
SELECT event_date, in_feed + sent - app_users AS both_users, app_users - sent AS feed_only_users,
       app_users - in_feed AS message_only_users, app_users
FROM (SELECT event_date, count(DISTINCT user_id) AS app_users,
             count(DISTINCT user_id) FILTER (service = 'feed') AS in_feed,
             count(DISTINCT user_id) FILTER (service = 'message') AS sent
      FROM acts GROUP BY ALL)"""

SERVICE_OVERLAP = f"""{WITH_LOGS},
readers AS (SELECT user_id FROM feed), senders AS (SELECT user_id FROM messages),
sizes AS (
    SELECT 'both' AS segment, count(*) AS users FROM (FROM readers INTERSECT FROM senders)
    UNION ALL SELECT 'feed_only', count(*) FROM (FROM readers EXCEPT FROM senders)
    UNION ALL SELECT 'message_only', count(*) FROM (FROM senders EXCEPT FROM readers)
    UNION ALL SELECT 'recipient_only', count(receiver_id)
              FROM (SELECT receiver_id FROM messages EXCEPT SELECT user_id FROM acts))
SELECT *, users / nullif(sum(users) OVER (), 0) AS share FROM sizes"""

ROLLING_AND_LIFETIME_USERS = f"""{WITH_LOGS}, {_SERVICE_DAYS}
SELECT days.service, days.event_date,
       count(DISTINCT user_id) FILTER (visits.event_date = days.event_date) AS dau,
       count(DISTINCT user_id) FILTER (visits.event_date > days.event_date - 7) AS wau,
       count(DISTINCT user_id) FILTER (visits.event_date > days.event_date - 30) AS mau,
       count(DISTINCT user_id) AS total_users
FROM (SELECT DISTINCT service, event_date FROM visits) AS days
JOIN visits ON visits.service = days.service AND visits.event_date <= days.event_date
GROUP BY ALL"""

ROLLING_ACTIVE_USERS = f"""
SELECT * EXCLUDE (total_users), dau / mau AS stickiness FROM ({ROLLING_AND_LIFETIME_USERS})"""

WEEKLY_USER_ROW_COUNTS = f"""{WITH_LOGS}
SELECT service, week_start, user_id, count(*) AS user_rows,
       (sum(count(*)) OVER (PARTITION BY service, week_start))::BIGINT AS total_rows
FROM acts GROUP BY service, week_start, user_id"""

FEED_KPI_SLICES = f"""{WITH_LOGS}
SELECT event_date,
       ['gender+os+source', 'gender+os', 'gender+source', 'gender', 'os+source', 'os', 'source',
        'all'][grouping(gender, os, source) + 1] AS sliced_by,
       gender, os, source, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
       {CTR} AS ctr
FROM feed GROUP BY event_date, CUBE (gender, os, source)"""

TOP_POSTS = f"""{WITH_LOGS}
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id))::INT
           AS place, * EXCLUDE (event_date)
FROM (SELECT event_date, post_id, {VIEWS} AS views, {LIKES} AS likes,
             count(DISTINCT user_id) FILTER (action = 'view') AS viewers, {CTR} AS ctr
      FROM feed WHERE post_id IS NOT NULL GROUP BY ALL)
WHERE views > 0 QUALIFY place <= 10"""

FEED_SESSIONS = f"""{WITH_LOGS},
starts AS (
    SELECT user_id, time AS session_start FROM (SELECT DISTINCT user_id, time FROM feed)
    QUALIFY coalesce(time > lag(time) OVER (PARTITION BY user_id ORDER BY time)
                            + INTERVAL 30 MINUTE, true))
SELECT feed.user_id, session_start, max(time) AS session_end, count(*) AS actions,
       {VIEWS} AS views, {LIKES} AS likes
FROM feed ASOF JOIN starts ON feed.user_id = starts.user_id AND time >= session_start
GROUP BY ALL"""

FEED_RETENTION = (
    f"SELECT * FROM ({_build_retention_sql('feed')}) WHERE date_start >= '2022-12-14'"
)

MESSAGE_RETENTION = _build_retention_sql("messages")

_MATRIX_WEEKS = (
    "2022_12_19 2022_12_26 2023_01_02 2023_01_09 2023_01_16"
    " 2023_01_23 2023_01_30 2023_02_06 2023_02_13 2023_02_20"
).split()

RETENTION_MATRIX = f"""
SELECT date_start, max(users) FILTER (week_offset = 0) AS cohort_size,
       {", ".join(f"max(retention) FILTER (strftime(date_visit, '%Y_%m_%d') = '{week}') AS w_{week}"
                  for week in _MATRIX_WEEKS)}
FROM ({FEED_RETENTION}) GROUP BY ALL"""

RETENTION_BY_SOURCE = f"""{WITH_LOGS},
firsts AS (
    SELECT user_id, event_date AS first_date, source FROM feed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1),
members AS (SELECT *, count(*) OVER (PARTITION BY first_date, source) AS cohort_size FROM firsts)
SELECT first_date, members.source, (event_date - first_date)::INT AS day_offset,
       count(DISTINCT user_id) AS users, cohort_size, users / cohort_size AS retention
FROM feed JOIN members USING (user_id) GROUP BY 1, 2, 3, cohort_size"""

AUDIENCE_FLOW = f"""{WITH_LOGS},
visits AS (SELECT DISTINCT user_id, week_start FROM feed WHERE {_BEFORE_REPORT})
SELECT this_week, this_week - 7 AS previous_week,
       CASE WHEN was_active IS NULL THEN 'new' WHEN is_active THEN 'retained' ELSE 'gone' END
           AS status,
       sum(if(is_active, 1, -1))::BIGINT AS num_users
FROM (SELECT user_id, week_start AS this_week, true AS is_active FROM visits)
FULL JOIN (SELECT user_id, week_start + 7 AS this_week, true AS was_active FROM visits)
USING (user_id, this_week)
WHERE this_week <= '2023-02-20' GROUP BY ALL"""

GROWTH_ACCOUNTING = f"""{WITH_LOGS},
users AS (SELECT list(DISTINCT week_start) AS weeks FROM acts GROUP BY user_id),
calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start FROM acts),
states AS (
    SELECT week_start, list_contains(weeks, week_start) AS is_active,
           list_contains(weeks, week_start - 7) AS was_active,
           list_min(weeks) = week_start AS is_first
    FROM calendar JOIN users ON list_min(weeks) <= week_start)
SELECT week_start, count(*) FILTER (is_active) AS active_users,
       count(*) FILTER (is_first) AS first_time_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS returned_users,
       count(*) FILTER (was_active AND NOT is_active) AS gone_users,
       (first_time_users + returned_users) / nullif(gone_users, 0) AS quick_ratio
FROM states GROUP BY week_start"""

USER_ACTIVE_WEEKS = f"""{WITH_LOGS},
users AS (SELECT user_id, list_sort(list(DISTINCT week_start)) AS weeks FROM feed GROUP BY ALL),
edges AS (
    SELECT *, list_filter(weeks, lambda week: NOT list_contains(weeks, week - 7)) AS starts,
           list_filter(weeks, lambda week: NOT list_contains(weeks, week + 7)) AS ends
    FROM users)
SELECT user_id, weeks AS weeks_visited,
       list_max(list_transform(ends, lambda week, i: (week - starts[i]) // 7 + 1))::INT
           AS longest_streak,
       (len(starts) - 1)::INT AS comebacks,
       list_contains(weeks, (SELECT max(week_start) FROM feed)) AS active_in_last_week
FROM edges"""

USER_DEMOGRAPHICS = f"{WITH_LOGS}, {_DEMOGRAPHICS} SELECT * FROM people"

DEMOGRAPHIC_CROSS_COUNTS = f"""{WITH_LOGS}, {_DEMOGRAPHICS}
SELECT *, count(*) AS users
FROM (SELECT 'age_gender' AS chart, age_group AS category, gender_label AS series FROM people
      UNION ALL SELECT 'os_source', os, source FROM people)
WHERE category IS NOT NULL AND series IS NOT NULL GROUP BY ALL"""

USER_SLICES = f"""{WITH_LOGS}, {_DEMOGRAPHICS}
SELECT *, count(*) AS users
FROM (SELECT 'gender' AS dimension, gender_label AS slice FROM people
      UNION ALL SELECT 'os', os FROM people UNION ALL SELECT 'age_group', age_group FROM people)
WHERE slice IS NOT NULL GROUP BY ALL"""

MESSAGE_CONNECTED_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT user_id AS a, receiver_id AS b FROM message_actions
    INTERSECT SELECT receiver_id, user_id FROM message_actions),
everyone AS (
    SELECT user_id FROM message_actions
    UNION SELECT receiver_id FROM message_actions WHERE receiver_id IS NOT NULL),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM everyone WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT origin, b FROM reached JOIN links ON a = user_id)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM (SELECT user_id, min(origin) AS circle_id FROM reached GROUP BY ALL)"""

_PAGERANK_ITERATIONS = ", ".join(
    f"""scores_{step + 1} AS MATERIALIZED (
    SELECT users.*, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE contacts_out = 0) / n) AS score
    FROM users LEFT JOIN (
        SELECT receiver_id, sum(score / contacts_out) AS inflow
        FROM edges JOIN scores_{step} USING (user_id) GROUP BY ALL) ON receiver_id = user_id)"""
    for step in range(20)
)

INFLUENCE_RANK = f"""
WITH edges AS MATERIALIZED (
    SELECT DISTINCT user_id, receiver_id FROM message_actions WHERE user_id != receiver_id),
users AS MATERIALIZED (
    SELECT user_id, count(*) FILTER (incoming) AS contacts_in,
           count(*) FILTER (NOT incoming) AS contacts_out, count(*) OVER () AS n
    FROM (SELECT user_id, false AS incoming FROM edges
          UNION ALL SELECT receiver_id, true FROM edges)
    GROUP BY user_id),
scores_0 AS MATERIALIZED (SELECT *, 1 / n AS score FROM users), {_PAGERANK_ITERATIONS}
SELECT * EXCLUDE (n) FROM scores_20"""

VIEW_LIKE_CONVERSION = f"""{WITH_LOGS},
seen AS (SELECT DISTINCT user_id, post_id, time, action, event_date FROM feed
         WHERE post_id IS NOT NULL AND action IN ('view', 'like')),
matched AS (
    SELECT l.user_id, l.post_id, l.time, max(v.time) AS viewed_at
    FROM seen l LEFT JOIN seen v
      ON v.user_id = l.user_id AND v.post_id = l.post_id AND v.action = 'view' AND v.time <= l.time
    WHERE l.action = 'like' GROUP BY ALL),
outcomes AS (
    SELECT user_id, post_id, time, 'like' AS action, viewed_at IS NULL AS orphan FROM matched
    UNION ALL BY NAME
    SELECT user_id, post_id, viewed_at AS time, 'view' AS action,
           (epoch_us(min(matched.time)) - epoch_us(viewed_at)) / 1e6 AS wait
    FROM matched GROUP BY user_id, post_id, viewed_at)
SELECT event_date, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (orphan) AS orphan_likes,
       count(wait) AS liked_views, liked_views / nullif(views, 0) AS conversion,
       quantile_cont(wait, 0.5) AS median_seconds
FROM seen LEFT JOIN outcomes USING (user_id, post_id, time, action) GROUP BY event_date"""
