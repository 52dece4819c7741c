"""DuckDB reference SQL for the queries in ``warehouse``."""

from __future__ import annotations

from feedgauge.queries.shared_sql import DAILY_MESSAGE_ACTIVITY, LIKES, VIEWS, WITH_LOGS

_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
_MEASURE_LIST = ", ".join(_MEASURES)

_ACTIVITY = f"""{DAILY_MESSAGE_ACTIVITY},
activity AS (
    SELECT event_date, user_id, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _MEASURES)}
    FROM (SELECT event_date, user_id, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL)
    FULL JOIN message_activity USING (event_date, user_id))"""

_PROFILES = """
candidates AS (
    SELECT * FROM acts WHERE service = 'feed' OR user_id NOT IN (SELECT user_id FROM feed)),
profiles AS (SELECT DISTINCT user_id, gender, age, os, service AS origin FROM candidates)"""


def _build_cube_sql(source_table: str, measure_type: str = "BIGINT") -> str:
    sum_exprs = ", ".join(
        f"sum({name})::{measure_type} AS {name}" for name in _MEASURES
    )
    return " UNION ALL ".join(
        f"""SELECT event_date, '{dimension}' AS dimension,
                   coalesce({dimension}::VARCHAR, '0') AS dimension_value, {sum_exprs}
            FROM {source_table} GROUP BY ALL""" for dimension in ("gender", "age", "os")
    )


def _build_validated_cast_sql(
    text_expr: str, sql_type: str, pattern: str = "[0-9]+"
) -> str:
    return f"if(regexp_full_match({text_expr}, '{pattern}'), try_cast({text_expr} AS {sql_type}), NULL)"


CUBE_ALL_DAYS = f"""{WITH_LOGS}, {_ACTIVITY},
seen AS (
    SELECT activity.event_date, sighting.*
    FROM activity JOIN (SELECT service, user_id, gender, age, os, min(time) AS time
                        FROM acts GROUP BY ALL) AS sighting
      ON sighting.user_id = activity.user_id AND time < activity.event_date + INTERVAL 36 HOUR),
profiled AS (
    SELECT * FROM activity LEFT JOIN (
        SELECT * FROM seen
        QUALIFY service = min(service) OVER (PARTITION BY event_date, user_id)
    ) USING (event_date, user_id))
{_build_cube_sql("profiled")}"""

CUBE_PREVIOUS_DAY = f"SELECT * FROM ({CUBE_ALL_DAYS}) WHERE event_date = '2023-02-21'"

CUBE_AS_LOADED_BY_NOON = " UNION ALL ".join(
    f"""(
    WITH feed_actions AS (FROM main.feed_actions WHERE epoch_us(loaded_at) < {run_time_us}),
    message_actions AS (FROM main.message_actions WHERE epoch_us(loaded_at) < {run_time_us})
    FROM ({WITH_LOGS}, {_ACTIVITY}, {_PROFILES},
          profiled AS (FROM activity LEFT JOIN profiles USING (user_id) WHERE event_date = '{day}')
          {_build_cube_sql("profiled")}))"""
    for day in ("2023-02-19", "2023-02-20", "2023-02-21")
    for run_time_us in [f"epoch_us(DATE '{day}' + INTERVAL 36 HOUR)"]
)

REFRESHED_CUBE = f"""{WITH_LOGS}, {_ACTIVITY}, {_PROFILES},
stale AS (
    SELECT DISTINCT event_date::VARCHAR AS day FROM acts WHERE loaded_at > '2023-02-20 12:00'),
profiled AS (
    SELECT * REPLACE (event_date::VARCHAR AS event_date)
    FROM activity LEFT JOIN profiles USING (user_id)
    WHERE event_date::VARCHAR IN (SELECT day FROM stale))
SELECT * FROM stored_cube WHERE event_date NOT IN (SELECT day FROM stale)
UNION ALL {_build_cube_sql("profiled", "DOUBLE")}"""

REPAIRED_CUBE = rf"""
WITH valid AS (
    SELECT try_cast(event_date AS DATE) AS event_date, dimension,
           if(dimension = 'os', dimension_value, regexp_replace(dimension_value, '\.0$', ''))
               AS dimension_value,
           {", ".join(f"try_cast({name} AS BIGINT) AS {name}" for name in _MEASURES)}
    FROM stored_cube AS stored
    WHERE try_cast(stored.event_date AS DATE)::VARCHAR = stored.event_date
      AND length(stored.event_date) = 10 AND dimension IN ('gender', 'age', 'os')
      AND list_bool_and(list_transform([{", ".join(f"stored.{name}" for name in _MEASURES)}],
                                       lambda x: x BETWEEN 0 AND 2 ^ 53 AND x = floor(x))))
SELECT *, count(*) OVER same_key AS loads FROM valid
WINDOW same_key AS (PARTITION BY event_date, dimension, dimension_value)
QUALIFY row_number() OVER (same_key ORDER BY [{_MEASURE_LIST}] DESC) = 1"""

CUBE_OVERCOUNT = f"""{WITH_LOGS}, {_PROFILES}
SELECT event_date, if(service = 'feed', action || 's', 'messages_sent') AS measure,
       count(*) AS log_total, sum(held)::BIGINT AS cube_total,
       count(DISTINCT user_id) FILTER (held > 1) AS affected_users,
       sum(held) / count(*) AS inflation
FROM acts JOIN (SELECT user_id, count(*) AS held FROM profiles GROUP BY ALL) USING (user_id)
WHERE action IN ('view', 'like') OR receiver_id IS NOT NULL
GROUP BY ALL"""

LOG_QUALITY = f"""{WITH_LOGS}
SELECT service, event_date, count(*) AS total_rows,
       count(*) - count(*) FILTER (action IN ('view', 'like') OR receiver_id IS NOT NULL)
           AS unusable_rows,
       count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL) AS incomplete_rows,
       count(*) - count(DISTINCT (user_id, post_id, receiver_id, time, action, gender, age, os,
                                  source, city, exp_group)) AS resent_rows,
       count(*) FILTER (loaded_at > time + INTERVAL 15 MINUTE) AS late_rows,
       count(*) FILTER (loaded_at < time) AS early_rows,
       floor(max(epoch_us(loaded_at) - epoch_us(time)) / 1e6)::BIGINT AS max_delay_seconds
FROM acts GROUP BY ALL"""

_EXPORT_INTEGERS = {
    "user_id": "BIGINT",
    "receiver_id": "BIGINT",
    "gender": "INT",
    "age": "INT",
    "exp_group": "INT",
}
_EXPORT_COLUMNS = (
    "user_id receiver_id time action gender age os source exp_group".split()
)

PARSED_LOG_EXPORT = rf"""
WITH split AS (
    SELECT line_id, service,
           list_transform(string_split(line, chr(9)), lambda field: nullif(field, '\N')) AS f
    FROM log_export_lines),
texts AS (
    SELECT line_id, f[1] AS user_id, f[2] AS time, f[3] AS action, f[4] AS gender, f[5] AS age,
           f[6] AS os, f[7] AS source, f[8] AS exp_group
    FROM split WHERE service = 'feed' AND len(f) = 8
    UNION ALL BY NAME
    SELECT line_id, f[1] AS user_id, f[2] AS receiver_id, f[3] AS time, f[4] AS gender,
           f[5] AS age, f[6] AS os
    FROM split WHERE service = 'message' AND len(f) = 6),
typed AS (
    SELECT * REPLACE (
        {", ".join(f"{_build_validated_cast_sql(name, sql_type, '-?[0-9]+')} AS {name}" for name, sql_type in _EXPORT_INTEGERS.items())},
        if(length(time) = 19 AND try_cast(time AS TIMESTAMP)::VARCHAR = time,
           try_cast(time AS TIMESTAMP), NULL) AS time)
    FROM texts),
checked AS (
    SELECT line_id, service,
           CASE WHEN texts.line_id IS NULL THEN 'bad_shape'
                WHEN texts.user_id IS NULL OR texts.time IS NULL THEN 'missing_key'
                WHEN {" OR ".join(f"texts.{name} IS NOT NULL AND typed.{name} IS NULL"
                                  for name in (*_EXPORT_INTEGERS, "time"))} THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM split LEFT JOIN texts USING (line_id) LEFT JOIN typed USING (line_id))
SELECT checked.*, {", ".join(_EXPORT_COLUMNS)}
FROM checked LEFT JOIN typed ON checked.line_id = typed.line_id AND status = 'ok'"""

_UNIT_COLUMNS = {
    "exp_group": "INT",
    "user_id": "BIGINT",
    "likes": "BIGINT",
    "views": "BIGINT",
}

PARSED_UNIT_FILES = f"""
WITH files AS (
    SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM unit_files),
lines AS (
    SELECT file_id, study, string_split(lines[1], ',') AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files),
typed AS (
    SELECT *, string_split(line, ',') AS fields,
           {", ".join(f"{_build_validated_cast_sql(f"fields[list_position(header, '{name}')]", sql_type)} AS {name}"
                      for name, sql_type in _UNIT_COLUMNS.items())}
    FROM lines WHERE line_no > 1 AND line != ''),
checked AS (
    SELECT *, CASE WHEN NOT list_has_all(header, {list(_UNIT_COLUMNS)}) THEN 'bad_header'
                   WHEN len(fields) != len(header) THEN 'bad_shape'
                   WHEN {" OR ".join(f"{name} IS NULL" for name in _UNIT_COLUMNS)} THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM typed)
SELECT file_id, line_no, study, status,
       {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in _UNIT_COLUMNS)},
       if(status = 'ok', likes / nullif(views, 0), NULL) AS ctr
FROM checked"""

USER_LIFETIME_TOTALS = f"""{WITH_LOGS}
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
       count(DISTINCT event_date) AS active_days, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (service = 'message') AS messages
FROM acts GROUP BY ALL"""

USER_MESSAGE_ACTIVITY = (
    f"{WITH_LOGS}, {DAILY_MESSAGE_ACTIVITY} SELECT * FROM message_activity"
)

USER_FEED_ACTIVITY = f"""{WITH_LOGS}
SELECT event_date, user_id, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL"""

USER_DAY_ACTIVITY = f"""{WITH_LOGS}, {_ACTIVITY}, {_PROFILES}
SELECT event_date, user_id, coalesce(gender, 0) AS gender, coalesce(age, 0) AS age,
       coalesce(os, '0') AS os, {_MEASURE_LIST}
FROM activity LEFT JOIN profiles USING (user_id)"""

DISTINCT_PROFILES = f"{WITH_LOGS}, {_PROFILES} SELECT * FROM profiles"

LATEST_PROFILES = f"""{WITH_LOGS}, {_PROFILES}
SELECT user_id, gender, age, os, service AS origin, time AS profile_time, held AS profiles
FROM candidates JOIN (SELECT user_id, count(*) AS held FROM profiles GROUP BY ALL) USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time DESC, loaded_at DESC,
    gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST) = 1"""

PROFILE_HISTORY = f"""{WITH_LOGS},
instants AS (
    SELECT user_id, time, gender, age, os FROM feed
    QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY
        gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST) = 1),
changes AS (
    SELECT * FROM instants WINDOW w AS (PARTITION BY user_id ORDER BY time)
    QUALIFY row_number() OVER w = 1 OR gender IS DISTINCT FROM lag(gender) OVER w
         OR age IS DISTINCT FROM lag(age) OVER w OR os IS DISTINCT FROM lag(os) OVER w)
SELECT user_id, (row_number() OVER w)::INT AS version, gender, age, os,
       time AS valid_from, lead(time) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY time)"""
