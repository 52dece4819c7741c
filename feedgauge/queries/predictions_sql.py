"""DuckDB SQL for the observed (non-model) columns returned by the queries in ``predictions``."""

from __future__ import annotations

from feedgauge.queries.experiments_sql import EXPERIMENT_UNITS
from feedgauge.queries.shared_sql import WITH_LOGS
from feedgauge.queries.warehouse_sql import USER_LIFETIME_TOTALS

USAGE_FEATURES = (
    f"SELECT * EXCLUDE (first_seen, last_seen) FROM ({USER_LIFETIME_TOTALS})"
)

CHURN_OUTCOMES = f"""{WITH_LOGS}
SELECT user_id,
       (count(DISTINCT event_date) FILTER (week_start = '2023-02-06'))::INT AS active_days,
       NOT bool_or(week_start = '2023-02-13') AS gone
FROM feed GROUP BY ALL HAVING active_days > 0"""

SLOT_VIEWS = f"""{WITH_LOGS},
counts AS (SELECT slot_start AS slot, count(*) AS n FROM feed WHERE action = 'view' GROUP BY ALL)
SELECT slot_start, coalesce(sum(n) FILTER (slot = slot_start), 0)::BIGINT AS views,
       coalesce(sum(n) FILTER (slot >= '2023-02-01' AND slot < '2023-02-15'), 0) / 14 AS baseline
FROM range(TIMESTAMP '2023-02-15', TIMESTAMP '2023-02-22', INTERVAL 15 MINUTE) AS week(slot_start)
LEFT JOIN counts ON slot::TIME = slot_start::TIME GROUP BY ALL"""

MAIN_PAIR_CTRS = f"""
SELECT exp_group, user_id, ctr FROM ({EXPERIMENT_UNITS}) WHERE exp_group IN (1, 2) AND views > 0"""
