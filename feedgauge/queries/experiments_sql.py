"""DuckDB SQL equivalents of the queries in ``experiments``."""

from __future__ import annotations

from feedgauge.queries.shared_sql import (
    CTR,
    LIKES,
    VIEWS,
    WITH_LOGS,
    build_normal_tail_sql,
    build_sample_moments_sql,
    build_upper_tail_sql,
    build_welch_test_sql,
)
from feedgauge.queries.warehouse_sql import PARSED_UNIT_FILES

_IN_AA_WEEK = "event_date BETWEEN '2022-12-25' AND '2022-12-31'"
_IN_AB_WEEK = "event_date BETWEEN '2023-01-01' AND '2023-01-07'"
_COUNTS = f"{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr"

_TREATED = "exp_group = treatment_group"
_CONTROL = "exp_group = control_group"
_IN_PAIR = "exp_group IN (control_group, treatment_group)"
_PAIR_COLUMNS = "control_group, treatment_group"
_SAMPLE_SIZE_COLUMNS = "n_b AS n_control, n_a AS n_treatment"
_TEST_RESULT_COLUMNS = "t, p_two_sided AS p_value"

_WITH_UNITS = f"""{WITH_LOGS},
units AS (SELECT exp_group, user_id, {_COUNTS} FROM feed
          WHERE {_IN_AB_WEEK} AND exp_group IS NOT NULL GROUP BY ALL),
unit_values AS (
    SELECT * FROM (SELECT exp_group, unnest(['ctr', 'views', 'likes']) AS metric,
                          unnest([ctr, views, likes]) AS value FROM units)
    WHERE value IS NOT NULL),
pairs AS (SELECT * FROM (VALUES (0, 3), (1, 2)) AS listed({_PAIR_COLUMNS})),
members AS (SELECT * FROM pairs LEFT JOIN units ON {_IN_PAIR})"""


def _linearized_likes_sql(units_table: str, keys: str) -> str:
    pooled_ctr_sql = ", ".join(
        f"sum(likes) FILTER ({predicate}) OVER w / nullif(sum(views) FILTER ({predicate}) OVER w, 0)"
        f" AS {alias}"
        for alias, predicate in (("control_ctr", _CONTROL), ("treatment_ctr", _TREATED))
    )
    return f"""(SELECT *, {pooled_ctr_sql}, likes - control_ctr * views AS linearized_likes
                FROM {units_table} WINDOW w AS (PARTITION BY {keys}))"""


def _linearized_test_sql(
    units_table: str, keys: str, metric: str = "linearized_likes"
) -> str:
    return build_welch_test_sql(f"""
        SELECT {keys}, control_ctr, treatment_ctr, {build_sample_moments_sql(metric, _TREATED, _CONTROL)},
               count(*) FILTER ({_CONTROL}) AS n_control,
               count(*) FILTER ({_TREATED}) AS n_treatment
        FROM {_linearized_likes_sql(units_table, keys)} GROUP BY ALL""")


EXPERIMENT_UNITS = f"{_WITH_UNITS} SELECT * FROM units"

AA_UNITS = f"""{WITH_LOGS}
SELECT exp_group, user_id, {_COUNTS} FROM feed WHERE {_IN_AA_WEEK} GROUP BY ALL"""

AA_FULL_TEST = f"""
SELECT n_a, n_b, mean_a, mean_b, {_TEST_RESULT_COLUMNS}
FROM {build_welch_test_sql(f'''
    SELECT {build_sample_moments_sql("ctr", "exp_group = 2", "exp_group = 3")} FROM ({AA_UNITS})''')}"""

_ARM_OF_DIGEST = """((('0x' || digest[:16])::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
                     + ('0x' || digest[17:])::UBIGINT::UHUGEINT) % 5::UHUGEINT)::INT"""

HASHED_ARMS = f"""{WITH_LOGS}
SELECT user_id, {_ARM_OF_DIGEST} AS assigned_group
FROM (SELECT DISTINCT user_id, md5(user_id || '-exp1') AS digest FROM acts)"""

_CHI_SQUARE_LOG_DENSITY = (
    "(df / 2 - 1) * ln(x) - x / 2 - df / 2 * ln(2) - lgamma(df / 2)"
)

ARM_BALANCE = f"""{WITH_LOGS},
sizes AS (
    SELECT if({_IN_AA_WEEK}, 'aa', 'ab') AS period, exp_group, count(DISTINCT user_id) AS users
    FROM feed WHERE exp_group IS NOT NULL AND ({_IN_AA_WEEK} OR {_IN_AB_WEEK}) GROUP BY ALL),
tests AS (
    SELECT period, sum(users) AS everyone, nullif(count(*) - 1, 0) AS df,
           if(df > 0, sum((users - expected) ^ 2 / expected), NULL) AS chi_square
    FROM (SELECT *, avg(users) OVER (PARTITION BY period) AS expected FROM sizes) GROUP BY period)
SELECT sizes.*, users / everyone AS share,
       (row_number() OVER (PARTITION BY period ORDER BY users DESC, exp_group))::INT AS size_rank,
       chi_square, {build_upper_tail_sql(_CHI_SQUARE_LOG_DENSITY, "chi_square")} AS p_value
FROM sizes JOIN tests USING (period)"""

SPLITS_UNDER_MANY_SALTS = f"""{WITH_LOGS},
users AS (SELECT user_id, {CTR} AS ctr FROM feed WHERE {_IN_AA_WEEK} GROUP BY 1 HAVING {VIEWS} > 0),
assigned AS (
    SELECT salt, ctr, {_ARM_OF_DIGEST} AS arm
    FROM (SELECT 'exp' || range AS salt, ctr, md5(user_id || '-' || salt) AS digest
          FROM range(1, 1001) LEFT JOIN users ON true)),
tests AS (
    FROM {build_welch_test_sql(f'''
        SELECT salt, [{", ".join(f"count(*) FILTER (arm = {arm})" for arm in range(5))}] AS sizes,
               nullif(count(arm), 0) / 5 AS expected, {build_sample_moments_sql("ctr", "arm = 2", "arm = 3")}
        FROM assigned GROUP BY salt''')})
SELECT salt, sizes AS arm_sizes, {build_upper_tail_sql(_CHI_SQUARE_LOG_DENSITY, "chi_square")} AS balance_p,
       t, p_two_sided AS p_value, avg(if(p_two_sided <= 0.05, 1, 0)) OVER () AS false_positive_rate
FROM (SELECT * REPLACE (4 AS df),
             list_sum(list_transform(sizes, lambda n: (n - expected) ^ 2)) / expected AS chi_square
      FROM tests)"""

ARM_CROSSOVERS = f"""{WITH_LOGS}
SELECT user_id, list_sort(list(DISTINCT exp_group)) AS arms, first_arm,
       min(time) FILTER (exp_group != first_arm) AS crossed_at,
       count(*) FILTER (exp_group != first_arm) AS rows_elsewhere
FROM (SELECT *, first(exp_group) OVER (PARTITION BY user_id ORDER BY time, exp_group) AS first_arm
      FROM feed WHERE exp_group IS NOT NULL)
GROUP BY ALL HAVING rows_elsewhere > 0"""

ARM_POOLED_CTR = f"""{WITH_LOGS}
SELECT exp_group, count(DISTINCT user_id) AS users, {_COUNTS}
FROM feed WHERE {_IN_AB_WEEK} AND exp_group IS NOT NULL GROUP BY ALL"""

ARM_METRIC_SUMMARY = f"""{_WITH_UNITS}
SELECT exp_group, metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS maximum,
       if(min(value) < max(value), round(skewness(value), 9), NULL) AS skewness
FROM unit_values GROUP BY ALL"""

ARM_HISTOGRAMS = f"""{_WITH_UNITS},
shown AS (SELECT * FROM unit_values WHERE exp_group IN (1, 2) AND metric != 'likes'),
bins AS (
    SELECT *, unnest(range(50))::INT AS bin
    FROM (SELECT metric, min(value) AS lo, max(value) AS hi, unnest([1, 2]) AS exp_group
          FROM shown GROUP BY metric))
SELECT metric, exp_group, bin, lo + bin * (hi - lo) / 50 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(value) FILTER (
           bin = if(hi = lo, 0, least(floor(50 * (value - lo) / (hi - lo) + 1e-9), 49))) AS users
FROM bins LEFT JOIN shown USING (metric, exp_group) GROUP BY ALL"""

CTR_BOXES = f"""{_WITH_UNITS},
placed AS (
    SELECT *, quantile_cont(ctr, 0.25) OVER w AS q1, quantile_cont(ctr, 0.5) OVER w AS median,
           quantile_cont(ctr, 0.75) OVER w AS q3, ctr < q1 - 1.5 * (q3 - q1) - 1e-9 AS is_low,
           ctr > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_high
    FROM units WHERE ctr IS NOT NULL WINDOW w AS (PARTITION BY exp_group))
SELECT exp_group, count(*) AS n, q1, median, q3,
       min(ctr) FILTER (NOT is_low AND NOT is_high) AS whisker_low,
       max(ctr) FILTER (NOT is_low AND NOT is_high) AS whisker_high,
       count(*) FILTER (is_low) AS low_outliers, count(*) FILTER (is_high) AS high_outliers
FROM placed GROUP BY ALL"""

LOW_EXPOSURE = f"""{_WITH_UNITS}
SELECT exp_group, count(*) AS users, count(*) FILTER (views < 10) AS low_view_users,
       count(*) FILTER (views BETWEEN 1 AND 9 AND 5 * likes < views) AS low_ctr_users,
       count(*) FILTER (views BETWEEN 1 AND 9 AND 5 * likes > views) AS high_ctr_users
FROM units GROUP BY ALL"""

LINEARIZED_UNITS = f"""{_WITH_UNITS}
SELECT exp_group, user_id, control_group, likes, views, control_ctr,
       round(linearized_likes, 9) AS linearized_likes
FROM {_linearized_likes_sql("members", _PAIR_COLUMNS)} WHERE user_id IS NOT NULL"""

LINEARIZED_TEST = f"""{_WITH_UNITS}
SELECT {_PAIR_COLUMNS}, n_control, n_treatment, control_ctr, treatment_ctr, {_TEST_RESULT_COLUMNS}
FROM {_linearized_test_sql("members", _PAIR_COLUMNS)}"""

METRIC_SENSITIVITY = _WITH_UNITS + " UNION ALL ".join(
    f"""
    SELECT {_PAIR_COLUMNS}, '{metric}' AS metric, control_ctr, {_SAMPLE_SIZE_COLUMNS}, mean_diff, t, df, p_two_sided,
           p_greater, p_less
    FROM {_linearized_test_sql("members", _PAIR_COLUMNS, metric)}"""
    for metric in ("ctr", "linearized_likes")
)

_ARM_PAIRS = """
arms AS (SELECT DISTINCT metric, exp_group FROM unit_values WHERE metric != 'likes'),
compared AS (
    SELECT a.exp_group AS group_a, b.exp_group AS group_b, unit_values.*
    FROM arms AS a JOIN arms AS b ON a.metric = b.metric AND a.exp_group < b.exp_group
    JOIN unit_values
      ON unit_values.metric = a.metric AND unit_values.exp_group IN (a.exp_group, b.exp_group))"""

WELCH_ARM_PAIRS = f"""{_WITH_UNITS}, {_ARM_PAIRS}
SELECT metric, group_a, group_b, n_a, n_b, mean_a, mean_b, t, df, p_two_sided, p_less, p_greater
FROM {build_welch_test_sql(f'''
    SELECT metric, group_a, group_b,
           {build_sample_moments_sql("value", "exp_group = group_a", "exp_group = group_b")}
    FROM compared GROUP BY ALL''')}"""

MANN_WHITNEY_ARM_PAIRS = f"""{_WITH_UNITS}, {_ARM_PAIRS},
tallies AS (
    SELECT metric, group_a, group_b, value, count(*) FILTER (exp_group = group_a) AS a,
           count(*) FILTER (exp_group = group_b) AS b
    FROM compared GROUP BY ALL),
tests AS (
    SELECT metric, group_a, group_b, sum(a)::BIGINT AS n_a, sum(b)::BIGINT AS n_b,
           sum(a * (b_so_far - b / 2)) AS u_a, n_a * n_b - u_a AS u_b, n_a + n_b AS n,
           sum((a + b) ^ 3 - (a + b)) AS ties,
           if(count(*) > 1, sqrt(n_a * n_b / 12 * (n + 1 - ties / (n * (n - 1)))), NULL) AS sd
    FROM (SELECT *, sum(b) OVER (PARTITION BY metric, group_a, group_b ORDER BY value) AS b_so_far
          FROM tallies)
    GROUP BY metric, group_a, group_b)
SELECT metric, group_a, group_b, n_a, n_b, u_a, u_b,
       if(sd > 0, least(2 * p_less, 2 * p_greater, 1), NULL) AS p_two_sided, p_less, p_greater
FROM (SELECT *, {build_normal_tail_sql("(u_b - n_a * n_b / 2 - 0.5) / sd")} AS p_less,
             {build_normal_tail_sql("(u_a - n_a * n_b / 2 - 0.5) / sd")} AS p_greater FROM tests)"""

SMOOTHED_CTR_TEST = f"""{_WITH_UNITS}
SELECT {_PAIR_COLUMNS}, prior_ctr, n_control, n_treatment, mean_b AS mean_control,
       mean_a AS mean_treatment, {_TEST_RESULT_COLUMNS}
FROM {build_welch_test_sql(f'''
    SELECT {_PAIR_COLUMNS}, prior_ctr, count(*) FILTER ({_CONTROL}) AS n_control,
           count(*) FILTER ({_TREATED}) AS n_treatment,
           {build_sample_moments_sql("(likes + 5 * prior_ctr) / (views + 5)", _TREATED, _CONTROL)}
    FROM (SELECT *, sum(likes) OVER w / nullif(sum(views) OVER w, 0) AS prior_ctr
          FROM members WINDOW w AS (PARTITION BY {_PAIR_COLUMNS}))
    GROUP BY ALL''')}"""

PRE_PERIOD_ADJUSTED_TEST = f"""{_WITH_UNITS},
adjusted AS (
    SELECT *, if(min(x) OVER w < max(x) OVER w, covar_pop(ctr, x) OVER w / var_pop(x) OVER w, 0)
                  AS theta,
           if(x IS NULL, ctr, ctr - theta * (x - avg(x) OVER w)) AS value
    FROM pairs LEFT JOIN units ON {_IN_PAIR} AND ctr IS NOT NULL
    LEFT JOIN (SELECT user_id, {CTR} AS x FROM feed WHERE {_IN_AA_WEEK} GROUP BY ALL)
    USING (user_id)
    WINDOW w AS (PARTITION BY {_PAIR_COLUMNS}))
SELECT {_PAIR_COLUMNS}, {_SAMPLE_SIZE_COLUMNS}, theta, mean_diff, {_TEST_RESULT_COLUMNS}
FROM {build_welch_test_sql(f'''
    SELECT {_PAIR_COLUMNS}, max(theta) AS theta, {build_sample_moments_sql("value", _TREATED, _CONTROL)}
    FROM adjusted GROUP BY ALL''')}"""

DAILY_PROGRESS = f"""{_WITH_UNITS},
so_far AS (
    SELECT {_PAIR_COLUMNS}, through_date, exp_group, user_id, {_COUNTS}
    FROM (SELECT *, DATE '2023-01-01' + unnest(range(7))::INT AS through_date FROM pairs)
    LEFT JOIN feed ON {_IN_PAIR} AND event_date BETWEEN '2023-01-01' AND through_date
    GROUP BY ALL)
SELECT {_PAIR_COLUMNS}, through_date, n_control, n_treatment, control_ctr, mean_diff, {_TEST_RESULT_COLUMNS}
FROM {_linearized_test_sql("so_far", f"{_PAIR_COLUMNS}, through_date")}"""

SCORECARD = f"""{WITH_LOGS},
members AS (
    SELECT experiment_id, {_PAIR_COLUMNS}, exp_group, user_id, {_COUNTS}
    FROM experiment_plan LEFT JOIN feed
      ON {_IN_PAIR} AND event_date BETWEEN start_date AND coalesce(end_date, 'infinity')
    GROUP BY ALL)
SELECT experiment_id, n_control, n_treatment, control_ctr, treatment_ctr, {_TEST_RESULT_COLUMNS}
FROM {_linearized_test_sql("members", "experiment_id")}"""

SEGMENT_EFFECTS = f"""{WITH_LOGS},
segments AS (
    SELECT exp_group, {CTR} AS ctr,
           unnest(['gender', 'os', 'source', 'city', 'age_group']) AS dimension,
           unnest([min(gender)::VARCHAR, min(os), min(source), min(city),
                   CASE WHEN min(age) <= 18 THEN 'to-18' WHEN min(age) <= 25 THEN '18-25'
                        WHEN min(age) <= 35 THEN '25-35' WHEN min(age) <= 50 THEN '35-50'
                        WHEN min(age) > 50 THEN 'over-50' END]) AS segment
    FROM feed WHERE {_IN_AB_WEEK} GROUP BY exp_group, user_id),
tests AS (
    SELECT dimension, segment, {_SAMPLE_SIZE_COLUMNS}, round(mean_diff, 9) AS mean_diff, p_two_sided AS p_value,
           p_two_sided * count(*) OVER () / row_number() OVER (ORDER BY p_two_sided) AS scaled
    FROM {build_welch_test_sql(f'''
        SELECT dimension, segment, {build_sample_moments_sql("ctr", "exp_group = 2", "exp_group = 1")}
        FROM segments WHERE segment IS NOT NULL GROUP BY ALL''')}
    WHERE t IS NOT NULL)
SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS p_adjusted FROM tests"""

RETENTION_GUARDRAIL = f"""{_WITH_UNITS},
later AS (SELECT * FROM acts WHERE event_date BETWEEN '2023-01-08' AND '2023-01-14'),
rates AS (
    SELECT {_PAIR_COLUMNS}, outcome, count(*) FILTER ({_CONTROL}) AS n_control,
           count(*) FILTER ({_TREATED}) AS n_treatment,
           avg(hit) FILTER ({_CONTROL}) AS rate_control,
           avg(hit) FILTER ({_TREATED}) AS rate_treatment,
           (rate_treatment - rate_control) / nullif(sqrt(avg(hit) * (1 - avg(hit))), 0)
               / sqrt(1 / nullif(n_control, 0) + 1 / nullif(n_treatment, 0)) AS z
    FROM (SELECT *, unnest(['feed_return', 'message_sent']) AS outcome,
                 unnest([user_id IN (SELECT user_id FROM later WHERE service = 'feed'),
                         user_id IN (SELECT user_id FROM later WHERE service = 'message')])::INT
                     AS hit
          FROM members)
    GROUP BY {_PAIR_COLUMNS}, outcome)
SELECT *, 2 * {build_normal_tail_sql("abs(z)")} AS p_value FROM rates"""

DETECTABLE_EFFECT = f"""{WITH_LOGS}
SELECT days, count(ctr) AS users, avg(ctr) AS mean_ctr, stddev_samp(ctr) AS sd_ctr,
       2.801585 * sd_ctr * sqrt(10 / users) AS min_effect,
       min_effect / nullif(mean_ctr, 0) AS relative_effect
FROM (SELECT days, user_id, {CTR} AS ctr FROM (SELECT unnest([7, 14, 21, 28]) AS days)
      LEFT JOIN feed ON event_date BETWEEN DATE '2023-02-22' - days AND '2023-02-21' GROUP BY ALL)
GROUP BY days"""

PAST_STUDY_TESTS = f"""
WITH units AS (
    SELECT * FROM (
        SELECT * FROM ({PARSED_UNIT_FILES}) WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY study, exp_group, user_id
                                   ORDER BY file_id DESC, line_no DESC) = 1)
    WHERE views > 0),
pairs AS (
    SELECT DISTINCT study, exp_group AS treatment_group,
           min(exp_group) OVER (PARTITION BY study) AS control_group
    FROM units QUALIFY treatment_group != control_group)
SELECT study, treatment_group, control_group, {_SAMPLE_SIZE_COLUMNS}, mean_b AS mean_control,
       mean_a AS mean_treatment, {_TEST_RESULT_COLUMNS}
FROM {build_welch_test_sql(f'''
    SELECT study, {_PAIR_COLUMNS}, {build_sample_moments_sql("ctr", _TREATED, _CONTROL)}
    FROM pairs JOIN units USING (study) GROUP BY ALL''')}"""
