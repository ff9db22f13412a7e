"""DuckDB queries for day and weekday profiles, using a dense slot grid instead of arrays."""

from wattshape.plans.readings_sql import (
    QUARTER_HOUR_LEVELS,
    USABLE_READINGS,
    divide_half_even_sql,
)

_SLOT_GRID = f"""
WITH levels AS (
    SELECT user_id, period_start::DATE AS load_date, hour(period_start) * 4 + minute(period_start) // 15 + 1 AS slot,
           centiwatts
    FROM ({QUARTER_HOUR_LEVELS})),
grid AS (SELECT user_id, load_date, unnest(range(1, 97)) AS slot FROM (SELECT DISTINCT user_id, load_date FROM levels))
SELECT *, lag(centiwatts) OVER in_day AS previous, lead(centiwatts) OVER in_day AS following
FROM grid LEFT JOIN levels USING (user_id, load_date, slot)
WINDOW in_day AS (PARTITION BY user_id, load_date ORDER BY slot)
"""

_DAYS_WITH_STATUS = f"""
SELECT user_id, load_date, 96 - count(centiwatts) AS empty_slots,
       CASE WHEN count(centiwatts) < 94 THEN 'too_sparse'
            WHEN bool_or(centiwatts IS NULL AND slot IN (1, 96)) THEN 'edge_missing'
            WHEN bool_or(centiwatts IS NULL AND following IS NULL) THEN 'adjacent_gap'
            WHEN count(centiwatts) < 96 THEN 'filled' ELSE 'complete' END AS status,
       list(coalesce(centiwatts, {divide_half_even_sql("previous + following", "2")}) ORDER BY slot) AS levels
FROM ({_SLOT_GRID}) GROUP BY 1, 2
"""

DAY_PROFILES = f"""
SELECT user_id, load_date, user_id || '_' || strftime(load_date, '%Y%m%d') AS uuid,
       [level / 100 FOR level IN levels] AS profile,
       list_max(levels) / 100 AS max_load, list_min(levels) / 100 AS min_load,
       {divide_half_even_sql("list_sum(levels)", "4")} / 100 AS total_load
FROM ({_DAYS_WITH_STATUS}) WHERE status IN ('filled', 'complete')
"""

CALENDAR_GAPS = f"""
WITH judged AS ({_DAYS_WITH_STATUS}),
calendar AS (
    SELECT user_id, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM judged GROUP BY user_id)
SELECT user_id, load_date, coalesce(empty_slots, 96)::INT AS empty_slots, coalesce(status, 'too_sparse') AS status
FROM calendar LEFT JOIN judged USING (user_id, load_date)
"""

CLEANING_RETENTION = f"""
WITH days AS (
    SELECT coalesce(list_position(['too_sparse', 'edge_missing', 'adjacent_gap'], status), 4) AS falls_at
    FROM ({CALENDAR_GAPS})),
steps AS (
    SELECT step_no, rule_name,
           (SELECT count(*) FROM days WHERE falls_at >= step_no) AS days_before,
           (SELECT count(*) FROM days WHERE falls_at > step_no) AS days_after
    FROM (VALUES (1, 'too_sparse'), (2, 'edge_missing'), (3, 'adjacent_gap')) rules(step_no, rule_name))
SELECT *, 100 * days_after / nullif(days_before, 0) AS kept_percent FROM steps
"""

DAY_SLOTS = f"""
SELECT user_id, load_date, unnest(range(1, 97)) AS slot, unnest(profile) AS watts FROM ({DAY_PROFILES})
"""

HOURLY_LOAD = f"""
SELECT user_id, load_date, ((slot - 1) // 4)::INT AS hour_of_day, avg(watts) AS mean_w FROM ({DAY_SLOTS}) GROUP BY ALL
"""


def _rounded_mean_sql(column: str) -> str:
    return (
        divide_half_even_sql(f"sum(CAST({column} * 100 AS BIGINT))", "count(*)")
        + " / 100"
    )


WEEKDAY_PROFILES = f"""
WITH per_slot AS (
    SELECT user_id, isodow(load_date)::INT AS week_id, slot, count(*) AS day_count, {_rounded_mean_sql("watts")} AS watts,
           {_rounded_mean_sql("max_load")} AS avg_max_load, {_rounded_mean_sql("min_load")} AS avg_min_load,
           {_rounded_mean_sql("total_load")} AS avg_total_load
    FROM (SELECT *, unnest(range(1, 97)) AS slot, unnest(profile) AS watts FROM ({DAY_PROFILES}))
    GROUP BY 1, 2, 3)
SELECT user_id, week_id, day_count, list(watts ORDER BY slot) AS profile, avg_max_load, avg_min_load, avg_total_load
FROM per_slot GROUP BY ALL
"""

LOAD_CORRELATIONS = f"WITH days AS ({DAY_PROFILES})" + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS attribute_x, '{y}' AS attribute_y, count(*) AS day_count,
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation
    FROM days"""
    for x, y in [
        ("max_load", "min_load"),
        ("max_load", "total_load"),
        ("min_load", "total_load"),
    ]
)

_EARLY_DAY_PROFILES = DAY_PROFILES.replace(
    "FROM meter_readings", "FROM meter_readings WHERE received_on <= DATE '2018-07-15'"
)

MERGED_DAY_PROFILES = f"""
WITH early AS (SELECT user_id, load_date, true AS was_stored FROM ({_EARLY_DAY_PROFILES})),
touched AS (
    SELECT DISTINCT user_id, reported_at::DATE AS load_date, true AS is_touched
    FROM ({USABLE_READINGS}) WHERE received_on > DATE '2018-07-15')
SELECT user_id, load_date, profile, max_load, min_load, total_load,
       CASE WHEN was_stored IS NULL THEN 'inserted' WHEN is_touched THEN 'updated' ELSE 'untouched' END AS merge_action
FROM ({DAY_PROFILES}) LEFT JOIN early USING (user_id, load_date) LEFT JOIN touched USING (user_id, load_date)
"""
