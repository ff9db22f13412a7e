"""DuckDB queries that reproduce the results of the jobs that apply a saved clustering model."""

from wattshape.plans.clustering_sql import CENTERS
from wattshape.plans.profiles_sql import DAY_PROFILES, WEEKDAY_PROFILES

_LATEST_CENTERS = "(SELECT arg_max(centers, reporttime) FROM cluster_models WHERE model_name = 'km_model')"


def _nearest_center_sql(profiles_query: str, partition_by: str) -> str:
    return f"""
    SELECT *, list_distance(profile, center) AS distance
    FROM (SELECT *, unnest(range(len(centers)))::INT AS group_id, unnest(centers) AS center
          FROM (SELECT *, {_LATEST_CENTERS} AS centers FROM ({profiles_query})))
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, group_id) = 1"""


ASSIGNED_DAYS = _nearest_center_sql(DAY_PROFILES, "user_id, load_date")
ASSIGNED_WEEKDAYS = _nearest_center_sql(WEEKDAY_PROFILES, "user_id, week_id")

DAY_LABELS = (
    f"SELECT user_id, load_date, total_load, group_id, distance FROM ({ASSIGNED_DAYS})"
)
GROUP_ASSIGNMENTS = f"SELECT user_id, week_id, group_id FROM ({ASSIGNED_WEEKDAYS})"

LATEST_LABELS = """
SELECT * FROM user_groups
QUALIFY row_number() OVER (PARTITION BY user_id, week_id ORDER BY reporttime DESC, group_id) = 1
"""

MERGED_ASSIGNMENTS = f"""
SELECT user_id, week_id, coalesce(fresh.group_id, old.group_id) AS group_id, old.group_id AS previous_group_id,
       CASE WHEN old.group_id IS NULL THEN 'inserted' WHEN fresh.group_id IS NULL THEN 'kept'
            WHEN fresh.group_id = old.group_id THEN 'confirmed' ELSE 'changed' END AS merge_action
FROM ({GROUP_ASSIGNMENTS}) fresh FULL JOIN ({LATEST_LABELS}) old USING (user_id, week_id)
"""

GROUP_SIZES = f"""
WITH days AS (SELECT group_id, count(*) AS days FROM ({DAY_LABELS}) GROUP BY 1),
members AS (SELECT group_id, count(*) AS members, count(DISTINCT user_id) AS users FROM ({GROUP_ASSIGNMENTS}) GROUP BY 1)
SELECT group_id, coalesce(days, 0) AS day_count, 100 * coalesce(days, 0) / sum(days) OVER () AS day_percent,
       coalesce(members, 0) AS member_count, coalesce(users, 0) AS user_count,
       (count(members) OVER ())::INT AS groups_in_use
FROM days FULL JOIN members USING (group_id)
"""

ANOMALOUS_DAYS = f"""
WITH errors AS (
    SELECT user_id, load_date, group_id, avg(abs(watts - shape)) AS mae, avg((watts - shape) ** 2) AS mse
    FROM (SELECT *, unnest(profile) AS watts, unnest(center) AS shape FROM ({ASSIGNED_DAYS})) GROUP BY 1, 2, 3),
judged AS (SELECT *, avg(mse) OVER (PARTITION BY group_id) AS threshold_mse FROM errors)
SELECT *, CASE WHEN mse < 1.2 * threshold_mse THEN group_id ELSE -1 END AS predicted FROM judged
"""

ENERGY_ERROR = f"""
WITH households AS (SELECT avg(list_sum(profile) / 4000) AS kwh FROM ({DAY_PROFILES}) GROUP BY user_id),
predictions AS (
    SELECT group_id, list_sum(center) / 4000 AS center_kwh, (SELECT avg(kwh) FROM households) AS real_kwh
    FROM ({ASSIGNED_WEEKDAYS}))
SELECT group_id, count(*) AS prediction_count, center_kwh, real_kwh,
       (SELECT avg(abs(center_kwh - real_kwh)) FROM predictions) AS mae_kwh
FROM predictions GROUP BY group_id, center_kwh, real_kwh
"""

ASSIGNMENT_SCORES = f"""
WITH pairs AS (
    SELECT old.group_id AS truth, fresh.group_id AS predicted
    FROM ({GROUP_ASSIGNMENTS}) fresh JOIN ({LATEST_LABELS}) old USING (user_id, week_id)),
counts AS (
    SELECT group_id,
           (SELECT count(*) FROM pairs WHERE truth = group_id AND predicted = group_id) AS tp,
           (SELECT count(*) FROM pairs WHERE truth != group_id AND predicted = group_id) AS fp,
           (SELECT count(*) FROM pairs WHERE truth = group_id AND predicted != group_id) AS fn
    FROM (SELECT truth AS group_id FROM pairs UNION SELECT predicted FROM pairs)),
scored AS (SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1 FROM counts)
SELECT *, (SELECT avg((truth = predicted)::INT) FROM pairs) AS accuracy, avg(f1) OVER () AS macro_f1 FROM scored
"""

TOWNSHIP_LOADS = f"""
WITH centers AS (SELECT reporttime AS stored_at, group_id, center FROM ({CENTERS}) WHERE model_name = 'km_model'),
labels AS (
    SELECT *, (SELECT max(stored_at) FROM centers WHERE stored_at <= reporttime) AS stored_at FROM ({LATEST_LABELS})),
sites AS (
    SELECT DISTINCT user_id, location_city, location_area FROM meter_sites
    WHERE location_city IS NOT NULL AND location_area IS NOT NULL),
per_slot AS (
    SELECT location_city, location_area, week_id, slot, count(*) AS household_count, sum(watts) AS watts
    FROM (SELECT *, unnest(range(96)) AS slot, unnest(center) AS watts
          FROM labels JOIN centers USING (stored_at, group_id) JOIN sites USING (user_id))
    GROUP BY 1, 2, 3, 4)
SELECT location_city, location_area, week_id, household_count, list(watts ORDER BY slot) AS load_curve,
       max(watts) AS peak_w, sum(watts) / 4000 AS energy_kwh
FROM per_slot GROUP BY 1, 2, 3, 4
"""
