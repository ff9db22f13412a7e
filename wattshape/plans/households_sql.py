"""DuckDB queries that reproduce the results of the household data jobs."""

from wattshape.plans.groups_sql import GROUP_ASSIGNMENTS
from wattshape.sources.schemas import (
    APPLIANCE_COUNTS,
    BILL_ISSUES,
    CUSTOMER_FEATURES,
    HOUSEHOLD_FEATURES,
)


def nan_to_null_sql(table: str, *columns: str) -> str:
    """Return a query that selects from a table, replacing NaN with null in the given columns."""
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


SURVEY = nan_to_null_sql("household_survey", "floor_area", *BILL_ISSUES)
BILLS = nan_to_null_sql("power_consumption", "kwh_consumption")

SURVEY_BILLS = f"""
SELECT row_no, make_timestamp(2018, 2 * issue, 1, 0, 0, 0) AS created_time, user_id, kwh_consumption
FROM (SELECT *, unnest(range(1, 7)) AS issue, unnest([{", ".join(BILL_ISSUES)}]) AS kwh_consumption FROM ({SURVEY}))
"""

UPLOADED_COLUMNS = f"WITH answers AS ({SURVEY}), bills AS ({SURVEY_BILLS})" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count({column}) AS filled_count
    FROM {source}"""
    for table, source, columns in [
        ("sites", "answers", ["location_city", "location_area"]),
        ("appliance_counts", "answers", APPLIANCE_COUNTS),
        ("customers", "answers", ["dwelling_type", *CUSTOMER_FEATURES, "remarks"]),
        ("bills", "bills", ["kwh_consumption", "created_time"]),
    ]
    for column in ["user_id", *columns]
)

HOUSEHOLD_TABLE = f"""
WITH bills AS (
    SELECT user_id, list(kwh_consumption ORDER BY created_time, kwh_consumption NULLS LAST) AS amounts FROM ({BILLS})
    WHERE created_time BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2018-12-31' GROUP BY user_id)
SELECT * EXCLUDE (amounts), {", ".join(f"amounts[{k}] AS issue_{k}" for k in range(1, 7))}
FROM meter_sites JOIN ({nan_to_null_sql("customer_info", "floor_area")}) USING (user_id)
     JOIN appliances USING (user_id) JOIN bills USING (user_id)
"""

PUBLISHED_HOUSEHOLDS = f"""
WITH meter_sites AS (SELECT user_id, location_city, location_area FROM household_survey),
     customer_info AS (SELECT user_id, dwelling_type, {", ".join(CUSTOMER_FEATURES)} FROM household_survey),
     appliances AS (SELECT user_id, {", ".join(APPLIANCE_COUNTS)} FROM household_survey),
     power_consumption AS ({SURVEY_BILLS})
FROM ({HOUSEHOLD_TABLE})
"""

TRAINING_COVERAGE = f"""
WITH homes AS (SELECT user_id, count(*) AS copies FROM ({HOUSEHOLD_TABLE}) GROUP BY 1)
SELECT user_id, coalesce(max(copies), 0) AS household_rows,
       [{", ".join(f"max(group_id) FILTER (week_id = {day})" for day in range(1, 8))}] AS weekday_groups,
       count(copies) > 0 AND count(group_id) > 0 AS trainable
FROM homes FULL JOIN ({GROUP_ASSIGNMENTS}) USING (user_id) GROUP BY 1
"""


def unit_scaled(name: str) -> str:
    """Return SQL that min-max scales a column to [0, 1] over the whole table. A constant column scales to 0."""
    min_sql = f"min({name}) OVER ()"
    max_sql = f"max({name}) OVER ()"
    return f"({name}::DOUBLE - {min_sql}) / CASE WHEN {min_sql} < {max_sql} THEN {max_sql}::DOUBLE - {min_sql} ELSE 1 END"


HOUSEHOLD_VECTORS = f"""
SELECT user_id, location_city, location_area, user_vector, list_count(user_vector) = 20 AS is_complete
FROM (SELECT *, [{", ".join(map(unit_scaled, HOUSEHOLD_FEATURES))}] AS user_vector FROM ({SURVEY}))
WHERE user_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY user_id)
"""

SITE_COORDINATES = """
WITH centres AS (
    SELECT * FROM districts WHERE NOT isnan(latitude) AND NOT isnan(longitude)
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY latitude, longitude) = 1)
SELECT user_id, district, latitude, longitude
FROM (SELECT user_id, location_city || location_area AS district FROM meter_sites) LEFT JOIN centres USING (district)
"""
