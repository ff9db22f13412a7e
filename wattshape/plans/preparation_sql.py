"""DuckDB SQL queries that reproduce the output of the data preparation jobs with default arguments."""

from wattshape.plans.context_sql import min_max, z_score_sql
from wattshape.plans.households_sql import BILLS, SURVEY, unit_scaled
from wattshape.sources.schemas import APPLIANCE_COUNTS, HOUSEHOLD_FEATURES

COMPLETE_ANSWERS = f"""
SELECT * FROM ({SURVEY})
WHERE user_id IS NOT NULL AND location_city != '' AND location_area != '' AND dwelling_type != ''
  AND {" AND ".join(f"{column} IS NOT NULL" for column in HOUSEHOLD_FEATURES)}
"""

ZERO_FILLED_APPLIANCES = f"""
SELECT user_id, {", ".join(f"coalesce({column}, 0) AS {column}" for column in APPLIANCE_COUNTS)} FROM appliances
"""

MEAN_FILLED_ANSWERS = f"""
SELECT row_no, user_id, {", ".join(f"coalesce({column}, avg({column}) OVER ()) AS {column}" for column in HOUSEHOLD_FEATURES)}
FROM ({SURVEY})
"""

MEDIAN_FILLED_BILLS = f"""
SELECT user_id, created_time, coalesce(bills.kwh_consumption, median(bills.kwh_consumption) OVER ()) AS kwh_consumption,
       bills.kwh_consumption IS NULL AS was_missing
FROM ({BILLS}) bills
"""

SCALED_ANSWERS = f"""
SELECT row_no, user_id, {min_max("floor_area", "()")} AS floor_area, {min_max("building_age", "()")} AS building_age,
       {z_score_sql("occupants", "()")} AS occupants, {z_score_sql("issue_4", "()")} AS issue_4
FROM ({SURVEY})
"""

PRODUCT_AND_QUOTIENT = f"""
SELECT row_no, user_id, CASE WHEN known THEN a * b END AS product,
       CASE WHEN b != 0 THEN a / b WHEN a > 0 THEN 'inf'::DOUBLE WHEN a < 0 THEN '-inf'::DOUBLE END AS quotient
FROM (SELECT *, coalesce(issue_4, 0) AS a, coalesce(occupants, 0) AS b,
             issue_4 IS NOT NULL OR occupants IS NOT NULL AS known
      FROM ({SURVEY}))
"""


def _one_hot_sql(source_sql: str) -> str:
    return f"""
    SELECT *, [coalesce(kind = dwelling_type, false)::INT FOR kind IN kinds] AS indicators
    FROM (SELECT *, (SELECT coalesce(list_sort(list(DISTINCT dwelling_type)), []) FROM ({source_sql})
                     WHERE dwelling_type != '') AS kinds
          FROM ({source_sql}))"""


DWELLING_INDICATORS = (
    f"SELECT row_no, user_id, indicators FROM ({_one_hot_sql(SURVEY)})"
)

_MEDIAN_FILLED_ANSWERS = f"""
SELECT row_no, user_id, dwelling_type,
       {", ".join(f"coalesce({column}, median({column}::DOUBLE) OVER (), 0) AS {column}" for column in HOUSEHOLD_FEATURES)}
FROM ({SURVEY}) WHERE user_id IS NOT NULL AND dwelling_type != ''
"""

PREPARED_FEATURES = f"""
SELECT row_no, user_id,
       [{", ".join(map(unit_scaled, [*HOUSEHOLD_FEATURES, "(floor_area * occupants)"]))}] || indicators AS features
FROM ({_one_hot_sql(_MEDIAN_FILLED_ANSWERS)})
"""
