"""DuckDB queries for the train and test samples and their reports."""

from wattshape.plans.context_sql import (
    INCOME_VECTORS,
    SMOOTHED_WEATHER,
    TAX_RECORDS,
    WEATHER_BY_DATE,
    WEATHER_SOURCES,
    WEATHER_VECTORS,
    complete_day_vectors_sql,
    income_vectors_sql,
    weather_sources_sql,
    z_score_sql,
)
from wattshape.plans.groups_sql import LATEST_LABELS
from wattshape.plans.households_sql import HOUSEHOLD_VECTORS, SURVEY
from wattshape.sources.schemas import HOUSEHOLD_FEATURES

HOLDOUT_USERS = """
SELECT group_id, user_id, count(*) AS row_count,
       (row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, user_id))::INT AS pick_no
FROM user_groups GROUP BY 1, 2 QUALIFY pick_no <= 2
"""

SCALING_STATISTICS = f"""
WITH answers AS ({SURVEY}), lines AS (FROM ({TAX_RECORDS}) WHERE township IS NOT NULL), reports AS ({SMOOTHED_WEATHER})
""" + " UNION ALL ".join(
    f"""
    SELECT '{family}' AS family, {city} AS city, {place} AS place, '{column}' AS attribute, count({column}) AS value_count,
           min({column})::DOUBLE AS min_value, max({column})::DOUBLE - min({column}) AS value_range,
           avg({column}) AS mean_value, stddev_samp({column}) AS std_value
    FROM {source_sql}"""
    for family, city, place, source_sql, columns in [
        ("user", "''", "''", "answers", HOUSEHOLD_FEATURES),
        (
            "tax",
            "city",
            "township",
            "lines GROUP BY city, township",
            ["mean_income", "median_income"],
        ),
        (
            "weather_region",
            "city",
            "region",
            "reports GROUP BY city, region",
            ["temperature", "humidity"],
        ),
        (
            "weather_city",
            "city",
            "''",
            "reports GROUP BY city",
            ["temperature", "humidity"],
        ),
    ]
    for column in columns
)


def _household_days_sql(
    sources_sql: str,
    weather_sql: str,
    subset_expr: str,
    incomes_sql: str = INCOME_VECTORS,
) -> str:
    return f"""
    SELECT homes.user_id, weather_date AS sample_date, {subset_expr} AS subset, group_id AS label,
           user_vector || tax_vector || weather_vector AS features
    FROM ({HOUSEHOLD_VECTORS}) homes
    JOIN ({incomes_sql}) incomes ON incomes.city = location_city AND township = location_area
    JOIN ({sources_sql}) sources ON sources.user_id = homes.user_id
    JOIN ({weather_sql}) days
      ON days.source_level = sources.source_level AND days.city = sources.city AND days.region = sources.region
    LEFT JOIN ({LATEST_LABELS}) labels ON labels.user_id = homes.user_id AND week_id = isodow(weather_date)
    WHERE is_complete"""


_SUBSET_BY_HOUSEHOLD = f"CASE WHEN homes.user_id IN (SELECT user_id FROM ({HOLDOUT_USERS})) THEN 'test' ELSE 'train' END"

HOUSEHOLD_DAYS = _household_days_sql(
    WEATHER_SOURCES, WEATHER_VECTORS, _SUBSET_BY_HOUSEHOLD
)

SAMPLES = f"SELECT * FROM ({HOUSEHOLD_DAYS}) WHERE label IS NOT NULL"

_Z_SCORES = f"{z_score_sql('temperature', 'place')} AS temperature, {z_score_sql('humidity', 'place')} AS humidity"

_STANDARDIZED_SERIES = f"""
WITH reports AS ({SMOOTHED_WEATHER})
SELECT 'region' AS source_level, city, region, reporttime, {_Z_SCORES}
FROM reports WINDOW place AS (PARTITION BY city, region)
UNION ALL
SELECT 'city', city, '', reporttime, avg(temperature), avg(humidity)
FROM (SELECT city, reporttime, {_Z_SCORES} FROM reports WINDOW place AS (PARTITION BY city)) GROUP BY city, reporttime
"""

_STANDARDIZED_DAYS = _household_days_sql(
    WEATHER_SOURCES,
    complete_day_vectors_sql(_STANDARDIZED_SERIES, "source_level, city, region"),
    _SUBSET_BY_HOUSEHOLD,
    income_vectors_sql("zscore"),
)

STANDARDIZED_SAMPLES = f"SELECT * FROM ({_STANDARDIZED_DAYS}) WHERE label IS NOT NULL"


def _scale_by_stored_range_sql(column: str, partition_keys: str) -> str:
    subset_window = f"OVER (PARTITION BY {partition_keys}, subset)"
    location_window = f"OVER (PARTITION BY {partition_keys})"
    train_value = f"CASE WHEN subset = 'train' THEN {column} END"
    value_range = f"""CASE WHEN bool_or(subset = 'train') {location_window} THEN max({train_value}) {location_window} - min({train_value}) {location_window}
                    ELSE max({column}) {subset_window} - min({column}) {subset_window} END"""
    return f"({column} - min({column}) {subset_window}) / nullif({value_range}, 0) AS {column}"


_SERIES_BY_DATE = f"""
WITH reports AS ({WEATHER_BY_DATE})
SELECT subset, 'region' AS source_level, city, region, reporttime,
       {_scale_by_stored_range_sql("temperature", "city, region")}, {_scale_by_stored_range_sql("humidity", "city, region")}
FROM reports
UNION ALL
SELECT subset, 'city', city, '', reporttime, avg(temperature), avg(humidity)
FROM (SELECT subset, city, reporttime, {_scale_by_stored_range_sql("temperature", "city")}, {_scale_by_stored_range_sql("humidity", "city")} FROM reports)
GROUP BY subset, city, reporttime
"""

SAMPLES_BY_DATE = " UNION ALL ".join(
    _household_days_sql(
        weather_sources_sql(f"FROM ({WEATHER_BY_DATE}) WHERE subset = {subset}"),
        complete_day_vectors_sql(
            f"FROM ({_SERIES_BY_DATE}) WHERE subset = {subset}",
            "source_level, city, region",
        ),
        subset,
    )
    + " AND group_id IS NOT NULL"
    for subset in ("'train'", "'test'")
)

SAMPLE_AUDIT = f"""
WITH counts AS (SELECT user_id, count(*) AS samples FROM ({SAMPLES}) GROUP BY 1)
SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM user_groups) THEN 'no_groups'
            WHEN NOT is_complete THEN 'incomplete_features'
            WHEN tax_vector IS NULL THEN 'no_tax'
            WHEN source_level = 'none' THEN 'no_weather'
            WHEN samples IS NULL THEN 'no_valid_day' ELSE 'used' END AS outcome,
       coalesce(samples, 0) AS sample_count
FROM ({HOUSEHOLD_VECTORS}) JOIN ({WEATHER_SOURCES}) USING (user_id) LEFT JOIN counts USING (user_id)
     LEFT JOIN ({INCOME_VECTORS}) incomes ON incomes.city = location_city AND township = location_area
"""

ENCODED_LABELS = f"""
WITH samples AS ({SAMPLES})
SELECT user_id, sample_date, subset, label, [(class = label)::INT FOR class IN classes] AS one_hot
FROM (SELECT *, (SELECT coalesce(list_sort(list(DISTINCT label)), []) FROM samples WHERE subset = 'train') AS classes
      FROM samples)
"""
