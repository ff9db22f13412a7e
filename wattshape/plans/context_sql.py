"""DuckDB queries that reproduce the results of the income and weather jobs using standard window functions."""

from wattshape.plans.households_sql import HOUSEHOLD_VECTORS, nan_to_null_sql


def min_max(column: str, window: str) -> str:
    min_expr = f"min({column}) OVER {window}"
    max_expr = f"max({column}) OVER {window}"
    return f"({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0)"


def z_score_sql(column: str, window: str, fit_expr: str | None = None) -> str:
    expr = fit_expr or column
    has_variance = f"min({expr}) OVER {window} < max({expr}) OVER {window}"
    return f"CASE WHEN {has_variance} THEN ({column} - avg({expr}) OVER {window}) / stddev_samp({expr}) OVER {window} END"


TAX_RECORDS = rf"""
SELECT split_part(file_name, '_', 1) AS city,
       TRY_CAST(split_part(split_part(file_name, '_', 2), '.', 1) AS INT) AS tax_year, * EXCLUDE (file_name)
FROM ({nan_to_null_sql("income_tax", "mean_income", "median_income")})
WHERE regexp_full_match(file_name, '\pL+_[0-9]{{1,4}}\.csv')
"""

SCALED_TAX_RECORDS = f"""
SELECT city, tax_year, township, village,
       {min_max("mean_income", "place")} AS mean_minmax, {min_max("median_income", "place")} AS median_minmax,
       {z_score_sql("mean_income", "place")} AS mean_zscore, {z_score_sql("median_income", "place")} AS median_zscore
FROM ({TAX_RECORDS}) WHERE township IS NOT NULL WINDOW place AS (PARTITION BY city, township)
"""


def income_vectors_sql(scaler: str) -> str:
    """Build the SQL for township income vectors from either the ``minmax`` or the ``zscore`` columns."""
    return f"""
    SELECT city, township, list(mean_{scaler} ORDER BY tax_year) || list(median_{scaler} ORDER BY tax_year) AS tax_vector
    FROM ({SCALED_TAX_RECORDS}) WHERE village = '合計' GROUP BY 1, 2
    HAVING list(tax_year ORDER BY tax_year) = [101, 102, 103, 104, 105] AND count(mean_{scaler} + median_{scaler}) = 5"""


INCOME_VECTORS = income_vectors_sql("minmax")

STATION_REPORTS = f"""
SELECT split_part(area, '-', 1) AS city, split_part(area, '-', 2) AS region, reporttime, temperature, humidity
FROM ({nan_to_null_sql("city_weather", "temperature", "humidity")}) WHERE area LIKE '%-%' AND reporttime IS NOT NULL
"""

SMOOTHED_WEATHER = f"""
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY city, region) AS reports,
           row_number() OVER (
               PARTITION BY city, region ORDER BY reporttime, temperature NULLS FIRST, humidity NULLS FIRST) AS place
    FROM ({STATION_REPORTS}) WHERE reporttime::DATE > DATE '2018-07-01' AND reporttime::DATE < DATE '2018-07-30')
SELECT city, region, reporttime, median(temperature) OVER near AS temperature, median(humidity) OVER near AS humidity
FROM numbered WHERE place BETWEEN 2 AND reports - 2
WINDOW near AS (PARTITION BY city, region ORDER BY place ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
UNION ALL
SELECT city, region, reporttime, temperature, humidity FROM numbered WHERE place NOT BETWEEN 2 AND reports - 2
"""

CITY_WEATHER = f"""
SELECT city, reporttime, count(DISTINCT region) AS region_count, avg(temperature) AS temperature,
       avg(humidity) AS humidity, avg(unit_temperature) AS temperature_scaled, avg(unit_humidity) AS humidity_scaled
FROM (SELECT *, {min_max("temperature", "place")} AS unit_temperature, {min_max("humidity", "place")} AS unit_humidity
      FROM ({SMOOTHED_WEATHER}) WINDOW place AS (PARTITION BY city))
GROUP BY 1, 2
"""

WEATHER_BY_DATE = f"""
SELECT *, CASE WHEN reporttime::DATE < DATE '2018-07-23' THEN 'train' ELSE 'test' END AS subset
FROM ({SMOOTHED_WEATHER}) WHERE reporttime::DATE != DATE '2018-07-23'
"""

STANDARDIZED_WEATHER = f"""
SELECT city, region, reporttime, subset,
       {z_score_sql("temperature", "place", "CASE WHEN counts THEN temperature END")} AS temperature_z,
       {z_score_sql("humidity", "place", "CASE WHEN counts THEN humidity END")} AS humidity_z
FROM (SELECT *, subset = 'train' OR NOT bool_or(subset = 'train') OVER (PARTITION BY city, region) AS counts
      FROM ({WEATHER_BY_DATE}))
WINDOW place AS (PARTITION BY city, region)
"""


def complete_day_vectors_sql(series_sql: str, keys: str) -> str:
    """Build the SQL that aggregates a scaled weather series into one vector per complete day."""
    return f"""
    SELECT {keys}, reporttime::DATE AS weather_date,
           list(temperature ORDER BY reporttime) || list(humidity ORDER BY reporttime) AS weather_vector
    FROM ({series_sql}) GROUP BY ALL
    HAVING count(*) = 24 AND count(DISTINCT reporttime) = 24 AND count(temperature + humidity) = 24"""


_SCALED_SERIES = f"""
SELECT 'region' AS source_level, city, region, reporttime,
       {min_max("temperature", "place")} AS temperature, {min_max("humidity", "place")} AS humidity
FROM ({SMOOTHED_WEATHER}) WINDOW place AS (PARTITION BY city, region)
UNION ALL
SELECT 'city', city, '', reporttime, temperature_scaled, humidity_scaled FROM ({CITY_WEATHER})
"""

WEATHER_VECTORS = complete_day_vectors_sql(_SCALED_SERIES, "source_level, city, region")


def weather_sources_sql(reports_sql: str) -> str:
    """Build the SQL that assigns each household a weather source, based on the available station reports."""
    return f"""
    WITH stations AS (SELECT DISTINCT city, region FROM ({reports_sql})),
    homes AS (SELECT *, trim(location_area, '區') AS name FROM ({HOUSEHOLD_VECTORS})),
    levels AS (
        SELECT *, CASE WHEN EXISTS (FROM stations WHERE city = location_city AND region = name) THEN 'region'
                       WHEN EXISTS (FROM stations WHERE city = location_city) THEN 'city'
                       ELSE 'none' END AS source_level
        FROM homes)
    SELECT user_id, source_level, CASE WHEN source_level != 'none' THEN location_city END AS city,
           CASE source_level WHEN 'region' THEN name WHEN 'city' THEN '' END AS region
    FROM levels"""


WEATHER_SOURCES = weather_sources_sql(SMOOTHED_WEATHER)
