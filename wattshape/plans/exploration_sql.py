"""DuckDB queries that reproduce the results of the exploration jobs with their default arguments."""

from itertools import combinations

from wattshape.plans.households_sql import SURVEY

SURVEY_PREVIEW = f"SELECT * FROM ({SURVEY}) ORDER BY row_no LIMIT 10"

ATTRIBUTE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, attribute, column_no, data_type,
           count(*) FILTER (text != CASE data_type WHEN 'float' THEN 'nan' ELSE '' END) AS filled_count,
           filled_count < (SELECT count(*) FROM {table}) AS has_missing
    FROM (SELECT column_name AS attribute, (row_number() OVER ())::INT AS column_no,
                 CASE column_type WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'text' WHEN 'DATE' THEN 'date'
                      ELSE 'integer' END AS data_type
          FROM (DESCRIBE {table}))
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME attribute VALUE text)
         USING (attribute)
    GROUP BY attribute, column_no, data_type"""
    for table in ("meter_readings", "household_survey")
)

READINGS_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS attribute, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM meter_readings WHERE NOT isnan(x))"""
    for name in ("channelid", "w")
)


def _binned_sql(name: str, num_bins: int) -> str:
    return f"""
    SELECT '{name}' AS attribute, row_no, low, high,
           if(low = high, 0, least(floor({num_bins} * (x - low) / (high - low)), {num_bins - 1}))::INT AS bin_no
    FROM (SELECT row_no, {name}::DOUBLE AS x, min(x) OVER () AS low, max(x) OVER () AS high FROM ({SURVEY}))
    WHERE x IS NOT NULL"""


SURVEY_HISTOGRAMS = f"""
WITH binned AS ({" UNION ALL ".join(_binned_sql(name, 50) for name in ("floor_area", "building_age", "issue_4"))}),
bins AS (SELECT *, unnest(range(50))::INT AS bin_no FROM (SELECT DISTINCT attribute, low, high FROM binned))
SELECT attribute, bin_no, low + bin_no * (high - low) / 50 AS lower_edge,
       low + (bin_no + 1) * (high - low) / 50 AS upper_edge, count(row_no) AS value_count
FROM bins LEFT JOIN binned USING (attribute, low, high, bin_no) GROUP BY attribute, bin_no, low, high
"""

SURVEY_PAIR_GRID = " UNION ALL ".join(
    f"""
    SELECT x.attribute AS attribute_x, y.attribute AS attribute_y, x.bin_no AS bin_x, y.bin_no AS bin_y,
           count(*) AS row_count
    FROM ({_binned_sql(x, 20)}) x JOIN ({_binned_sql(y, 20)}) y USING (row_no) GROUP BY ALL"""
    for x, y in [
        ("floor_area", "occupants"),
        ("floor_area", "issue_4"),
        ("occupants", "issue_4"),
    ]
)

SURVEY_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{x}' AS attribute_x, '{y}' AS attribute_y, count(*) AS row_count,
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation
    FROM ({SURVEY}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in combinations(
        ["floor_area", "occupants", "num_air_conditioners", "issue_4"], 2
    )
)
