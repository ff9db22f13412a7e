"""DuckDB queries that reproduce the results of the raw meter reading jobs."""


def divide_half_even_sql(dividend: str, divisor: str) -> str:
    """Return SQL that divides two non-negative integers and rounds to the nearest integer, with ties to even."""
    quotient = f"(({dividend}) // ({divisor}))"
    twice_remainder = f"2 * (({dividend}) % ({divisor}))"
    rounds_up = f"{twice_remainder} > ({divisor}) OR ({twice_remainder} = ({divisor}) AND {quotient} % 2 = 1)"
    return f"CAST({quotient} + CASE WHEN {rounds_up} THEN 1 ELSE 0 END AS BIGINT)"


TIMESTAMPED_READINGS = """
SELECT * EXCLUDE (parsed) REPLACE (CASE WHEN NOT isnan(w) THEN w END AS w),
       CASE WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = reporttime THEN parsed END AS reported_at
FROM (SELECT *, try_strptime(reporttime, '%Y-%m-%d %H:%M:%S') AS parsed FROM meter_readings)
"""

USABLE_READINGS = f"""
SELECT * FROM ({TIMESTAMPED_READINGS}) WHERE channelid = 0 AND w BETWEEN 0 AND 10000 AND reported_at IS NOT NULL
"""

READINGS_EXTRACT = f"""
SELECT user_id, reported_at, w FROM ({TIMESTAMPED_READINGS})
WHERE channelid = 0 AND reported_at BETWEEN TIMESTAMP '2018-07-09' AND TIMESTAMP '2018-07-23'
"""

QUARTER_HOUR_LEVELS = f"""
SELECT user_id, time_bucket(INTERVAL 15 MINUTE, reported_at) AS period_start, count(*) AS reading_count,
       {divide_half_even_sql("sum(CAST(w * 1000000 AS BIGINT))", "count(*) * 10000")} AS centiwatts
FROM ({USABLE_READINGS}) GROUP BY 1, 2
"""

QUARTER_HOUR_MEANS = f"""
SELECT user_id, period_start, reading_count, centiwatts / 100 AS mean_w FROM ({QUARTER_HOUR_LEVELS})
"""


def _parse_time_sql(time_format: str) -> str:
    parsed = f"try_strptime(reporttime, '{time_format}')"
    return f"CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '{time_format}') = reporttime THEN {parsed} END"


PARSED_TIMES = f"""
SELECT user_id, channelid, coalesce(dashed, slashed) AS reported_at,
       CASE WHEN dashed IS NOT NULL THEN 1 WHEN slashed IS NOT NULL THEN 2 END AS format_no,
       CASE WHEN NOT isnan(w) THEN w END AS w, received_on
FROM (SELECT *, {_parse_time_sql("%Y-%m-%d %H:%M:%S")} AS dashed, {_parse_time_sql("%Y/%m/%d %H:%M:%S")} AS slashed
      FROM meter_readings)
"""
