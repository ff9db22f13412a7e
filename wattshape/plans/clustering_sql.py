"""DuckDB queries for the reports on stored cluster models."""

CENTERS = """
SELECT cluster_model_id, model_name, reporttime, unnest(range(len(centers)))::INT AS group_id, unnest(centers) AS center
FROM cluster_models
"""

CENTER_STATISTICS = f"""
SELECT cluster_model_id, group_id, model_name, avg(watts) AS mean_w, stddev_samp(watts) AS std_w, min(watts) AS min_w,
       quantile_cont(watts, 0.25) AS p25_w, quantile_cont(watts, 0.5) AS p50_w, quantile_cont(watts, 0.75) AS p75_w,
       max(watts) AS max_w
FROM (SELECT *, round_even(stored * 100, 0) / 100 AS watts FROM (SELECT *, unnest(center) AS stored FROM ({CENTERS})))
GROUP BY 1, 2, 3
"""

CENTER_CURVES = f"""
SELECT model_name, group_id, slot::INT AS slot, reporttime, (slot - 1) / 4 AS hour_of_day, power_w
FROM (SELECT *, unnest(range(1, 97)) AS slot, unnest(center) AS power_w FROM ({CENTERS}))
QUALIFY reporttime = max(reporttime) OVER (PARTITION BY model_name)
"""
