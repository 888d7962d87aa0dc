"""DuckDB reference queries for the jobs in ``histograms``."""

from ticktally.plans.common_sql import (
    RETAINED_SAMPLES,
    quantile_sql,
    samples_sql,
    window_start_sql,
    statistics_sql,
    variable_or_empty,
)

HISTOGRAM_SUMMARY = f"""
SELECT series_id, {statistics_sql("held")}
FROM metric_series
LEFT JOIN (SELECT series_id, list(value ORDER BY value) AS held FROM {RETAINED_SAMPLES} GROUP BY ALL)
USING (series_id)
WHERE type = 'histogram'
"""

POOLED_HISTOGRAMS = f"""
SELECT * EXCLUDE (pool), len(pool) AS count, list_avg(pool) AS mean,
       {quantile_sql("pool", 0.5)} AS p50, {quantile_sql("pool", 0.95)} AS p95,
       {quantile_sql("pool", 0.99)} AS p99
FROM (SELECT {variable_or_empty("job_id")} AS job_id,
             {variable_or_empty("operator_id")} AS operator_id, metric_name,
             count(DISTINCT series_id) AS series, list(value ORDER BY value) AS pool
      FROM {RETAINED_SAMPLES} GROUP BY ALL)
"""

HISTOGRAM_HEATMAP = f"""
SELECT *, sum(samples) OVER (cells ORDER BY bucket) / sum(samples) OVER cells AS cumulative_share
FROM (SELECT metric_name, {window_start_sql("ts", 60)} AS window_start,
             len([b FOR b IN range(63) IF value >= (1::BIGINT << b)])::INT AS bucket,
             count(*) AS samples
      FROM {samples_sql("histogram")} GROUP BY ALL)
WINDOW cells AS (PARTITION BY metric_name, window_start)
"""

SORTED_HISTOGRAM_VALUES = f"""
SELECT series_id, list(value ORDER BY value) AS history FROM {samples_sql("histogram")} GROUP BY ALL
"""

HISTOGRAM_ANOMALIES = f"""
WITH timed AS (
    SELECT seq, series_id, value, {window_start_sql("ts", 3600)} AS hour_start,
           median(value::DOUBLE) OVER (PARTITION BY series_id, hour_start) AS middle
    FROM {samples_sql("histogram")}),
norms AS (
    SELECT series_id, hour_start + INTERVAL 1 HOUR AS hour_start, middle AS baseline,
           median(abs(value - middle)) AS spread
    FROM timed GROUP BY ALL HAVING count(*) >= 30)
SELECT seq, series_id, value, baseline, spread, (value - baseline) / spread AS score
FROM timed JOIN norms USING (series_id, hour_start)
WHERE spread > 0 AND abs(value - baseline) > 8 * spread
"""
