"""DuckDB reference queries for the jobs in ``counters``."""

from ticktally.plans.common_sql import (
    SAMPLES,
    samples_sql,
    window_start_sql,
    next_tick_sql,
    variable_or_empty,
)

RUNNING_SAMPLE_SUM = f"""
SELECT seq, series_id, sum(value) OVER (PARTITION BY series_id ORDER BY ts, seq)::BIGINT AS total
FROM {SAMPLES}
"""

COUNTER_TICKS = f"""
SELECT *, sum(increase) OVER (PARTITION BY series_id ORDER BY tick)::BIGINT AS count
FROM (SELECT series_id, {next_tick_sql("ts", 10)} AS tick, sum(value)::BIGINT AS increase
      FROM {samples_sql("counter")} GROUP BY ALL)
"""

_COUNTERS = f"""(
    SELECT series_id, metric_name, {variable_or_empty("job_id")} AS job_id,
           {variable_or_empty("operator_id")} AS operator_id,
           {variable_or_empty("operator_name")} AS operator_name,
           {variable_or_empty("subtask_index")} AS instance, {variable_or_empty("host")} AS host,
           coalesce(sum(value), 0) AS amount
    FROM metric_series LEFT JOIN {SAMPLES} USING (series_id) WHERE type = 'counter' GROUP BY ALL)"""

INSTANCE_COUNTERS = f"""
SELECT *, sum(count) OVER (PARTITION BY job_id, operator_id, metric_name)::BIGINT AS operator_count,
       count / nullif(operator_count, 0) AS share
FROM (SELECT job_id, operator_id, metric_name, instance, sum(amount)::BIGINT AS count
      FROM {_COUNTERS} GROUP BY ALL)
"""

COUNTER_ROLLUP = f"""
WITH counters AS {_COUNTERS}
SELECT metric_name, level, job_id, operator_name, host, count(*) AS series,
       sum(amount)::BIGINT AS total
FROM (SELECT metric_name, amount, 'operator' AS level, job_id, operator_name FROM counters
      UNION ALL BY NAME SELECT metric_name, amount, 'job' AS level, job_id FROM counters
      UNION ALL BY NAME SELECT metric_name, amount, 'host' AS level, host FROM counters
      UNION ALL BY NAME SELECT metric_name, amount, 'all' AS level FROM counters)
GROUP BY ALL
"""

DROP_RATIO = f"""
SELECT *, dropped / nullif(received, 0) AS ratio
FROM (SELECT {variable_or_empty("job_id")} AS job_id, {window_start_sql("ts", 300)} AS window_start,
             sum(if(metric_name = 'recordsIn', value, 0))::BIGINT AS received,
             sum(if(metric_name = 'recordsDropped', value, 0))::BIGINT AS dropped
      FROM {samples_sql("counter")} WHERE metric_name IN ('recordsIn', 'recordsDropped')
      GROUP BY ALL)
"""

TRAILING_RATES = f"""
SELECT series_id, tick, sum(value) / 10 AS rate
FROM (SELECT series_id, value, {next_tick_sql("ts", 5)} + to_seconds(unnest([0, 5])) AS tick
      FROM {samples_sql("meter")})
GROUP BY ALL
"""

METER_RATES = f"""
SELECT r.series_id, tick, sum(value)::BIGINT AS count, rate
FROM ({TRAILING_RATES}) r JOIN {SAMPLES} s ON s.series_id = r.series_id AND s.ts < r.tick
GROUP BY ALL
"""

SMOOTHED_METER_RATES = f"""
WITH steps AS (
    SELECT series_id, {next_tick_sql("ts", 5)} AS step, {next_tick_sql("ts", 60)} AS tick,
           sum(value) AS events
    FROM {samples_sql("meter")} GROUP BY ALL),
aged AS (
    SELECT t.*, events / 5 AS rate, epoch(t.tick - step) AS age
    FROM (SELECT series_id, tick FROM steps GROUP BY ALL HAVING sum(events) > 0) t
    JOIN steps s ON s.series_id = t.series_id AND step <= t.tick)
SELECT series_id, tick, sum(rate * (1 - exp(-5 / 60)) * exp(-age / 60)) AS rate_1m,
       sum(rate * (1 - exp(-5 / 300)) * exp(-age / 300)) AS rate_5m,
       sum(rate * (1 - exp(-5 / 900)) * exp(-age / 900)) AS rate_15m
FROM aged GROUP BY ALL
"""
