"""DuckDB reference queries for the jobs in ``gauges``."""

from ticktally.plans.common_sql import (
    GAUGE_NUMBER,
    GAUGES,
    samples_sql,
    window_start_sql,
    next_tick_sql,
)

NUMERIC_READINGS = f"""
SELECT series_id, ts, seq, {GAUGE_NUMBER} AS number FROM {GAUGES} WHERE number IS NOT NULL
"""

GAUGE_TICKS = f"""
WITH ticks AS (
    SELECT series_id, unnest(generate_series(
        {next_tick_sql("min(ts)", 60)}, {next_tick_sql("max(ts)", 60)}, INTERVAL 1 MINUTE)) AS tick
    FROM gauge_samples GROUP BY series_id),
instants AS (
    SELECT series_id, ts::TIMESTAMP AS ts, arg_max_null(value, seq) AS value
    FROM gauge_samples GROUP BY ALL)
SELECT t.series_id, tick, value, ts AS sampled_at,
       row_number() OVER series = 1 OR value IS DISTINCT FROM lag(value) OVER series AS changed
FROM ticks t ASOF JOIN instants i ON t.series_id = i.series_id AND tick > ts
WINDOW series AS (PARTITION BY t.series_id ORDER BY tick)
"""

GAUGE_TIME_WEIGHTED_MEAN = f"""
WITH holds AS (
    SELECT series_id, {GAUGE_NUMBER} AS number, ts::TIMESTAMP AS began,
           lead(ts) OVER (PARTITION BY series_id ORDER BY ts, seq)::TIMESTAMP AS ended
    FROM {GAUGES}),
parts AS (
    SELECT *, epoch_ms(least(ended, window_start + INTERVAL 10 MINUTE))
              - epoch_ms(greatest(began, window_start)) AS held
    FROM (SELECT *, unnest(generate_series({window_start_sql("began", 600)}, ended, INTERVAL 10 MINUTE))
                    AS window_start
          FROM holds WHERE number IS NOT NULL))
SELECT series_id, window_start, sum(held)::BIGINT AS covered_ms,
       sum(number * held) / sum(held) AS mean
FROM parts WHERE held > 0 GROUP BY ALL
"""

_INSTANCE_COLUMNS = """variables['<job_id>'] AS job, variables['<operator_id>'] AS stage,
           variables['<subtask_index>'] AS subtask"""

LATENCY_WITH_QUEUE_DEPTH = f"""
WITH latencies AS (
    SELECT seq, series_id, value, ts, {_INSTANCE_COLUMNS}
    FROM {samples_sql("histogram")} WHERE metric_name = 'latencyMicros'),
depths AS (
    SELECT ts, arg_max(number, seq) AS number, {_INSTANCE_COLUMNS}
    FROM ({NUMERIC_READINGS}) JOIN metric_series USING (series_id)
    WHERE type = 'gauge' AND metric_name = 'queueDepth' GROUP BY ALL)
SELECT seq, series_id, value AS latency,
       if(d.ts >= l.ts - INTERVAL 5 MINUTE, number, NULL) AS queue_depth,
       if(d.ts >= l.ts - INTERVAL 5 MINUTE, d.ts, NULL)::TIMESTAMP AS depth_ts
FROM latencies l ASOF LEFT JOIN depths d
  ON l.job = d.job AND l.stage = d.stage AND l.subtask = d.subtask AND l.ts >= d.ts
"""

GAUGE_TREND_FORECAST = f"""
WITH points AS (
    SELECT *, (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY series_id))) / 3600e6 AS x
    FROM ({NUMERIC_READINGS})),
fits AS (
    SELECT series_id, min(number) = max(number) AS flat, regr_slope(number, x) AS slope,
           regr_intercept(number, x) AS at_last
    FROM points GROUP BY series_id HAVING count(*) >= 10 AND min(ts) < max(ts))
SELECT series_id, count(*) AS readings, if(flat, 0, slope) AS slope_per_hour,
       max(ts)::TIMESTAMP + INTERVAL 1 HOUR AS forecast_at, at_last + slope AS forecast,
       if(flat, 0, sqrt(avg(pow(number - at_last - slope * x, 2)))) AS rmse
FROM points JOIN fits USING (series_id) GROUP BY series_id, flat, slope, at_last
"""
