"""DuckDB reference queries for the jobs in ``feeds``."""

from ticktally.plans.common_sql import (
    IS_ADDRESS,
    TOKENS,
    window_start_sql,
    next_tick_sql,
)

ARRIVAL_DELAY_PROFILE = """
SELECT * EXCLUDE (known), known[ceil(len(known) / 2)::INT] AS p50_ms,
       known[ceil(99 * len(known) / 100)::INT] AS p99_ms, known[-1] AS max_ms
FROM (
    SELECT feed_id, count(*) AS line_count, count(*) FILTER (delay IS NULL) AS untimed,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 30000) AS late,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS known
    FROM (SELECT feed_id, epoch_ms(ts) - epoch_ms(sent_at) AS delay FROM text_lines)
    GROUP BY feed_id)
"""

_WINDOW_COUNTS = f"""(
    SELECT feed_id, {window_start_sql("ts", 10)} AS window_start, word, count(*) AS total
    FROM {TOKENS} GROUP BY ALL)"""

MAX_WINDOW_SIZE = f"""
SELECT feed_id, coalesce(total, 0) AS max_window_size, window_start, word
FROM (SELECT feed_id FROM text_lines UNION SELECT feed_id FROM text_feeds)
LEFT JOIN {_WINDOW_COUNTS} USING (feed_id)
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY total DESC, window_start, word) = 1
"""

REJECT_RATE_ALERTS = f"""
WITH high AS (
    SELECT feed_id, tick, count(*) / 10 AS rate
    FROM (SELECT feed_id, {next_tick_sql("ts", 5)} + to_seconds(unnest([0, 5])) AS tick
          FROM {TOKENS} WHERE NOT {IS_ADDRESS})
    GROUP BY feed_id, tick HAVING rate > 4),
starts AS (
    SELECT *, if(lag(tick) OVER feed = tick - INTERVAL 5 SECOND, NULL, tick) AS started
    FROM high WINDOW feed AS (PARTITION BY feed_id ORDER BY tick))
SELECT feed_id, first_tick, max(tick) AS last_tick, max(rate) AS peak_rate
FROM (SELECT *, max(started) OVER (PARTITION BY feed_id ORDER BY tick) AS first_tick FROM starts)
GROUP BY feed_id, first_tick HAVING count(*) >= 3
"""

FEED_METRIC_MESSAGES = f"""
WITH minutes AS (
    SELECT feed_id, host, job_name, {next_tick_sql("ts", 60)} AS tick, count(*) AS arrived
    FROM text_lines JOIN text_feeds USING (feed_id)
    WHERE line IS NOT NULL AND host IS NOT NULL AND port BETWEEN 1 AND 65535 GROUP BY ALL),
ticks AS (
    SELECT *, least(500, sum(arrived) OVER (PARTITION BY feed_id ORDER BY tick))::BIGINT AS held
    FROM minutes),
windows AS (
    SELECT feed_id, window_start, max(total) AS peak, sum(if({IS_ADDRESS}, 0, total)) AS rejects
    FROM {_WINDOW_COUNTS} GROUP BY ALL),
readings AS (
    SELECT t.*, coalesce(sum(rejects), 0)::BIGINT AS rejected, coalesce(max(peak), 0) AS largest,
           coalesce(sum(rejects) FILTER (window_start = tick - INTERVAL 10 SECOND), 0) / 10 AS pace
    FROM ticks t LEFT JOIN windows w ON w.feed_id = t.feed_id AND window_start < tick GROUP BY ALL),
metrics AS (
    SELECT *, 'outCounter' AS name, 'counter' AS type, rejected AS reading, NULL::DOUBLE AS rate,
           json_object('count', rejected) AS value FROM readings
    UNION ALL SELECT *, 'noEmailMeter', 'meter', rejected, pace,
           json_object('count', rejected, 'rate', pace) FROM readings
    UNION ALL SELECT *, 'maxWindowSize', 'gauge', largest, NULL,
           json_object('value', largest) FROM readings
    UNION ALL SELECT *, 'das', 'histogram', held, NULL,
           json_object('count', held, 'min', 1, 'max', 1, 'mean', 1e0, 'stddev', 0e0, 'p50', 1e0,
                       'p75', 1e0, 'p95', 1e0, 'p98', 1e0, 'p99', 1e0, 'p999', 1e0) FROM readings)
SELECT feed_id, tick, name, reading, rate,
       json_object('cluster', NULL, 'type', type, 'name', name, 'host', host,
                   'time_stamp', epoch_ms(tick),
                   'metric', json_object('feed_id', feed_id::VARCHAR, 'job_name', job_name),
                   'value', value)::VARCHAR AS message
FROM metrics
"""
