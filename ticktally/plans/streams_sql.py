"""DuckDB reference queries for the final results of the ``streams`` jobs over the full input."""

from ticktally.plans.common_sql import (
    ADDRESSES,
    EVENTS,
    GAUGE_NUMBER,
    IS_ADDRESS,
    IS_SUPPORTED,
    LATEST_EVENTS,
    RECENCY_RANK,
    RECORD,
    SAMPLES,
    TOKENS,
    samples_sql,
    window_start_sql,
    next_tick_sql,
    variable_or_empty,
)
from ticktally.plans.histograms_sql import HISTOGRAM_SUMMARY
from ticktally.plans.reporting_sql import ALL_REPORTS, MESSAGE_KEY_EXPR, message_sql
from ticktally.plans.topic_sql import (
    PARSED_MESSAGES,
    REPORTS,
    SOURCE_COLUMNS,
    json_field_sql,
)

RUNNING_WORD_RECORDS = f"""
SELECT word, row_number() OVER (PARTITION BY word) AS total, {RECORD} AS record FROM {TOKENS}
"""

ADDRESS_RECORDS_AND_REJECTS = f"""
SELECT 'record' AS kind, word AS name, row_number() OVER (PARTITION BY word) AS total
FROM {ADDRESSES}
UNION ALL SELECT 'counter', 'outCounter', count(*) FROM {TOKENS} WHERE NOT {IS_ADDRESS}
"""

ADDRESS_TOTALS_AND_INSTANCE_REJECTS = f"""
WITH rejects AS (SELECT seq & 1 AS instance FROM {TOKENS} WHERE NOT {IS_ADDRESS})
SELECT 'address' AS kind, word AS name, -1 AS instance, count(*) AS total
FROM {ADDRESSES} GROUP BY word
UNION ALL SELECT 'counter', 'outCounter', 0, count(*) FROM rejects WHERE instance = 0
UNION ALL SELECT 'counter', 'outCounter', 1, count(*) FROM rejects WHERE instance = 1
"""

REJECT_METER_READINGS = f"""
WITH steps AS (
    SELECT {next_tick_sql("ts", 5)} AS step, count(*) FILTER (NOT {IS_ADDRESS}) AS rejects,
           count(*) FILTER ({IS_ADDRESS}) AS addresses
    FROM {TOKENS} GROUP BY step)
SELECT tick, sum(rejects)::BIGINT AS rejected, sum(addresses)::BIGINT AS accepted,
       sum(rejects) FILTER (step > tick - INTERVAL 10 SECOND) / 10 AS rate
FROM (SELECT DISTINCT step + to_seconds(unnest([0, 5])) AS tick FROM steps WHERE rejects > 0)
JOIN steps ON step <= tick GROUP BY tick
"""

WINDOW_RECORDS_WITH_GAUGE = f"""
SELECT *, {RECORD} AS record, max(total) OVER (ORDER BY window_start) AS max_window_size
FROM (SELECT {window_start_sql("ts", 10)} AS window_start, {next_tick_sql("ts", 10)} AS window_end, word,
             count(*) AS total
      FROM {TOKENS} GROUP BY ALL)
"""

UNIT_RECORDS = f"SELECT seq, pos, word, '(' || word || ',1)' AS record FROM {TOKENS}"

WINDOW_FIGURES = f"""
SELECT window_start, coalesce(words, 0) AS words, coalesce(tokens, 0) AS tokens,
       least(500, sum(arrived) OVER (ORDER BY window_start))::BIGINT AS retained,
       1e0 AS mean, 0e0 AS stddev, 1e0 AS p99
FROM (SELECT {window_start_sql("ts", 10)} AS window_start, count(*) AS arrived
      FROM text_lines WHERE line IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT {window_start_sql("ts", 10)} AS window_start, count(DISTINCT word) AS words,
                  count(*) AS tokens
           FROM {TOKENS} GROUP BY ALL) USING (window_start)
"""

KEYED_MESSAGES = f"""
SELECT series_id, tick, type, cluster, topic, count, rate, reading, {MESSAGE_KEY_EXPR} AS key,
       {message_sql("cluster")} AS message
FROM (SELECT *, settings['cluster'] AS cluster, coalesce(settings['topic'], 'metrics') AS topic,
             coalesce(settings['keyBy'], '') AS key_by, epoch_ms(tick) AS time_stamp
      FROM ({ALL_REPORTS}) JOIN reporter_configs USING (reporter_id)
      WHERE settings['bootstrap.servers'] IS NOT NULL)
"""

INGESTED_MESSAGES = f"""
SELECT seq, status, cluster, type, name, host, time_stamp,
       coalesce(len(entries), 0)::INT AS label_count, count, rate, p99, reading
FROM {REPORTS}
UNION ALL BY NAME SELECT seq, status FROM {PARSED_MESSAGES} WHERE status <> 'ok'
"""

LATEST_REPORTS = f"""
SELECT {SOURCE_COLUMNS}, type, time_stamp, seq, count FROM {REPORTS}
QUALIFY row_number() OVER (PARTITION BY {SOURCE_COLUMNS}, type ORDER BY time_stamp DESC, seq DESC) = 1
"""

CURRENT_WORD_TOTALS = f"""
SELECT word, count(*) AS total, max(ts)::TIMESTAMP AS last_seen FROM {TOKENS} GROUP BY word
"""

ON_TIME_WINDOW_COUNTS = f"""
SELECT {window_start_sql("sent_at", 10)} AS window_start, word, count(*) AS total
FROM {TOKENS} WHERE abs(epoch_us(ts) - epoch_us(sent_at)) <= 30000000 GROUP BY ALL
"""

FEED_SESSIONS = """
WITH starts AS (
    SELECT *, if(ts - lag(ts) OVER (PARTITION BY feed_id ORDER BY ts) < INTERVAL 60 SECOND,
                 NULL, ts) AS started
    FROM text_lines)
SELECT feed_id, first_ts::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts,
       count(*) AS line_count, coalesce(sum(length(line)), 0)::BIGINT AS characters
FROM (SELECT *, max(started) OVER (PARTITION BY feed_id ORDER BY ts) AS first_ts FROM starts)
GROUP BY ALL
"""

CURRENT_COUNTER_TOTALS = f"""
SELECT series_id, sum(value)::BIGINT AS count, count(*) AS samples,
       max(ts)::TIMESTAMP AS updated_at
FROM {samples_sql("counter")} GROUP BY series_id
"""

CURRENT_GAUGE_READINGS = f"""
SELECT series_id, ts::TIMESTAMP AS ts, seq, value, {GAUGE_NUMBER} AS number
FROM (SELECT * FROM gauge_samples QUALIFY {RECENCY_RANK} = 1)
"""

CURRENT_HISTOGRAMS = f"SELECT * FROM ({HISTOGRAM_SUMMARY}) WHERE count > 0"

LIVE_SERIES = f"""
SELECT series_id, type, metric_name, ts::TIMESTAMP AS added_at, variables['<host>'] AS host,
       variables['<job_name>'] AS job_name
FROM {LATEST_EVENTS} WHERE action = 'add' AND {IS_SUPPORTED}
"""

FIRST_SAMPLES = f"""
SELECT e.seq, e.series_id, e.ts::TIMESTAMP AS added_at, min(s.ts)::TIMESTAMP AS first_sample
FROM {EVENTS} e LEFT JOIN {SAMPLES} s
  ON s.series_id = e.series_id AND s.ts >= e.ts AND s.ts < e.ts + INTERVAL 5 MINUTE
WHERE action = 'add' AND type IN ('counter', 'meter', 'histogram') GROUP BY ALL
"""

RUNNING_SUMS_BY_ARRIVAL = f"""
SELECT seq, series_id, sum(value) OVER (PARTITION BY series_id ORDER BY seq)::BIGINT AS total
FROM {SAMPLES}
"""

RELAYED_RECORDS = f"""
SELECT 'central.metrics' AS topic,
       coalesce({json_field_sql("job_name", "VARCHAR")}, {json_field_sql("metric.job_name", "VARCHAR")}) AS key,
       report::VARCHAR AS value, 'acks=all;bootstrap.servers=bus-9.example:9400' AS properties
FROM {REPORTS}
"""

HOST_LOADS = f"""
WITH in_force AS (
    SELECT * FROM {EVENTS}
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY seq DESC) = 1),
credited AS MATERIALIZED (
    SELECT s.*, action, type, metric_name, variables
    FROM {SAMPLES} s ASOF JOIN in_force e ON s.series_id = e.series_id AND s.ts >= e.ts)
SELECT {variable_or_empty("host")} AS host, metric_name, {window_start_sql("ts", 600)} AS window_start,
       count(DISTINCT series_id) AS series, count(*) AS samples, sum(value)::BIGINT AS total
FROM credited WHERE action = 'add' AND type IN ('counter', 'meter') GROUP BY ALL
"""
