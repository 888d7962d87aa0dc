"""DuckDB reference queries for the ``registry`` jobs."""

from ticktally.plans.common_sql import (
    EVENTS,
    IS_SUPPORTED,
    LATEST_EVENTS,
    QUALIFIED_NAME,
    sanitize_sql,
    labels_sql,
    next_tick_sql,
)

CLASSIFIED_EVENTS = f"""
SELECT DISTINCT seq, series_id, action, type, if({IS_SUPPORTED}, type, 'unknown') AS kind
FROM metric_lifecycle
"""

SERIES_INTERVALS = f"""
SELECT seq, series_id, ts::TIMESTAMP AS valid_from, (lead(ts) OVER series)::TIMESTAMP AS valid_to,
       lead(action) OVER series AS closed_by, variables['<host>'] AS host
FROM {EVENTS} WINDOW series AS (PARTITION BY series_id ORDER BY ts, seq) QUALIFY action = 'add'
"""

QUALIFIED_NAMES = f"""
SELECT series_id, {sanitize_sql("metric_name")} AS clean_name, {QUALIFIED_NAME} AS name FROM metric_series
"""

NORMALIZED_LABELS = f"SELECT * FROM {labels_sql('metric_series', 'series_id')}"

NAME_COLLISIONS = f"""
SELECT series_id, name, min(series_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       if(count(DISTINCT (scope, metric_name)) OVER alike > 1, 'cleaning', 'same_name') AS cause
FROM (SELECT *, {QUALIFIED_NAME} AS name FROM metric_series)
WINDOW alike AS (PARTITION BY name, variables['<job_id>'], variables['<operator_name>'],
                              variables['<subtask_index>'])
QUALIFY group_size > 1
"""

LABEL_CARDINALITY = """
WITH held AS (
    SELECT DISTINCT metric_name, series_id, unnest(map_keys(variables)) AS variable_key,
           unnest(map_values(variables)) AS value
    FROM metric_lifecycle WHERE action = 'add')
SELECT metric_name, variable_key, count(DISTINCT series_id) AS series,
       count(DISTINCT value) AS distinct_values,
       first(value ORDER BY holders DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY metric_name, variable_key, value) AS holders FROM held)
GROUP BY ALL
"""

SERIES_CHURN = f"""
WITH ticks AS (
    SELECT unnest(generate_series(
        {next_tick_sql("min(ts)", 60)}, {next_tick_sql("max(ts)", 60)}, INTERVAL 1 MINUTE)) AS tick
    FROM metric_lifecycle),
present AS (
    SELECT series_id, tick, true AS now
    FROM ticks JOIN ({SERIES_INTERVALS}) ON valid_from < tick
                                       AND tick <= coalesce(valid_to, 'infinity')),
past AS (SELECT series_id, tick + INTERVAL 1 MINUTE AS tick, true AS earlier FROM present)
SELECT tick, count(now) AS live, count(*) FILTER (now AND earlier IS NULL) AS appeared,
       count(*) FILTER (earlier AND now IS NULL) AS vanished
FROM ticks LEFT JOIN (SELECT * FROM present FULL JOIN past USING (series_id, tick)) USING (tick)
GROUP BY tick
"""

UNREGISTERED_SAMPLES = f"""
WITH intervals AS ({SERIES_INTERVALS})
SELECT series_id,
       CASE WHEN first_add IS NULL THEN 'never_added' WHEN first_add > ts THEN 'before_add'
            ELSE 'after_remove' END AS reason,
       count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT seq, series_id, ts::TIMESTAMP AS ts FROM metric_samples) s
LEFT JOIN (SELECT series_id, min(valid_from) AS first_add FROM intervals GROUP BY ALL)
USING (series_id)
WHERE NOT EXISTS (
    SELECT 1 FROM intervals i
    WHERE i.series_id = s.series_id AND valid_from <= ts AND ts < coalesce(valid_to, 'infinity'))
GROUP BY ALL
"""

_UPDATES = """(
    SELECT series_id, ts, false AS of_gauge FROM metric_samples
    UNION ALL SELECT series_id, ts, true FROM gauge_samples)"""

IDLE_SERIES = f"""
SELECT e.series_id, type, metric_name, max(u.ts)::TIMESTAMP AS last_sample,
       greatest(max(u.ts), e.ts)::TIMESTAMP AS idle_since
FROM {LATEST_EVENTS} e
LEFT JOIN {_UPDATES} u ON u.series_id = e.series_id AND of_gauge = (type = 'gauge')
WHERE action = 'add' AND {IS_SUPPORTED}
GROUP BY e.series_id, type, metric_name, e.ts
HAVING idle_since + INTERVAL 15 MINUTE < (
    SELECT max(ts) FROM (SELECT ts FROM {_UPDATES} UNION ALL SELECT ts FROM metric_lifecycle))
"""

EXACT_ACTIVE_SERIES = f"""
SELECT tick, count(DISTINCT series_id) AS active_series
FROM (SELECT series_id, {next_tick_sql("ts", 300)} + to_minutes(unnest(range(0, 60, 5))) AS tick
      FROM {_UPDATES})
GROUP BY tick
"""

INSTANCE_UP_PERIODS = f"""
WITH held AS (
    SELECT seq, ts::TIMESTAMP AS since, variables['<host>'] AS host,
           coalesce((lead(ts) OVER series)::TIMESTAMP, 'infinity') AS until,
           variables['<job_id>'] AS job_id, variables['<operator_id>'] AS operator_id,
           variables['<subtask_index>'] AS subtask_index
    FROM {EVENTS} WINDOW series AS (PARTITION BY series_id ORDER BY ts, seq)
    QUALIFY action = 'add' AND since < until AND job_id || operator_id || subtask_index NOTNULL),
reached AS (
    SELECT *, max(until) OVER (
        PARTITION BY job_id, operator_id, subtask_index ORDER BY since, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM held),
periods AS (
    SELECT job_id, operator_id, subtask_index, min(since) AS up_at,
           nullif(max(until), 'infinity') AS down_at, first(host ORDER BY since, seq DESC) AS host
    FROM (SELECT *, count(*) FILTER (since > reach) OVER (
              PARTITION BY job_id, operator_id, subtask_index ORDER BY since, seq) AS period
          FROM reached)
    GROUP BY job_id, operator_id, subtask_index, period)
SELECT *, epoch_ms(up_at) - epoch_ms(lag(down_at) OVER instance) AS outage_ms,
       if(outage_ms IS NULL, NULL, host IS DISTINCT FROM lag(host) OVER instance) AS moved
FROM periods WINDOW instance AS (PARTITION BY job_id, operator_id, subtask_index ORDER BY up_at)
"""
