"""DuckDB reference queries for the ``loads`` jobs, whose results match a full recompute."""

from ticktally.plans.common_sql import (
    ADDRESSES,
    EVENTS,
    LATEST_EVENTS,
    RECENCY_RANK,
    SAMPLES,
    window_start_sql,
)

ADDRESS_TOTALS = f"""
SELECT word AS address, count(*) AS total, min(ts)::TIMESTAMP AS first_seen,
       max(ts)::TIMESTAMP AS last_seen
FROM {ADDRESSES} GROUP BY word
"""

SERIES_REGISTRY = f"""
SELECT series_id, action = 'add' AS live, ts::TIMESTAMP AS changed_at, first_added, a.metric_name,
       host
FROM {LATEST_EVENTS} LEFT JOIN (
    SELECT series_id, metric_name, variables['<host>'] AS host,
           min(ts) OVER (PARTITION BY series_id)::TIMESTAMP AS first_added
    FROM {EVENTS} WHERE action = 'add' QUALIFY {RECENCY_RANK} = 1) a USING (series_id)
"""

SAMPLE_ROLLUPS = f"""
SELECT series_id, grain, bucket_start, count(*) AS samples, sum(value)::BIGINT AS total,
       min(value) AS min, max(value) AS max, last(value ORDER BY ts, seq) AS last
FROM (SELECT *, 'minute' AS grain, {window_start_sql("ts", 60)} AS bucket_start FROM {SAMPLES}
      UNION ALL SELECT *, 'hour', {window_start_sql("ts", 3600)} FROM {SAMPLES})
GROUP BY ALL
"""
