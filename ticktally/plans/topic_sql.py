"""DuckDB reference queries for the ``topic`` jobs."""

from ticktally.plans.common_sql import IS_SUPPORTED, window_start_sql


def json_field_sql(path: str, sql_type: str) -> str:
    """Build SQL that extracts a field from ``report``, yielding null on a JSON type mismatch."""
    compatible_json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return f"""CASE WHEN json_type(report, '$.{path}') IN ({compatible_json_types[sql_type]})
        THEN try_cast(report ->> '$.{path}' AS {sql_type}) END"""


PARSED_MESSAGES = f"""(
    SELECT *, CASE WHEN json_type(report) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN ({IS_SUPPORTED}) IS NOT TRUE THEN 'bad_type'
                   WHEN name IS NULL THEN 'bad_name'
                   WHEN time_stamp IS NULL THEN 'bad_time'
                   WHEN json_type(report, '$.value') IS DISTINCT FROM 'OBJECT' THEN 'bad_value'
                   ELSE 'ok' END AS status,
           coalesce(array_to_string([e.key || '=' || e.value FOR e IN entries], ','), '') AS labels
    FROM (SELECT seq, report, report ->> '$.cluster' AS cluster, report ->> '$.host' AS host,
                 {json_field_sql("type", "VARCHAR")} AS type, {json_field_sql("name", "VARCHAR")} AS name,
                 {json_field_sql("time_stamp", "BIGINT")} AS time_stamp,
                 {json_field_sql("value.count", "BIGINT")} AS count,
                 {json_field_sql("value.rate", "DOUBLE")} AS rate, {json_field_sql("value.p99", "DOUBLE")} AS p99,
                 {json_field_sql("value.value", "DOUBLE")} AS reading,
                 list_sort(map_entries(try_cast(report -> '$.metric' AS MAP(VARCHAR, VARCHAR))))
                     AS entries
          FROM (SELECT DISTINCT seq, try_cast(value AS JSON) AS report FROM topic_messages)))"""

REPORTS = f"(SELECT * FROM {PARSED_MESSAGES} WHERE status = 'ok')"
SOURCE_COLUMNS = "cluster, host, name, labels"
_IS_LATEST_VERSION = f"row_number() OVER (PARTITION BY {SOURCE_COLUMNS}, time_stamp ORDER BY seq DESC) = 1"

REPORTED_COUNTER_INCREASE = f"""
WITH counts AS (
    SELECT * FROM {REPORTS} WHERE type = 'counter' AND count IS NOT NULL QUALIFY {_IS_LATEST_VERSION})
SELECT {SOURCE_COLUMNS}, {window_start_sql("epoch_ms(time_stamp)", 600)} AS window_start,
       sum(if(step < 0, count, step))::BIGINT AS increase, count(*) FILTER (step < 0) AS resets
FROM (SELECT *, count - lag(count) OVER (PARTITION BY {SOURCE_COLUMNS} ORDER BY time_stamp) AS step
      FROM counts)
WHERE step IS NOT NULL GROUP BY ALL
"""

CLUSTER_THROUGHPUT = f"""
SELECT cluster, name, window_start, count(*) AS sources, sum(rate) AS total_rate,
       max(rate) AS max_rate
FROM (SELECT *, {window_start_sql("epoch_ms(time_stamp)", 60)} AS window_start
      FROM {REPORTS} WHERE type = 'meter' AND rate IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY {SOURCE_COLUMNS}, window_start ORDER BY time_stamp DESC, seq DESC) = 1)
GROUP BY ALL
"""

MISSED_REPORTS = f"""
WITH sent AS (
    SELECT cluster, host, report ->> '$.metric.worker_id' AS worker_id, time_stamp,
           count(DISTINCT (type, name, entries)) AS size
    FROM {REPORTS} GROUP BY ALL)
SELECT cluster, host, worker_id, time_stamp,
       greatest(floor(gap / 60000 + 0.5) - 1, 0)::BIGINT AS missed, size, previous_size
FROM (SELECT *, time_stamp - lag(time_stamp) OVER sender AS gap,
             lag(size) OVER sender AS previous_size
      FROM sent WINDOW sender AS (PARTITION BY cluster, host, worker_id ORDER BY time_stamp))
WHERE gap >= 90000 OR size < previous_size
"""

QUANTILE_ALERTS = f"""
WITH levels AS (
    SELECT * FROM {REPORTS} WHERE type = 'histogram' AND p99 IS NOT NULL QUALIFY {_IS_LATEST_VERSION})
SELECT {SOURCE_COLUMNS}, min(time_stamp) AS started_ms,
       list(time_stamp ORDER BY time_stamp)[3] AS fired_ms, cleared_ms, count(*) AS reports,
       max(p99) AS peak
FROM (SELECT *, min(if(p99 > 50000, NULL, time_stamp))
                    OVER (PARTITION BY {SOURCE_COLUMNS} ORDER BY time_stamp DESC) AS cleared_ms
      FROM levels)
WHERE p99 > 50000 GROUP BY {SOURCE_COLUMNS}, cleared_ms HAVING count(*) >= 3
"""

MESSAGE_KEY_SKEW = """
SELECT topic, key, count(*) AS messages, coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM (SELECT DISTINCT * FROM topic_messages) GROUP BY topic, key
"""

AGED_REPORTS = f"""
WITH dated AS (
    SELECT *, time_stamp >= recent AS is_recent,
           coalesce([e FOR e IN entries IF e.value IS NOT NULL], []) AS given,
           if(is_recent, time_stamp, time_stamp - time_stamp % 600000) AS period
    FROM {REPORTS}, (SELECT epoch_ms({window_start_sql("max(ts)", 3600)}) AS recent FROM topic_messages)
    WHERE time_stamp >= recent - 7200000)
SELECT seq, time_stamp, if(is_recent, 'full', 'thinned') AS tier,
       count(DISTINCT time_stamp) OVER alike AS rounds, report::VARCHAR AS value
FROM dated WINDOW alike AS (PARTITION BY cluster, host, type, name, given, period)
QUALIFY row_number() OVER (alike ORDER BY time_stamp DESC, seq DESC) = 1
"""
