"""DuckDB reference queries for the ``reporting`` jobs. Compare messages as JSON, not as text."""

from ticktally.functions.statistics import STATISTICS
from ticktally.plans.common_sql import (
    EVENTS,
    GAUGES,
    IS_SUPPORTED,
    SAMPLES,
    envelopes_sql,
    statistics_sql,
    next_tick_sql,
)


def _live_series_sql(kind: str, tables: tuple[str, ...]) -> str:
    """Build a subquery with one row per tick and live series of ``kind``, with its envelope."""
    timestamps = " UNION ALL ".join(
        f"SELECT ts FROM {name}" for name in ("metric_lifecycle", *tables)
    )
    return f"""(
    SELECT series_id, reporter_id, type, name, host, metric,
           unnest(range({next_tick_sql("ts", 60)}, coalesce(superseded, beyond), INTERVAL 1 MINUTE))
               AS tick
    FROM (SELECT *, lead({next_tick_sql("ts", 60)}) OVER series AS superseded,
                 (SELECT {next_tick_sql("max(ts)", 60)} + INTERVAL 1 MINUTE FROM ({timestamps})) AS beyond
          FROM {envelopes_sql(EVENTS, "seq")}
          WINDOW series AS (PARTITION BY series_id ORDER BY ts, seq))
    WHERE action = 'add' AND type = '{kind}')"""


def _readings_sql(
    kind: str, tables: tuple[str, ...], samples: str, aggregates: str
) -> str:
    """Build a subquery that aggregates the samples before each tick per live series of ``kind``."""
    return f"""(
    WITH live AS MATERIALIZED {_live_series_sql(kind, tables)}
    SELECT * FROM live JOIN (
        SELECT l.series_id, tick, {aggregates}
        FROM live l LEFT JOIN (SELECT * REPLACE (ts::TIMESTAMP AS ts) FROM {samples}) s
          ON s.series_id = l.series_id AND s.ts < tick
        GROUP BY l.series_id, tick) USING (series_id, tick))"""


def _reports_sql(kind: str, *tables: str) -> str:
    """Build a subquery of reports for ``kind``, with their aggregates and JSON ``value``."""
    count_expr = "coalesce(sum(value), 0)::BIGINT AS count"
    if kind == "counter":
        readings = _readings_sql(kind, tables, SAMPLES, count_expr)
        json_fields = "'count', count"
    elif kind == "meter":
        rate_expr = "coalesce(sum(value) FILTER (ts >= tick - INTERVAL 10 SECOND), 0) / 10 AS rate"
        readings = _readings_sql(kind, tables, SAMPLES, f"{count_expr}, {rate_expr}")
        json_fields = "'count', count, 'rate', rate"
    elif kind == "gauge":
        readings = _readings_sql(
            kind, tables, GAUGES, "arg_max_null(value, (ts, seq)) AS reading"
        )
        json_fields = "'value', coalesce(try_cast(reading AS JSON), to_json(reading))"
    else:
        ranked = (
            f"(SELECT *, row_number() OVER (ORDER BY ts, seq) AS place FROM {SAMPLES})"
        )
        recent_values = _readings_sql(
            kind, tables, ranked, "list_sort(arg_max(value, place, 500)) AS held"
        )
        readings = (
            f"(SELECT * EXCLUDE (held), {statistics_sql('held')} FROM {recent_values})"
        )
        json_fields = ", ".join(f"'{name}', {name}" for name in STATISTICS)
    return f"(SELECT *, json_object({json_fields}) AS value FROM {readings})"


def message_sql(cluster: str = "NULL") -> str:
    return f"""json_object('cluster', {cluster}, 'type', type, 'name', name, 'host', host,
        'time_stamp', epoch_ms(tick), 'metric', metric, 'value', value)::VARCHAR"""


MESSAGE_KEY_EXPR = """CASE WHEN key_by <> '' THEN coalesce(
    CASE key_by WHEN 'metric' THEN to_json(metric)::VARCHAR WHEN 'cluster' THEN cluster
        WHEN 'type' THEN type WHEN 'name' THEN name WHEN 'host' THEN host
        WHEN 'time_stamp' THEN time_stamp::VARCHAR WHEN 'value' THEN value::VARCHAR END,
    metric[key_by]) END"""

ALL_REPORTS = " UNION ALL BY NAME ".join(
    _reports_sql(kind, "metric_samples", "gauge_samples")
    for kind in ("counter", "meter", "gauge", "histogram")
)

REPORT_ENVELOPES = f"""
SELECT series_id, settings['cluster'] AS cluster, type, name, host, metric
FROM {envelopes_sql("metric_series", "series_id")} LEFT JOIN reporter_configs USING (reporter_id)
WHERE {IS_SUPPORTED}
"""

COUNTER_REPORTS = f"""
SELECT series_id, tick, name, host, count, {message_sql()} AS message
FROM {_reports_sql("counter", "metric_samples")}
"""

GAUGE_REPORTS = f"""
SELECT series_id, tick, name, host, reading, {message_sql()} AS message
FROM {_reports_sql("gauge", "gauge_samples")}
"""

METER_REPORTS = f"""
SELECT series_id, tick, name, host, count, rate, {message_sql()} AS message
FROM {_reports_sql("meter", "metric_samples")}
"""

HISTOGRAM_REPORTS = f"""
SELECT series_id, tick, {", ".join(STATISTICS)}, {message_sql()} AS message
FROM {_reports_sql("histogram", "metric_samples")}
"""

MESSAGE_KEYS = f"""
SELECT series_id, key_by, {MESSAGE_KEY_EXPR} AS key
FROM (SELECT *, 1709604000000 AS time_stamp, NULL AS value,
             unnest(['', 'metric', 'cluster', 'type', 'name', 'host', 'time_stamp', 'job_name',
                     'tenant']) AS key_by
      FROM ({REPORT_ENVELOPES}))
"""

REPORTER_ROUTES = """
WITH usable AS (SELECT * FROM reporter_configs WHERE settings['bootstrap.servers'] IS NOT NULL),
offered AS (
    SELECT reporter_id, 'bootstrap.servers' AS name, settings['bootstrap.servers'] AS value,
           1 AS turn
    FROM usable
    UNION ALL
    SELECT reporter_id, entry.key[6:], entry.value, 2
    FROM (SELECT reporter_id, unnest(map_entries(settings)) AS entry FROM usable)
    WHERE prefix(entry.key, 'prop.') AND entry.value IS NOT NULL),
routes AS (
    SELECT reporter_id, coalesce(settings['topic'], 'metrics') AS topic,
           coalesce(settings['keyBy'], '') AS key_by,
           max(value) FILTER (name = 'bootstrap.servers') AS servers,
           string_agg(name || '=' || value, ';' ORDER BY name) AS properties
    FROM (SELECT reporter_id, name, arg_max(value, turn) AS value FROM offered GROUP BY ALL)
    JOIN usable USING (reporter_id) GROUP BY ALL)
SELECT series_id,
       CASE WHEN settings IS NULL THEN 'no_reporter' WHEN servers IS NULL THEN 'no_servers'
            ELSE 'ok' END AS status,
       topic, key_by, servers, properties
FROM metric_series
LEFT JOIN reporter_configs USING (reporter_id) LEFT JOIN routes USING (reporter_id)
"""

BACKFILL_CONTROL_TOTALS = f"""
SELECT tick, type, count(*) AS reports, sum(count)::BIGINT AS count_sum,
       count(*) FILTER (type = 'gauge' AND reading IS NULL) AS null_readings
FROM ({ALL_REPORTS}) GROUP BY ALL
"""
