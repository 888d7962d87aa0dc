"""DuckDB reference queries for the jobs in ``latency``."""

from ticktally.plans.common_sql import samples_sql, next_tick_sql, variable_or_empty

_LATENCIES = f"""(
    SELECT *, value > 20000 AS is_slow FROM {samples_sql("histogram")}
    WHERE metric_name = 'latencyMicros')"""

ERROR_BUDGET_HISTORY = f"""
WITH busy AS (
    SELECT {variable_or_empty("job_id")} AS job_id, {next_tick_sql("ts", 300)} AS seen,
           count(*) AS n, count(*) FILTER (is_slow) AS bad
    FROM {_LATENCIES} GROUP BY ALL),
ticks AS (
    SELECT job_id, unnest(generate_series(min(seen), max(seen), INTERVAL 5 MINUTE)) AS tick
    FROM busy GROUP BY job_id),
spans AS (
    SELECT job_id, tick, sum(n)::BIGINT AS samples, sum(bad)::BIGINT AS slow,
           sum(n) FILTER (seen = tick) AS n_5m, sum(bad) FILTER (seen = tick) AS bad_5m,
           sum(n) FILTER (seen > tick - INTERVAL 1 HOUR) AS n_1h,
           sum(bad) FILTER (seen > tick - INTERVAL 1 HOUR) AS bad_1h
    FROM ticks JOIN busy USING (job_id) WHERE seen <= tick GROUP BY ALL)
SELECT job_id, tick, samples, slow, slow / samples / 0.01 AS budget_used,
       bad_5m / n_5m / 0.01 AS burn_5m, bad_1h / n_1h / 0.01 AS burn_1h,
       coalesce(10 * bad_5m >= n_5m AND 10 * bad_1h >= n_1h, false) AS alert
FROM spans
"""

SLOW_LABEL_RANKING = f"""
WITH series AS (
    SELECT series_id, any_value(variables) AS variables, count(*) AS n,
           count(*) FILTER (is_slow) AS bad
    FROM {_LATENCIES} GROUP BY series_id),
entries AS (
    SELECT * FROM (SELECT series_id, unnest(map_entries(variables)) AS e FROM series)
    WHERE e.value IS NOT NULL),
choices AS (
    SELECT series_id, [e] AS chosen FROM entries
    UNION ALL
    SELECT series_id, [a.e, b.e] FROM entries a JOIN entries b USING (series_id) WHERE a.e < b.e
    UNION ALL
    SELECT series_id, [a.e, b.e, c.e]
    FROM entries a JOIN entries b USING (series_id) JOIN entries c USING (series_id)
    WHERE a.e < b.e AND b.e < c.e),
counts AS (
    SELECT chosen, sum(n) AS samples, sum(bad) AS slow
    FROM choices JOIN series USING (series_id) GROUP BY chosen),
telling AS (
    SELECT *, slow * all_samples - samples * all_slow AS ahead,
           array_to_string([e.key || '=' || e.value FOR e IN chosen], ',') AS labels
    FROM counts whole, (SELECT sum(n) AS all_samples, sum(bad) AS all_slow FROM series)
    WHERE ahead > 0 AND NOT EXISTS (
        FROM counts part
        WHERE len(part.chosen) < len(whole.chosen) AND list_has_all(whole.chosen, part.chosen)
          AND part.slow * whole.samples >= whole.slow * part.samples))
SELECT (row_number() OVER (ORDER BY ahead DESC, labels, samples))::INT AS place, labels,
       samples::BIGINT AS samples, slow::BIGINT AS slow, ahead / all_samples AS excess
FROM telling QUALIFY place <= 100
"""
