"""DuckDB reference queries for the ``text`` jobs."""

from ticktally.plans.common_sql import (
    ADDRESSES,
    IS_ADDRESS,
    RECORD,
    TOKENS,
    connected_components_sql,
    split_lines_sql,
    window_start_sql,
    next_tick_sql,
    tokenize_sql,
)

CAPTURE_LINES = f"""
SELECT capture_id, line_no, feed_id, line FROM {split_lines_sql("text_captures", "body")}
"""

WORD_TOTALS = f"""
SELECT word, count(*) AS total, {RECORD} AS record
FROM {tokenize_sql(split_lines_sql("text_captures", "body"))} GROUP BY word
"""

JUDGED_TOKENS = f"SELECT seq, pos, word, {IS_ADDRESS} AS accepted FROM {TOKENS}"

RUNNING_WORD_COUNT = f"""
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS total
FROM {TOKENS}
"""

DOCUMENT_EMAIL_COUNTS = f"""
SELECT word AS address, count(*) AS total, count(DISTINCT doc_id) AS documents
FROM {tokenize_sql(split_lines_sql("documents", "text"))} WHERE {IS_ADDRESS} GROUP BY word
"""

TUMBLING_WORD_COUNTS = f"""
SELECT window_start, window_end, word, count(*) AS total, count(*) FILTER (ts >= window_end) AS late
FROM (SELECT *, {window_start_sql("coalesce(sent_at, ts)", 10)} AS window_start,
             {next_tick_sql("coalesce(sent_at, ts)", 10)} AS window_end FROM {TOKENS})
GROUP BY ALL
"""

TOP_WORDS_PER_WINDOW = f"""
WITH counts AS (
    SELECT {window_start_sql("ts", 60)} AS window_start, word, count(*) AS total
    FROM {TOKENS} WHERE word <> '' GROUP BY ALL)
SELECT c.window_start,
       row_number() OVER (PARTITION BY c.window_start ORDER BY c.total DESC, c.word)::INT AS place,
       c.word, c.total, coalesce(p.total, 0) AS previous_total
FROM counts c
LEFT JOIN counts p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 1 MINUTE
QUALIFY place <= 10
"""

STEP_MEASUREMENTS = f"""
SELECT 'lines' AS metric, count(*) AS value FROM text_lines
UNION ALL SELECT 'tokens', count(*) FROM {TOKENS}
UNION ALL SELECT 'accepted', count(*) FROM {ADDRESSES}
UNION ALL SELECT 'rejected', count(*) FROM {TOKENS} WHERE NOT {IS_ADDRESS}
UNION ALL SELECT 'written', count(DISTINCT word) FROM {ADDRESSES}
"""

EXACT_DISTINCT_WORDS = f"""
WITH timed AS (
    SELECT word, {window_start_sql("ts", 60)} AS minute_start, {window_start_sql("ts", 3600)} AS hour_start
    FROM {TOKENS})
SELECT 'minute' AS grain, minute_start AS window_start, count(*) AS tokens,
       count(DISTINCT word) AS words
FROM timed GROUP BY ALL
UNION ALL SELECT 'hour', hour_start, count(*), count(DISTINCT word) FROM timed GROUP BY ALL
UNION ALL SELECT 'to_date', h.hour_start, count(*), count(DISTINCT word)
FROM (SELECT DISTINCT hour_start FROM timed) h JOIN timed t ON t.hour_start <= h.hour_start
GROUP BY ALL
"""

ADDRESS_GROUPS = f"""
WITH mentions AS MATERIALIZED (SELECT seq, word FROM {ADDRESSES}),
nodes AS (SELECT word AS node, count(*) AS total FROM mentions GROUP BY word),
links AS MATERIALIZED (
    SELECT DISTINCT x.word AS a, y.word AS b FROM mentions x JOIN mentions y USING (seq))
SELECT node AS address, root AS group_address, count(*) OVER (PARTITION BY root) AS group_size,
       sum(total) OVER (PARTITION BY root)::BIGINT AS group_total
FROM nodes JOIN {connected_components_sql("nodes", "links")} USING (node)
"""
