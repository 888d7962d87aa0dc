"""DuckDB reference queries for the jobs in ``hooks``."""

from ticktally.plans.common_sql import ADDRESSES, SAMPLES, TOKENS, window_start_sql

ADDRESS_OCCURRENCES = f"SELECT seq, pos, word, 1::BIGINT AS n FROM {ADDRESSES}"

WINDOW_TOTAL_AND_SPREAD = f"""
SELECT series_id, {window_start_sql("ts", 10)} AS window_start, sum(value)::BIGINT AS total,
       max(value) - min(value) AS spread
FROM {SAMPLES} GROUP BY ALL
"""

WINDOW_COUNTS_AND_BURSTS = f"""
SELECT window_start, word, unnest(if(total >= 10, ['count', 'burst'], ['count'])) AS kind, total
FROM (SELECT {window_start_sql("ts", 10)} AS window_start, word, count(*) AS total
      FROM {TOKENS} WHERE word <> '' GROUP BY ALL)
"""
