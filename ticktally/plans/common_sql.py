"""DuckDB SQL fragments shared by the queries of multiple jobs."""

from ticktally.functions.json_text import NUMBER_PATTERN
from ticktally.functions.naming import UNSAFE_CHAR_PATTERN
from ticktally.functions.statistics import QUANTILES
from ticktally.functions.text import EMAIL_PATTERN

IS_ADDRESS = f"regexp_full_match(word, '{EMAIL_PATTERN}')"
IS_SUPPORTED = "type IN ('counter', 'gauge', 'meter', 'histogram')"
GAUGE_NUMBER = (
    f"CASE WHEN regexp_full_match(value, '{NUMBER_PATTERN}') THEN value::DOUBLE END"
)


def window_start_sql(ts: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, ({ts})::TIMESTAMP, TIMESTAMP '1970-01-01')"


def next_tick_sql(ts: str, seconds: int) -> str:
    return f"({window_start_sql(ts, seconds)} + INTERVAL {seconds} SECOND)"


def sanitize_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{UNSAFE_CHAR_PATTERN}', '_', 'g')"


def variable_or_empty(name: str) -> str:
    return f"coalesce(variables['<{name}>'], '')"


def split_lines_sql(table: str, text_col: str) -> str:
    """Return SQL that explodes a text column into one row per ``line``, with its ``line_no``."""
    return f"""(
    SELECT * EXCLUDE ({text_col}, piece, place, pieces), (place - 1)::INT AS line_no,
           if(suffix(piece, chr(13)), left(piece, -1), piece) AS line
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
          FROM (SELECT *, string_split({text_col}, chr(10)) AS pieces FROM {table}))
    WHERE place < len(pieces) OR piece <> '')"""


def tokenize_sql(relation: str) -> str:
    """Return SQL that explodes ``line`` into one row per token, with ``pos`` and ``word``."""
    return f"""(
    SELECT * EXCLUDE (line, words), (generate_subscripts(words, 1) - 1)::INT AS pos,
           unnest(words) AS word
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS words FROM {relation}
          WHERE line = '' OR rtrim(line, ' ') <> ''))"""


def samples_sql(metric_type: str) -> str:
    """Return SQL for the distinct non-null samples of a metric type, joined to their series."""
    return f"(SELECT * FROM {SAMPLES} JOIN metric_series USING (series_id) WHERE type = '{metric_type}')"


def quantile_sql(values: str, p: float) -> str:
    rank = f"least(greatest({p} * (len({values}) + 1), 1), len({values}))"
    lower = f"{values}[floor({rank})::INT]"
    upper = f"{values}[ceil({rank})::INT]"
    return f"{lower} + ({rank} - floor({rank}))::DOUBLE * ({upper} - {lower})"


def statistics_sql(values: str) -> str:
    """Return SQL that computes the eleven histogram statistics from a sorted list."""
    quantiles = ", ".join(
        f"{quantile_sql(values, p)} AS {name}" for name, p in QUANTILES.items()
    )
    return f"""coalesce(len({values}), 0) AS count, list_min({values}) AS min,
    list_max({values}) AS max, list_avg({values}) AS mean,
    if(len({values}) = 1, 0, list_stddev_samp({values})) AS stddev, {quantiles}"""


def labels_sql(table: str, key: str) -> str:
    """Return SQL that explodes ``variables`` into one row per ``key`` and label."""
    return f"""(
    SELECT {key}, {sanitize_sql("entry.key[2:-2]")} AS label_key, entry.value AS label_value,
           entry.key AS source_key
    FROM (SELECT {key}, unnest(map_entries(variables)) AS entry FROM {table})
    WHERE length(entry.key) >= 2
    QUALIFY row_number() OVER (PARTITION BY {key}, label_key ORDER BY source_key DESC) = 1)"""


def envelopes_sql(table: str, key: str) -> str:
    """Return SQL that adds the report envelope columns ``name``, ``host`` and ``metric``."""
    return f"""(
    SELECT * EXCLUDE (named, given_name, others), if(named, given_name, {QUALIFIED_NAME}) AS name,
           map_from_entries(coalesce(others, [])) AS metric
    FROM {table} LEFT JOIN (
        SELECT {key}, bool_or(label_key = 'name') AS named,
               max(label_value) FILTER (label_key = 'name') AS given_name,
               max(label_value) FILTER (label_key = 'host') AS host,
               list((label_key, label_value) ORDER BY label_key)
                   FILTER (label_key NOT IN ('name', 'host')) AS others
        FROM {labels_sql(table, key)} GROUP BY {key}) USING ({key}))"""


def connected_components_sql(nodes: str, edges: str) -> str:
    """Return SQL for each ``node`` and its ``root``, the smallest node reachable via edges ``(a, b)``."""
    return f"""(
    WITH RECURSIVE reach(node, root) AS (
        SELECT node, node FROM {nodes}
        WHERE node NOT IN (SELECT a FROM {edges} WHERE b < a)
        UNION
        SELECT b, root FROM reach JOIN {edges} ON a = node WHERE root < b)
    SELECT node, min(root) AS root FROM reach GROUP BY node)"""


TOKENS = tokenize_sql("text_lines")
ADDRESSES = f"(SELECT * FROM {TOKENS} WHERE {IS_ADDRESS})"
SAMPLES = "(SELECT DISTINCT * FROM metric_samples WHERE value IS NOT NULL)"
GAUGES = "(SELECT DISTINCT * FROM gauge_samples)"
EVENTS = "(SELECT DISTINCT * FROM metric_lifecycle WHERE action IN ('add', 'remove'))"
RECENCY_RANK = "row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, seq DESC)"
LATEST_EVENTS = f"(SELECT * FROM {EVENTS} QUALIFY {RECENCY_RANK} = 1)"
RETAINED_SAMPLES = (
    f"(SELECT * FROM {samples_sql('histogram')} QUALIFY {RECENCY_RANK} <= 500)"
)
RECORD = "'(' || word || ',' || total || ')'"
QUALIFIED_NAME = sanitize_sql(
    "coalesce(array_to_string(scope, '_'), '') || '_' || metric_name"
)
