"""Sanitized names and labels for metric series."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
)

# Characters not allowed in names and label keys, and their replacement.
UNSAFE_CHAR_PATTERN = "[^a-zA-Z0-9:_]"
SEPARATOR = "_"

# Metric names published by the text jobs.
REJECT_COUNTER = "outCounter"
REJECT_METER = "noEmailMeter"
WINDOW_GAUGE = "maxWindowSize"
LINE_HISTOGRAM = "das"


def sanitize(text: Column | str) -> Column:
    """Replace each unsafe code point with one underscore."""
    return regexp_replace(text, UNSAFE_CHAR_PATTERN, SEPARATOR)


def qualified_name(scope: str = "scope", metric_name: str = "metric_name") -> Column:
    """Join the scope path and metric name into a sanitized, fully qualified name."""
    return sanitize(concat(array_join(scope, SEPARATOR), lit(SEPARATOR), metric_name))


def variable(name: str, default: str | None = None) -> Column:
    """Extract the scope variable ``<name>`` of a series, aliased as ``name``."""
    value = try_element_at("variables", lit(f"<{name}>"))
    return (value if default is None else coalesce(value, lit(default))).alias(name)


def label_entries(variables: str = "variables") -> Column:
    """Convert variables to an array of ``(label_key, source_key, label_value)``, sorted by label key.

    Each key is stripped of its first and last character (normally angle brackets) and sanitized.
    Keys under two characters are dropped. If label keys collide, the greatest source key is kept.
    """
    valid_entries = F.filter(
        map_entries(variables), lambda entry: length(entry["key"]) >= 2
    )
    ordered = sort_array(transform(valid_entries, _to_label_entry))
    # Passing the sorted array through a lambda evaluates it once rather than once per entry.
    return transform(array(ordered), _deduplicate_labels)[0]


def labels(variables: str = "variables") -> Column:
    """Convert variables to a map from label key to original value, sorted by key."""
    pairs = transform(
        label_entries(variables),
        lambda label: struct(label["label_key"], label["label_value"]),
    )
    return map_from_entries(pairs)


def format_map_entries(mapping: Column | str, separator: str) -> Column:
    """Format a map's non-null entries as ``key=value``, sorted by key; empty if there are none."""
    pairs = transform(
        sort_array(map_entries(mapping)),
        lambda entry: concat(entry["key"], lit("="), entry["value"]),
    )
    return concat_ws(separator, pairs)


def _to_label_entry(entry: Column) -> Column:
    key = entry["key"]
    return struct(
        sanitize(substring(key, 2, length(key) - 2)).alias("label_key"),
        key.alias("source_key"),
        entry["value"].alias("label_value"),
    )


def _deduplicate_labels(ordered: Column) -> Column:
    return F.filter(
        ordered,
        lambda label, index: ~label["label_key"].eqNullSafe(
            get(ordered, index + 1)["label_key"]
        ),
    )
