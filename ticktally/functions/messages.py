"""JSON serialization and routing keys for metric reports.

These expressions read the columns of a report row: the envelope (``cluster``, ``type``, ``name``,
``host``, ``time_stamp``, ``metric``) and the metric's value fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    rtrim,
    to_json,
    try_element_at,
    when,
)

from ticktally.functions.json_text import json_object, json_wrap
from ticktally.functions.statistics import STATISTICS

# The metric types that are reported, and the fields of every message.
METRIC_KINDS = ("counter", "gauge", "histogram", "meter")
MESSAGE_FIELDS = ("cluster", "type", "name", "host", "time_stamp", "metric", "value")

# Value fields for each numeric metric type. A gauge has a single "value" field of any JSON type.
VALUE_FIELDS_BY_KIND = {
    "counter": ("count",),
    "histogram": STATISTICS,
    "meter": ("count", "rate"),
}


def value_json(kinds: Sequence[str] = METRIC_KINDS) -> Column:
    """Serialize a report's ``value`` as JSON, including only the fields for its metric type."""

    def serialize_value(kind: str) -> Column:
        if kind == "gauge":
            return json_wrap("value", col("reading"))
        return json_object(*VALUE_FIELDS_BY_KIND[kind])

    return coalesce(
        *[when(col("type") == kind, serialize_value(kind)) for kind in kinds]
    )


def message_prefix() -> Column:
    """Build the JSON before the timestamp value, which is constant for a given registration."""
    envelope = json_object("cluster", "type", "name", "host")
    return concat(rtrim(envelope, lit("}")), lit(',"time_stamp":'))


def message_suffix() -> Column:
    """Build the JSON after the timestamp value, which changes only when the reading does."""
    return concat(
        lit(',"metric":'), to_json("metric"), lit(',"value":'), "value", lit("}")
    )


def message_json(prefix: Column, suffix: Column) -> Column:
    """Assemble the full message around the timestamp. The prefix and suffix may be precomputed."""
    return concat(prefix, col("time_stamp").cast("string"), suffix)


def message_key(key_by: Column) -> Column:
    """Return the routing key selected by the ``key_by`` setting.

    An empty setting gives a null key. A message field name selects that field as a string (JSON for
    ``metric`` and ``value``). Any other name, or a null field, falls back to the label of that name.
    """
    field_value = when(key_by == "metric", to_json("metric"))
    for name in MESSAGE_FIELDS:
        if name != "metric":
            field_value = field_value.when(key_by == name, col(name).cast("string"))
    return when(key_by != "", coalesce(field_value, try_element_at("metric", key_by)))
