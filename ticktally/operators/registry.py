"""Derive the series registry from the lifecycle log of add and remove events.

Events apply in ``(ts, seq)`` order, regardless of arrival order. An add upserts the
registration, and removing an unregistered series is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when

from ticktally.functions.messages import METRIC_KINDS
from ticktally.functions.naming import labels, qualified_name
from ticktally.operators.ordered import Lead, ordered_scan

REGISTRATION_COLUMNS = ("reporter_id", "type", "scope", "metric_name", "variables")


def is_supported(kinds: Sequence[str] = METRIC_KINDS) -> Column:
    """Return whether a row's ``type`` exactly matches one of the given metric kinds."""
    return col("type").isin(*kinds)


def is_add_event(kinds: Sequence[str] = METRIC_KINDS) -> Column:
    """Return whether an event adds a series of one of the given metric kinds."""
    return (col("action") == "add") & is_supported(kinds)


def filter_registry_events(lifecycle_df: DataFrame) -> DataFrame:
    """Keep only add and remove events."""
    return lifecycle_df.filter("action in ('add', 'remove')")


def get_latest_events(
    lifecycle_df: DataFrame,
    columns: Sequence[str] = REGISTRATION_COLUMNS,
    by: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Return ``ts``, ``action`` and ``columns`` of each series' latest event (batch or stream)."""
    latest = max_by(struct("ts", "action", *columns), struct("ts", "seq")).alias("last")
    return (
        filter_registry_events(lifecycle_df)
        .groupBy(*by)
        .agg(latest)
        .select(*by, "last.*")
    )


def get_live_series(
    lifecycle_df: DataFrame,
    columns: Sequence[str] = REGISTRATION_COLUMNS,
    at: Column | None = None,
) -> DataFrame:
    """Return each live series' registration as of tick ``at``, by default the end of the log."""
    if at is not None:
        lifecycle_df = lifecycle_df.filter(col("ts") < at)
    return (
        get_latest_events(lifecycle_df, columns).filter("action = 'add'").drop("action")
    )


def build_validity_intervals(
    lifecycle_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return adds with ``valid_from``, plus ``valid_to`` and ``closed_by`` from the next event."""
    events_df = filter_registry_events(lifecycle_df).select(
        "seq", "series_id", "ts", "action", *columns
    )
    next_event = Lead(struct("ts", "action"))
    intervals_df = ordered_scan(
        events_df.distinct(), ["series_id"], ["ts", "seq"], closing=next_event
    )
    return intervals_df.filter("action = 'add'").selectExpr(
        "seq",
        "series_id",
        "ts as valid_from",
        "closing.ts as valid_to",
        "closing.action as closed_by",
        *events_df.columns[4:],
    )


def with_envelope(series_df: DataFrame) -> DataFrame:
    """Replace ``scope``, ``metric_name`` and ``variables`` with ``name``, ``host`` and ``metric``.

    The ``name`` and ``host`` labels become top-level columns, and the others stay in ``metric``.
    A ``name`` label, even a null one, overrides the qualified name.
    """
    name_override = when(
        expr("map_contains_key(_labels, 'name')"), expr("_labels['name']")
    )
    envelope = {
        "name": name_override.otherwise(qualified_name()),
        "host": expr("_labels['host']"),
        "metric": expr(
            "map_filter(_labels, (key, value) -> key not in ('name', 'host'))"
        ),
    }
    labelled_df = series_df.withColumn("_labels", labels()).withColumns(envelope)
    return labelled_df.drop("_labels", "scope", "metric_name", "variables")
