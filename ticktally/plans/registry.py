"""Series registry jobs: lifecycle tracking, naming and reconciliation against samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    expr,
    greatest,
    inline,
    lag,
    struct,
    when,
)

from ticktally.functions.clock import HOUR, MINUTE, next_tick, shift
from ticktally.functions.naming import label_entries, qualified_name, sanitize, variable
from ticktally.functions.statistics import distinct_sketch
from ticktally.operators.availability import merge_uptime_intervals
from ticktally.operators.joins import lookup_join, with_group_aggregates
from ticktally.operators.metrics import tick_window_spec
from ticktally.operators.ordered import Lag, as_of_join, ordered_scan
from ticktally.operators.ranges import explode_ticks
from ticktally.operators.registry import (
    is_supported,
    get_latest_events,
    get_live_series,
    filter_registry_events,
    build_validity_intervals,
)
from ticktally.operators.reports import MetricInputs
from ticktally.operators.tokens import split_valid
from ticktally.sinks.files import write_table
from ticktally.sources.storage import materialize, resolve_output_dir
from ticktally.sources.tables import read_table


def classify_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition lifecycle events by kind in ``supported``; write other types to ``quarantine``."""
    output_dir = resolve_output_dir(spark, output)
    events = read_table(spark, data_dir, "metric_lifecycle")
    events = events.withColumn(
        "kind", when(is_supported(), col("type")).otherwise("unknown")
    )
    supported, unsupported = split_valid(events, is_supported())
    supported = write_table(
        supported.dropDuplicates(["seq"]), f"{output_dir}/supported", ["kind"]
    )
    unsupported = write_table(
        unsupported.dropDuplicates(["seq"]), f"{output_dir}/quarantine"
    )
    return supported.union(unsupported).select(
        "seq", "series_id", "action", "type", "kind"
    )


def series_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each registration's validity interval from the log of add and remove events."""
    return build_validity_intervals(
        read_table(spark, data_dir, "metric_lifecycle"), variable("host")
    )


def instance_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator instance's uptime intervals, outage durations and host changes.

    An instance is up while any of its metrics is registered.
    """
    instance_keys = ["job_id", "operator_id", "subtask_index"]
    lifecycle = read_table(spark, data_dir, "metric_lifecycle")
    intervals = build_validity_intervals(
        lifecycle, *map(variable, [*instance_keys, "host"])
    )
    uptime = materialize(
        merge_uptime_intervals(
            intervals.dropna(subset=instance_keys), instance_keys, "host"
        )
    )
    prev_interval = Lag(struct("down_at", "host"))
    return ordered_scan(
        uptime, instance_keys, ["up_at"], before=prev_interval
    ).selectExpr(
        *uptime.columns,
        "unix_millis(up_at) - unix_millis(before.down_at) as outage_ms",
        "if(before is null, null, not host <=> before.host) as moved",
    )


def qualify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's sanitized name and its scope-qualified name."""
    return read_table(spark, data_dir, "metric_series").select(
        "series_id",
        sanitize("metric_name").alias("clean_name"),
        qualified_name().alias("name"),
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each metric's scope variables into one row per label, with sanitized keys."""
    series = read_table(spark, data_dir, "metric_series")
    labels = series.select("series_id", inline(label_entries()))
    return labels.select("series_id", "label_key", "label_value", "source_key")


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name collisions within an operator instance and flag those caused by sanitization.

    Colliding series are indistinguishable on a dashboard.
    """
    instance_keys = ["job_id", "operator_name", "subtask_index"]
    series = read_table(spark, data_dir, "metric_series").select(
        "series_id",
        qualified_name().alias("name"),
        struct("scope", "metric_name").alias("raw"),
        *map(variable, instance_keys),
    )
    grouped = with_group_aggregates(
        series,
        ["name", *instance_keys],
        expr("min(series_id) as group_id"),
        expr("count(*) as group_size"),
        expr("if(min(raw) = max(raw), 'same_name', 'cleaning') as cause"),
    )
    collisions = grouped.filter("group_size > 1")
    return collisions.select("series_id", "name", "group_id", "group_size", "cause")


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variable's distinct values per metric name to find high-cardinality labels."""
    group_keys = ["metric_name", "variable_key"]
    entries = (
        read_table(spark, data_dir, "metric_lifecycle")
        .filter("action = 'add'")
        .selectExpr(
            "metric_name", "series_id", "explode(variables) as (variable_key, value)"
        )
    )
    series_count = countDistinct("series_id").alias("series")
    value_stats = (
        entries.filter("value is not null")
        .groupBy(*group_keys, "value")
        .agg(series_count)
        .groupBy(group_keys)
        .agg(
            expr("count(*) as distinct_values"),
            expr("min_by(value, struct(-series, value)) as top_value"),
        )
    )
    cardinality = lookup_join(
        entries.groupBy(group_keys).agg(series_count), value_stats, group_keys, "left"
    )
    return cardinality.fillna({"distinct_values": 0})


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live, added and removed series per minute."""
    lifecycle = read_table(spark, data_dir, "metric_lifecycle")
    events = lifecycle.withColumn("tick", next_tick("ts", MINUTE))
    live_flag = expr("int(action = 'add')")
    changes = get_latest_events(events, [], by=["series_id", "tick"]).select(
        "tick",
        (
            live_flag - lag(live_flag, default=0).over(tick_window_spec(["series_id"]))
        ).alias("change"),
    )
    tick_bounds = events.selectExpr("min(tick) as first_tick", "max(tick) as last_tick")
    time_spine = explode_ticks(
        tick_bounds, "first_tick", "last_tick", MINUTE
    ).selectExpr("tick", "0")
    churn = (
        changes.union(time_spine)
        .groupBy("tick")
        .agg(
            expr("count_if(change > 0) as appeared"),
            expr("count_if(change < 0) as vanished"),
        )
    )
    live_count = F.sum(expr("appeared - vanished")).over(tick_window_spec([]))
    return churn.select("tick", live_count.alias("live"), "appeared", "vanished")


def unregistered_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write samples taken while their series was unregistered to ``uncovered``, with a reason."""
    lifecycle = filter_registry_events(read_table(spark, data_dir, "metric_lifecycle"))
    events = lifecycle.select("series_id", "ts", "seq", "action").distinct()
    samples = read_table(spark, data_dir, "metric_samples").distinct()
    flagged = as_of_join(
        samples, events, ["series_id"], expr("action = 'add'"), "covered"
    )
    first_adds = (
        lifecycle.filter("action = 'add'")
        .groupBy("series_id")
        .agg(F.min("ts").alias("first_add"))
    )
    reason_expr = """case when first_add is null then 'never_added'
        when first_add > ts then 'before_add' else 'after_remove' end as reason"""
    unregistered = lookup_join(
        flagged.filter("covered is not true"), first_adds, ["series_id"], "left"
    )
    written = write_table(
        unregistered.selectExpr(*samples.columns, reason_expr),
        f"{resolve_output_dir(spark, output)}/uncovered",
    )
    return written.groupBy("series_id", "reason").agg(
        count("*").alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def idle_series(
    spark: SparkSession, data_dir: str, *, idle_for: int = 15 * MINUTE
) -> DataFrame:
    """Return live series that have had no updates for more than ``idle_for`` seconds."""
    inputs = MetricInputs.read(spark, data_dir)
    updates = inputs.samples.selectExpr("series_id", "ts", "false as is_gauge").union(
        inputs.gauges.selectExpr("series_id", "ts", "true")
    )
    last_samples = updates.groupBy("series_id", "is_gauge").agg(
        F.max("ts").alias("last_sample")
    )
    live_series = (
        get_live_series(inputs.lifecycle, ["type", "metric_name"])
        .filter(is_supported())
        .withColumn("is_gauge", col("type") == "gauge")
    )
    return (
        lookup_join(live_series, last_samples, ["series_id", "is_gauge"], "left")
        .withColumn("idle_since", greatest("ts", "last_sample"))
        .filter(shift("idle_since", idle_for) < inputs.latest_time().scalar())
        .select("series_id", "type", "metric_name", "last_sample", "idle_since")
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of series updated in the trailing hour, at five-minute intervals.

    Each sample is aggregated into one HyperLogLog sketch. Only the sketches, not the samples, are
    replicated across overlapping windows.
    """
    slide_seconds = 5 * MINUTE
    inputs = MetricInputs.read(spark, data_dir)
    updates = inputs.samples.drop("value").union(inputs.gauges.drop("value"))
    sketches = updates.groupBy(next_tick("ts", slide_seconds).alias("step")).agg(
        distinct_sketch("series_id").alias("sketch")
    )
    return (
        explode_ticks(
            sketches, "step", shift("step", HOUR - slide_seconds), slide_seconds
        )
        .groupBy("tick")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) as active_series"))
    )
