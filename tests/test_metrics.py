"""Tests for counters, meters, gauges, histograms and their reports against hand-computed values."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_rows,
    timestamp_at,
    epoch_seconds_at,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from ticktally.operators import metrics
from ticktally.operators.registry import get_live_series
from ticktally.operators.reports import (
    MetricInputs,
    Schedule,
    explode_reports,
    build_reading_spans,
)
from ticktally.plans.reporting import message_keys
from ticktally.sources.tables import SCHEMAS

METER_EVENTS = [(second, 1) for second in (0, 1, 4, 5, 12)]


def samples(spark, points, table_name="metric_samples"):
    rows = [
        (seq, 1, timestamp_at(second), value)
        for seq, (second, value) in enumerate(points)
    ]
    return create_df(spark, rows, SCHEMAS[table_name])


def lifecycle(spark, metric_type, events):
    rows = [
        (seq, 1, timestamp_at(second), action, 1, metric_type, [], "n", {})
        for seq, (second, action) in enumerate(events)
    ]
    return create_df(spark, rows, SCHEMAS["metric_lifecycle"])


def build_reports(inputs, schedule, metric_type):
    return explode_reports(
        build_reading_spans(inputs, schedule, [metric_type]), schedule
    )


def test_conditional_counter_is_zero_when_no_rows_match(spark):
    counts_df = metrics.counter(
        samples(spark, METER_EVENTS), ["series_id"], when(col("value") > 1, 1)
    )
    assert_rows(counts_df, [(1, 0)])


def test_meter_divides_by_full_window_duration_from_first_tick(spark):
    meter_df = metrics.meter(samples(spark, METER_EVENTS), [])
    assert_rows(
        meter_df,
        [
            (timestamp_at(5), 3, 0.3),
            (timestamp_at(10), 4, 0.4),
            (timestamp_at(15), 5, 0.2),
            (timestamp_at(20), 5, 0.1),
        ],
    )


def test_meter_span_must_be_multiple_of_step(spark):
    meter_df = metrics.meter(samples(spark, [(0, 6), (4, 12)]), [], span=6, step=2)
    assert [rate for _, _, rate in collect_sorted_rows(meter_df)] == [1, 1, 3, 2, 2]
    with pytest.raises(ValueError, match="multiple of the step"):
        metrics.meter(samples(spark, METER_EVENTS), [], span=7)


def test_idle_meter_retains_count_while_rate_drops_to_zero(spark):
    inputs = MetricInputs(
        lifecycle(spark, "meter", [(0, "add")]), samples(spark, METER_EVENTS)
    )
    report_rows = collect_sorted_rows(
        build_reports(inputs, Schedule(epoch_seconds_at(30), every=5), "meter").select(
            "tick", "count", "rate"
        )
    )
    assert [row[1:] for row in report_rows] == [
        (3, 0.3),
        (4, 0.4),
        (5, 0.2),
        (5, 0.1),
        (5, 0),
        (5, 0),
    ]
    later_reports_df = build_reports(
        inputs, Schedule(epoch_seconds_at(30), epoch_seconds_at(15), every=5), "meter"
    )
    assert_rows(later_reports_df.select("tick", "count", "rate"), report_rows[2:])


def test_gauge_is_not_reported_while_removed_and_retains_last_reading(spark):
    lifecycle_df = lifecycle(spark, "gauge", [(0, "add"), (35, "remove"), (45, "add")])
    inputs = MetricInputs(
        lifecycle_df, gauges=samples(spark, [(12, "7"), (30, "4")], "gauge_samples")
    )
    reports_df = build_reports(
        inputs, Schedule.covering(inputs, every=10), "gauge"
    ).select("tick", "reading")
    assert_rows(
        reports_df,
        [
            (timestamp_at(10), None),
            (timestamp_at(20), "7"),
            (timestamp_at(30), "7"),
            (timestamp_at(50), "4"),
        ],
    )
    live_counts = [
        get_live_series(lifecycle_df, at=lit(timestamp_at(second))).count()
        for second in (0, 35, 36, 46)
    ]
    assert live_counts == [0, 1, 0, 1]


def test_histogram_retains_latest_500_samples(spark):
    [actual] = collect_sorted_rows(
        metrics.histogram(
            samples(spark, [(n, n) for n in range(1, 601)]), ["series_id"]
        )
    )
    expected = (
        1,
        500,
        101,
        600,
        350.5,
        144.481833,
        350.5,
        475.75,
        575.95,
        590.98,
        595.99,
        600,
    )
    assert actual == pytest.approx(expected)


def test_histogram_includes_samples_from_earlier_ticks(spark):
    points = [
        (0, 1),
        (10, 2),
        (11, 3),
        (30, 4),
        (40, 5),
        (41, 6),
        (41, 7),
        (42, 8),
        (50, 9),
    ]
    histogram_df = metrics.histogram(
        samples(spark, points), ["series_id"], size=3, every=10
    )
    assert_rows(
        histogram_df.select("tick", "count", "min", "max"),
        [
            (timestamp_at(10), 1, 1, 1),
            (timestamp_at(20), 3, 1, 3),
            (timestamp_at(40), 3, 2, 4),
            (timestamp_at(50), 3, 6, 8),
            (timestamp_at(60), 3, 7, 9),
        ],
    )


def test_smoothed_rates_match_ewma_recurrence_over_multiple_days(spark):
    events = {
        second: 1 + second % 7 for second in [0, 59, 60, *range(100, 600_000, 1733)]
    }
    horizons = {"fast": 60, "slow": 900}
    rates, expected = dict.fromkeys(horizons, 0.0), []
    for tick in range(5, 600_100, 5):
        rate = sum(events.get(second, 0) for second in range(tick - 5, tick)) / 5
        for name, horizon in horizons.items():
            rates[name] += (1 - math.exp(-5 / horizon)) * (rate - rates[name])
        if tick % 60 == 0 and any(
            second in events for second in range(tick - 60, tick)
        ):
            expected.append((timestamp_at(tick), *rates.values()))
    result = metrics.smoothed_rates(
        samples(spark, events.items()), ["series_id"], horizons
    )
    assert_rows(result.select("tick", *horizons), expected)


def test_schedule_bounds_align_to_tick_interval():
    assert Schedule.within(61, 299) == Schedule(240, 120)
    with pytest.raises(ValueError, match="multiples"):
        Schedule(61)


def test_key_by_value_returns_reading_as_json(spark, tmp_path):
    write_tables(
        tmp_path,
        metric_series=[(1, 1, "meter", [], "m", {}), (2, 1, "gauge", [], "g", {})],
        metric_samples=[
            (1, 1, timestamp_at(0), 2),
            (2, 1, timestamp_at(55), 3),
            (3, 1, timestamp_at(60), 9),
        ],
        gauge_samples=[(1, 2, timestamp_at(5), '"up"')],
        metric_lifecycle=[],
        reporter_configs=[],
    )
    keys_df = message_keys(spark, str(tmp_path), key_by="value", at=timestamp_at(60))
    assert collect_sorted_rows(keys_df) == [
        (1, "value", '{"count":5,"rate":0.3}'),
        (2, "value", '{"value":"up"}'),
    ]
