"""Tests for the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import collect_sorted_rows
from ticktally.operators.joins import with_group_aggregates
from ticktally.operators.ordered import SLICE_ROWS_SETTING
from ticktally.operators.reports import (
    MetricInputs,
    Schedule,
    explode_reports,
    build_reading_spans,
)
from ticktally.plans import (
    counters,
    feeds,
    gauges,
    histograms,
    registry,
    reporting,
    text,
    topic,
)


def all_reports(spark, data_dir):
    inputs = MetricInputs.read(spark, data_dir)
    schedule = Schedule.covering(inputs)
    return explode_reports(build_reading_spans(inputs, schedule), schedule)


def explain(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def plan(spark, test_data, settings):
    """Return a function that gets a job's plan with auto-broadcast disabled and hot keys split."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
            SLICE_ROWS_SETTING: 32,
        }
    )
    return lambda job: explain(job(spark, str(test_data / "sf0.001")))


@pytest.mark.parametrize(
    "job",
    [
        all_reports,
        counters.running_sample_sum,
        counters.instance_counters,
        counters.meter_rates,
        counters.smoothed_meter_rates,
        feeds.arrival_delay_profile,
        feeds.reject_rate_alerts,
        gauges.gauge_time_weighted_mean,
        gauges.latency_with_queue_depth,
        histograms.histogram_anomalies,
        registry.idle_series,
        registry.instance_availability,
        registry.name_collisions,
        reporting.message_keys,
        text.running_word_count,
        topic.quantile_alerts,
        topic.message_key_skew,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan, job):
    physical_plan = plan(job)
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", physical_plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", physical_plan)


def test_broadcast_hints_apply_only_to_bounded_dataframes(plan):
    assert "Broadcast" not in plan(all_reports)
    assert plan(counters.running_sample_sum).count("BroadcastExchange") == 3


def test_windows_over_raw_rows_are_partitioned_by_slice(plan):
    assert re.search(
        r"hashpartitioning\(word#\d+, _slice", plan(text.running_word_count)
    )


def test_as_of_join_scans_left_side_once(plan):
    assert plan(gauges.latency_with_queue_depth).count("metric_samples.parquet") == 1


@pytest.mark.parametrize(
    "job", [histograms.histogram_summary, text.top_words_per_window, all_reports]
)
def test_window_group_limits_apply_before_shuffle(plan, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan(job))


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    physical_plan = plan(counters.counter_ticks)
    assert (
        "EqualTo(type,counter)" in physical_plan
        and "struct<series_id:bigint,type:string>" in physical_plan
    )
    assert "StringContains(text,@)" in plan(text.document_email_counts)


def test_messages_are_parsed_once(plan):
    assert (
        sum("from_json" in line for line in plan(topic.cluster_throughput).splitlines())
        == 1
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "if(id < 50000, 0, id) as key", "id"
    )
    joined_df = with_group_aggregates(df, ["key"], F.max("id").alias("top"))
    result = (
        joined_df.groupBy("key")
        .agg(F.max(expr("top - id")).alias("span"))
        .where("span > 0")
    )
    assert collect_sorted_rows(result) == [(0, 49_999)]
    assert "skew=true" in explain(result)
