"""Tests for the output of jobs that ingest a metrics topic. All messages are synthetic."""

import json

from tests.support import assert_rows, timestamp_at, epoch_seconds_at, write_tables
from ticktally.plans import streams
from ticktally.sinks.tables import read_latest_snapshot


def make_report_json(
    offset_seconds: int,
    value: str,
    metric_type: str = "counter",
    metric: str = '{"job":"j"}',
) -> str:
    envelope = json.dumps(
        {
            "type": metric_type,
            "name": "n",
            "time_stamp": epoch_seconds_at(offset_seconds) * 1000,
        }
    )
    return f'{envelope[:-1]}, "metric": {metric}, "value": {value}}}'


def topic(data_dir, *payloads: str | None) -> str:
    messages = [
        (seq, "t", timestamp_at(0), None, payload)
        for seq, payload in enumerate(payloads)
    ]
    return str(write_tables(data_dir, topic_messages=messages))


def test_ingest_partitions_full_reports_by_type_and_hour_and_quarantines_invalid(
    spark, tmp_path
):
    valid_messages = [
        make_report_json(0, '{"count":1}'),
        make_report_json(3600, '{"value":[1,"a"]}', "gauge", '{"a":"1","b":"2"}'),
    ]
    invalid_messages = [
        valid_messages[0][:-1],
        None,
        make_report_json(0, "{}", "timer"),
    ]
    streams.report_ingest(
        spark,
        topic(tmp_path, *valid_messages, *invalid_messages),
        str(tmp_path / "out"),
    )
    for partition_path, expected in {
        "type=counter/hour=2024010100": ({"job": "j"}, '{"count":1}'),
        "type=gauge/hour=2024010101": ({"a": "1", "b": "2"}, '{"value":[1,"a"]}'),
    }.items():
        partition_df = spark.read.parquet(
            str(tmp_path / "out/reports" / partition_path)
        )
        assert_rows(partition_df.selectExpr("metric", "to_json(value)"), [expected])
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "raw", "status"
    )
    assert_rows(
        quarantined_df,
        list(zip(invalid_messages, ["malformed", "malformed", "bad_type"])),
    )


def test_upsert_stores_full_payload_of_latest_report(spark, tmp_path):
    latest_report = make_report_json(60, '{"count":2,"extra":true}')
    data_dir = topic(tmp_path, latest_report, make_report_json(0, '{"count":1}'))
    streams.latest_report_upsert(spark, data_dir, str(tmp_path / "out"))
    assert_rows(
        read_latest_snapshot(spark, str(tmp_path / "out/latest")).select("raw"),
        [(latest_report,)],
    )


def test_duplicate_json_keys_use_last_value_in_new_session(spark, tmp_path):
    value = '{"count":1,"x":{"k":1,"k":2},"count":3}'
    data_dir = topic(tmp_path, make_report_json(0, value, metric='{"a":"1","a":"2"}'))
    ingested_df = streams.report_ingest(spark.newSession(), data_dir)
    assert_rows(ingested_df.select("status", "label_count", "count"), [("ok", 1, 3)])
    latest_df = streams.latest_report_upsert(spark.newSession(), data_dir)
    assert_rows(latest_df.select("labels", "count"), [("a=2", 3)])
