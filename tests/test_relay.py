"""Tests for the report relay. All reports, servers and passwords are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows, timestamp_at, collect_sorted_rows, write_tables
from ticktally import cli
from ticktally.plans.streams import topic_relay_job
from ticktally.sources.tables import stream_table
from ticktally.streaming.relay import relay_reports
from ticktally.streaming.run import StreamRun

KAFKA_CONFIG = {"bootstrap.servers": "bus.example:1"}
REPORT_JSON = (
    '{"type":"meter", "name":"n","host":null,"time_stamp":5,"tenant":7,"value":{"rate":0.5},'
    r'"metric":{"tenant":"old","tenant":"é\"","host":"h","a.b":"c","size":3}}'
)
EXPECTED_ROUTING_KEYS = {
    "": None,
    "metric": r'{"a.b":"c","host":"h","size":3,"tenant":"é\""}',
    "value": '{"rate":0.5}',
    "time_stamp": "5",
    "name": "n",
    "host": "h",
    "tenant": 'é"',
    "a.b": "c",
    "size": None,
}


@pytest.fixture
def topic(tmp_path):
    rows = [(1, "t", timestamp_at(0), "k", REPORT_JSON)] * 2 + [
        (2, "t", timestamp_at(1), None, REPORT_JSON[:-1])
    ]
    return str(write_tables(tmp_path / "data", topic_messages=rows))


@pytest.mark.parametrize("job", EXPECTED_ROUTING_KEYS)
def test_key_by_setting_selects_routing_key(spark, topic, side_by_side, job):
    def check(key_by):
        sent_df = topic_relay_job(
            spark, topic, settings=KAFKA_CONFIG | {"keyBy": key_by}
        )
        assert collect_sorted_rows(sent_df.drop("properties")) == [
            ("metrics", EXPECTED_ROUTING_KEYS[key_by], REPORT_JSON)
        ]

    side_by_side(check)


def test_dry_run_redacts_password(spark, topic):
    sent_df = topic_relay_job(
        spark, topic, settings=KAFKA_CONFIG | {"prop.ssl.key.password": "not-real"}
    )
    assert (
        sent_df.first().properties
        == "bootstrap.servers=bus.example:1;ssl.key.password=[hidden]"
    )


def test_relay_requires_bootstrap_servers(spark, topic, tmp_path):
    with pytest.raises(ValueError, match="bootstrap.servers"):
        topic_relay_job(
            spark, topic, str(tmp_path / "out"), {"prop.bootstrap.servers": "b:1"}
        )
    assert not (tmp_path / "out").exists()


def test_failed_send_is_retried_without_duplicating_quarantined_rows(
    spark, topic, tmp_path
):
    def failing_send(records, properties):
        raise ConnectionError("made-up outage")

    messages = stream_table(spark, topic, "topic_messages")
    run = StreamRun(str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        relay_reports(messages, KAFKA_CONFIG, run, failing_send)
    assert_rows(
        topic_relay_job(spark, topic, run.output, KAFKA_CONFIG).select("value"),
        [(REPORT_JSON,)],
    )
    quarantine_df = spark.read.parquet(run.folder("quarantine")).select(
        "seq", "status", "raw"
    )
    assert collect_sorted_rows(quarantine_df) == [(2, "malformed", REPORT_JSON[:-1])]


def test_console_sink_replaces_broker(spark, topic, tmp_path, capsys):
    arguments = [
        "stream",
        "topic_relay_job",
        "--source",
        topic,
        "--output",
        str(tmp_path / "out"),
    ]
    arguments += [
        "--setting",
        "bootstrap.servers=bus.example:1",
        "--setting",
        "keyBy=name",
    ]
    cli.main([*arguments, "--console"])
    console_output = json.loads(capsys.readouterr().out)
    assert console_output == {"topic": "metrics", "key": "n", "message": REPORT_JSON}
    with pytest.raises(ValueError, match="cannot change on resume"):
        cli.main(arguments)
