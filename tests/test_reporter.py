"""Tests for the streaming metrics reporter. All servers and credentials are synthetic."""

import json
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    epoch_seconds_at,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from ticktally import cli
from ticktally.plans import streams, streams_sql
from ticktally.sinks.broker import kafka_options
from ticktally.sources.tables import read_table, stream_table
from ticktally.streaming.journal import MetricJournal, split_inputs
from ticktally.streaming.reporter import publish_metrics, report_metrics
from ticktally.streaming.run import StreamRun

STREAMING_TABLES = ("metric_lifecycle", "metric_samples", "gauge_samples")
REPORTER_CONFIGS = [
    (
        1,
        {
            "bootstrap.servers": "a.example:1",
            "keyBy": "value",
            "prop.sasl.password": "not-real",
        },
    ),
    (
        2,
        {
            "bootstrap.servers": "b.example:1",
            "prop.bootstrap.servers": "c.example:1",
            "topic": "t",
        },
    ),
    (3, {"topic": "t"}),
]


def make_lifecycle_event(
    seq, series_id, offset_seconds, action="add", kind="counter", reporter_id=1
):
    return (
        seq,
        series_id,
        timestamp_at(offset_seconds),
        action,
        reporter_id,
        kind,
        ["app"],
        "n",
        {"<host>": "h"},
    )


def read_inputs(spark, data_dir):
    input_streams = [
        stream_table(spark, str(data_dir), name, files_per_batch=1)
        for name in STREAMING_TABLES
    ]
    return *input_streams, read_table(spark, str(data_dir), "reporter_configs")


@pytest.fixture
def small(tmp_path):
    lifecycle_events = [
        make_lifecycle_event(1, 1, 0),
        make_lifecycle_event(2, 2, 0, kind="gauge", reporter_id=2),
        make_lifecycle_event(3, 3, 0, reporter_id=3),
        make_lifecycle_event(4, 4, 0, kind="timer"),
    ]
    return write_tables(
        tmp_path / "data",
        metric_lifecycle=lifecycle_events,
        metric_samples=[(1, 1, timestamp_at(10), 5), (2, 1, timestamp_at(130), 2)],
        gauge_samples=[(1, 2, timestamp_at(20), "true")],
        reporter_configs=REPORTER_CONFIGS,
    )


def test_partitions_messages_by_topic_and_records_rejected_inputs(
    spark, small, tmp_path, caplog
):
    run = StreamRun(str(tmp_path / "out"))
    report_metrics(*read_inputs(spark, small), run)
    assert sorted(p.name for p in (tmp_path / "out/messages").glob("topic=*")) == [
        "topic=metrics",
        "topic=t",
    ]
    keys_df = spark.read.parquet(run.folder("messages/topic=metrics")).select("key")
    assert collect_sorted_rows(keys_df) == [
        ('{"count":5}',),
        ('{"count":5}',),
        ('{"count":7}',),
    ]
    assert_rows(
        spark.read.parquet(run.folder("refused_reporters")).select("reporter_id"),
        [(3,)],
    )
    assert (
        "reporter 3 is refused: it lacks the setting bootstrap.servers" in caplog.text
    )
    assert_rows(
        spark.read.parquet(run.folder("unknown_types")).select("series_id", "type"),
        [(4, "timer")],
    )


def test_late_rows_update_and_retract_only_affected_series(spark, small, tmp_path):
    run = StreamRun(str(tmp_path / "out"))
    report_metrics(*read_inputs(spark, small), run)
    write_tables(
        small,
        metric_lifecycle=[make_lifecycle_event(5, 1, 125, "remove")],
        metric_samples=[(3, 1, timestamp_at(70), 1)],
    )
    result = report_metrics(*read_inputs(spark, small), run)
    assert_rows(
        result.filter("series_id = 1").select("tick", "count"),
        [(timestamp_at(60), 5), (timestamp_at(120), 6)],
    )
    assert result.filter("series_id = 2").count() == 3
    reemitted_df = spark.read.parquet(run.folder("messages")).filter("batch = 1")
    assert_rows(reemitted_df.select("series_id", "tick"), [(1, timestamp_at(120))])


def test_interval_cannot_change_on_resume(spark, small, tmp_path):
    run = StreamRun(str(tmp_path / "out"))
    result = report_metrics(*read_inputs(spark, small), run, every=120)
    assert_rows(
        result.select("tick").distinct(), [(timestamp_at(120),), (timestamp_at(240),)]
    )
    with pytest.raises(ValueError, match="cannot change"):
        report_metrics(*read_inputs(spark, small), run)


def test_journal_compaction_preserves_metric_values(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **awkward.TABLES)
    run = StreamRun(str(tmp_path / "out"))
    # Advance event time until all earlier hours are compacted, then add one very late row.
    for seq, offset_seconds in enumerate([6 * 3600, 7 * 3600, 3700, 7 * 3600 + 50]):
        write_tables(
            data_dir,
            metric_samples=[
                (10**6 + seq, 1 + seq % 3, timestamp_at(offset_seconds), 11)
            ],
        )
    assert_matches_sql(
        report_metrics(*read_inputs(spark, data_dir), run),
        data_dir,
        streams_sql.KEYED_MESSAGES,
    )
    journal_inputs = split_inputs(MetricJournal(spark, run.folder("journal")).read())
    assert journal_inputs.samples.filter("series_id = 1").count() <= 503
    assert journal_inputs.gauges.filter("series_id = 4").count() == 1


def test_micro_batch_reads_history_only_for_affected_series(
    spark, tmp_path, monkeypatch
):
    history = [(seq, 1 + seq % 2, timestamp_at(seq * 30), 1) for seq in range(600)]
    lifecycle_events = [make_lifecycle_event(1, 1, 0), make_lifecycle_event(2, 2, 0)]
    data_dir = tmp_path / "data"
    run = StreamRun(str(tmp_path / "out"))
    write_tables(
        data_dir,
        metric_lifecycle=lifecycle_events,
        gauge_samples=[],
        reporter_configs=REPORTER_CONFIGS,
    )
    write_tables(data_dir, metric_samples=history)
    original_read, last_read = MetricJournal.read, {}

    def read_spy(journal):
        events = original_read(journal)
        last_read["files"] = [
            path for path in events.inputFiles() if "/events/" in path
        ]
        last_read["samples"] = dict(
            split_inputs(events).samples.groupBy("series_id").count().collect()
        )
        return events

    def append_and_run(**tables):
        return report_metrics(
            *read_inputs(spark, write_tables(data_dir, **tables)), run
        )

    append_and_run(metric_samples=[(600, 1, timestamp_at(18_000), 1)])
    monkeypatch.setattr(MetricJournal, "read", read_spy)

    append_and_run(metric_samples=[(601, 1, timestamp_at(18_060), 1)])
    assert last_read["files"] and all(
        "/hour=2024010105/" in path for path in last_read["files"]
    )
    assert max(last_read["samples"].values()) < 10

    append_and_run(metric_samples=[history[1], (602, 2, timestamp_at(5), 1000)])
    assert last_read["samples"][1] < 10 and last_read["samples"][2] == 302

    result = append_and_run(
        metric_lifecycle=[make_lifecycle_event(3, 1, 18_070, kind="histogram")]
    )
    assert last_read["samples"][1] == 302 and last_read["samples"][2] < 10
    assert_matches_sql(result, data_dir, streams_sql.KEYED_MESSAGES)


def test_cli_configures_single_reporter(spark, small, tmp_path):
    base_args = [
        "--source",
        str(small),
        "--output",
        str(tmp_path / "out"),
        "--reporter-id",
        "3",
    ]
    setting_args = [
        "--setting",
        "bootstrap.servers=d.example:1",
        "--setting",
        "cluster=a=b",
    ]
    cli.main(["stream", "metric_reporter_job", *base_args, *setting_args])
    messages_df = spark.read.parquet(str(tmp_path / "out/messages"))
    assert_rows(
        messages_df.select("series_id", "cluster", "topic").distinct(),
        [(3, "a=b", "metrics")],
    )


class FakeBroker:
    """Test broker that records messages and can simulate an outage for one server address."""

    def __init__(self):
        self.received, self.down = [], None

    def __call__(self, messages, properties):
        if properties["bootstrap.servers"] == self.down:
            raise ConnectionError("made-up outage")
        for topic, key, message in collect_sorted_rows(
            messages.select("topic", "key", "message")
        ):
            self.received.append((dict(properties), topic, key, json.loads(message)))

    def seconds(self, topic):
        timestamps_ms = [
            report["time_stamp"]
            for _, name, _, report in self.received
            if name == topic
        ]
        return sorted(
            timestamp_ms // 1000 - epoch_seconds_at(0) for timestamp_ms in timestamps_ms
        )


def test_every_tick_is_delivered_at_least_once(spark, small, tmp_path):
    broker = FakeBroker()

    def publish_at(offset_seconds):
        run = StreamRun(str(tmp_path / "out"))
        publish_metrics(
            *read_inputs(spark, small),
            run,
            broker,
            clock=lambda: epoch_seconds_at(offset_seconds),
        )

    publish_at(61)
    publish_at(119)
    assert [entry[:3] for entry in broker.received] == [
        (
            {"bootstrap.servers": "a.example:1", "sasl.password": "not-real"},
            "metrics",
            '{"count":5}',
        ),
        ({"bootstrap.servers": "c.example:1"}, "t", None),
    ]
    broker.down = "a.example:1"
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        publish_at(125)
    assert broker.seconds("t") == [60, 120]
    broker.down = None
    publish_at(185)
    assert broker.seconds("metrics") == [60, 120, 180]
    assert broker.seconds("t") == [60, 120, 180]


def test_publishing_continues_without_new_input(spark, small, tmp_path):
    broker = FakeBroker()
    run = StreamRun(
        str(tmp_path / "out"), 0.5, until=lambda query: len(query.recentProgress) > 2
    )
    publish_metrics(*read_inputs(spark, small), run, broker, every=1)
    ticks = sorted(set(broker.seconds("t")))
    assert len(ticks) > 1 and ticks == list(range(ticks[0], ticks[-1] + 1))


def test_dry_run_spools_one_message_per_active_series(spark, test_data):
    data_dir = test_data / "sf0.001"
    last_tick_sql = (
        f"SELECT * FROM ({streams_sql.KEYED_MESSAGES}) QUALIFY tick = max(tick) OVER ()"
    )

    def extract_time_invariant_fields(result):
        reports = [
            (topic, json.loads(message))
            for topic, message in collect_sorted_rows(result)
        ]
        return sorted(
            (topic, r["name"], str(r["metric"]), r["value"].get("count", 0))
            for topic, r in reports
        )

    spooled_df = streams.publish_to_broker(spark, str(data_dir)).select(
        "topic", "message"
    )
    assert extract_time_invariant_fields(spooled_df) == extract_time_invariant_fields(
        run_sql(data_dir, last_tick_sql).select(["topic", "message"])
    )


def test_job_passes_records_and_producer_properties_to_connector(
    spark, small, tmp_path
):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = {
                name: value for name, value in options.items() if name != "path"
            }

        def write(self, rows):
            for row in rows:
                (tmp_path / f"{uuid.uuid4()}.sent").write_text(
                    json.dumps([*row, self.options])
                )
            return WriterCommitMessage()

    class FakeKafkaSink(DataSource):
        def writer(self, schema, overwrite):
            assert schema.names == ["topic", "key", "value"]
            return RecordingWriter(self.options)

    spark.dataSource.register(FakeKafkaSink)
    assert streams.publish_to_broker(
        spark, str(small), sink_format=FakeKafkaSink.name()
    ).isEmpty()
    sent_records = sorted(
        json.loads(path.read_text()) for path in tmp_path.glob("*.sent")
    )
    first_reporter_options = {
        "kafka.bootstrap.servers": "a.example:1",
        "kafka.sasl.password": "not-real",
    }
    assert [
        (topic, key, json.loads(payload)["value"], options)
        for topic, key, payload, options in sent_records
    ] == [
        ("metrics", '{"count":7}', {"count": 7}, first_reporter_options),
        ("t", None, {"value": True}, {"kafka.bootstrap.servers": "c.example:1"}),
    ]


def test_kafka_options_requires_bootstrap_servers():
    with pytest.raises(ValueError, match="bootstrap.servers"):
        kafka_options({"acks": "all"})
