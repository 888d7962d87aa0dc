"""Rekey reports and forward them from one topic to another."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from ticktally.functions.json_text import as_string, is_object, json_object
from ticktally.operators.routing import resolve_settings
from ticktally.operators.topic import parse_reports
from ticktally.sinks.broker import Transport, write_kafka
from ticktally.sinks.files import BatchLog
from ticktally.sinks.tables import CommitLog
from ticktally.sources.storage import cached
from ticktally.streaming.copies import once
from ticktally.streaming.ingest import QUARANTINE_SCHEMA
from ticktally.streaming.run import StreamRun


def relay_reports(
    messages: DataFrame,
    settings: Mapping[str, str],
    run: StreamRun,
    send: Transport = write_kafka,
) -> None:
    """Forward each valid report unchanged, using the topic and key configured in ``settings``.

    Invalid messages go to ``quarantine``. Delivery is at least once: a batch that fails to send is
    retried on resume. In console mode, records are printed instead of sent.
    """
    spark = messages.sparkSession
    route = resolve_settings(spark, settings)
    # Pin console mode so a resumed run cannot treat printed records as delivered.
    run.pin(spark, console=run.console)
    quarantine = BatchLog(spark, run.folder("quarantine"), QUARANTINE_SCHEMA)
    delivery_log = CommitLog(spark, run.folder("sent"))

    def forward_reports(reports: DataFrame) -> None:
        records = reports.select(
            lit(route.topic).alias("topic"),
            _build_message_key(route.key_by).alias("key"),
            col("raw").alias("message"),
        )
        if run.console:
            run.echo(records.select(json_object(*records.columns)))
        else:
            send(records, route.properties)

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            quarantine.append(parsed.filter("status != 'ok'"), batch_id)
            if batch_id > delivery_log.latest.get("batch", -1):
                forward_reports(parsed.filter("status = 'ok'"))
                delivery_log.commit(batch=batch_id)

    run.consume(parse_reports(once(messages)), process_batch)


def _build_message_key(key_by: str) -> Column:
    """Return a parsed report's ``key_by`` field as text, falling back to the label of that name."""
    if not key_by:
        return lit(None).cast("string")
    if key_by in ("metric", "value"):
        return when(is_object(col(key_by)), to_json(key_by)).otherwise("{}")
    if key_by == "time_stamp":
        return col(key_by).cast("string")

    def extract_key(parent: Column) -> Column:
        fields = try_variant_get(parent, "$", "map<string,variant>")
        return as_string(try_element_at(fields, lit(key_by)))

    return coalesce(extract_key(try_parse_json("raw")), extract_key(col("metric")))
