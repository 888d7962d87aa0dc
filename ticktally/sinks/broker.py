"""Kafka sink for keyed messages, sent from executors without passing through the driver."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, transform_values, when

from ticktally.operators.routing import SERVERS
from ticktally.sources.storage import Folder
from ticktally.sources.tables import create_empty_df

KAFKA_FORMAT = "kafka"
OPTION_PREFIX = "kafka."

# File formats for dry runs, which store each record with its producer options.
SPOOL_FORMATS = ("parquet", "orc", "json")

# Producer properties whose values must be redacted from dry-run output.
_CREDENTIAL_PATTERN = r"password|secret|jaas\.config|keystore\.key"

# Sends a DataFrame of topic, key and message using the given producer properties.
Transport = Callable[[DataFrame, Mapping[str, str]], None]


def kafka_options(properties: Mapping[str, str]) -> dict[str, str]:
    """Convert producer properties to Spark Kafka connector options."""
    if properties.get(SERVERS) is None:
        raise ValueError(f"a producer needs the property {SERVERS}")
    return {OPTION_PREFIX + name: value for name, value in properties.items()}


def write_kafka(
    messages: DataFrame,
    properties: Mapping[str, str],
    sink_format: str = KAFKA_FORMAT,
    path: str | None = None,
) -> None:
    """Publish messages to their topics with at-least-once delivery, raising on failure.

    Kafka requires the ``spark-sql-kafka-0-10`` package. Any other ``sink_format`` receives the same
    records and options. For a dry run, pass one of the ``SPOOL_FORMATS`` and a ``path``.
    """
    options = kafka_options(properties)
    records = messages.select("topic", "key", col("message").alias("value"))
    if sink_format in SPOOL_FORMATS:
        options_map = create_map(
            *(lit(part) for option in options.items() for part in option)
        )
        records = records.withColumn(
            "options", transform_values(options_map, _redact_credentials)
        )
    records.write.format(sink_format).options(**options).mode("append").save(path)


def read_spool(spark: SparkSession, sink_format: str, path: str) -> DataFrame:
    """Read dry-run output as ``topic``, ``key``, ``message`` and producer ``properties``.

    The result is empty for a real broker, since nothing is spooled.
    """
    schema = "topic string, key string, value string, options map<string,string>"
    if sink_format in SPOOL_FORMATS and Folder(spark, path).names():
        records = spark.read.load(path, sink_format, schema)
    else:
        records = create_empty_df(spark, schema)
    properties_expr = (
        f"transform_keys(options, (name, _) -> substr(name, {len(OPTION_PREFIX) + 1}))"
    )
    return records.selectExpr(
        "topic", "key", "value as message", f"{properties_expr} as properties"
    )


def _redact_credentials(name: Column, value: Column) -> Column:
    return when(name.rlike(_CREDENTIAL_PATTERN), "[hidden]").otherwise(value)
