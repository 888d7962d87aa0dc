"""Resolve reporter settings into message destinations and producer properties."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    create_map,
    format_string,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    substr,
    transform_keys,
    try_element_at,
    when,
)

log = logging.getLogger(__name__)

# Reporter setting keys (case-sensitive) and their defaults.
CLUSTER = "cluster"
SERVERS = "bootstrap.servers"
TOPIC = "topic"
KEY_BY = "keyBy"
PROPERTY_PREFIX = "prop."
DEFAULTS = {TOPIC: "metrics", KEY_BY: ""}


def resolve_reporters(configs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reporters into valid and rejected DataFrames. Null settings count as missing.

    A valid reporter has ``cluster``, ``topic``, ``key_by`` and producer ``properties``. Prefixed
    settings are applied last and may override ``bootstrap.servers``, but the unprefixed setting is
    still required. A rejected reporter has an ``error``.
    """
    has_servers = setting(SERVERS).isNotNull()
    valid_df = configs_df.filter(has_servers).select(
        "reporter_id",
        setting(CLUSTER).alias("cluster"),
        setting(TOPIC).alias("topic"),
        setting(KEY_BY).alias("key_by"),
        _producer_properties().alias("properties"),
    )
    error = format_string(
        f"reporter %d is refused: it lacks the setting {SERVERS}", "reporter_id"
    )
    return valid_df, configs_df.filter(~has_servers).select(
        "reporter_id", error.alias("error")
    )


def resolve_settings(spark: SparkSession, settings: Mapping[str, str]) -> Row:
    """Resolve a single reporter's settings mapping with ``resolve_reporters``."""
    if not settings.get(SERVERS):
        raise ValueError(f"a reporter needs the setting {SERVERS}")
    settings_map = create_map(
        *(lit(part) for entry in settings.items() for part in entry)
    )
    configs_df = spark.sql("select 0L as reporter_id").withColumn(
        "settings", settings_map
    )
    return resolve_reporters(configs_df)[0].first()


def log_rejected_reporters(rejected_df: DataFrame) -> None:
    """Log the error for each rejected reporter."""
    for reporter in rejected_df.toLocalIterator():
        log.error(reporter.error)


def setting(key: str) -> Column:
    """Look up ``key`` in the ``settings`` column, falling back to its default."""
    return coalesce(try_element_at("settings", lit(key)), lit(DEFAULTS.get(key)))


def _producer_properties() -> Column:
    prefixed = map_filter(
        "settings",
        lambda key, value: key.startswith(PROPERTY_PREFIX) & value.isNotNull(),
    )
    properties = transform_keys(
        prefixed, lambda key, _: substr(key, lit(len(PROPERTY_PREFIX) + 1))
    )
    with_servers = map_concat(properties, create_map(lit(SERVERS), setting(SERVERS)))
    return when(map_contains_key(properties, SERVERS), properties).otherwise(
        with_servers
    )
