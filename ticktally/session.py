"""SparkSession factory with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding writes statistics for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One reporter micro-batch compiles more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs about a millisecond per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ticktally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    set_if_unset(spark, single_machine_defaults(spark))
    return spark


def single_machine_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults of one shuffle partition per core.

    This limits overhead in stateful streams, where each partition has its own state store.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return {}
    return {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings not already configured on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
