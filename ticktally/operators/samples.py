"""Filter and deduplicate raw samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ticktally.functions.json_text import parse_json_number
from ticktally.operators.joins import lookup_join


def select_series_by_type(
    series_df: DataFrame, kind: str, *columns: Column | str
) -> DataFrame:
    """Select ``series_id`` and ``columns`` for each series of the given type."""
    return series_df.filter(col("type") == kind).select("series_id", *columns)


def get_valid_samples(
    samples_df: DataFrame, series_df: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated non-null samples, inner-joined to ``series_df`` if provided.

    Deduplication hashes whole rows, so a hot series does not cause partition skew.
    """
    samples_df = samples_df.filter(col("value").isNotNull())
    if series_df is not None:
        samples_df = lookup_join(samples_df, series_df, ["series_id"])
    return samples_df.distinct()


def parse_numeric_readings(
    gauges_df: DataFrame, series_df: DataFrame | None = None
) -> DataFrame:
    """Parse each gauge ``value`` as a JSON number, dropping non-numeric samples and duplicates."""
    return get_valid_samples(
        gauges_df.withColumn("value", parse_json_number(col("value"))), series_df
    )
