"""Latency SLO tracking and root cause analysis of slow samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ticktally.functions.naming import variable
from ticktally.operators.joins import lookup_join
from ticktally.operators.objectives import (
    compute_error_budget_history,
    rank_slow_labels,
    count_slow_samples,
)
from ticktally.operators.samples import select_series_by_type, get_valid_samples
from ticktally.sinks.files import write_table
from ticktally.sources.storage import resolve_output_dir
from ticktally.sources.tables import read_table

LATENCY_METRIC = "latencyMicros"

# Samples above this threshold count as slow.
LATENCY_THRESHOLD_MICROS = 20_000


def latency_objective_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    limit: int = LATENCY_THRESHOLD_MICROS,
    allowed_share: float = 0.01,
    alert_one_in: int = 10,
) -> DataFrame:
    """Compute each job's error budget consumption, burn rates and alert status.

    Writes the history at five-minute intervals to ``budget``, overwriting any previous output.
    """
    samples = _read_latency_samples(spark, data_dir, variable("job_id", ""))
    history = compute_error_budget_history(
        samples, ["job_id"], limit, allowed_share, alert_one_in
    )
    return write_table(history, f"{resolve_output_dir(spark, output)}/budget")


def slow_label_combinations(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = LATENCY_THRESHOLD_MICROS,
    places: int = 100,
) -> DataFrame:
    """Rank label combinations, such as operator and host, by their excess of slow samples."""
    counts = count_slow_samples(
        _read_latency_samples(spark, data_dir), ["series_id"], limit
    )
    labeled_counts = lookup_join(
        counts, _read_latency_series(spark, data_dir, "variables"), ["series_id"]
    )
    return rank_slow_labels(labeled_counts, places)


def _read_latency_series(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    series = read_table(spark, data_dir, "metric_series")
    return select_series_by_type(
        series.filter(col("metric_name") == LATENCY_METRIC), "histogram", *columns
    )


def _read_latency_samples(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    samples = read_table(spark, data_dir, "metric_samples")
    return get_valid_samples(samples, _read_latency_series(spark, data_dir, *columns))
