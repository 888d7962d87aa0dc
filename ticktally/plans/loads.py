"""Incremental loads into persistent tables. Reruns on the same output merge only new data."""

from pyspark.sql import DataFrame, SparkSession

from ticktally.operators.loads import (
    AddressTotals,
    SampleRollups,
    SeriesRegistry,
    split_incremental_batches,
    get_max_seq_by_hour,
)
from ticktally.sources.storage import resolve_output_dir
from ticktally.sources.tables import read_table


def address_totals_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge each hour's lines into the ``addresses`` table."""
    lines = read_table(spark, data_dir, "text_lines")
    totals = AddressTotals(spark, f"{resolve_output_dir(spark, output)}/addresses")
    for hour, max_seq in get_max_seq_by_hour(lines).items():
        totals.merge_hour(lines, hour, max_seq)
    return totals.table.read()


def series_registry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Merge add and remove events into the ``registry`` table, handling late data and duplicates."""
    lifecycle = read_table(spark, data_dir, "metric_lifecycle")
    registry = SeriesRegistry(spark, f"{resolve_output_dir(spark, output)}/registry")
    for batch, max_seq in split_incremental_batches(
        lifecycle, loads, registry.table.mark("seq")
    ):
        registry.merge(batch, max_seq)
    return registry.table.read().select(
        "series_id", "live", "changed_at", "first_added", "metric_name", "host"
    )


def sample_rollup_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Merge samples into minute and hour ``rollups``. Late samples update earlier buckets."""
    samples = read_table(spark, data_dir, "metric_samples")
    rollups = SampleRollups(spark, f"{resolve_output_dir(spark, output)}/rollups")
    for batch, max_seq in split_incremental_batches(
        samples, loads, rollups.table.mark("seq")
    ):
        rollups.merge(batch, max_seq)
    return rollups.table.read().drop("last_ts", "last_seq", "hour")
