"""Input table readers. Each table is a ``<name>.parquet`` file or directory in a data directory.

``seq`` is the arrival sequence number within a table. Rows with the same ``seq`` are duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ticktally.sources.storage import Folder

# Session config for the maximum input bytes per micro-batch. Ignored if a file limit is given.
MAX_BATCH_BYTES_KEY = "spark.ticktally.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 << 30

_REGISTRATION_SCHEMA = (
    "reporter_id long, type string, scope array<string>, metric_name string, "
    "variables map<string,string>"
)

SCHEMAS = {
    "documents": "doc_id long, text string",
    "gauge_samples": "seq long, series_id long, ts timestamp, value string",
    "incident_reviews": "review_id long, series_id long, window_start timestamp, incident boolean",
    "metric_lifecycle": f"seq long, series_id long, ts timestamp, action string, {_REGISTRATION_SCHEMA}",
    "metric_samples": "seq long, series_id long, ts timestamp, value long",
    "metric_series": f"series_id long, {_REGISTRATION_SCHEMA}",
    "reporter_configs": "reporter_id long, settings map<string,string>",
    "text_captures": "capture_id long, feed_id long, ts timestamp, body string",
    "text_feeds": "feed_id long, host string, port int, job_name string",
    "text_lines": "seq long, feed_id long, ts timestamp, sent_at timestamp, line string",
    "topic_messages": "seq long, topic string, ts timestamp, key string, value string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parallelize expensive text parsing."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing files, oldest first, followed by new files as they arrive."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}.parquet")
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits each micro-batch by file count or total bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_KEY, str(DEFAULT_MAX_BATCH_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
