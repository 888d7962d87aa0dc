"""Text readers for socket and file sources."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from ticktally.sources.storage import Folder
from ticktally.sources.tables import create_file_stream_reader


def read_lines(
    spark: SparkSession,
    input_dir: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of UTF-8 files of any size into the ``text_lines`` table schema.

    Lines are split on LF and one trailing CR is stripped. Any other CR is preserved.
    """
    raw_df = _create_text_reader(spark, streaming, files_per_batch).text(
        input_dir, lineSep="\n"
    )
    return _to_timestamped_lines(
        raw_df.select(regexp_replace("value", r"\r\z", "").alias("line"))
    )


def read_socket_lines(spark: SparkSession, address: str) -> DataFrame:
    """Stream lines from ``host:port`` using the ``text_lines`` table schema.

    The socket source is not replayable and runs in a single process, so use it for manual testing.
    """
    host, _, port = address.rpartition(":")
    if not host or not port.isdecimal() or not 0 < int(port) < 65536:
        raise ValueError(f"a socket source needs host:port, not {address!r}")
    raw_df = spark.readStream.format("socket").options(host=host, port=port).load()
    return _to_timestamped_lines(raw_df.withColumnRenamed("value", "line"))


def read_capture_files(
    spark: SparkSession,
    input_dir: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of captured text files as ``capture_id``, ``feed_id`` and ``body``.

    A top-level numbered file such as ``42.txt`` gets capture ID 42. Any other file gets a negative
    ID hashed from its relative path, which distinguishes same-named files in different
    subdirectories. Files under ``feed_id=7`` get feed ID 7; outside such a directory it is null.
    """
    reader = _create_text_reader(spark, streaming, files_per_batch)
    path = col("_metadata.file_path")
    depth = urlsplit(Folder(spark, input_dir).uri).path.rstrip("/").count("/")
    relative_path = regexp_replace(path, rf"\A[^/]*(//[^/]*)?+(/[^/]+){{{depth}}}/", "")
    parsed_id = regexp_extract(relative_path, r"\A(0|[1-9]\d*)\.txt\z", 1).try_cast(
        "long"
    )
    hashed_id = -1 - shiftrightunsigned(xxhash64(relative_path), 1)
    return reader.text(input_dir, wholetext=True, recursiveFileLookup=True).select(
        coalesce(parsed_id, hashed_id).alias("capture_id"),
        regexp_extract(path, r"/feed_id=(\d+)/", 1).try_cast("long").alias("feed_id"),
        col("value").alias("body"),
    )


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add one all-null row per trigger so that micro-batches run even when the input is idle."""
    reader = stream_df.sparkSession.readStream.format("rate-micro-batch")
    heartbeat_df = reader.options(rowsPerBatch=1, numPartitions=1).load()
    return stream_df.unionByName(heartbeat_df.select(), allowMissingColumns=True)


def _create_text_reader(
    spark: SparkSession, streaming: bool, files_per_batch: int | None
):
    return (
        create_file_stream_reader(spark, files_per_batch) if streaming else spark.read
    )


def _to_timestamped_lines(lines_df: DataFrame) -> DataFrame:
    """Add an arrival timestamp. ``seq``, ``feed_id`` and ``sent_at`` are null for raw text."""
    return lines_df.selectExpr(
        "bigint(null) as seq",
        "bigint(null) as feed_id",
        "current_timestamp() as ts",
        "timestamp(null) as sent_at",
        "line",
    )
