"""File sinks for plain Parquet tables, text files and append-only streaming output."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, replace

from ticktally.functions.text import format_count_record
from ticktally.sources.storage import Folder
from ticktally.sources.tables import create_empty_df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and read it back."""
    _safe_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_lines(df: DataFrame, line_col: Column | str, path: str) -> None:
    """Write one line of text per row, overwriting previous output."""
    _safe_overwrite_writer(df.select(line_col), path).text(path)


def overwrite_text_partitions(lines: DataFrame, path: str) -> None:
    """Write lines partitioned by their second column, using dynamic partition overwrite."""
    partition_col = lines.columns[1]
    writer = _safe_overwrite_writer(
        lines.hint("rebalance", partition_col), path
    ).partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").text(path)


def write_records(counts: DataFrame, path: str) -> DataFrame:
    """Write ``word`` and ``total`` as ``(word,total)`` lines and read back the parsed records."""
    write_lines(counts, format_record(), path)
    return parse_records(counts.sparkSession.read.text(path, lineSep="\n"))


def format_record(word: str = "word", total: str = "total") -> Column:
    """Format a record as one line, encoding LF as a space since words never contain spaces."""
    return replace(format_count_record(word, total), lit("\n"), lit(" ")).alias("value")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines produced by ``format_record`` into ``word``, ``total`` and ``record``."""
    return lines.selectExpr(
        "replace(value, ' ', chr(10)) as record",
        "substring_index(value, ',', -1) as ending",
    ).selectExpr(
        "substring(record, 2, length(record) - length(ending) - 2) as word",
        "bigint(left(ending, length(ending) - 1)) as total",
        "record",
    )


class BatchLog:
    """An append-only streaming sink with one ``batch=N`` partition per micro-batch.

    Writes are idempotent: a batch replayed after a failure overwrites its own partitions, so each
    row is stored exactly once. Any reader that supports Hive-style partitioning can read the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch long"
        self._columns = create_empty_df(spark, schema).columns
        self._partition_by = list(partition_by)
        self._format = file_format

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(self._columns)
        if self._partition_by:
            writer = df.withColumn("batch", lit(batch_id)).write
            writer = writer.partitionBy(*self._partition_by, "batch")
            writer = writer.option("partitionOverwriteMode", "dynamic")
            path = self._folder.path
        else:
            writer = df.write
            path = f"{self._folder.path}/batch={batch_id}"
        writer.mode("overwrite").format(self._format).save(path)

    def read(
        self,
        partition_filter: Callable[[str], bool] | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read all batches, including the ``batch`` column if ``numbered`` is true.

        ``partition_filter`` selects values of the first partition column. Other partitions are
        pruned without listing their files.
        """
        partition_dirs = self._folder.names()
        df = self._load(
            [
                name
                for name in partition_dirs
                if not partition_filter or partition_filter(name.partition("=")[2])
            ]
        )
        return df if numbered else df.drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch of an unpartitioned log. A negative ``batch_id`` returns no rows."""
        return self._load([f"batch={batch_id}"] if batch_id >= 0 else []).drop("batch")

    def read_latest(self) -> DataFrame:
        """Read the latest batch that has data files in an unpartitioned log."""
        batch_ids = sorted(
            (int(name.partition("=")[2]) for name in self._folder.names()), reverse=True
        )
        return self.read_batch(
            next((n for n in batch_ids if self._folder.names(f"batch={n}")), -1)
        )

    def _load(self, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.format(self._format).schema(self._schema)
        reader = reader.options(basePath=self._folder.path, lineSep="\n")
        df = reader.load([f"{self._folder.path}/{name}" for name in partition_dirs])
        return df.select(*self._columns, "batch")


def open_record_log(spark: SparkSession, path: str) -> BatchLog:
    """Return a text ``BatchLog`` for streaming lines produced by ``format_record``."""
    return BatchLog(spark, path, "value string", file_format="text")


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds anything but previous output."""
    for name in Folder(df.sparkSession, path).names():
        if not name.startswith("part-") and "=" not in name:
            raise FileExistsError(
                f"{path} is not the result of an earlier run: it holds {name}"
            )
    return df.write.mode("overwrite")
