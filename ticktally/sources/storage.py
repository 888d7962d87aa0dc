"""Directory access on any Spark-supported file system, and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI, so other libraries resolve the same directory as Spark."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self, subdir: str = ".") -> list[str]:
        """List sorted entry names in this directory or ``subdir``, excluding hidden files."""
        if not self.has(subdir):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer has already made {self.path}/{name}")
        self._made.add(name)

    def make_subfolder(self, prefix: str, until_exit: bool = False) -> str:
        """Create an empty, uniquely named subdirectory and return its name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._made.add(name)
        if until_exit:
            self._fs.deleteOnExit(self._child(name))
        return name

    def drop_own(self, keep: set[str]) -> None:
        """Delete only the entries created by this instance, except those in ``keep``."""
        for name in self._made - keep:
            self._fs.delete(self._child(name), True)
        self._made &= keep

    def drop_within_own(self, relative_paths: Iterable[str]) -> None:
        """Delete the given paths, skipping any outside the subdirectories this instance created."""
        for relative_path in relative_paths:
            if relative_path.split("/")[0] in self._made and ".." not in relative_path:
                self._fs.delete(self._child(relative_path), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    It may be unset only in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticktally-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in shared storage."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


class Scratch:
    """Shared storage for intermediate results, cleaned up when the application exits.

    Unlike cached data, a written table survives executor loss. Reading it back also truncates the
    lineage and gives the optimizer accurate size statistics.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_shared_dir(spark))
        self._newest = ""

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        self._newest = self._folder.make_subfolder("scratch-", until_exit=True)
        path = f"{self._folder.path}/{self._newest}"
        rows.write.mode("append").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Like ``keep``, but also delete this instance's earlier results. Intended for loops."""
        materialized_df = self.keep(rows)
        self._folder.drop_own(keep={self._newest})
        return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation in plans that read them more than once."""
    return Scratch(rows.sparkSession).keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
