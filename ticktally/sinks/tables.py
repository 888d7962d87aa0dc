"""Persistent Parquet tables with atomic updates from batch loads and micro-batches.

Plain Parquet cannot be updated in place, so each write goes to a new directory and becomes visible
when a small commit file references it. A failure before the commit leaves the previous snapshot
readable. Each commit also stores high-water marks (``marks``), which record how much input has
been applied and make replayed loads idempotent. A table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, zeroifnull
from pyspark.sql.types import StructType

from ticktally.functions.clock import hour_partition_value, hour_label_at
from ticktally.operators.joins import lookup_join
from ticktally.sources.storage import Folder, cached
from ticktally.sources.tables import create_empty_df

HighWaterMarks = Mapping[str, int]

# Retain superseded files for this many commits so that in-flight reads can finish.
RETAINED_COMMITS = 10

# Session config for the number of hash buckets in a keyed table. Fixed at the table's first commit.
BUCKETS_SETTING = "spark.ticktally.tableBuckets"
DEFAULT_BUCKETS = 8


class CommitLog:
    """A log of versioned JSON commit files. The latest entry defines the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._names = self._folder.names()[-1:]
        self.recent = [json.loads(self._folder.read_text(name)) for name in self._names]

    @property
    def latest(self) -> dict:
        return self.recent[-1] if self.recent else {}

    def commit(self, **changes) -> None:
        """Append a new version by applying ``changes`` to the latest entry."""
        entry = {**self.latest, **changes, "version": self.latest.get("version", 0) + 1}
        name = f"{entry['version']:012d}.json"
        self._folder.publish_text(name, json.dumps(entry))
        self.recent = [*self.recent, entry][-RETAINED_COMMITS:]
        self._names = [*self._names, name][-RETAINED_COMMITS:]
        self._folder.drop_own(keep=set(self._names))


class _StoredTable:
    """Data directories tracked by a commit log, starting from the snapshot current when opened."""

    def __init__(self, spark: SparkSession, path: str, schema: str, **layout):
        self._spark = spark
        self._schema = schema
        self._layout = {"schema": schema, **layout}
        self._columns = create_empty_df(spark, schema).columns
        self._data = Folder(spark, f"{path}/data")
        self._log = CommitLog(spark, f"{path}/commits")

    def mark(self, name: str) -> int | None:
        """Return the high-water mark for the named input, or None if there is none."""
        return self._log.latest.get("marks", {}).get(name)

    def has_applied(self, marks: HighWaterMarks | None) -> bool:
        """Return whether all ``marks`` have been reached. Writes with such marks are skipped."""
        committed_marks = self._log.latest.get("marks", {})
        return bool(marks) and all(
            name in committed_marks and marks[name] <= committed_marks[name]
            for name in marks
        )

    @property
    def _folders(self) -> list[str]:
        return self._log.latest.get("folders", [])

    def _load(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(f"{schema}, write string")
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        return reader.option("basePath", self._data.path).parquet(*paths).drop("write")

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> list[str]:
        """Stage ``df`` in an uncommitted directory and return its leaf partition directories."""
        name = self._data.make_subfolder("write=")
        df.write.mode("append").partitionBy(*partition_by).parquet(
            f"{self._data.path}/{name}"
        )
        return self._innermost([name], partition_by)

    def _innermost(self, folders: list[str], partition_by: Sequence[str]) -> list[str]:
        for _ in partition_by:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in self._data.names(parent)
            ]
        return folders

    def _commit(self, folders: list[str], marks: HighWaterMarks | None) -> None:
        all_marks = {**self._log.latest.get("marks", {}), **(marks or {})}
        self._log.commit(layout=self._layout, folders=folders, marks=all_marks)
        in_use = {
            folder.split("/")[0]
            for entry in self._log.recent
            for folder in entry["folders"]
        }
        self._data.drop_own(keep=in_use)


class HourlyTable(_StoredTable):
    """A table partitioned by ``hour`` and updated by overwriting whole hours."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, outer: Sequence[str] = ()
    ):
        """``outer`` lists additional partition columns that precede ``hour``."""
        super().__init__(spark, path, schema, outer=list(outer))
        self._partition_by = [*outer, "hour"]

    def read(self, hour_filter: Callable[[int], bool] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the hour labels that match ``hour_filter``."""
        folders = [
            folder
            for folder in self._folders
            if not hour_filter or hour_filter(_parse_partition_id(folder))
        ]
        return self._load(folders, self._schema).select(self._columns)

    def replace(
        self,
        hour_filter: Callable[[int], bool],
        df: DataFrame,
        marks: HighWaterMarks | None = None,
    ) -> None:
        """Overwrite the partitions matching ``hour_filter`` with ``df``, leaving others intact."""
        if self.has_applied(marks):
            return
        staged_folders = self._write(df.select(self._columns), self._partition_by)
        unexpected_hours = sorted(
            {
                _parse_partition_id(folder)
                for folder in staged_folders
                if not hour_filter(_parse_partition_id(folder))
            }
        )
        if unexpected_hours:
            raise ValueError(
                f"rows lie outside the hours to replace: {unexpected_hours}"
            )
        retained_folders = [
            folder
            for folder in self._folders
            if not hour_filter(_parse_partition_id(folder))
        ]
        self._commit(retained_folders + staged_folders, marks)

    def hours(self, **outer: str) -> set[int]:
        """Return the labels of non-empty hours, optionally filtered by outer partition values."""
        partition_spec = {f"{name}={value}" for name, value in outer.items()}
        return {
            _parse_partition_id(folder)
            for folder in self._folders
            if partition_spec <= set(folder.split("/"))
        }

    def purge(self) -> list[str]:
        """Delete superseded partitions written by this instance without waiting for readers.

        Returns the paths of the remaining superseded directories, which were written by other runs.
        """
        self._data.drop_within_own(self._superseded())
        return [f"{self._data.path}/{folder}" for folder in self._superseded()]

    def _superseded(self) -> list[str]:
        existing_folders = self._innermost(self._data.names(), self._partition_by)
        return sorted(set(existing_folders) - set(self._folders))


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per key, updated by upserts. Key matching is null-safe.

    The table is partitioned by the hour of ``time``, a SQL expression over the keys, or by a hash
    of the keys if ``time`` is omitted. An upsert writes only the changed rows as a delta, and reads
    return the latest version of each key. A partition with more than ``compact_after`` deltas is
    compacted. Partitions that contain none of the requested keys are neither read nor written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str | None = None,
        compact_after: int = 8,
    ):
        super().__init__(spark, path, schema, keys=list(keys), time=time)
        self._keys = list(keys)
        self._compact_after = compact_after
        self._buckets = self.mark("buckets") or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        fields = StructType.fromDDL(schema)
        # Shuffles use the same hash, so each task usually holds few buckets and writes few files.
        key_hash = F.hash(*(col(key).cast(fields[key].dataType) for key in keys))
        self._part = (
            zeroifnull(hour_partition_value(time))
            if time
            else pmod(key_hash, self._buckets)
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose key appears in ``matching``."""
        if matching is None or not self._folders:
            return self._current(self._folders)
        partition_ids = {
            partition_id
            for (partition_id,) in matching.select(self._part).distinct().collect()
        }
        return self._current(
            [
                folder
                for folder in self._folders
                if _parse_partition_id(folder) in partition_ids
            ],
            matching,
        )

    def read_hours(self, timestamps: Iterable[int]) -> DataFrame:
        """Read the hours containing ``timestamps`` (epoch seconds). Requires time partitioning."""
        partition_ids = set(map(hour_label_at, timestamps))
        return self._current(
            [
                folder
                for folder in self._folders
                if _parse_partition_id(folder) in partition_ids
            ]
        )

    def read_from(self, start_ts: int) -> DataFrame:
        """Read from the hour of ``start_ts`` (epoch seconds) onward. Requires time partitioning."""
        start_hour = hour_label_at(start_ts)
        return self._current(
            [
                folder
                for folder in self._folders
                if _parse_partition_id(folder) >= start_hour
            ]
        )

    def upsert(
        self,
        df: DataFrame,
        marks: HighWaterMarks | None = None,
        delete: Column | None = None,
    ) -> None:
        """Upsert ``df``, deleting keys where ``delete`` is true. Keys in ``df`` must be unique."""
        if self.has_applied(marks):
            return
        version = lit(self._log.latest.get("version", 0)).cast("long")
        is_deleted = lit(False) if delete is None else delete
        changes_df = df.select(
            *self._columns, version.alias("_version"), is_deleted.alias("_deleted")
        )
        folders = self._folders + self._write_parts(changes_df)
        delta_counts = Counter(map(_parse_partition_id, folders))
        if folders_to_compact := [
            folder
            for folder in folders
            if delta_counts[_parse_partition_id(folder)] > self._compact_after
        ]:
            compacted_df = self._newest(self._changes(folders_to_compact)).filter(
                "not _deleted"
            )
            folders = sorted(
                set(folders) - set(folders_to_compact)
            ) + self._write_parts(compacted_df)
        self._commit(folders, {**(marks or {}), "buckets": self._buckets})

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        marks: HighWaterMarks | None = None,
    ) -> None:
        """Union ``df`` with the stored rows for its keys, apply ``combine``, and upsert."""
        if not self._folders or self.has_applied(marks):
            self.upsert(combine(df), marks)
            return
        with cached(df):
            self.upsert(
                combine(df.unionByName(self.read(df).select(df.columns))), marks
            )

    def _write_parts(self, changes_df: DataFrame) -> list[str]:
        return self._write(changes_df.withColumn("part", self._part), ["part"])

    def _current(
        self, folders: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        changes_df = self._changes(folders)
        if matching is not None:
            changes_df = lookup_join(
                changes_df, matching.select(self._keys), self._keys, "left_semi"
            )
        if len(set(map(_parse_partition_id, folders))) < len(folders):
            changes_df = self._newest(changes_df)
        return changes_df.filter("not _deleted").select(self._columns)

    def _changes(self, folders: list[str]) -> DataFrame:
        return self._load(
            folders, f"{self._schema}, _version long, _deleted boolean, part long"
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in changes_df.columns if name not in self._keys]
        latest_df = changes_df.groupBy(self._keys).agg(
            max_by(struct(value_columns), "_version").alias("row")
        )
        return latest_df.select(*self._keys, "row.*")


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed snapshot of the table at ``path``."""
    layout = CommitLog(spark, f"{path}/commits").latest.get("layout")
    if layout is None:
        raise FileNotFoundError(f"nothing has been committed to {path}")
    table_type = KeyedTable if "keys" in layout else HourlyTable
    return table_type(spark, path, **layout).read()


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
