"""Start streaming queries and await their termination."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticktally.session import set_if_unset, single_machine_defaults
from ticktally.sinks.tables import CommitLog, KeyedTable

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]
SideStreams = Mapping[str, tuple[DataFrame, BatchHandler]]

# Applied to each stream unless already set on the session. State is stored on disk rather than on
# the heap, and session windows for a hot key are merged within each task before the shuffle.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_POLL_SECONDS = 0.2
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's output and checkpoint location, trigger and stop condition.

    Without an ``interval``, the job processes the available input and exits. Otherwise it triggers
    a micro-batch every ``interval`` seconds. Once ``until(query)`` is true, it finishes the current
    batch and stops. Rerunning a job with the same ``output`` resumes it. With ``console``, jobs
    that emit text records also print them to stdout, which is useful for small manual runs.
    """

    output: str
    interval: float | None = None
    until: Callable[[StreamingQuery], bool] | None = None
    console: bool = False

    def __post_init__(self):
        if not self.output:
            raise ValueError("a streaming job needs an output location")

    @property
    def ends_with_input(self) -> bool:
        return self.interval is None

    def should_stop(self, query: StreamingQuery) -> bool:
        return self.until is not None and self.until(query)

    def echo(self, lines: DataFrame) -> None:
        """Print a single text column to stdout if console output is enabled."""
        if self.console:
            for (line,) in lines.toLocalIterator():
                print(line, flush=True)

    def folder(self, name: str) -> str:
        return f"{self.output}/{name}"

    def checkpoint(self, name: str = "main") -> str:
        return self.folder(f"checkpoints/{name}")

    def pin(self, spark: SparkSession, **settings: int | list[str]) -> None:
        """Persist the settings the job's state depends on, and raise if they change on resume."""
        settings_log = CommitLog(spark, self.folder("settings"))
        if not settings_log.latest:
            settings_log.commit(settings=settings)
        elif settings_log.latest["settings"] != settings:
            original = settings_log.latest["settings"]
            raise ValueError(
                f"settings cannot change on resume: the job began with {original}"
            )

    def pinned(self, spark: SparkSession) -> dict:
        """Return the settings saved on the job's first run."""
        return CommitLog(spark, self.folder("settings")).latest["settings"]

    def start(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        name: str = "main",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` per micro-batch. Failed batches replay on resume."""
        writer = stream.writeStream.outputMode(mode).foreachBatch(handler)
        if self.ends_with_input:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self.interval * 1000)} milliseconds"
            )
        with _apply_stream_defaults(stream.sparkSession):
            return writer.option("checkpointLocation", self.checkpoint(name)).start()

    def consume(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        alongside: SideStreams | None = None,
    ) -> StreamingQuery:
        """Run a stream and any side streams to completion. If one fails, stop them all."""
        batch_done = threading.Event()

        def process_and_notify(batch: DataFrame, batch_id: int) -> None:
            handler(batch, batch_id)
            batch_done.set()

        queries = [self.start(stream, process_and_notify, mode)]
        try:
            for name, side_stream in (alongside or {}).items():
                queries.append(self.start(*side_stream, name=name))
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                if self.should_stop(queries[0]):
                    _await_batch_boundary(queries[0], batch_done)
                    break
        finally:
            for query in queries:
                query.stop()
                _warn_of_late_rows(query)
        return queries[0]

    def upsert(
        self, changes: DataFrame, table: KeyedTable, delete: Column | None = None
    ) -> None:
        """Keep ``table`` in sync with a streaming aggregate by upserting only the changed rows."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            commit_metadata = {"batch": batch_id}
            if table.has_applied(commit_metadata):
                drain_batch(batch)
            else:
                table.upsert(batch, commit_metadata, delete)

        self.consume(changes, process_batch, "update")


def drain_batch(batch: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, since its state is only committed if it is read."""
    batch.write.format("noop").mode("append").save()


def _await_batch_boundary(query: StreamingQuery, batch_done: threading.Event) -> None:
    """Wait until the query is idle or finishes a batch, so stopping does not interrupt a write."""
    batch_done.clear()
    while query.isActive and query.status["isTriggerActive"]:
        if batch_done.wait(_POLL_SECONDS):
            return


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults to the session.

    A query copies the session config at startup, so the config can be restored right afterwards.
    """
    with _QUERY_START_LOCK:
        applied_keys = set_if_unset(
            spark, STREAM_DEFAULTS | single_machine_defaults(spark)
        )
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def _warn_of_late_rows(query: StreamingQuery) -> None:
    operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    if dropped := sum(op.numRowsDroppedByWatermark for op in operators):
        log.warning(
            "the input is out of order: %d updates missed their finished window",
            dropped,
        )
