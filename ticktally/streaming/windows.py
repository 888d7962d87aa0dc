"""Emit closed streaming windows and flush those still open when the input ends."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ticktally.sources.storage import Folder
from ticktally.streaming.run import BatchHandler, SideStreams, StreamRun


def tumbling_state(state: DataFrame) -> DataFrame:
    """Flatten ``tumbling`` state (sum, count, min or max) into its output column order."""
    keys = [f"key.{name}" for name in state.schema["key"].dataType.names[1:]]
    return state.select("key.window.*", *keys, "value.*")


def session_state(state: DataFrame) -> DataFrame:
    """Flatten session state into grouping keys followed by sum, count, min or max aggregates."""
    return state.select("value.*").drop("session_window")


def emit_windows(
    windows: DataFrame,
    run: StreamRun,
    handler: BatchHandler,
    flatten_state: Callable[[DataFrame], DataFrame] = tumbling_state,
    alongside: SideStreams | None = None,
) -> None:
    """Pass each window to ``handler`` once, when it closes.

    The watermark never passes the latest rows, so the last windows stay open. When the input ends,
    they are read from the state store and emitted under the next batch ID. If more input arrives,
    that batch overwrites the flushed output and the windows continue aggregating. ``handler`` must
    therefore always overwrite all output for the given batch ID.
    """
    query = run.consume(windows, handler, alongside=alongside)
    spark = windows.sparkSession
    committed_ids = Folder(spark, run.checkpoint()).names("commits")
    if committed_ids and run.ends_with_input and not run.should_stop(query):
        state = spark.read.format("statestore").load(run.checkpoint())
        handler(
            _rename_state_buffers(flatten_state(state), windows),
            max(map(int, committed_ids)) + 1,
        )


def _rename_state_buffers(buffers: DataFrame, windows: DataFrame) -> DataFrame:
    """Rename state buffers to the output columns by position, raising if their types differ."""
    actual, expected = ([dtype for _, dtype in df.dtypes] for df in (buffers, windows))
    if actual != expected:
        raise TypeError(
            f"open windows cannot be read: the state holds {actual}, not {expected}"
        )
    return buffers.toDF(*windows.columns)
