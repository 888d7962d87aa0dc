"""Word counts per arrival-time window, with support for out-of-order lines.

A watermark would drop late data. Instead, totals are stored in a time-partitioned table, so a late
line updates its window and the window is republished.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds

from ticktally.operators.tokens import line_count, tokenize
from ticktally.operators.totals import tumbling
from ticktally.sinks.tables import CommitLog, KeyedTable
from ticktally.sources.storage import cached
from ticktally.streaming.run import StreamRun

# Called with the ascending start times of closed or corrected windows, the start of the first open
# window (all in epoch seconds), and the batch ID. May be called again for a replayed batch.
Publisher = Callable[[list[int], int, int], None]

_KEYS = ["window_start", "word"]


class ArrivalWindowCounts:
    """Maintains ``totals`` per window and word. A null word represents lines with no tokens."""

    def __init__(self, spark: SparkSession, run: StreamRun, size: int):
        run.pin(spark, size=size)
        self._run, self._size = run, size
        schema = "window_start timestamp, word string, total long, lines long"
        self.totals = KeyedTable(
            spark, run.folder("windows"), schema, _KEYS, "window_start"
        )
        schema = (
            "window_start timestamp, words long, tokens long, lines long, peak long"
        )
        self._figures = KeyedTable(
            spark, run.folder("figures"), schema, _KEYS[:1], "window_start"
        )
        self._progress = CommitLog(spark, run.folder("progress"))

    def consume(self, lines_df: DataFrame, publish: Publisher) -> None:
        """Run the stream. A window closes when a later window receives a line or the input ends."""

        def process_batch(tokens_df: DataFrame, batch_id: int) -> None:
            progress = self._progress.latest
            if batch_id > progress.get("batch", -1) and (
                affected_starts := self._count(tokens_df, batch_id)
            ):
                *closed_starts, open_start = sorted(
                    {*affected_starts, progress.get("newest", affected_starts[0])}
                )
                publish(closed_starts, open_start, batch_id)
                self._progress.commit(batch=batch_id, newest=open_start)

        valid_df = lines_df.filter("line is not null").select("ts", "line")
        query = self._run.consume(tokenize(valid_df, keep_blank=True), process_batch)
        last_commit = self._progress.latest
        if (
            last_commit
            and self._run.ends_with_input
            and not self._run.should_stop(query)
        ):
            publish(
                [last_commit["newest"]],
                last_commit["newest"] + self._size,
                last_commit["batch"] + 1,
            )

    def figures(self) -> DataFrame:
        """Return per-window ``words`` and ``tokens`` with cumulative ``lines`` and ``peak``."""
        cumulative_window = Window.orderBy("window_start")
        return self._figures.read().withColumns(
            {
                "lines": F.sum("lines").over(cumulative_window),
                "peak": F.max("peak").over(cumulative_window),
            }
        )

    def changed_figures(self, closed_starts: list[int], open_start: int) -> DataFrame:
        """Return ``figures`` for all closed windows from the earliest of ``closed_starts`` onward.

        Later windows are included because their cumulative values depend on earlier ones.
        """
        min_start = min(closed_starts, default=open_start)
        return self.figures().filter(
            unix_seconds("window_start").between(min_start, open_start - 1)
        )

    def _count(self, tokens_df: DataFrame, batch_id: int) -> list[int]:
        """Merge a batch into the tables and return the start times of the affected windows."""
        marks = {"batch": batch_id}
        aggregations = [F.sum("n").alias("total"), line_count().alias("lines")]
        sums = tumbling(tokens_df, ["word"], *aggregations, size=self._size).drop(
            "window_end"
        )
        with cached(sums):
            starts_df = sums.select(unix_seconds("window_start")).distinct()
            affected_starts = [start for (start,) in starts_df.collect()]
            self.totals.merge(sums, _merge_partial_sums, marks)
        if affected_starts:
            is_affected = f"unix_seconds(window_start) in ({', '.join(map(str, affected_starts))})"
            grouped_totals = (
                self.totals.read_hours(affected_starts)
                .filter(is_affected)
                .groupBy("window_start")
            )
            stats_df = grouped_totals.agg(
                count("word").alias("words"),
                F.sum("total").alias("tokens"),
                F.sum("lines").alias("lines"),
                F.max("total").alias("peak"),
            )
            self._figures.upsert(stats_df, marks)
        return affected_starts


def _merge_partial_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(_KEYS).agg(
        F.sum("total").alias("total"), F.sum("lines").alias("lines")
    )
