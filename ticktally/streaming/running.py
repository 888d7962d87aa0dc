"""Running totals emitted once per input record.

A streaming aggregate emits only one row per key per batch, and keyed state in Python would send
every record of a hot key through one task. Instead, totals are stored in a table, and each
micro-batch runs as a regular distributed job that continues from them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticktally.operators.joins import lookup_join
from ticktally.operators.ranges import explode_range
from ticktally.operators.totals import keyed_sum, running_sum
from ticktally.sinks.files import (
    BatchLog,
    parse_records,
    format_record,
    open_record_log,
)
from ticktally.sinks.tables import KeyedTable
from ticktally.sources.storage import cached
from ticktally.streaming.run import StreamRun, drain_batch


class RunningCounts:
    """Writes ``(word,total)`` to ``records`` for every occurrence. Totals never expire."""

    def __init__(self, spark: SparkSession, run: StreamRun):
        self.totals = KeyedTable(
            spark, run.folder("totals"), "word string, total long", ["word"]
        )
        self._records = open_record_log(spark, run.folder("records"))
        self._run = run

    def advance(self, tokens: DataFrame, batch_id: int) -> None:
        """Update the running counts from a batch with ``word`` and ``n`` columns.

        A word's records differ only in their total, so only one count per word is shuffled. The
        records are then generated by exploding the range between the previous and new totals.
        """
        commit_metadata = {"batch": batch_id}
        if self.totals.has_applied(commit_metadata):
            return
        with (
            cached(keyed_sum(tokens, ["word"])) as sums,
            cached(_add_stored_totals(sums, self.totals, ["word"])) as totals,
        ):
            counts = explode_range(
                totals, "total", col("before") + 1, col("total"), spread=True
            )
            self._records.append(counts.select(format_record()), batch_id)
            self._run.echo(counts.select(format_record()))
            # Commit totals last, so a replay after an earlier failure emits the same records.
            self.totals.upsert(totals, commit_metadata)

    def printed(self) -> DataFrame:
        """Return ``word``, ``total`` and ``record`` for all records emitted so far."""
        return parse_records(self._records.read())


def running_sums(
    df: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Append each stream row to the ``rows`` output with its key's running ``total``.

    ``value_col`` must hold integers. Rows are summed in batch order, then by ``order_by``.
    """
    spark = df.sparkSession
    key_schema = df.select(*keys).schema.toNullable().toDDL()
    totals_table = KeyedTable(
        spark, run.folder("totals"), f"{key_schema}, total long", keys
    )
    output = BatchLog(
        spark, run.folder("rows"), f"{df.schema.toNullable().toDDL()}, total long"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        commit_metadata = {"batch": batch_id}
        if totals_table.has_applied(commit_metadata):
            drain_batch(batch)
            return
        sums = keyed_sum(batch, keys, value_col)
        with (
            cached(batch),
            cached(_add_stored_totals(sums, totals_table, keys)) as totals,
        ):
            # Prepend each key's previous total as a seed row. A join would shuffle all rows of a
            # hot key into one partition.
            seeds = totals.selectExpr(*keys, "before as _amount", "false as _arrived")
            new_rows = batch.withColumns(
                {"_amount": col(value_col), "_arrived": lit(True)}
            )
            combined = new_rows.unionByName(seeds, allowMissingColumns=True)
            running_totals = running_sum(
                combined, keys, ["_arrived", *order_by], "_amount"
            )
            output.append(running_totals.filter("_arrived"), batch_id)
            totals_table.upsert(totals, commit_metadata)

    run.consume(df, process_batch)
    return output.read()


def _add_stored_totals(
    sums: DataFrame, totals_table: KeyedTable, keys: Sequence[str]
) -> DataFrame:
    """Return the previous total (``before``) and updated ``total`` for each key in ``sums``."""
    previous_totals = totals_table.read(sums).withColumnRenamed("total", "before")
    return lookup_join(sums, previous_totals, keys, "left").selectExpr(
        *keys,
        "zeroifnull(before) as before",
        "zeroifnull(before) + zeroifnull(total) as total",
    )
