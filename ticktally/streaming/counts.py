"""Streaming jobs that maintain cumulative word and address counts over lines of text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    size,
    unix_seconds,
    xxhash64,
)

from ticktally.functions.clock import next_tick
from ticktally.functions.naming import LINE_HISTOGRAM, REJECT_COUNTER, REJECT_METER
from ticktally.functions.statistics import STATISTICS_SCHEMA, unit_histogram
from ticktally.functions.text import format_count_record
from ticktally.operators.metrics import METER_SPAN, METER_STEP, counter, meter_readings
from ticktally.operators.tokens import (
    key_by,
    extract_addresses_and_reject_counts,
    tokenize,
)
from ticktally.sinks.files import BatchLog, format_record
from ticktally.sinks.tables import KeyedTable
from ticktally.sources.storage import cached
from ticktally.streaming.run import StreamRun
from ticktally.streaming.running import RunningCounts


def count_words(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Emit each incoming word with its updated running total."""
    counts = RunningCounts(lines.sparkSession, run)
    run.consume(tokenize(lines.select("line")).select("word", "n"), counts.advance)
    return counts.printed()


def count_addresses(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Emit each incoming address with its running total, and count other tokens as rejects."""
    counts, rejects_df = _count_addresses(lines, run, instances=1)
    records_df = counts.printed().selectExpr(
        "'record' as kind", "word as name", "total"
    )
    return records_df.union(rejects_df.selectExpr("'counter'", "name", "count"))


def count_addresses_in_parallel(
    lines: DataFrame, run: StreamRun, *, instances: int = 2
) -> DataFrame:
    """Count addresses with one reject counter per instance.

    An instance is a logical partition of the lines, assigned by ``seq``, so results do not depend
    on the number of workers. Address totals span all instances and are reported as instance -1.
    """
    counts, rejects_df = _count_addresses(lines, run, instances)
    totals_df = counts.totals.read()
    addresses_df = totals_df.selectExpr(
        "'address' as kind", "word as name", "-1 as instance", "total"
    )
    return addresses_df.union(
        rejects_df.selectExpr("'counter'", "name", "instance", "count")
    )


def meter_rejects(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Emit running address totals and track the per-second rate of rejected tokens by ``ts``."""
    spark = lines.sparkSession
    counts = RunningCounts(spark, run)
    schema = "tick timestamp, rejected long, accepted long"
    steps_table = KeyedTable(spark, run.folder("steps"), schema, ["tick"], time="tick")
    schema = f"{schema}, rate double"
    readings_table = KeyedTable(
        spark, run.folder(REJECT_METER), schema, ["tick"], time="tick"
    )

    def sum_by_tick(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("rejected", "accepted")]
        return df.groupBy("tick").agg(*sums)

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        marks = {"batch": batch_id}
        with cached(parsed_df):
            counts.advance(_explode_addresses(parsed_df), batch_id)
            steps_table.merge(
                sum_by_tick(parsed_df.withColumn("accepted", size("addresses"))),
                sum_by_tick,
                marks,
            )
            min_tick = parsed_df.agg(unix_seconds(F.min("tick"))).first()[0]
        if min_tick is not None:
            # Collapse steps too old to affect a recomputed rate, since only their sum is needed.
            clamped_tick = expr(
                f"greatest(tick, timestamp_seconds({min_tick - METER_SPAN}))"
            )
            readings_df = meter_readings(
                sum_by_tick(steps_table.read().withColumn("tick", clamped_tick)),
                [],
                "rejected",
            )
            readings_table.upsert(
                readings_df.filter(f"rate > 0 and unix_seconds(tick) >= {min_tick}"),
                marks,
            )

    lines_with_tick_df = lines.select(next_tick("ts", METER_STEP).alias("tick"), "line")
    run.consume(extract_addresses_and_reject_counts(lines_with_tick_df), process_batch)
    return readings_table.read()


def route_tokens(lines: DataFrame, run: StreamRun, *, shards: int = 8) -> DataFrame:
    """Write each token as ``(word,1)`` to its word's shard and record each line in a histogram."""
    spark = lines.sparkSession
    run.pin(spark, shards=shards)
    schema = "seq long, pos int, word string, n long, shard int"
    token_log = BatchLog(spark, run.folder("tokens"), schema)
    record_log = BatchLog(
        spark, run.folder("records"), "value string, shard int", ["shard"], "text"
    )
    histogram_log = BatchLog(
        spark, run.folder(LINE_HISTOGRAM), STATISTICS_SCHEMA, file_format="json"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        token_log.append(key_by(tokenize(batch_df), ["word"], shards), batch_id)
        records_df = token_log.read_batch(batch_id).select(
            format_record(total="n"), "shard"
        )
        record_log.append(records_df, batch_id)
        run.echo(records_df.drop("shard"))
        previous_count_df = histogram_log.read_batch(batch_id - 1).select("count")
        updated_count_df = counter(
            previous_count_df.union(batch_df.agg(count("line"))), [], "count"
        )
        histogram_log.append(updated_count_df.select(unit_histogram("count")), batch_id)

    run.consume(lines.select("seq", "line"), process_batch)
    return token_log.read().select(
        "seq", "pos", "word", format_count_record(total="n").alias("record"), "shard"
    )


def keep_word_totals(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain a table of each word's total count and last-seen timestamp."""
    schema = "word string, total long, last_seen timestamp"
    table = KeyedTable(lines.sparkSession, run.folder("totals"), schema, ["word"])
    totals_df = (
        tokenize(lines)
        .groupBy("word")
        .agg(F.sum("n").alias("total"), F.max("ts").alias("last_seen"))
    )
    run.upsert(totals_df, table)
    return table.read()


def find_frequent_words(
    lines: DataFrame, run: StreamRun, *, one_in: int = 1000, shards: int = 16
) -> DataFrame:
    """Track words with a relative frequency of at least ``1 / one_in``, using bounded memory.

    The state is a fixed number of frequent-items sketches, one per shard of words. A sketch of
    ``m`` items overestimates by at most ``2.7 / m`` of the token count, here less than half the
    threshold. No frequent word is missed, and no word at half the threshold or below is reported.
    """
    run.pin(lines.sparkSession, one_in=one_in, shards=shards)
    schema = "word string, estimate long, tokens long"
    frequent_words_log = BatchLog(lines.sparkSession, run.folder("frequent"), schema)
    sketch = expr(f"approx_top_k(word, {2 * one_in}, {6 * one_in}) as leaders")
    tokens_df = key_by(tokenize(lines), ["word"], shards)
    sketches_df = tokens_df.groupBy("shard").agg(sketch, F.sum("n").alias("n"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = batch_df.agg(
            flatten(collect_list("leaders")).alias("leaders"),
            F.sum("n").alias("tokens"),
        )
        candidates_df = merged_df.select(
            inline("leaders").alias("word", "estimate"), "tokens"
        )
        frequent_words_log.append(
            candidates_df.filter(f"estimate >= tokens / {one_in}"), batch_id
        )

    run.consume(sketches_df, process_batch, "complete")
    return frequent_words_log.read_latest()


def _count_addresses(
    lines: DataFrame, run: StreamRun, instances: int
) -> tuple[RunningCounts, DataFrame]:
    """Run the stream and return the address counts and the latest reject counter values."""
    if instances < 1:
        raise ValueError(f"there must be at least one instance, not {instances}")
    spark = lines.sparkSession
    run.pin(spark, instances=instances)
    counts = RunningCounts(spark, run)
    schema = "name string, instance int, count long"
    counter_log = BatchLog(
        spark, run.folder(REJECT_COUNTER), schema, file_format="json"
    )
    zero_counts_df = spark.range(0, instances, numPartitions=1).selectExpr(
        "int(id) as instance", "0L as count"
    )

    def sum_reject_counts(*dfs: DataFrame) -> DataFrame:
        combined_df = zero_counts_df
        for df in dfs:
            combined_df = combined_df.union(df.select("instance", "count"))
        return counter(combined_df, ["instance"], "count").withColumn(
            "name", lit(REJECT_COUNTER)
        )

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        with cached(parsed_df):
            counts.advance(_explode_addresses(parsed_df), batch_id)
            rejects_df = parsed_df.withColumnRenamed("rejected", "count")
            counter_log.append(
                sum_reject_counts(counter_log.read_batch(batch_id - 1), rejects_df),
                batch_id,
            )

    run.consume(
        extract_addresses_and_reject_counts(
            lines.select(_assign_instance(instances), "line")
        ),
        process_batch,
    )
    return counts, sum_reject_counts(counter_log.read_latest())


def _assign_instance(instances: int) -> Column:
    """Assign lines round-robin by ``seq``, or by content hash for raw text with no ``seq``."""
    return (
        pmod(coalesce("seq", xxhash64("line")), instances).cast("int").alias("instance")
    )


def _explode_addresses(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.selectExpr("explode(addresses) as word", "1L as n")
