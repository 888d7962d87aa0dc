"""Word and email address counts over stored text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_union_agg,
    row_number,
    when,
)

from ticktally.functions.clock import HOUR, MINUTE, next_tick, window_start
from ticktally.functions.statistics import distinct_sketch
from ticktally.functions.text import extract_emails, is_address
from ticktally.operators.components import with_connected_components
from ticktally.operators.hooks import instrument
from ticktally.operators.joins import lookup_join, with_group_aggregates
from ticktally.operators.tokens import (
    extract_email_tokens,
    line_count,
    split_lines,
    tokenize,
)
from ticktally.operators.totals import (
    WINDOW_SECONDS,
    keyed_sum,
    running_sum,
    tumbling,
    tumbling_sum,
)
from ticktally.sinks.files import write_records, write_table
from ticktally.sources.storage import materialize, resolve_output_dir
from ticktally.sources.tables import read_for_parsing, read_table


def read_text_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split captured text files into numbered lines and write them to the ``lines`` table."""
    return store_capture_lines(read_table(spark, data_dir, "text_captures"), output)


def store_capture_lines(captures: DataFrame, output: str | None = None) -> DataFrame:
    """Write the numbered lines of captured files to ``lines`` in batch or streaming mode.

    Streaming mode appends only the captures that arrived since the last run.
    """
    spark = captures.sparkSession
    output_dir = resolve_output_dir(spark, output)
    lines = split_lines(captures).select("capture_id", "line_no", "feed_id", "line")
    if not lines.isStreaming:
        return write_table(lines, f"{output_dir}/lines")
    writer = lines.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/main"
    )
    writer.trigger(availableNow=True).start(
        f"{output_dir}/lines", "parquet"
    ).awaitTermination()
    return spark.read.schema(lines.schema).parquet(f"{output_dir}/lines")


def word_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each word in the captured text and write the totals to ``records``."""
    tokens = tokenize(split_lines(read_for_parsing(spark, data_dir, "text_captures")))
    return write_records(
        keyed_sum(tokens, ["word"]), f"{resolve_output_dir(spark, output)}/records"
    )


def split_valid_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid email addresses to the accepted partition and quarantine all other tokens.

    A single pass writes both ``tokens/table=accepted`` and ``tokens/table=quarantine``.
    """
    tokens = tokenize(read_for_parsing(spark, data_dir, "text_lines"))
    partition_col = (
        when(is_address(col("word")), "accepted").otherwise("quarantine").alias("table")
    )
    path = f"{resolve_output_dir(spark, output)}/tokens"
    written_tokens = write_table(
        tokens.select("seq", "pos", "word", partition_col), path, ["table"]
    )
    return written_tokens.withColumn("accepted", col("table") == "accepted").drop(
        "table"
    )


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with the running count of its word, accumulated in arrival order."""
    tokens = tokenize(read_table(spark, data_dir, "text_lines").select("seq", "line"))
    return running_sum(tokens, ["word"], ["seq", "pos"]).select(
        "seq", "pos", "word", "total"
    )


def document_email_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total occurrences and distinct documents for each email address."""
    documents = read_table(spark, data_dir, "documents").filter("contains(text, '@')")
    counts_by_document = keyed_sum(
        extract_email_tokens(split_lines(documents, "text")), ["word", "doc_id"]
    )
    return counts_by_document.groupBy(col("word").alias("address")).agg(
        F.sum("total").alias("total"), count("*").alias("documents")
    )


def tumbling_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per 10-second event-time window, and how many arrived after the window ended."""
    lines = read_for_parsing(spark, data_dir, "text_lines")
    with_event_time = lines.withColumn("time", coalesce("sent_at", "ts"))
    with_late_flag = with_event_time.withColumn(
        "is_late", col("ts") >= next_tick("time", WINDOW_SECONDS)
    )
    aggregates = [F.sum("n").alias("total"), count_if("is_late").alias("late")]
    return tumbling(tokenize(with_late_flag), ["word"], *aggregates, ts="time")


def top_words_per_window(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the top ``places`` words per minute and include their previous minute's counts."""
    words = tokenize(read_for_parsing(spark, data_dir, "text_lines")).filter(
        "word != ''"
    )
    counts = tumbling_sum(words, ["word"], size=MINUTE)
    rank = row_number().over(
        Window.partitionBy("window_start").orderBy(desc("total"), "word")
    )
    ranked = counts.select("window_start", rank.alias("place"), "word", "total")
    previous_counts = counts.selectExpr(
        "window_end as window_start", "word", "total as previous_total"
    )
    top_words = ranked.filter(col("place") <= places)
    return lookup_join(
        top_words, previous_counts, ["window_start", "word"], "left"
    ).fillna({"previous_total": 0})


def instrumented_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write email address totals and return the per-step metrics observed during the write.

    Line and reject counts pass through the shuffle as data under a null address key. They are
    observed in the write stage, where Spark counts each task exactly once regardless of retries.
    """
    tokens = tokenize(read_table(spark, data_dir, "text_lines"), keep_blank=True)
    address = when(is_address(col("word")), col("word")).alias("address")
    totals, observation = instrument(
        tokens.groupBy(address).agg(
            F.sum("n").alias("total"), line_count().alias("lines")
        ),
        "address_count",
        lines=F.sum("lines"),
        tokens=F.sum("total"),
        accepted=expr("sum(if(address is null, 0, total))"),
        rejected=expr("sum(if(address is null, total, 0))"),
        written=count("address"),
    )
    addresses = totals.filter("address is not null").select("address", "total")
    write_table(addresses, f"{resolve_output_dir(spark, output)}/totals")
    values_sql = ", ".join(
        f"('{name}', {value or 0}L)" for name, value in observation.get.items()
    )
    return spark.sql(f"values {values_sql} as measured(metric, value)")


def approx_distinct_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate per-minute, hourly and cumulative distinct word counts.

    One HyperLogLog sketch per minute is stored in ``minute_sketches``. ``hll_union_agg`` can merge
    them over any range without rescanning the lines, as in the hourly rollup here.
    """
    tokens = tokenize(read_table(spark, data_dir, "text_lines"))
    sketch = distinct_sketch("word").alias("sketch")
    minute_sketches = write_table(
        tumbling(tokens, [], F.sum("n").alias("tokens"), sketch, size=MINUTE).drop(
            "window_end"
        ),
        f"{resolve_output_dir(spark, output)}/minute_sketches",
    )
    aggregates = {"tokens": F.sum("tokens"), "sketch": hll_union_agg("sketch")}
    hourly_sketches = minute_sketches.groupBy(
        window_start("window_start", HOUR).alias("window_start")
    ).agg(*[agg.alias(name) for name, agg in aggregates.items()])
    window = Window.orderBy("window_start")
    cumulative_sketches = hourly_sketches.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )

    def estimate_distinct(grain: str, sketches: DataFrame) -> DataFrame:
        estimate_expr = "hll_sketch_estimate(sketch) as words"
        return sketches.selectExpr(
            f"'{grain}' as grain", "window_start", "tokens", estimate_expr
        )

    return (
        estimate_distinct("minute", minute_sketches)
        .union(estimate_distinct("hour", hourly_sketches))
        .union(estimate_distinct("to_date", cumulative_sketches))
    )


def address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group email addresses into connected components by co-occurrence on a line."""
    lines = read_table(spark, data_dir, "text_lines")
    # An edge from each address to its line's minimum connects them without generating all pairs.
    mentions = materialize(
        lines.select(extract_emails(col("line")).alias("addresses"))
        .selectExpr("addresses", "array_min(addresses) as least")
        .selectExpr("explode(addresses) as address", "least")
        .groupBy("address", "least")
        .agg(count("*").alias("n"))
    )
    edges = mentions.select("address", "least")
    components = with_connected_components(
        keyed_sum(mentions, ["address"]), "address", edges, "group_address"
    )
    aggregates = [count("*").alias("group_size"), F.sum("total").alias("group_total")]
    return with_group_aggregates(components, ["group_address"], *aggregates).drop(
        "total"
    )
