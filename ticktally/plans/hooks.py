"""Example jobs that demonstrate each hook for user-defined functions."""

import operator
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ticktally.functions.text import LINEAR_EMAIL_PATTERN
from ticktally.operators.hooks import (
    Aggregator,
    TimeWindow,
    WindowAggregators,
    flat_map,
    window_apply,
)
from ticktally.operators.samples import get_valid_samples
from ticktally.operators.tokens import tokenize
from ticktally.operators.totals import tumbling_sum
from ticktally.sources.tables import read_for_parsing, read_table

BURST_THRESHOLD = 10

TOTAL = Aggregator(
    create=int, add=operator.add, merge=operator.add, result=int, result_type="long"
)
SPREAD = Aggregator(
    create=lambda: (float("inf"), float("-inf")),
    add=lambda bounds, value: (min(bounds[0], value), max(bounds[1], value)),
    merge=lambda left, right: (min(left[0], right[0]), max(left[1], right[1])),
    result=lambda bounds: bounds[1] - bounds[0],
    result_type="long",
)
TOTAL_AND_SPREAD = WindowAggregators(["series_id"], {"total": TOTAL, "spread": SPREAD})


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's email addresses with a Python flat map, compiling the regex in setup."""
    return flat_map(
        read_for_parsing(spark, data_dir, "text_lines").select("seq", "line"),
        _emit_addresses,
        "seq long, pos int, word string, n long",
        setup=lambda: re.compile(LINEAR_EMAIL_PATTERN, re.ASCII),
    )


def user_window_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' total and spread (max - min) per 10-second window in Python."""
    samples = get_valid_samples(read_table(spark, data_dir, "metric_samples"))
    return TOTAL_AND_SPREAD.aggregate(samples)


def user_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Python function to each word's window total to emit counts and flag bursts."""
    totals = tumbling_sum(
        tokenize(read_for_parsing(spark, data_dir, "text_lines")), ["word"]
    )
    schema = "window_start timestamp, word string, kind string, total long"
    return window_apply(totals, ["word"], _emit_count_and_burst, schema)


def _emit_addresses(row: dict, address: re.Pattern) -> Iterator[tuple]:
    for pos, token in enumerate((row["line"] or "").split(" ")):
        if "@" in token and address.fullmatch(token):
            yield row["seq"], pos, token, 1


def _emit_count_and_burst(word: str, window: TimeWindow, total: int) -> Iterator[tuple]:
    if word:
        yield window.start, word, "count", total
        if total >= BURST_THRESHOLD:
            yield window.start, word, "burst", total
