"""Tests that approximate aggregations stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from tests.support import collect_sorted_rows, run_sql
from ticktally.functions.statistics import QUANTILES
from ticktally.plans import (
    histograms,
    histograms_sql,
    registry,
    registry_sql,
    streams,
    text,
    text_sql,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, test_data, awkward_tables, empty_tables):
    return {
        "sample": test_data / "sf0.1",
        "awkward": awkward_tables,
        "empty": empty_tables,
    }[request.param]


def assert_last_column_is_close(approx_result, exact_result):
    approx_rows = collect_sorted_rows(approx_result)
    exact_rows = collect_sorted_rows(exact_result)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_value) in zip(approx_rows, exact_rows):
        assert abs(estimate - exact_value) <= max(0.05 * exact_value, 2)


def test_approx_distinct_words_within_tolerance(spark, folder):
    result = text.approx_distinct_words(spark, str(folder))
    assert_last_column_is_close(result, run_sql(folder, text_sql.EXACT_DISTINCT_WORDS))


def test_stored_hll_sketches_merge_without_source_lines(
    spark, awkward_tables, tmp_path
):
    result = text.approx_distinct_words(spark, str(awkward_tables), str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "minute_sketches"))
    merged_df = sketches_df.agg(hll_sketch_estimate(hll_union_agg("sketch")))
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        result.agg(F.max("words"))
    )


def test_approx_active_series_within_tolerance(spark, folder):
    result = registry.approx_active_series(spark, str(folder))
    assert_last_column_is_close(
        result, run_sql(folder, registry_sql.EXACT_ACTIVE_SERIES)
    )


def test_approx_histogram_quantiles_within_rank_error(spark, folder):
    values_by_series = dict(
        collect_sorted_rows(run_sql(folder, histograms_sql.SORTED_HISTOGRAM_VALUES))
    )
    result = collect_sorted_rows(
        histograms.approx_histogram_quantiles(spark, str(folder))
    )
    assert [row[0] for row in result] == list(values_by_series)
    for series_id, count, min_value, max_value, *estimates in result:
        values = values_by_series[series_id]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert estimates == sorted(estimates)
        for p, estimate in zip(QUANTILES.values(), estimates):
            min_rank = max(math.floor((p - 0.0005) * count), 1)
            max_rank = min(math.ceil((p + 0.0005) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_frequent_words_is_empty_for_empty_input(spark, empty_tables):
    assert streams.approx_frequent_words(spark, str(empty_tables)).isEmpty()
