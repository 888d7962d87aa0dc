"""Tests for clustering and ML jobs, using brute-force references or holdout metrics."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    assert_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from ticktally.operators import incidents
from ticktally.operators.components import with_connected_components
from ticktally.operators.correlation import find_correlation_edges
from ticktally.operators.ordered import SLICE_ROWS_SETTING
from ticktally.operators.samples import get_valid_samples
from ticktally.operators.segments import detect_level_segments
from ticktally.plans import common_sql, gauges, gauges_sql, learning
from ticktally.sources.tables import read_table


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, test_data, awkward_tables, empty_tables):
    return {
        "sample": test_data / "sf0.01",
        "awkward": awkward_tables,
        "empty": empty_tables,
    }[request.param]


def compute_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_correlated_pairs(series: dict) -> list[tuple]:
    non_constant_ids = [key for key, values in series.items() if len(set(values)) > 1]
    return [
        (left, right)
        for left, right in combinations(non_constant_ids, 2)
        if round(np.corrcoef(series[left], series[right])[0, 1], 9) >= 0.8
    ]


def aggregate_ten_minute_windows(data_dir, agg_expr: str) -> dict:
    """Aggregate each series over every ten-minute window in the table, filling gaps with zero."""
    window_expr = "epoch_ms(ts) // 600000"
    window_ids = [
        row[0]
        for row in collect_sorted_rows(
            run_sql(data_dir, f"SELECT DISTINCT {window_expr} FROM metric_samples")
        )
    ]
    series = defaultdict(lambda: [0] * len(window_ids))
    query = f"SELECT series_id, {window_expr}, {agg_expr}::BIGINT FROM {common_sql.SAMPLES} GROUP BY ALL"
    for series_id, window_id, value in collect_sorted_rows(run_sql(data_dir, query)):
        series[series_id][window_ids.index(window_id)] = value
    return series


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, n) for n in range(300, 400)),
        (500, 501),
        (501, 500),
    ]
    nodes = [*chain, *range(300, 400), 500, 501, 900]
    result = with_connected_components(
        create_df(spark, [(n,) for n in nodes], "id long"),
        "id",
        create_df(spark, edges, "a long, b long"),
        "root",
    )
    assert dict(collect_sorted_rows(result)) == compute_reference_components(
        nodes, edges
    )


def test_correlated_groups_match_brute_force(spark, folder):
    series = aggregate_ten_minute_windows(folder, "sum(value)")
    eligible_series_sql = """SELECT series_id, variables['<job_id>'] FROM metric_series
        WHERE type IN ('counter', 'meter')"""
    job_by_series = dict(collect_sorted_rows(run_sql(folder, eligible_series_sql)))
    edges = [
        edge
        for job in set(job_by_series.values()) - {None}
        for edge in find_correlated_pairs(
            {key: series[key] for key in job_by_series if job_by_series[key] == job}
        )
    ]
    roots = compute_reference_components(job_by_series, edges)
    expected = [
        (key, root, list(roots.values()).count(root)) for key, root in roots.items()
    ]
    assert_rows(learning.correlated_series_groups(spark, str(folder)), expected)


def test_tiled_correlation_preserves_components_of_large_group(spark):
    rng = random.Random(2)
    series = {
        n: [rng.choice([0, 0, 1, 5, -3, 9]) for _ in range(11)] + [0]
        for n in range(150)
    }
    series |= {
        200: [4] * 12,
        201: [4] * 12,
        202: [0] * 12,
        203: [2**35 * v + 1 for v in series[7]],
    }
    points = [
        (key, "job", *point)
        for key, values in series.items()
        for point in enumerate(values)
    ]
    schema = "series_id long, job string, step long, amount long"
    edges = collect_sorted_rows(
        find_correlation_edges(
            create_df(spark, points, schema), "job", 12, 0.8, tile_size=20
        )
    )
    assert compute_reference_components(series, edges) == compute_reference_components(
        series, find_correlated_pairs(series)
    )


def test_fully_correlated_series_produce_linear_edge_count(spark):
    points = [
        (key, "job", step, (key + 1) * step) for key in range(600) for step in range(4)
    ]
    schema = "series_id long, job string, step long, amount long"
    edges = collect_sorted_rows(
        find_correlation_edges(
            create_df(spark, points, schema), "job", 4, 0.8, tile_size=20
        )
    )
    assert set(compute_reference_components(range(600), edges).values()) == {0}
    assert len(edges) < 3 * 600


def compute_exact_segments(points: list[tuple]) -> list[list[tuple]]:
    """Run binary segmentation on ``(ts, seq, value)`` points using exact arithmetic."""
    values = [Fraction(point[2]) for point in points]
    prefix_sums = [0, *accumulate(values)]
    prefix_squares = [0, *accumulate(value * value for value in values)]

    def cost(start, stop):
        return (
            prefix_squares[stop]
            - prefix_squares[start]
            - (prefix_sums[stop] - prefix_sums[start]) ** 2 / (stop - start)
        )

    count = len(points)
    candidates = [
        (cost(0, split) + cost(split, count), split) for split in range(10, count - 9)
    ]
    if not candidates or min(candidates)[0] >= Fraction(7, 10) * cost(0, count):
        return [points]
    split = min(candidates)[1]
    return compute_exact_segments(points[:split]) + compute_exact_segments(
        points[split:]
    )


def compute_expected_segments(readings: list[tuple]) -> list[tuple]:
    series = defaultdict(list)
    for series_id, *point in sorted(readings):
        series[series_id].append(point)
    return [
        (
            series_id,
            segment_number,
            segment[0][0],
            segment[-1][0],
            len(segment),
            sum(p[2] for p in segment) / len(segment),
        )
        for series_id, points in series.items()
        for segment_number, segment in enumerate(compute_exact_segments(points), 1)
    ]


def test_level_shifts_match_exact_arithmetic(spark, folder):
    readings = collect_sorted_rows(run_sql(folder, gauges_sql.NUMERIC_READINGS))
    assert_rows(
        gauges.gauge_level_shifts(spark, str(folder)),
        compute_expected_segments(readings),
    )


@pytest.mark.parametrize("task_readings", [25, 10_000])
def test_segmentation_is_independent_of_task_size(spark, settings, task_readings):
    settings({SLICE_ROWS_SETTING: 16})
    rng = random.Random(3)
    series = [
        [level + rng.random() for level in [0] * 40 + [9] * 15 + [3] * 60 + [1e9] * 22],
        [0] * 10 + [1] * 5 + [2] * 10,
        [0.1] * 50,
        [0] * 9 + [5] * 10,
        [rng.random() for _ in range(80)],
    ]
    readings = [
        (series_id, timestamp_at(index // 3), 1000 * series_id + index, float(value))
        for series_id, values in enumerate(series)
        for index, value in enumerate(values)
    ]
    df = create_df(
        spark, readings, "series_id long, ts timestamp, seq long, value double"
    )
    assert_rows(
        detect_level_segments(df, task_readings=task_readings),
        compute_expected_segments(readings),
    )


def test_activity_clusters_are_compact_and_centroids_are_written(
    spark, folder, tmp_path
):
    counts = {
        key: window_counts
        for key, window_counts in aggregate_ten_minute_windows(
            folder, "count(*)"
        ).items()
        if sum(window_counts) >= 100
    }
    result = collect_sorted_rows(
        learning.series_activity_clusters(spark, str(folder), str(tmp_path))
    )
    assert [row[:2] for row in result] == [
        (key, sum(counts[key])) for key in sorted(counts)
    ]
    centroids_df = spark.read.parquet(str(tmp_path / "mean_profiles"))
    assert (
        {row[0] for row in collect_sorted_rows(centroids_df)}
        == {row[2] for row in result}
        <= set(range(6))
    )
    if not result:
        return
    profiles = np.array(
        [np.divide(counts[key], sample_count) for key, sample_count, _, _ in result]
    )
    labels = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assert distances == pytest.approx(
        np.linalg.norm(profiles - [centroids[n] for n in labels], axis=1)
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert np.mean(distances <= min_distances + 1e-12) >= 0.95
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_every_review_in_latest_hour_is_scored(spark, folder):
    holdout_sql = f"""SELECT review_id, series_id, window_start FROM incident_reviews
        QUALIFY window_start >= {common_sql.window_start_sql("max(window_start) OVER ()", 3600)}"""
    result = collect_sorted_rows(learning.incident_classifier(spark, str(folder)))
    assert [row[:3] for row in result] == collect_sorted_rows(
        run_sql(folder, holdout_sql)
    )
    assert all(0 <= row[3] <= 1 for row in result)
    assert len({row[1:] for row in result}) == len({row[1:3] for row in result})


def test_incident_model_meets_holdout_auc_and_can_be_reloaded(
    spark, test_data, tmp_path
):
    data_dir = str(test_data / "sf0.1")
    scored_df = learning.incident_classifier(spark, data_dir, str(tmp_path))
    reviews_df = read_table(spark, data_dir, "incident_reviews")
    labeled_scores = collect_sorted_rows(
        scored_df.join(reviews_df, "review_id").select("incident", "score")
    )
    positive_scores, negative_scores = (
        np.array([score for label, score in labeled_scores if label is target])
        for target in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8
    quality = spark.read.parquet(str(tmp_path / "quality")).first()
    assert quality.area_under_roc == pytest.approx(auc, abs=0.005)

    samples_df = get_valid_samples(read_table(spark, data_dir, "metric_samples"))
    features_df = incidents.with_features(scored_df.drop("score"), samples_df)
    assert_rows(
        incidents.score(PipelineModel.load(str(tmp_path / "model")), features_df),
        collect_sorted_rows(scored_df),
    )


def test_no_leakage_from_holdout_labels_or_future_samples(spark, test_data, tmp_path):
    data_dir = test_data / "sf0.01"
    baseline_scores = collect_sorted_rows(
        learning.incident_classifier(spark, str(data_dir))
    )
    first_window = min(row[2] for row in baseline_scores)
    reviews = pq.read_table(data_dir / "incident_reviews.parquet")
    is_holdout = pc.is_in(
        reviews["review_id"], pa.array([row[0] for row in baseline_scores])
    )
    flipped_labels = pc.if_else(
        is_holdout, pc.invert(reviews["incident"]), reviews["incident"]
    )
    window_end = first_window + (timestamp_at(incidents.WINDOW) - timestamp_at(0))
    write_tables(
        tmp_path,
        incident_reviews=reviews.set_column(3, "incident", flipped_labels),
        metric_samples=pq.read_table(
            data_dir / "metric_samples.parquet", filters=[("ts", "<", window_end)]
        ),
    )
    rerun_scores = collect_sorted_rows(
        learning.incident_classifier(spark, str(tmp_path))
    )
    assert [row[3] for row in rerun_scores if row[2] == first_window] == pytest.approx(
        [row[3] for row in baseline_scores if row[2] == first_window]
    )


@pytest.mark.parametrize("task_readings", [20, 1000])
def test_segmentation_of_extreme_values_is_independent_of_task_size(
    spark, task_readings
):
    levels = [(0.0, 1e160), (0.0, 1e-170), (-1e308, 1e308), (0.0, float("inf"))]
    rows = [
        (key, timestamp_at(n), n, pair[n // 15])
        for key, pair in enumerate(levels)
        for n in range(30)
    ]
    readings_df = create_df(
        spark, rows, "series_id long, ts timestamp, seq long, value double"
    )
    segments_df = detect_level_segments(readings_df, task_readings=task_readings)
    expected = [(key, 15) for key in (0, 0, 1, 1, 2, 2)] + [(3, 30)]
    assert_rows(segments_df.select("series_id", "readings"), expected)
