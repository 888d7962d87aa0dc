"""Find edges between strongly correlated series within a group.

The result is exact, but avoids generating a row per pair of series. Large groups are hashed into
tiles of bounded size. Each task multiplies the matrices of two tiles and returns only a spanning
forest of the edges it finds, which has at most one row per series and the same connected components.

The first pass compares each tile with itself and the next tile only. This takes linear work and
identifies the group's *core*, its largest component. Core members are already connected, so the
second pass only compares the outliers (series outside the core) against all other series.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, lit

from ticktally.operators.components import with_connected_components
from ticktally.operators.joins import lookup_join, with_group_aggregates
from ticktally.operators.ranges import explode_range
from ticktally.sources.storage import materialize

TILE_SIZE = 2048

# Correlations are compared after rounding to nine decimals.
ROUNDING_TOLERANCE = 0.5e-9


def find_correlation_edges(
    points_df: DataFrame,
    group_col: str,
    num_steps: int,
    threshold: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return enough ``(series_id, linked_id)`` edges to connect all correlated series.

    ``points_df`` must contain ``series_id``, ``group_col``, ``step`` (long) and ``amount``. Every
    curve has ``num_steps`` steps, with missing steps treated as 0. Constant curves have no edges.
    """
    curves_df = (
        points_df.filter("amount != 0")
        .groupBy(group_col, "series_id")
        .agg(expr("collect_list(struct(step, amount)) as curve"))
        .filter(
            f"size(curve) < {num_steps} or array_min(curve.amount) < array_max(curve.amount)"
        )
    )
    num_tiles = ceil(count("curve") / tile_size).alias("tiles")
    curves_df = materialize(with_group_aggregates(curves_df, [group_col], num_tiles))
    adjacent_edges_df = _correlate_tile_pairs(
        _pair_adjacent_tiles(curves_df), group_col, num_steps, threshold
    )
    # The first pass already covers every tile pair in groups with one or two tiles.
    large_groups_df = curves_df.filter("tiles > 2")
    if large_groups_df.isEmpty():
        return adjacent_edges_df
    adjacent_edges_df = materialize(adjacent_edges_df)
    components_df = with_connected_components(
        large_groups_df, "series_id", adjacent_edges_df, "component"
    )
    return adjacent_edges_df.union(
        _correlate_tile_pairs(
            _pair_outlier_tiles(components_df, group_col, tile_size),
            group_col,
            num_steps,
            threshold,
        )
    )


def _pair_adjacent_tiles(curves_df: DataFrame) -> DataFrame:
    """Hash each curve to a ``tile`` and emit a row per same or adjacent tile, as ``other``."""
    tiled_df = curves_df.withColumn("tile", expr("pmod(xxhash64(series_id), tiles)"))
    first_tile = expr("greatest(tile - 1, 0)")
    last_tile = expr("least(tile + 1, tiles - 1)")
    return explode_range(tiled_df, "other", first_tile, last_tile)


def _pair_outlier_tiles(
    components_df: DataFrame, group_col: str, tile_size: int
) -> DataFrame:
    """Tile outlier and core series separately, and generate all tile pairs except core-to-core."""
    layouts_df = (
        components_df.groupBy(group_col, "component")
        .count()
        .groupBy(group_col)
        .agg(
            expr("max_by(component, struct(count, component)) as core"),
            expr(f"ceil(max(count) / {tile_size}) as core_tiles"),
            expr(f"ceil((sum(count) - max(count)) / {tile_size}) as loose_tiles"),
        )
    )
    tile_expr = """if(component = core,
        loose_tiles + pmod(xxhash64(series_id), core_tiles),
        pmod(xxhash64(series_id), loose_tiles))"""
    tiled_df = lookup_join(components_df, layouts_df, [group_col]).withColumn(
        "tile", expr(tile_expr)
    )
    last_tile = expr("loose_tiles + if(component = core, 0, core_tiles) - 1")
    return explode_range(tiled_df, "other", lit(0), last_tile, spread=True)


def _correlate_tile_pairs(
    pairs_df: DataFrame, group_col: str, num_steps: int, threshold: float
) -> DataFrame:
    """Return the spanning edges of the correlation graph for each ``(tile, other)`` pair."""
    sides_df = pairs_df.selectExpr(
        group_col,
        "least(tile, other) as left_tile",
        "greatest(tile, other) as right_tile",
        "tile <= other as is_left",
        "tile >= other as is_right",
        "series_id",
        "curve",
    )

    def correlate_tiles(tile_pair: pa.Table) -> pa.Table:
        ids = tile_pair["series_id"].to_numpy()
        vectors = _normalize_curves(tile_pair["curve"], num_steps)
        left_mask = tile_pair["is_left"].to_numpy()
        right_mask = tile_pair["is_right"].to_numpy()
        adjacency = (
            vectors[left_mask] @ vectors[right_mask].T >= threshold - ROUNDING_TOLERANCE
        )
        edges = list(_find_spanning_edges(adjacency, ids[left_mask], ids[right_mask]))
        endpoints = np.array(edges, dtype=np.int64).reshape(-1, 2)
        return pa.table({"series_id": endpoints[:, 0], "linked_id": endpoints[:, 1]})

    tile_pairs = sides_df.groupBy(group_col, "left_tile", "right_tile")
    return tile_pairs.applyInArrow(correlate_tiles, "series_id long, linked_id long")


def _normalize_curves(curves: pa.ChunkedArray, num_steps: int) -> np.ndarray:
    """Mean-centre and L2-normalize curves so that dot products are Pearson correlations."""
    points = pc.list_flatten(curves)
    steps, col_indices = np.unique(
        pc.struct_field(points, "step").to_numpy(), return_inverse=True
    )
    vectors = np.zeros((len(curves), len(steps) + 1))
    amounts = pc.struct_field(points, "amount").to_numpy()
    vectors[pc.list_parent_indices(curves).to_numpy(), col_indices] = amounts
    vectors -= vectors.sum(axis=1, keepdims=True) / num_steps
    # The last column represents all the steps at which every input curve is 0.
    vectors[:, -1] *= np.sqrt(num_steps - len(steps))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_spanning_edges(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> Iterator[tuple[int, int]]:
    """For each component of a bipartite graph, yield edges linking its nodes to its minimum id."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        left_visited = np.zeros(len(left_ids), bool)
        right_visited = np.zeros(len(right_ids), bool)
        frontier = np.arange(len(left_ids)) == unvisited.argmax()
        while frontier.any():
            left_visited |= frontier
            reached = adjacency[frontier].any(axis=0) & ~right_visited
            right_visited |= reached
            frontier = adjacency[:, reached].any(axis=1) & ~left_visited
        unvisited &= ~left_visited
        min_id, *other_ids = np.union1d(
            left_ids[left_visited], right_ids[right_visited]
        )
        yield from ((node_id, min_id) for node_id in other_ids)
