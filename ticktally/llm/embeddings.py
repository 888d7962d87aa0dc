"""Find near-duplicate vectors with p-stable locality-sensitive hashing (Datar et al., 2004).

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
hash table quantizes several Gaussian projections into bins, and vectors that share all of a table's
bins get an exact cosine check. Links are then counted within each connected component, so each pair
is counted only once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ticktally.llm.arrays import lengths_to_offsets, chunk_by_weight, mix64
from ticktally.llm.buckets import (
    BLOCK_ROWS,
    TILE_KEY_COLUMNS,
    assign_member_ids,
    member_weight,
    link_within_buckets,
    assign_tiles,
)
from ticktally.llm.frames import map_groups
from ticktally.operators.components import with_connected_components
from ticktally.operators.joins import lookup_join
from ticktally.sources.storage import materialize

# Number of vectors projected per chunk.
CHUNK_ROWS = 1024

# Well above the floating-point error of a cosine similarity.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: the minimum ``cosine`` for a link, and the ``recall`` at that threshold."""

    cosine: float = 0.93
    recall: float = 0.999
    # More projections per table give smaller buckets but require more tables.
    projections: int = 14
    # Bin width, as a multiple of the maximum distance between linked vectors.
    spread: float = 5.3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.cosine < 1 and 0 < self.recall < 1):
            raise ValueError("cosine and recall must lie between 0 and 1")

    @property
    def width(self) -> float:
        return self.spread * math.sqrt(2 - 2 * self.cosine)

    @property
    def tables(self) -> int:
        """The number of hash tables required to reach ``recall``."""
        collision_prob = _collision_probability(self.spread) ** self.projections
        return math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))

    def sized_for(self, n_rows: int) -> "Hashing":
        """Return a copy with enough projections for ``n_rows`` unrelated vectors per label.

        Recall is unchanged. A bucket's random collisions then fit in about one block, which avoids
        work quadratic in ``n_rows``. The defaults are sufficient for about 20 million rows.
        """
        collision_prob = _collision_probability(self.width / math.sqrt(2))
        min_projections = math.ceil(
            math.log(BLOCK_ROWS / max(n_rows, 1), collision_prob)
        )
        return replace(self, projections=max(self.projections, min_projections))


def _collision_probability(width_ratio: float) -> float:
    """Return the probability that two vectors share a bin, given bin width / distance."""
    correction = (
        math.sqrt(2 / math.pi) / width_ratio * (1 - math.exp(-(width_ratio**2) / 2))
    )
    return math.erf(width_ratio / math.sqrt(2)) - correction


def find_similar_vectors(
    vectors: DataFrame, config: Hashing = Hashing(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Each ``embedding`` is compared in double precision with those of the same ``label`` and
    dimension. ``n_links`` counts the other rows directly linked to it. ``component_id`` is the
    minimum id in its connected component, and a row is ``kept`` if it has that id.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or contains
    a null or non-finite value. A row with a null id has no component and is kept. Duplicate rows
    link to each other, and rows that share an id share a component. Other columns are ignored.
    """
    fingerprint = struct(
        xxhash64("label", "embedding").alias("one"),
        xxhash64("embedding", "label").alias("two"),
    )
    keyed_df = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        xxhash64("label", F.size("embedding")).alias("space"),
        when(_is_valid_vector(), fingerprint).alias("fingerprint"),
    )
    ids_df = materialize(keyed_df.select("vec_id", "space", "fingerprint"))
    first_aggs = [first(name).alias(name) for name in ("space", "embedding")]
    buckets_udf = arrow_udf(
        lambda space, vector: _buckets(space, vector, config), "array<long>"
    )
    distinct_df = assign_member_ids(
        keyed_df.filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"), *first_aggs)
        .withColumn("buckets", buckets_udf("space", "embedding"))
        .withColumn("weight", member_weight(8 * F.size("embedding"), block_rows))
    )
    edges_df = link_within_buckets(
        distinct_df.select(
            explode("buckets").alias("bucket"), "member", "node", "weight"
        ),
        distinct_df.select("member", col("embedding").alias("content")),
        partial(_build_cosine_predicate, cosine=config.cosine),
    )
    ids_df = lookup_join(
        ids_df,
        distinct_df.select("fingerprint", "node", "copies"),
        ["fingerprint"],
        "left",
    )
    ids_df = materialize(ids_df)
    edges_df = edges_df.union(ids_df.select("vec_id", "node").dropna())
    components_df = materialize(
        with_connected_components(ids_df, "vec_id", edges_df, "component_id")
    )

    neighbor_counts_df = _count_neighbors(distinct_df, components_df, config.cosine)
    return lookup_join(
        components_df, neighbor_counts_df, ["fingerprint"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) as n_links",
        "component_id",
        "vec_id <=> component_id as kept",
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _count_neighbors(
    distinct_df: DataFrame, components_df: DataFrame, cosine: float
) -> DataFrame:
    """Count the rows linked to each ``fingerprint``, excluding its exact duplicates.

    Vectors within half the maximum angle of their component's centroid are all linked to each
    other. They need no pairwise comparison, so a tight cluster of any size takes linear time.
    """
    # A duplicate id can put vectors with different labels or dimensions in one component.
    bucket = xxhash64("component_id", "space").alias("bucket")
    members_df = (
        components_df.filter("vec_id = node").select("fingerprint", bucket).distinct()
    )
    non_singleton_df = (
        members_df.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    unit_udf = arrow_udf(lambda lists: _UnitVectors(lists).to_arrow(), "array<double>")
    members_df = materialize(
        lookup_join(
            distinct_df,
            lookup_join(members_df, non_singleton_df, ["bucket"]),
            ["fingerprint"],
        ).select(
            "bucket",
            "member",
            "fingerprint",
            "copies",
            "weight",
            unit_udf("embedding").alias("unit"),
        )
    )
    core_threshold = (
        math.sqrt((1 + cosine) / 2) * sqrt(_dot("centre", "centre")) + _TOLERANCE
    )
    members_df = materialize(
        lookup_join(members_df, _compute_centroids(members_df), ["bucket"]).select(
            *members_df.columns,
            (_dot("unit", "centre") > core_threshold).alias("settled")
        )
    )
    core_df = members_df.filter("settled")
    core_sizes_df = core_df.groupBy("bucket").agg(F.sum("copies").alias("rows"))
    core_counts_df = lookup_join(core_df, core_sizes_df, ["bucket"]).selectExpr(
        "fingerprint", "rows - copies"
    )
    schema = "fingerprint struct<one:long,two:long>, partners long"
    tile_counts_df = map_groups(
        assign_tiles(members_df),
        TILE_KEY_COLUMNS,
        partial(_count_tile_neighbors, cosine=cosine),
        schema,
    )
    return (
        tile_counts_df.union(core_counts_df)
        .groupBy("fingerprint")
        .agg(F.sum("partners").alias("partners"))
    )


def _compute_centroids(members_df: DataFrame) -> DataFrame:
    by_dimension = members_df.select("bucket", posexplode("unit")).groupBy(
        "bucket", "pos"
    )
    means_df = by_dimension.agg(avg("col").alias("mean"))
    ordered_means = sort_array(collect_list(struct("pos", "mean")))
    return means_df.groupBy("bucket").agg(ordered_means["mean"].alias("centre"))


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


class _UnitVectors:
    """L2-normalized vectors. Inputs must be valid vectors, but may differ in dimension."""

    def __init__(self, lists: pa.Array):
        self.lengths = lists.value_lengths().to_numpy()
        self.bounds = lengths_to_offsets(self.lengths)
        values = lists.flatten().to_numpy().astype(np.float64)
        starts = self.bounds[:-1]
        # Divide by the largest absolute value first so that squaring does not overflow.
        values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), self.lengths)
        norms = np.sqrt(np.add.reduceat(values**2, starts))
        self.numbers = values / np.repeat(norms, self.lengths)

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Stack the selected vectors as matrix rows. They must all have the same dimension."""
        return sliding_window_view(self.numbers, self.lengths[rows[0]])[
            self.bounds[rows]
        ]

    def by_length(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Group the selected vectors by dimension and yield each group's indices into ``rows``."""
        lengths = self.lengths[rows]
        return (np.flatnonzero(lengths == length) for length in np.unique(lengths))

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.numbers)


def _buckets(space_ids: pa.Array, lists: pa.Array, config: Hashing) -> pa.Array:
    """Compute each vector's LSH bucket key in every hash table."""
    vectors = _UnitVectors(lists)
    n_tables = config.tables
    keys = mix64(
        space_ids.to_numpy().view(np.uint64)[:, None]
        + np.arange(n_tables, dtype=np.uint64)
    )
    for group_idx in vectors.by_length(np.arange(len(lists))):
        rng = np.random.default_rng(config.seed)
        shifts = rng.random((config.projections, n_tables))
        shape = (config.projections, vectors.lengths[group_idx[0]], n_tables)
        projections = rng.standard_normal(shape) / config.width
        for start, end in chunk_by_weight(np.ones(len(group_idx)), CHUNK_ROWS):
            rows = group_idx[start:end]
            matrix, hashes = vectors.matrix(rows), keys[rows]
            for projection, shift in zip(projections, shifts):
                bins = np.floor(matrix @ projection + shift).astype(np.int64)
                hashes = mix64(hashes + bins.view(np.uint64))
            keys[rows] = hashes
    offsets = np.arange(len(lists) + 1, dtype=np.int32) * n_tables
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())


def _build_cosine_predicate(
    lists: pa.Array, tiles: np.ndarray, cosine: float
) -> Callable:
    """Build a within-tile similarity predicate, using one batched matrix product per tile shape."""
    vectors = _UnitVectors(lists)
    sizes = np.diff(tiles)
    idx_in_tile = np.arange(len(lists)) - np.repeat(tiles[:-1], sizes)
    is_similar = np.zeros((len(lists), sizes.max()), bool)
    for size in np.unique(sizes):
        tile_starts = tiles[:-1][sizes == size]
        for group_idx in vectors.by_length(tile_starts):
            rows = tile_starts[group_idx, None] + np.arange(size)
            matrices = vectors.matrix(rows.ravel()).reshape(*rows.shape, -1)
            is_similar[rows, :size] = matrices @ matrices.mT >= cosine
    return lambda left, right: is_similar[left, idx_in_tile[right]]


def _count_tile_neighbors(
    tiles: pa.RecordBatch, bounds: np.ndarray, cosine: float
) -> Iterator[pa.RecordBatch]:
    vectors = _UnitVectors(tiles["unit"])
    copies = tiles["copies"].to_numpy()
    block, low, high = (
        tiles[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    neighbor_counts = np.zeros(len(tiles), np.int64)
    for start, end in pairwise(bounds.tolist()):
        rows = np.arange(start, end)
        left = rows[block[rows] == low[start]]
        right = rows[block[rows] == high[start]]
        if len(left) and len(right):
            is_similar = vectors.matrix(left) @ vectors.matrix(right).T >= cosine
            if low[start] == high[start]:
                is_similar = np.triu(is_similar, 1)
            neighbor_counts[left] += is_similar @ copies[right]
            neighbor_counts[right] += copies[left] @ is_similar
    batch = pa.record_batch(
        {"fingerprint": tiles["fingerprint"], "partners": neighbor_counts}
    )
    yield batch.filter(neighbor_counts > 0)
