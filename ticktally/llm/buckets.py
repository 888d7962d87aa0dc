"""Similarity linking within buckets of any size, without materializing all candidate pairs.

Tasks operate on *tiles*: one or two bounded-size blocks of a bucket. Each task returns a spanning
forest of the similarity edges it finds, which has the same connected components as the full set.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ticktally.llm.arrays import get_parent_indices, chunk_by_weight
from ticktally.llm.frames import map_groups
from ticktally.operators.components import with_connected_components
from ticktally.operators.joins import lookup_join
from ticktally.sources.storage import materialize

# Upper bounds on the average block size.
BLOCK_ROWS = 1024
BLOCK_BYTES = 4 << 20

TILE_KEY_COLUMNS = ("bucket", "low_block", "high_block")

# Takes the contents and offsets of a batch of tiles and returns a predicate that, given two arrays
# of row indices, checks whether each pair of rows is similar.
PairPredicateFactory = Callable[
    [pa.Array, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def member_weight(content_bytes: Column, block_rows: int) -> Column:
    """Return a member's ``weight``: the bytes it counts toward the block size."""
    return greatest(content_bytes.cast("long"), lit(BLOCK_BYTES // block_rows)).alias(
        "weight"
    )


def assign_member_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``member`` ID per row, even if source IDs are duplicated."""
    return materialize(df.withColumn("member", monotonically_increasing_id()))


def link_within_buckets(
    members: DataFrame, contents: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Return edges that connect exactly the nodes transitively linked by within-bucket similarity.

    ``members`` has ``bucket``, ``member``, ``node`` and ``weight``, and ``contents`` has one
    ``content`` for each ``member``. Any number of members may belong to one node.

    A bucket that fits in one block is a single tile. Larger buckets are first hash-partitioned into
    blocks with two different salts, which connects any large cluster of near-duplicates in linear
    time. Only members outside the bucket's largest component are then compared with all the others.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("rows"), _count_blocks().alias("blocks")
    )
    candidates = materialize(
        lookup_join(members, bucket_sizes.filter("rows > 1").drop("rows"), ["bucket"])
    )
    block_id = _assign_block(col("blocks"), col("deal")) + col("deal") * col("blocks")
    salted_tiles = candidates.withColumn(
        "deal", expr("explode(sequence(0, int(blocks > 1)))")
    ).select(
        "bucket",
        "member",
        "weight",
        col("node").alias("class"),
        *(block_id.alias(name) for name in ("block", "low_block", "high_block")),
    )
    edges = materialize(_link_tiles(salted_tiles, contents, make_predicate))

    large_bucket_members = candidates.filter("blocks > 1").drop("blocks")
    if large_bucket_members.isEmpty():
        return edges
    clustered = materialize(
        with_connected_components(large_bucket_members, "node", edges, "class")
    )
    component_sizes = clustered.groupBy("bucket", "class").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "class")).alias("largest")
    )
    flagged_members = lookup_join(clustered, largest_components, ["bucket"]).select(
        *clustered.columns, (col("class") == col("largest.class")).alias("settled")
    )
    return edges.union(
        _link_tiles(
            assign_tiles(materialize(flagged_members)), contents, make_predicate
        )
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles that cover every pair in a bucket unless both are ``settled``.

    Adds the member's ``block`` and the ``TILE_KEY_COLUMNS``. Each pair is compared exactly once,
    provided that two-block tiles only compare rows from different blocks.
    """
    is_settled = col("settled")
    block_counts = members.groupBy("bucket").agg(
        _count_blocks(~is_settled).alias("open_blocks"),
        _count_blocks(is_settled).alias("settled_blocks"),
    )
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    block_id = when(is_settled, open_blocks + _assign_block(settled_blocks)).otherwise(
        _assign_block(open_blocks)
    )
    num_partner_blocks = open_blocks + when(is_settled, 0).otherwise(settled_blocks)
    return (
        lookup_join(members, block_counts.filter(open_blocks > 0), ["bucket"])
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), num_partner_blocks - 1)))
        .select(
            *members.columns,
            "block",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
        )
    )


def _count_blocks(condition: Column | bool = True) -> Column:
    return ceil(F.sum(when(lit(condition), col("weight")).otherwise(0)) / BLOCK_BYTES)


def _assign_block(num_blocks: Column, *salts: Column) -> Column:
    return pmod(xxhash64("bucket", "member", *salts), num_blocks)


def _link_tiles(
    tiles: DataFrame, contents: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    def find_edges(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        tile_weights = np.add.reduceat(batch["weight"].to_numpy(), offsets[:-1])
        for start, end in chunk_by_weight(tile_weights, 2 * BLOCK_BYTES):
            chunk_offsets = offsets[start : end + 1]
            yield _spanning_forest(
                batch[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
                make_predicate,
            )

    return map_groups(
        lookup_join(tiles, contents, ["member"]),
        TILE_KEY_COLUMNS,
        find_edges,
        "one long, other long",
    )


def _spanning_forest(
    tiles: pa.RecordBatch, offsets: np.ndarray, make_predicate: PairPredicateFactory
) -> pa.RecordBatch:
    """Build a spanning forest by comparing rows within each tile at increasing index distances.

    Comparisons are vectorized across all tiles, and pairs that are already connected are skipped.
    """
    is_similar = make_predicate(tiles["content"], offsets)
    node_ids, row_to_node = np.unique(tiles["class"].to_numpy(), return_inverse=True)
    roots = np.arange(len(node_ids))
    block_ids = tiles["block"].to_numpy()
    is_single_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    tile_ends = offsets[get_parent_indices(offsets) + 1]
    rows = np.arange(len(tiles))
    for distance in count(1):
        rows = rows[rows + distance < tile_ends[rows]]
        if not len(rows):
            break
        left = rows[roots[row_to_node[rows]] != roots[row_to_node[rows + distance]]]
        left = left[
            is_single_block[left] | (block_ids[left] != block_ids[left + distance])
        ]
        if len(left):
            left = left[is_similar(left, left + distance)]
            _union_components(roots, row_to_node[left], row_to_node[left + distance])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"one": node_ids[non_roots], "other": node_ids[roots[non_roots]]}
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find array ``roots`` in place. Each set's root is its minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
