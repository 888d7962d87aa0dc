"""Pack documents into fixed-capacity training sequences with little padding.

Pieces are randomly partitioned into *pools* of bounded size, so every pool follows the corpus's
length distribution. Each pool is packed by several islands of a grouping genetic algorithm, which
run as separate tasks. Between epochs, a shuffle migrates each island's best packing to the next
island in a ring. The search uses only lengths, and seeds are fixed, so task retries are
deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ticktally.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_binary,
)
from ticktally.llm.encoding import Encoder
from ticktally.llm.frames import nest_columns, unnest_columns, sanitized_text
from ticktally.llm.genetic import Island
from ticktally.sources.storage import materialize

MAX_SEQUENCE_LENGTH = 4096

_PACKINGS_SCHEMA = (
    "pool long, island int, lengths array<int>, cost array<long>, bins array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. An island stops early once it reaches the lower bound on bins."""

    pool_pieces: int = 16_384
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children: int = 40
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "the search needs at least one piece, island, packing and epoch"
            )


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece``, its ``start`` in the document, ``length``, and
    ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only
    the end id. Duplicate rows and rows with a null id are processed too. Other columns are ignored.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, doc_offsets in encoder.encode(batches):
            counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = get_parent_indices(lengths_to_offsets(counts))
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary(ids.astype("<u4", copy=False), piece_offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and the ``offset`` in that sequence.

    Offsets are contiguous from 0. Every row gets its own position, including duplicates. A null
    length counts as 0, and a length that is negative or exceeds ``capacity`` raises ``ValueError``.
    Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    length = coalesce("length", lit(0)).cast("int")
    # Materialize so the generated row ids stay stable across later task retries.
    nested = materialize(
        nest_columns(pieces, length=length, number=monotonically_increasing_id())
    )
    is_valid_length = col("length").between(0, capacity)
    row_count, invalid_count = nested.agg(
        count("*"), count_if(~is_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} lengths are not between 0 and {capacity}")

    pool_count = max(-(-row_count // config.pool_pieces), 1)
    longest_first = sort_array(collect_list(struct("length", "number")), asc=False)
    pool_id = pmod(xxhash64("number"), lit(pool_count)).alias("pool")
    pools = materialize(nested.groupBy(pool_id).agg(longest_first.alias("pieces")))
    best_packings = _find_best_packings(pools, pool_count, capacity, config)

    sequence_window = Window.partitionBy("pool", "bins").orderBy(desc("pieces"))
    layout = (
        pools.join(best_packings, "pool")
        .select("pool", inline(arrays_zip("pieces", "bins")))
        .select(
            "pieces.number",
            (col("bins").cast("long") * pool_count + col("pool")).alias("sequence_id"),
            (F.sum("pieces.length").over(sequence_window) - col("pieces.length")).alias(
                "offset"
            ),
        )
    )
    return unnest_columns(
        nested.join(materialize(layout), "number"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    pools: DataFrame, pool_count: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the ``bins`` of the lowest-cost packing across all islands of each ``pool``."""
    spark = pools.sparkSession
    num_partitions = min(
        pool_count * config.islands, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    island_id = explode(sequence(lit(0), lit(config.islands - 1))).alias("island")
    packings = pools.select("pool", island_id, col("pieces.length").alias("lengths"))
    for epoch in range(config.epochs):
        islands = packings.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        packings = islands.applyInArrow(
            _make_evolve_fn(epoch, capacity, config), _PACKINGS_SCHEMA
        )
    return packings.groupBy("pool").agg(
        F.min(struct("cost", "bins"))["bins"].alias("bins")
    )


def _make_evolve_fn(epoch: int, capacity: int, config: EvolutionConfig):
    def evolve_island(table: pa.Table) -> pa.Table:
        """Run one epoch and return the survivors, migrating a copy of the best to the next island."""
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch:
            input_packings = (bins.values.to_numpy() for bins in table["bins"])
            population = sorted(input_packings, key=np.ndarray.tobytes)
        else:
            population = island.founders(config.population)
        survivors = island.evolve(population, config.children)[: config.population]
        packings = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        return pa.table(
            {
                "pool": [pool_id] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(packings),
                "cost": [island.cost(bins) for bins in packings],
                "bins": packings,
            }
        )

    return evolve_island
