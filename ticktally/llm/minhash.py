"""Near-duplicate detection using MinHash with LSH banding (Broder, 1997).

1. Sketch each text in one pass, taking the minima of many universal hashes over its word shingles.
2. Deduplicate texts with identical shingle sets, keeping one representative.
3. Compare the full signatures of representatives that collide in a band. Pairs that pass form
   candidate groups. No text is shuffled up to this point.
4. Verify the edges within each candidate group against the full shingle sets.
5. Compute connected components with alternating large-star and small-star steps.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, first, lit, octet_length

from ticktally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    to_binary,
)
from ticktally.llm.buckets import (
    BLOCK_ROWS,
    assign_member_ids,
    member_weight,
    link_within_buckets,
)
from ticktally.llm.frames import (
    nest_columns,
    broadcast_if_small,
    map_texts,
    unnest_columns,
    sanitized_text,
)
from ticktally.operators.components import with_connected_components
from ticktally.operators.joins import lookup_join
from ticktally.sources.storage import materialize

# Signatures pass with up to this many standard deviations fewer matches than expected at the threshold.
SIGNATURE_TOLERANCE = 4.75

_SKETCH_SCHEMA = (
    "struct<n_shingles:long,fingerprint:binary,signature:binary,buckets:array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    With the default bands, the false negative rate for a pair at 80 percent is 1 in 100,000.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_minima: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_minima) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("counts must be positive, and percent from 1 to 100")

    @property
    def minima(self) -> int:
        return self.bands * self.band_minima

    @property
    def agreements_needed(self) -> int:
        threshold = self.percent / 100
        stddev = (self.minima * threshold * (1 - threshold)) ** 0.5
        return int(self.minima * threshold - SIGNATURE_TOLERANCE * stddev)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than the shingle size becomes a single shingle. ``component_id`` is the minimum id in the
    document's connected component, and ``kept`` is true for the document with that id.

    Null texts and texts without words never match. Neither do rows with a null id, which have no
    component and are kept. Rows with the same id share their edges. Other columns are ignored.
    """
    sketches = _build_sketches(docs, similarity)
    edges = _find_duplicate_edges(docs, sketches, similarity, block_rows)
    shingle_counts = sketches.select("doc_id", "n_shingles")
    clustered = with_connected_components(
        shingle_counts, "doc_id", edges, "component_id"
    )
    return clustered.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows that ``find_near_duplicates`` marks as kept.

    Rows with the same id and text are deduplicated, keeping an arbitrary one.
    """
    id_counts = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id is not null")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("not kept or count > 1"))
    nested = nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    deduplicated = nested.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        repeated_rows = nested.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return unnest_columns(deduplicated)


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_texts(
        partial(_sketch_texts, similarity=similarity), _SKETCH_SCHEMA
    ).alias("sketch")
    sketches = docs.select(col("doc_id").cast("long"), sketch)
    return materialize(sketches.select("doc_id", "sketch.*"))


def _find_duplicate_edges(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
    sketch_aggs = [first(name).alias(name) for name in ("signature", "buckets")]
    representatives = assign_member_ids(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), *sketch_aggs
        )
    )
    exact_matches = lookup_join(
        valid_sketches, representatives.select("fingerprint", "node"), ["fingerprint"]
    )

    weight = member_weight(lit(similarity.minima), block_rows)
    candidate_edges = link_within_buckets(
        representatives.select(
            explode("buckets").alias("bucket"), "member", "node", weight
        ),
        representatives.select("member", col("signature").alias("content")),
        partial(_build_signature_predicate, similarity=similarity),
    )
    candidate_edges = materialize(candidate_edges)
    nodes = candidate_edges.select(explode(array("one", "other")).alias("node"))
    groups = materialize(
        with_connected_components(nodes.distinct(), "node", candidate_edges, "bucket")
    )

    texts = docs.select(
        col("doc_id").cast("long").alias("node"), sanitized_text().alias("content")
    )
    candidates = assign_member_ids(
        texts.join(broadcast_if_small(groups), "node").distinct()
    )
    weight = member_weight(octet_length("content"), block_rows)
    verified_edges = link_within_buckets(
        candidates.select("bucket", "member", "node", weight),
        candidates.select("member", "content"),
        partial(_full_set_test, similarity=similarity),
    )
    return verified_edges.union(exact_matches.select("doc_id", "node"))


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    dict_encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[dict_encoded.indices.to_numpy()[is_word]]

    # Zero-pad texts that are shorter than one shingle.
    word_counts = np.diff(word_offsets)
    padding = np.maximum(length - word_counts, 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
    shingles = np.zeros(len(word_hashes) - length + 1, np.uint64)
    for offset in range(length):
        shingles *= GOLDEN_GAMMA
        shingles += word_hashes[offset : offset + len(shingles)]
    shingle_counts = (word_counts + padding - length + 1) * (word_counts > 0)
    shingles = mix64(
        shingles[
            concat_ranges(
                lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
            )
        ]
    )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = find_run_offsets(get_parent_indices(offsets), shingles)[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, offsets = _hash_shingles(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    minhashes = np.zeros((len(texts), similarity.minima), np.uint32)
    minhashes[sizes > 0] = _compute_minhashes(
        shingles.astype(np.uint32), offsets[:-1][sizes > 0], similarity
    ).T

    buckets = mix64(np.arange(similarity.bands, dtype=np.uint64))
    for band_row in range(similarity.band_minima):
        buckets = mix64(buckets + minhashes[:, band_row :: similarity.band_minima])
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    row_indices = np.arange(len(texts) + 1, dtype=np.int32)
    bucket_keys = buckets.view(np.int64).ravel()
    fields = {
        "n_shingles": sizes,
        "fingerprint": pa.array(fingerprints, pa.binary()),
        # One byte per MinHash value is enough: a collision can only add a candidate.
        "signature": to_binary(
            minhashes.astype(np.uint8).ravel(), row_indices * similarity.minima
        ),
        "buckets": pa.ListArray.from_arrays(
            row_indices * similarity.bands, bucket_keys
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_minhashes(
    keys: np.ndarray, starts: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute the per-set minimum of each hash ``(a * key + b) mod 2**32``, where ``a`` is odd."""
    coefficients = mix64(
        np.arange(1, similarity.minima + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    minhashes = np.empty((similarity.minima, len(starts)), np.uint32)
    hashes = np.empty_like(keys)
    for row, (a, b) in zip(minhashes, coefficients.view(np.uint32).reshape(-1, 2)):
        np.multiply(keys, a | np.uint32(1), out=hashes)
        hashes += b
        np.minimum.reduceat(hashes, starts, out=row)
    return minhashes


def _build_signature_predicate(
    signatures: pa.Array, tiles: np.ndarray, similarity: SimilarityConfig
) -> Callable:
    minhashes = from_binary(signatures)[0].reshape(-1, similarity.minima)
    min_matches = similarity.agreements_needed
    return (
        lambda left, right: (minhashes[left] == minhashes[right]).sum(1, dtype=np.int32)
        >= min_matches
    )


def _full_set_test(
    texts: pa.Array, tiles: np.ndarray, similarity: SimilarityConfig
) -> Callable:
    shingles, offsets = _hash_shingles(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    bitsets = [
        _build_shared_shingle_bitsets(
            shingles[offsets[start] : offsets[end]], sizes[start:end]
        )
        for start, end in pairwise(tiles.tolist())
    ]
    widths = np.repeat([bitset.shape[1] for bitset in bitsets], np.diff(tiles))
    bits = np.concatenate(bitsets, axis=None)
    starts = lengths_to_offsets(widths)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = widths[left]
        shared_bits = (
            bits[concat_ranges(starts[left], width)]
            & bits[concat_ranges(starts[right], width)]
        )
        intersection = np.add.reduceat(
            np.bitwise_count(shared_bits),
            lengths_to_offsets(width)[:-1],
            dtype=np.int64,
        )
        return 100 * intersection >= similarity.percent * (
            sizes[left] + sizes[right] - intersection
        )

    return is_similar


def _build_shared_shingle_bitsets(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build a bitset for each set in a tile, with one bit per shingle shared by multiple sets."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    word_index, bit_index = np.divmod(
        np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]], 64
    )
    bitsets = np.zeros((len(sizes), word_index.max(initial=0) + 1), np.uint64)
    flat_indices = (
        get_parent_indices(lengths_to_offsets(sizes))[is_shared] * bitsets.shape[1]
        + word_index
    )
    np.add.at(
        bitsets.ravel(), flat_indices, np.uint64(1) << bit_index.astype(np.uint64)
    )
    return bitsets
