import math
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    compute_reference_components,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_rows, create_df
from ticktally.llm import jobs
from ticktally.llm.embeddings import Hashing, _buckets, find_similar_vectors

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {
        idx: np.array(vector) / math.hypot(*vector)
        for idx, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, vector, label, *(vector or ()))
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(unit_vectors.items(), 2)
        if rows[i][2] == rows[j][2] and len(left) == len(right) and left @ right >= 0.93
    ]
    ids = [row[0] for row in rows]
    component_ids = compute_reference_components(
        set(ids) - {None}, [(ids[i], ids[j]) for i, j in pairs]
    )
    degrees = np.bincount(np.array(pairs, int).ravel(), minlength=len(rows)).tolist()
    return [
        (vec_id, degree, component_ids.get(vec_id), vec_id == component_ids.get(vec_id))
        for vec_id, degree in zip(ids, degrees)
    ]


def compute_bucket_keys(vectors: np.ndarray, lsh_config: Hashing) -> np.ndarray:
    space_ids = pa.array([0] * len(vectors))
    return np.array(
        _buckets(space_ids, pa.array(list(vectors)), lsh_config).to_pylist()
    )


def test_sample_vectors_match_brute_force(spark, test_data):
    sf_dir = test_data / "sf0.01"
    expected = find_duplicates_brute_force(
        read_table_rows(sf_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_rows(jobs.embedding_duplicates(spark, str(sf_dir)), expected)


def test_edge_cases_and_multi_block_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    tight_centroid, loose_centroid = rng.standard_normal((2, 32))
    vectors = [
        *(tight_centroid + 0.05 * rng.standard_normal((90, 32))),
        *(loose_centroid + 0.27 * rng.standard_normal((120, 32))),
        *rng.standard_normal((60, 32)),
        *[loose_centroid] * 5,
    ]
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(1000 + idx, vector, 0) for idx, vector in enumerate(2 * invalid_vectors)]
    rows += [(-1, [3.0, 4.0], 0), (-1, [3.0, 4.0], 0), (-2, [3e300, 4e300], 0)]
    rows += [(-4, [3.0, 4.0], None), (-5, [3.0, 4.0], None), (None, [3.0, 4.0], 0)]
    rows += [(-3, [-3.0, -4.0], 0), (-6, [3.0, 4.0, 0.0], 0)]
    vectors_df = with_extra_columns(
        create_df(spark, rows, VECTORS_SCHEMA), "node", "bucket", "space", "kept"
    )
    result_df = find_similar_vectors(
        vectors_df, Hashing(recall=0.999999), block_rows=16
    )
    assert_rows(result_df, find_duplicates_brute_force(rows))


def test_vectors_with_duplicate_ids_are_compared_only_within_label(spark):
    rows = [
        (1, [3.0, 4.0], 0),
        (2, [3.0, 4.1], 0),
        (1, [3.0, 4.2], 1),
        (3, [3.0, 4.3], 1),
    ]
    rows += [(1, [1.0, 2.0, 3.0], 0), (4, [1.0, 2.0, 3.1], 0), (1, [-3.0, 4.0], 0)]
    assert_rows(
        find_similar_vectors(create_df(spark, rows, VECTORS_SCHEMA)),
        find_duplicates_brute_force(rows),
    )


def test_empty_input(spark):
    assert find_similar_vectors(create_df(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs():
    rng = np.random.default_rng(2)
    lsh_config = Hashing()
    num_pairs = 3000
    base, orthogonal = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    at_threshold = (
        lsh_config.cosine * base + math.sqrt(1 - lsh_config.cosine**2) * orthogonal
    )
    bucket_keys = [
        compute_bucket_keys(vectors, lsh_config)
        for vectors in (base, at_threshold, orthogonal)
    ]
    assert (bucket_keys[0] == bucket_keys[1]).any(axis=1).mean() >= 0.995
    assert (bucket_keys[0] == bucket_keys[2]).any(axis=1).mean() <= 0.01


def test_lsh_preserves_recall_when_sized_for_more_rows():
    assert Hashing().sized_for(0) == Hashing().sized_for(20_000_000) == Hashing()
    rng = np.random.default_rng(3)
    lsh_config = Hashing().sized_for(10**10)
    num_pairs = 2000
    assert lsh_config.projections > Hashing().projections
    base, orthogonal = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    at_threshold = (
        lsh_config.cosine * base + math.sqrt(1 - lsh_config.cosine**2) * orthogonal
    )
    assert (
        compute_bucket_keys(base, lsh_config)
        == compute_bucket_keys(at_threshold, lsh_config)
    ).any(axis=1).mean() >= 0.995
