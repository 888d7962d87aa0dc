import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, lit, struct

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    compute_reference_components,
    generate_text,
    read_table_rows,
    words,
)
from tests.support import assert_rows
from ticktally.llm import jobs, minhash
from ticktally.llm.buckets import TILE_KEY_COLUMNS, member_weight, assign_tiles
from ticktally.llm.minhash import (
    SimilarityConfig,
    _sketch_texts,
    drop_near_duplicates,
    find_near_duplicates,
)


def extract_shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def find_duplicates_brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingled_docs = [
        (doc_id, extract_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingled_docs if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(docs_with_id, 2)
        if (num_shared := len(left & right))
        and 100 * num_shared >= 80 * (len(left) + len(right) - num_shared)
    ]
    component_ids = compute_reference_components(dict(docs_with_id), edges)
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            doc_id == component_ids.get(doc_id),
        )
        for doc_id, shingles in shingled_docs
    ]


def apply_random_edits(original_words: list[str], num_edits: int, seed: int) -> str:
    edited_words = list(original_words)
    rng = random.Random(seed)
    for word in words(num_edits, seed):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


def test_sample_documents_match_brute_force(spark, test_data):
    sf_dir = test_data / "sf0.01"
    expected = find_duplicates_brute_force(
        read_table_rows(sf_dir, "documents", "doc_id", "text"), 4
    )
    assert_rows(jobs.near_duplicates(spark, str(sf_dir)), expected)
    assert 0 < sum(not is_kept for *_, is_kept in expected) < len(expected) / 2


def test_edge_cases_thresholds_and_multi_block_buckets_match_brute_force(spark):
    base_words = words(120, 1)
    chain_words = words(400, 2)
    shared_passage = generate_text(80, 3)
    unique_words = [f"w{idx}" for idx in range(104)]
    texts = [
        # Near-duplicates around the threshold, a transitive chain, and texts sharing only a passage.
        *(
            apply_random_edits(base_words, 1 + seed % 4, seed)
            for seed in range(10, 130)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 96, 8)),
        *(
            f"{shared_passage} {generate_text(12 + seed % 9, seed)}"
            for seed in range(200, 260)
        ),
        # Exactly at the threshold (80 of 100 shingles) and just below it (79).
        *(
            " ".join(part)
            for part in (unique_words, unique_words[:84], unique_words[21:])
        ),
        *("One two", "one\vTWO ", "one two three", "É", "é", "one\u00a0two"),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_DOCS]
    docs_df = create_documents_df(
        spark, rows, "node", "bucket", "content", "kept", "sketch"
    )
    assert_rows(
        find_near_duplicates(docs_df, block_rows=16),
        find_duplicates_brute_force(rows, 5),
    )


def test_texts_with_skewed_id_are_distributed_across_tiles(spark, monkeypatch):
    original_compare = minhash._full_set_test

    def compare_with_tile_size_check(texts, tiles, similarity):
        if (max_tile_rows := np.diff(tiles).max()) > 4 * 16:
            raise ValueError(f"a tile holds {max_tile_rows} rows")
        return original_compare(texts, tiles, similarity)

    monkeypatch.setattr(minhash, "_full_set_test", compare_with_tile_size_check)
    rows = [(7, generate_text(60, seed)) for seed in range(100)]
    rows += [(doc_id, f"{generate_text(60, doc_id)} ba") for doc_id in range(90, 110)]
    result_df = find_near_duplicates(create_documents_df(spark, rows), block_rows=16)
    assert_rows(result_df, find_duplicates_brute_force(rows, 5))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    expected = [row for row in EDGE_CASE_DOCS if row[0] not in (903, 904)] + [
        (903, generate_text(30, 903))
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, EDGE_CASE_DOCS, "kept", "row", "count")
    )
    assert_rows(deduplicated_df, [(*row, "mine", "mine", "mine") for row in expected])


def test_signatures_estimate_jaccard_similarity_and_share_band_at_threshold():
    match_counts = []
    for seed in range(200):
        tokens = [f"{seed}.{idx}" for idx in range(104)]
        pair = pa.array([" ".join(tokens), " ".join(tokens[:84])])
        left, right = _sketch_texts(pair, SimilarityConfig()).to_pylist()
        assert set(left["buckets"]) & set(right["buckets"])
        match_counts.append(
            sum(a == b for a, b in zip(left["signature"], right["signature"]))
        )
    assert min(match_counts) >= SimilarityConfig().agreements_needed
    assert sum(match_counts) / 200 / SimilarityConfig().minima == pytest.approx(
        0.8, abs=0.01
    )


def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(spark):
    members_df = spark.range(200).select(
        lit(1).alias("bucket"),
        col("id").alias("member"),
        member_weight(lit(1), 16),
        (col("id") >= 40).alias("settled"),
    )
    pair_counts = Counter()
    tiles_df = (
        assign_tiles(members_df)
        .groupBy(*TILE_KEY_COLUMNS)
        .agg(collect_list(struct("member", "block")))
    )
    for _, low_block, high_block, rows in tiles_df.collect():
        assert len(rows) <= 4 * 16
        pairs = combinations(sorted(rows), 2)
        pair_counts.update(
            (a.member, b.member)
            for a, b in pairs
            if low_block == high_block or a.block != b.block
        )
    assert pair_counts == Counter(
        pair for pair in combinations(range(200), 2) if pair[0] < 40
    )
