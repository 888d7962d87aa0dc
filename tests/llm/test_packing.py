import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_rows, create_df, collect_sorted_rows
from ticktally.llm import jobs
from ticktally.llm.encoding import resolve_tokenizer_path
from ticktally.llm.genetic import Island
from ticktally.llm.packing import EvolutionConfig, assemble_sequences, pack


def compute_expected_pieces(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    pieces = []
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for piece_idx, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            pieces.append(
                (doc_id, piece_idx, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    return pieces


def get_validated_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within ``capacity``, then return the lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length or 0
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Return lengths that exactly fill ``num_bins`` bins of 1,000 but defeat greedy packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def test_packs_sample_documents_with_little_padding(spark, test_data):
    sf_dir = test_data / "sf0.01"
    packed_df = jobs.packed_pieces(spark, str(sf_dir))
    expected = compute_expected_pieces(
        read_table_rows(sf_dir, "documents", "doc_id", "text")
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_validated_sequence_lengths(packed_df, 4096)
    assert len(lengths) <= -(-sum(lengths) // 4096) + 1


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    packed_df = pack(
        jobs.training_pieces(
            create_documents_df(spark, EDGE_CASE_DOCS, "length", "ids", "piece")
        )
    )
    assert_rows(
        packed_df.drop("ids", "sequence_id", "offset"),
        compute_expected_pieces(EDGE_CASE_DOCS),
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    for row in packed_df.collect():
        piece_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert zlib.crc32(piece_bytes) == row.ids_crc32


def test_island_model_outperforms_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(40)
    greedy_bin_count = (
        Island(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    pieces_df = create_df(
        spark, [(length,) for length in lengths.tolist()], "length long"
    )
    packed_df = pack(pieces_df, 1000, EvolutionConfig(children=300))
    assert (
        40
        <= len(get_validated_sequence_lengths(packed_df, 1000))
        <= greedy_bin_count - 3
    )
    assert collect_sorted_rows(
        pack(pieces_df, 1000, EvolutionConfig(children=300))
    ) == collect_sorted_rows(packed_df)


def test_crossover_assigns_each_item_once_and_inherits_bin_from_second_parent():
    island = Island(generate_triplet_lengths(30), 1000, np.random.default_rng(1))
    first_parent, second_parent = island.founders(2)
    for _ in range(50):
        child = island.cross(first_parent, second_parent)
        bin_loads = np.bincount(child, island.lengths)
        assert (
            0 < bin_loads.min()
            and bin_loads.max() <= 1000
            and bin_loads.sum() == 30_000
        )
        assert any(
            len(set(child[second_parent == bin_id])) == 1
            for bin_id in set(second_parent)
        )


def test_handles_many_pools_ties_and_null_lengths(spark):
    rows = [(length,) for length in [None, 0, 10, 10, *[7, 3] * 100]]
    pieces_df = with_extra_columns(
        create_df(spark, rows, "length long"), "number", "pool", "offset"
    )
    packed_df = pack(
        pieces_df, 10, EvolutionConfig(pool_pieces=2, islands=2, epochs=2, children=2)
    )
    assert sum(get_validated_sequence_lengths(packed_df, 10)) == 1020
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*row, "mine", "mine") for row in rows],
    )


def test_rejects_out_of_range_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 lengths"):
        pack(create_df(spark, [(11,), (-1,), (5,)], "length long"), 10)
