import random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, create_df
from ticktally.llm import jobs
from ticktally.llm.decontamination import (
    MatchConfig,
    _build_index,
    _compute_overlaps,
    drop_contaminated,
    find_overlaps,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    distances = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text))
    for char in passage:
        distances = np.append(
            distances[0] + 1,
            np.minimum(distances[:-1] + (text_chars != char), distances[1:] + 1),
        )
        distances = np.minimum.accumulate(distances - offsets) + offsets
    return int(distances.min())


def corrupt_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random character insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "x"), (1, ""), (1, "x")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def test_flags_contaminated_sample_documents_without_shuffle(spark, test_data):
    sf_dir = test_data / "sf0.01"
    items = [text for (text,) in read_table_rows(sf_dir, "benchmark", "text")]
    substrings = {
        item[start : start + 30]
        for item in items
        for start in range(0, len(item) - 30, 10)
    }
    texts = dict(read_table_rows(sf_dir, "documents", "doc_id", "text"))
    result_df = jobs.benchmark_overlaps(spark, str(sf_dir))
    contamination_flags = dict(result_df.select("doc_id", "contaminated").collect())
    assert contamination_flags.keys() == texts.keys() and any(
        contamination_flags.values()
    )
    for doc_id, text in texts.items():
        if contamination_flags[doc_id]:
            assert any(substring in text for substring in substrings)
        else:
            assert not any(item in text for item in items)
    assert "Exchange" not in get_physical_plan(result_df)


def test_filter_has_no_false_negatives_within_edit_budget():
    rng, config = random.Random(0), MatchConfig()
    items = ["".join(rng.choices("abc", k=rng.randint(20, 100))) for _ in range(8)]
    texts = [
        "ab" * rng.randrange(9)
        + corrupt_text(item, num_edits, rng)
        + "c" * rng.randrange(9)
        for item in items
        for num_edits in range(12)
    ]
    index = _build_index(
        pa.table({"item_id": range(len(items)), "text": items}), config
    )
    for text, overlaps in zip(
        texts, _compute_overlaps(pa.array(texts), index, config).to_pylist()
    ):
        expected = {
            item_id: num_edits
            for item_id, item in enumerate(items)
            if (num_edits := substring_edit_distance(item, text))
            <= config.budget(len(item))
        }
        assert {
            overlap["item_id"]: overlap["edits"] for overlap in overlaps
        } == expected


def test_handles_edge_cases_in_both_tables_with_multi_block_benchmark(spark):
    passage = generate_text(50, 1)
    null_id_passage = generate_text(50, 2)
    items = [
        (1, passage),
        (1, passage),
        (2, passage),
        (None, null_id_passage),
        (3, None),
        (4, ""),
        (5, "ba"),
    ]
    reformatted = passage.upper().replace(" ", ",\n")
    contaminated_rows = [
        (1, f"🙂 {reformatted}!"),
        (2, f"{generate_text(50_000, 3)} {null_id_passage[40:200]}"),
    ]
    docs_df = create_documents_df(
        spark, contaminated_rows + EDGE_CASE_DOCS, "found", "row"
    )
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    overlaps_df = find_overlaps(docs_df, benchmark_df, block_chars=500)
    overlaps_by_doc = dict(overlaps_df.select("doc_id", "overlaps").collect())
    assert overlaps_by_doc.pop(1) == [
        (item_id, 2, 2 + len(reformatted), 0) for item_id in (1, 2)
    ]
    assert [overlap.item_id for overlap in overlaps_by_doc.pop(2)] == [None]
    assert not any(overlaps_by_doc.values())
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, "mine", "mine") for row in EDGE_CASE_DOCS],
    )


def test_overlaps_are_independent_of_block_count_with_duplicate_rows_and_ids(spark):
    passages = [generate_text(30, seed) for seed in range(8)]
    rows = [(1, " ".join(passages)), (1, generate_text(30, 99)), (None, None)]
    rows += [(doc_id, passage) for passage in passages for doc_id in (2, 2, None)]
    docs_df = create_documents_df(spark, rows, "fingerprint", "earlier")
    benchmark_df = create_df(spark, list(enumerate(passages)), BENCHMARK_SCHEMA)
    multi_block_rows = find_overlaps(docs_df, benchmark_df, block_chars=600).collect()
    assert sorted(multi_block_rows, key=repr) == sorted(
        find_overlaps(docs_df, benchmark_df).collect(), key=repr
    )
    assert sum(not row.overlaps for row in multi_block_rows) == 2


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, generate_text(50, 1))])
    assert (
        drop_contaminated(docs_df, create_df(spark, [], BENCHMARK_SCHEMA)).count() == 1
    )
    assert (
        drop_contaminated(
            docs_df, create_df(spark, [(1, "ba")], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert find_overlaps(
        create_documents_df(spark, []),
        create_df(spark, [(1, generate_text(50, 1))], BENCHMARK_SCHEMA),
    ).isEmpty()
