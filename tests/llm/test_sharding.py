import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, collect_sorted_rows
from ticktally.llm import jobs, sharding
from ticktally.llm.sharding import assign_shards, write_shards


def get_record_size(text: str | None) -> int:
    return len((text or "").encode()) + 8


def get_validated_shard_sizes(sharded_df) -> Counter:
    """Assert that each shard's slots are contiguous from 0 and return shard sizes in bytes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, size in collect_sorted_rows(
        sharded_df.select("shard", "slot", "size")
    ):
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sizes


def test_sample_documents_are_balanced_without_python_udfs(spark, test_data):
    data_dir = test_data / "sf0.1"
    result = jobs.balanced_shards(spark, str(data_dir))
    expected = [
        (doc_id, get_record_size(text), zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows(result.drop("shard", "slot"), expected)
    sizes = get_validated_shard_sizes(result)
    mean_size = sizes.total() / 24
    max_record_size = max(row[1] for row in expected)
    assert all(
        abs(sizes[shard] - mean_size) <= max(max_record_size, 0.04 * mean_size)
        for shard in range(24)
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_splits_skewed_duplicate_group_and_colocates_small_groups(spark):
    rows = [
        (
            doc_id,
            generate_text(20, doc_id // 6) if doc_id % 3 else generate_text(20, -1),
        )
        for doc_id in range(9000)
    ]
    sharded_df = assign_shards(create_documents_df(spark, rows), 8)
    sizes = get_validated_shard_sizes(sharded_df)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, rel=0.04
    )
    shards_per_text = Counter(
        text
        for text, _ in collect_sorted_rows(
            sharded_df.select("text", "shard").distinct()
        )
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        generate_text(20, -1)
    ]
    assert collect_sorted_rows(
        assign_shards(create_documents_df(spark, rows[::-1]), 8)
    ) == collect_sorted_rows(sharded_df)


@pytest.mark.parametrize("doc_id", [7, None])
def test_splits_skewed_group_of_identical_rows(spark, doc_id):
    rows = [
        (i, generate_text(20, i)) if i % 3 else (doc_id, generate_text(20, -1))
        for i in range(9000)
    ]
    sharded_df = assign_shards(create_documents_df(spark, rows), 8)
    sizes = get_validated_shard_sizes(sharded_df)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, rel=0.04
    )
    assert_rows(sharded_df.select("doc_id", "text"), rows)


def test_slots_of_single_shard_group_are_assigned_by_multiple_tasks(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(sharding, "RANGE_BYTES", 2000)
    rows = [
        (doc_id, generate_text(20, doc_id if doc_id % 10 else -1))
        for doc_id in range(2, 6000)
    ]
    duplicates_df = assign_shards(
        create_documents_df(spark, rows), 2, group_share=0.5
    ).where("doc_id % 10 = 0")
    shards, slots, partition_ids = zip(
        *collect_sorted_rows(
            duplicates_df.select("shard", "slot", spark_partition_id())
        )
    )
    assert len(set(shards)) == 1 and slots == tuple(range(slots[0], slots[-1] + 1))
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 2


def test_writes_all_edge_case_rows(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents_df(spark, EDGE_CASE_DOCS, "key", "range", "size", "shard"), 24
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [
        (*row, "mine", "mine", get_record_size(row[1])) for row in EDGE_CASE_DOCS
    ]
    assert_rows(written_df.drop("shard", "slot"), expected)
    assert get_validated_shard_sizes(written_df).keys() <= set(range(24))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(create_documents_df(spark, []), 0)
