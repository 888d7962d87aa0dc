"""Tests for persistent tables and the jobs that merge incremental loads into them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from ticktally.operators.loads import (
    AddressTotals,
    SampleRollups,
    SeriesRegistry,
    get_max_seq_by_hour,
)
from ticktally.plans import loads, loads_sql, reporting, reporting_sql
from ticktally.sinks.tables import (
    RETAINED_COMMITS,
    CommitLog,
    HourlyTable,
    KeyedTable,
    read_latest_snapshot,
)
from ticktally.sources.tables import SCHEMAS, read_table

KEY_VALUE_SCHEMA = "key string, value long"
MERGE_JOBS = {
    loads.address_totals_merge: ("text_lines", loads_sql.ADDRESS_TOTALS),
    loads.series_registry_merge: ("metric_lifecycle", loads_sql.SERIES_REGISTRY),
    loads.sample_rollup_merge: ("metric_samples", loads_sql.SAMPLE_ROLLUPS),
}


def list_data_files(directory) -> set:
    return set(directory.rglob("part-*"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3
    )


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, open_table):
    table, expected = open_table(), {}
    for step in range(8):
        changes = {None: step, f"k{step}": step, f"k{step - 2}": -1}
        table.upsert(
            create_df(spark, list(changes.items()), KEY_VALUE_SCHEMA),
            delete=col("value") < 0,
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert dict(collect_sorted_rows(open_table().read())) == expected
    assert_rows(
        table.read(matching=create_df(spark, [(None, 0), ("k0", 0)], KEY_VALUE_SCHEMA)),
        [(None, 7)],
    )


@pytest.mark.parametrize("time", [None, "timestamp_seconds(key * 600)"])
def test_single_key_merge_reads_and_compacts_only_its_partition(spark, tmp_path, time):
    table = KeyedTable(
        spark, str(tmp_path), "key long, value long", ["key"], time, compact_after=2
    )
    table.upsert(spark.range(40).selectExpr("id as key", "1L as value"))
    update_df = create_df(spark, [(7, 1)], "key int, value long")
    files_before = set(table.read().inputFiles())
    partition_files = set(table.read(update_df).inputFiles())
    assert (
        len({path.split("/")[-2] for path in partition_files}) == 1
        and len(partition_files) < len(files_before) / 3
    )
    for _ in range(2):
        table.merge(
            update_df, lambda df: df.groupBy("key").agg(F.sum("value").alias("value"))
        )
    files_after = set(table.read().inputFiles())
    assert (
        files_before - files_after == partition_files
        and files_after - files_before == set(table.read(update_df).inputFiles())
    )
    assert_rows(
        read_latest_snapshot(spark, str(tmp_path)),
        [(key, 1 + 2 * (key == 7)) for key in range(40)],
    )


def test_reads_latest_snapshot_by_path(spark, open_table, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_latest_snapshot(spark, str(tmp_path))
    open_table().upsert(create_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA))
    open_table().upsert(create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert_rows(read_latest_snapshot(spark, str(tmp_path)), [("a", 2), ("b", 1)])


def test_upsert_skips_already_committed_batch(spark, open_table):
    open_table().upsert(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), {"batch": 0})
    open_table().upsert(create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), {"batch": 0})
    assert_rows(open_table().read(), [("a", 1)])


def test_failed_write_preserves_latest_snapshot(spark, open_table):
    open_table().upsert(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(9).selectExpr(
        "string(id) as key", "if(id < 8, id, raise_error('made up')) as value"
    )
    with pytest.raises(Exception, match="made up"):
        open_table().upsert(failing_df, {"batch": 1})
    assert_rows(open_table().read(), [("a", 1)])
    assert open_table().mark("batch") is None


def test_concurrent_writer_is_rejected(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.upsert(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.upsert(create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert_rows(open_table().read(), [("a", 1)])


def test_writer_deletes_only_its_own_superseded_files(spark, open_table, tmp_path):
    open_table().upsert(create_df(spark, [("first", 1)], KEY_VALUE_SCHEMA))
    previous_run_files = list_data_files(tmp_path)
    table = open_table()
    for step in range(2 * RETAINED_COMMITS):
        table.upsert(create_df(spark, [("a", step)], KEY_VALUE_SCHEMA))
    assert previous_run_files <= list_data_files(tmp_path)
    assert len(list((tmp_path / "data").iterdir())) <= RETAINED_COMMITS + 3
    assert_rows(table.read(), [("a", 2 * RETAINED_COMMITS - 1), ("first", 1)])


def test_replace_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), "value long, hour long")
    with pytest.raises(ValueError, match="outside the hours"):
        table.replace(
            lambda hour: hour == 1, create_df(spark, [(1, 2)], "value long, hour long")
        )
    assert table.read().isEmpty()


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_merge_recovers_from_failed_commit_and_is_idempotent(
    spark, tmp_path, monkeypatch, job
):
    table_name, expected_sql = MERGE_JOBS[job]
    rows = sorted(awkward.TABLES[table_name], key=lambda row: row[0])
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(data_dir, **{table_name: rows[:100]})
    initial_df = job(spark, str(data_dir), str(output_dir))
    rows_before = collect_sorted_rows(initial_df)

    write_tables(data_dir, **{table_name: rows[100:]})
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", lambda log, **changes: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job(spark, str(data_dir), str(output_dir))
    assert collect_sorted_rows(initial_df) == rows_before

    job(spark, str(data_dir), str(output_dir))
    files_before = list_data_files(output_dir)
    assert_matches_sql(
        job(spark, str(data_dir), str(output_dir)), data_dir, expected_sql
    )
    assert list_data_files(output_dir) == files_before


def test_hourly_merges_are_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    lines = read_table(spark, str(awkward_tables), "text_lines")
    totals = AddressTotals(spark, str(tmp_path))
    for hour, max_seq in [*reversed(get_max_seq_by_hour(lines).items())] * 2:
        totals.merge_hour(lines, hour, max_seq)
    assert_matches_sql(totals.table.read(), awkward_tables, loads_sql.ADDRESS_TOTALS)


def test_registry_merges_overlapping_loads_in_any_order(
    spark, awkward_tables, tmp_path
):
    events = read_table(spark, str(awkward_tables), "metric_lifecycle")
    registry = SeriesRegistry(spark, str(tmp_path))
    for predicate in ("seq > 300", "seq < 200", "seq between 100 and 400"):
        registry.merge(events.filter(predicate))
    columns = ["series_id", "live", "changed_at", "first_added", "metric_name", "host"]
    assert_matches_sql(
        registry.table.read().select(columns), awkward_tables, loads_sql.SERIES_REGISTRY
    )


def test_late_sample_rewrites_only_its_hourly_partition(spark, tmp_path):
    rollups = SampleRollups(spark, str(tmp_path))
    rows = [
        (1, 1, timestamp_at(30), 5),
        (2, 1, timestamp_at(3600), 7),
        (3, 1, timestamp_at(10), 9),
    ]
    rollups.merge(create_df(spark, rows, SCHEMAS["metric_samples"]), through=2)
    files_before = list_data_files(tmp_path)
    rollups.merge(create_df(spark, rows, SCHEMAS["metric_samples"]), through=3)
    assert {path.parent.name for path in list_data_files(tmp_path) - files_before} == {
        "hour=2024010100"
    }
    hourly_df = (
        rollups.table.read()
        .filter("grain = 'hour'")
        .select("bucket_start", "total", "last")
    )
    assert_rows(hourly_df, [(timestamp_at(0), 14, 5), (timestamp_at(3600), 7, 7)])


def test_backfill_in_ranges_matches_single_run(spark, awkward_tables, tmp_path):
    ranges = [
        (timestamp_at(5000), None),
        (None, timestamp_at(1830)),
        (timestamp_at(1830), timestamp_at(7200)),
        (timestamp_at(3000), timestamp_at(3100)),
    ]
    for start, end in ranges:
        totals = reporting.report_backfill(
            spark, str(awkward_tables), str(tmp_path), start=start, end=end
        )
    assert_matches_sql(totals, awkward_tables, reporting_sql.BACKFILL_CONTROL_TOTALS)
    snapshot_df = read_latest_snapshot(spark, str(tmp_path / "reports"))
    columns = "series_id, tick, type, name, host, metric"
    expected_sql = (
        f"SELECT {columns}, value::VARCHAR AS value FROM ({reporting_sql.ALL_REPORTS})"
    )
    assert_matches_sql(
        snapshot_df.select(*columns.split(", "), "value"), awkward_tables, expected_sql
    )


def test_backfill_removes_stale_reports_within_range(spark, tmp_path):
    def make_event(seq, offset_seconds, action):
        return seq, 1, timestamp_at(offset_seconds), action, 1, "counter", [], "n", {}

    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    write_tables(
        data_dir,
        metric_lifecycle=[make_event(1, 0, "add")],
        metric_samples=[],
        gauge_samples=[],
    )
    reporting.report_backfill(
        spark, str(data_dir), output_dir, end=timestamp_at(9000), every=1800
    )
    write_tables(data_dir, metric_lifecycle=[make_event(2, 10, "remove")])
    totals = reporting.report_backfill(
        spark,
        str(data_dir),
        output_dir,
        start=timestamp_at(3600),
        end=timestamp_at(7200),
        every=1800,
    )
    assert_rows(totals.select("tick"), [(timestamp_at(1800),), (timestamp_at(9000),)])
