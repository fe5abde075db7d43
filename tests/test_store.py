import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from rowtide.sinks import parquet
from rowtide.sinks.by_day import DayPartitionedTable
from rowtide.sinks.deliveries import DeliveryTable
from rowtide.sinks.parquet import Table, publish, read_published
from rowtide.sinks.store import Batch, Store
from rowtide.sinks.summary import AggregateTable
from rowtide.sinks.target import ParquetTarget
from rowtide.sources.registry import Source
from tests.support import NOTES, to_multiset, make_change, make_df, lines, payload

ID_SCHEMA = {"id": "bigint"}


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_multi_table_commit_is_atomic(spark, tmp_path):
    writer = Store(spark, tmp_path)
    reader = Store(spark, tmp_path)
    with writer.commit():
        Table(writer, "a", ID_SCHEMA).add(spark.range(2))
        assert Table(reader, "a", ID_SCHEMA).read().isEmpty()
        Table(writer, "b", ID_SCHEMA).add(spark.range(3))
    assert [Table(reader, name, ID_SCHEMA).read().count() for name in "ab"] == [2, 3]


def test_interrupted_commit_rolls_back(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = Table(store, "a", ID_SCHEMA)
    with store.commit():
        table.add(spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit(Batch("stream", 0)):
        table.replace(spark.range(5))
        raise KeyboardInterrupt
    assert table.read().count() == 2
    assert not store.has_applied(Batch("stream", 0))


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(spark, tmp_path).commit():
        with Store(spark, tmp_path).commit() as concurrent_commit:
            concurrent_commit.notes["winner"] = True
    assert Store(spark, tmp_path).state.notes == {"winner": True}


def test_batch_ids_are_tracked_per_stream(spark, tmp_path):
    store = Store(spark, tmp_path)
    for batch_id in range(11):
        with store.commit(Batch("old", batch_id)):
            pass
    reopened_store = Store(spark, tmp_path)
    assert reopened_store.has_applied(Batch("old", 10))
    assert not reopened_store.has_applied(Batch("old", 11))
    assert not reopened_store.has_applied(Batch("new", 0))


def test_table_can_be_republished_from_itself(spark, tmp_path):
    original_df = publish(spark.range(4), str(tmp_path))
    publish(original_df.where("id > 1"), str(tmp_path))
    assert to_multiset(read_published(spark, tmp_path)) == to_multiset([(2,), (3,)])
    assert original_df.count() == 4


def test_copied_store_reads_its_own_files(spark, tmp_path):
    publish(spark.range(4), f"{tmp_path}/original")
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    copied_df = read_published(spark, tmp_path / "copy")
    assert copied_df.count() == 4 and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_sweep_removes_only_replaced_parts_from_current_run(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    previous_run_mtimes = get_file_mtimes(tmp_path)
    store = Store(spark, tmp_path)
    for row_count in (2, 3):
        with store.commit():
            Table(store, "rows", ID_SCHEMA).replace(spark.range(row_count))
    assert len(list(tmp_path.glob("rows/*"))) == 3

    store.sweep(retention=timedelta(0))
    assert len(list(tmp_path.glob("rows/*"))) == 2
    assert previous_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert read_published(spark, tmp_path).count() == 3


def test_compaction_limits_part_count_and_preserves_large_seed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_PARTS", 4)
    seed_dir = tmp_path / "seed"
    target_dir = tmp_path / "target"
    spark.range(20_000).selectExpr(
        "id", "md5(string(id)) text", "1L dbId"
    ).write.parquet(str(seed_dir))
    seed_mtimes = get_file_mtimes(seed_dir)
    target = ParquetTarget(spark, target_dir, NOTES, "mirror", seed=str(seed_dir))
    changelog = [
        make_change(9, "-D", id=0),
        *(make_change(n, "+U", id=n % 2, text=str(n)) for n in range(7)),
    ]
    for change in changelog:
        target.write(make_df(spark, [change], NOTES.change_schema))

    def get_count_and_updated_rows():
        df = target.read_with_counts()
        return df.count(), to_multiset(df.where("rows_applied > 0"))

    parts = Store(spark, target_dir).state.tables["rows"]
    assert len(parts) <= 4 and parts[0].path.endswith("seed")
    assert get_count_and_updated_rows() == (19_999, to_multiset([(1, "5", 1, 3)]))

    target.compact()
    late_changes = [make_change(8, "+U", id=0), make_change(2, "+U", id=1)]
    target.write(make_df(spark, late_changes, NOTES.change_schema))
    assert get_count_and_updated_rows() == (19_999, to_multiset([(1, "5", 1, 4)]))
    assert get_file_mtimes(seed_dir) == seed_mtimes


def test_empty_batch_writes_nothing(spark, tmp_path):
    target = ParquetTarget(spark, tmp_path, NOTES)
    original_mtimes = get_file_mtimes(tmp_path)
    assert (
        target.write(make_df(spark, [], NOTES.change_schema), Batch("stream", 0)) == 0
    )
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_upsert_moves_rows_between_days_and_skips_unaffected_partitions(
    spark, tmp_path
):
    spec = NOTES.with_types({"at": "timestamp_ntz"})
    timestamps_by_id = {
        1: datetime(2024, 1, 1),
        2: datetime(2024, 1, 2),
        3: None,
        4: None,
    }
    table = DayPartitionedTable(spark, tmp_path, spec, "at", "day")
    rows = [
        {"id": key, "at": timestamp, "dbId": 1}
        for key, timestamp in timestamps_by_id.items()
    ]
    table.load(make_df(spark, rows, spec.target_schema))
    unaffected_files = table.read([date(2024, 1, 1)]).inputFiles()

    updates = [make_change(1, "+U", id=key, at=datetime(2024, 1, 3)) for key in (2, 3)]
    affected_days = table.upsert(make_df(spark, updates, spec.change_schema))

    assert affected_days == {date(2024, 1, 2), date(2024, 1, 3), None}
    assert table.read([date(2024, 1, 1)]).inputFiles() == unaffected_files
    expected = to_multiset(
        [(1, date(2024, 1, 1)), (2, date(2024, 1, 3)), (3, date(2024, 1, 3)), (4, None)]
    )
    assert to_multiset(table.read().select("id", "day")) == expected

    table.sweep()
    assert to_multiset(spark.read.parquet(table.path).select("id", "day")) == expected


def test_invalid_line_rejects_entire_delivery_without_affecting_others(spark, tmp_path):
    # The truncated line is synthetic test data.
    deliveries = {
        1: [payload(1, after={"id": 1}), payload(2, after={}, db="elsewhere")],
        2: [payload(3, after={"id": 2}), '{"db": "sh', payload(4, after={})],
        3: [payload(5, after={"id": 1}), payload(6, after={"id": "x"})],
        4: [payload(7, after={"id": 4})],
    }
    table = DeliveryTable(spark, tmp_path, NOTES, [Source(2, "shop")])
    for batch_id, payloads in deliveries.items():
        table.write(lines(spark, payloads).withColumn("batch_id", lit(batch_id)))

    assert to_multiset(table.read().select("id", "batch_id")) == to_multiset(
        [(1, 1), (4, 4)]
    )
    assert to_multiset(table.failures()) == to_multiset(
        [(2, 2, 1, "not_json"), (3, 1, 1, "bad_value")]
    )


def test_aggregate_table_drops_fully_retracted_groups(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = AggregateTable(
        store, "totals", {"kind": "string"}, "rows", {"total": "amount"}
    )
    schema = "kind string, amount int, sign int"
    with store.commit():
        table.correct(spark.createDataFrame([("a", 5, 1), (None, None, 1)], schema))
        table.correct(spark.createDataFrame([("a", 5, -1), ("b", 5, 1)], schema))
    assert to_multiset(table.read()) == to_multiset([(None, 1, 0), ("b", 1, 5)])
