"""Tests for idempotency and crash recovery of warehouse loads and repairs."""

import pytest
from pyspark.sql import functions as F

from closebook.plans import repair
from closebook.sources import partitioned
from closebook.sources.partitioned import PartitionedTable, publish_table
from closebook.sources.warehouse import ProcessedFolder, Warehouse
from tests.builders import (
    make_bar,
    day,
    day_file_name,
    make_dataframe,
    make_price_files,
)
from tests.support import (
    SimulatedCrash,
    sorted_column_values,
    stopped_at,
    to_sorted_tuples,
)


@pytest.fixture
def stores(spark, tmp_path):
    """Return a factory that opens a seeded processed folder and warehouse, as a new run would."""

    def open_stores(processed_rows=(), loaded_rows=(), ledger_dates=()):
        ledger_entries = [
            {"file_name": day_file_name(d), "file_date": d} for d in ledger_dates
        ]
        return (
            ProcessedFolder(
                spark,
                f"{tmp_path}/processed",
                make_dataframe(spark, "processed_rows", list(processed_rows)),
            ),
            Warehouse(
                spark,
                f"{tmp_path}/warehouse",
                f"{tmp_path}/ledger",
                make_dataframe(spark, "stock_bars", list(loaded_rows)),
                make_dataframe(spark, "import_history", ledger_entries),
            ),
            f"{tmp_path}/rejects",
        )

    return open_stores


def test_resume_replaces_all_rows_of_interrupted_file_and_preserves_others(stores):
    partial_rows = [
        make_bar("HALF", date, file_name=day_file_name(day(0)))
        for date in (day(0), day(7), None)
    ]
    other_rows = [
        make_bar("FIX", day(0), file_name="fix.csv"),
        make_bar("ORPHAN", day(1)),
    ]
    processed, warehouse, rejects_dir = stores(
        [make_bar("A", day(0)), make_bar("B", day(0))], partial_rows + other_rows
    )
    with stopped_at(Warehouse, "record"):
        repair.resume_interrupted(processed, warehouse, rejects_dir)
    repair.resume_interrupted(processed, warehouse, rejects_dir)

    assert sorted_column_values(warehouse.table.read(), "symbol") == [
        "A",
        "B",
        "FIX",
        "ORPHAN",
    ]
    rerun_df = repair.resume_interrupted(processed, warehouse, rejects_dir)
    assert to_sorted_tuples(rerun_df) == [
        (day_file_name(day(1)), day(1), "no_source", 1, 1, 100)
    ]
    assert sorted_column_values(warehouse.ledger(), "file_date") == [day(0)]


def test_merge_reports_changes_and_is_idempotent(stores, tmp_path):
    def merge(*rows):
        processed, _, rejects_dir = stores(rows)
        merged_df = repair.merge_bars(processed, f"{tmp_path}/bars", rejects_dir)
        return to_sorted_tuples(
            merged_df.select("symbol", "volume", "change_kind", "changed_columns")
        )

    merge(make_bar("A", day(0)), make_bar("B", day(0)))
    updates = [
        make_bar("B", day(0), company=None, volume=7),
        make_bar("C", day(0)),
        make_bar(None, day(0)),
    ]
    assert merge(*updates) == [
        ("A", 100, "unchanged", None),
        ("B", 7, "updated", "company,volume"),
        ("C", 100, "inserted", None),
    ]
    assert [row[1:3] for row in merge(*updates)] == [
        (n, "unchanged") for n in (100, 7, 100)
    ]


def test_partition_is_recovered_after_crash_during_overwrite(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, part string", "part")
    table.overwrite(spark.range(3).withColumn("part", F.lit("a=b")))
    original_overwrite = partitioned.overwrite_partitions

    def crash_during_overwrite(df, location, *partition_args, **options):
        if location != table.location:
            return original_overwrite(df, location, *partition_args, **options)
        original_overwrite(df.limit(0), location, *partition_args, **options)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(partitioned, "overwrite_partitions", crash_during_overwrite)
        table.upsert(spark.range(2, 5).withColumn("part", F.lit("a=b")), ["id"])
    assert table.read().isEmpty()
    table.recover()
    assert sorted_column_values(table.read(), "id") == [0, 1, 2, 3, 4]


def test_insert_preserves_existing_files_and_is_idempotent(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, part string", "part")
    first_df, second_df = (
        spark.range(start, 6, 2).withColumn("part", F.lit("a")) for start in (0, 1)
    )
    table.insert(first_df, ["id"])
    existing_files = list(tmp_path.glob("part=a/part-*"))
    table.insert(second_df, ["id"])
    assert existing_files and all(path.exists() for path in existing_files)
    table.insert(second_df, ["id"])
    assert sorted_column_values(table.read(), "id") == [0, 1, 2, 3, 4, 5]


def test_publish_is_atomic_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    publish_table(spark.range(3), str(tmp_path), "numbers")
    failing_df = spark.range(8).where(
        F.assert_true(F.col("id") < 7, "stopped on purpose").isNull()
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(failing_df, str(tmp_path), "numbers")
    assert sorted_column_values(
        spark.read.parquet(f"{tmp_path}/table=numbers"), "id"
    ) == [0, 1, 2]
    assert publish_table(spark.range(0), str(tmp_path), "numbers").isEmpty()
    assert (tmp_path / "notes.txt").exists()
