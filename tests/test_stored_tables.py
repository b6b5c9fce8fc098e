"""Tests for the output that jobs write on initial runs and reruns."""

import pytest

from closebook.plans import history, reports
from closebook.runtime import frees_tables, materialize_as_table
from closebook.sources import filesystem
from closebook.sources.partitioned import published_location
from closebook.sources.tables import SchemaMismatchError
from tests.builders import add_rows, make_bar, day, score
from tests.support import sorted_column_values, to_sorted_tuples


def read_published_table(spark, output_dir, table_name: str):
    return spark.read.parquet(published_location(str(output_dir), table_name))


def test_compaction_retains_or_quarantines_every_row(spark, tmp_path):
    rows = [
        make_bar("A", day(0), 9.0),
        make_bar("A", day(0)),
        make_bar("A", day(0), low_price=None),
    ]
    superseded_id, retained_id, unusable_id = (row["row_id"] for row in rows)
    output_dir = tmp_path / "out"
    compacted = history.compact(
        spark, add_rows(tmp_path, "stock_bars", rows), str(output_dir)
    )

    assert to_sorted_tuples(
        compacted.select("row_id", "copy_count", "version_count")
    ) == [(retained_id, 2, 2)]
    quarantined = read_published_table(spark, output_dir, "set_aside").select(
        "row_id", "reason"
    )
    assert to_sorted_tuples(quarantined) == [
        (superseded_id, "superseded"),
        (unusable_id, "unusable"),
    ]

    history.compact(
        spark, add_rows(tmp_path / "sound", "stock_bars", rows[:1]), str(output_dir)
    )
    assert read_published_table(spark, output_dir, "set_aside").isEmpty()


def test_quality_check_writes_violation_count_per_rule(spark, tmp_path):
    rows = [
        make_bar("A", day(0), volume=-1),
        make_bar("B", day(0), trades=-1),
        make_bar(None, day(0)),
    ]
    history.check_quality(
        spark, add_rows(tmp_path, "stock_bars", rows), f"{tmp_path}/out"
    )
    counts = read_published_table(spark, tmp_path / "out", "rule_counts")
    assert to_sorted_tuples(counts) == [("missing_key", 1), ("negative_amount", 2)]


def test_recommendations_overwrite_only_dates_in_batch(spark, tmp_path):
    prices_path = add_rows(tmp_path, "stock_bars", [make_bar("A", day(0))])
    output_dir = f"{tmp_path}/out"
    batches = {
        "first": [score("OLD", day(0), 1.0), score("KEPT", day(1), 1.0)],
        "second": [score("NEW", day(0), 1.0)],
    }
    for name, scores in batches.items():
        scores_path = add_rows(tmp_path / name, "stock_scores", scores)
        reports.store_recommendations(spark, scores_path, prices_path, output_dir)
    assert sorted_column_values(spark.read.parquet(output_dir), "stock") == [
        "KEPT",
        "NEW",
    ]


def test_rerun_updates_pending_outcomes_without_duplicating_picks(spark, tmp_path):
    scores_path = add_rows(tmp_path, "stock_scores", [score("A", day(0), 1.0)])

    def run_with_new_bar(row: dict) -> list:
        prices_path = add_rows(tmp_path, "stock_bars", [row])
        reports.store_prediction_history(
            spark, scores_path, prices_path, f"{tmp_path}/out"
        )
        return sorted_column_values(
            read_published_table(spark, tmp_path / "out", "prediction_history"),
            "outcome",
        )

    assert run_with_new_bar(make_bar("A", day(0))) == [None]
    assert run_with_new_bar(make_bar("A", day(3), 11.0)) == ["Win"]


def test_schema_mismatch_raises_before_any_report_is_written(spark, tmp_path):
    prices = add_rows(tmp_path, "stock_bars", [make_bar("A", day(0))])
    scores = add_rows(tmp_path, "stock_scores", [score("A", day(0), 1.0)])
    master = add_rows(tmp_path, "stock_master", [])
    for input_paths in [
        (prices, prices, master),
        (scores, scores, master),
        (scores, prices, prices),
    ]:
        with pytest.raises(SchemaMismatchError, match="lacks"):
            reports.publish_reports(spark, *input_paths, f"{tmp_path}/reports")
    assert not (tmp_path / "reports").exists()


def test_frees_tables_deletes_intermediates_but_keeps_input_and_result(spark):
    input_table = materialize_as_table(spark.range(3))
    created_tables = []

    @frees_tables
    def materialize_twice():
        created_tables.append(materialize_as_table(input_table))
        created_tables.append(materialize_as_table(created_tables[0]))
        return created_tables[1]

    assert sorted_column_values(materialize_twice(), "id") == [0, 1, 2]
    table_exists = [
        filesystem.exists(spark, table.inputFiles()[0])
        for table in (input_table, *created_tables)
    ]
    assert table_exists == [True, False, True]


def test_read_latest_marker_returns_most_recent_write(spark, tmp_path):
    assert filesystem.read_latest_marker(spark, str(tmp_path)) is None
    for version in range(10):
        filesystem.write_marker(spark, str(tmp_path), str(version))
        assert filesystem.read_latest_marker(spark, str(tmp_path)) == str(version)
