"""End-to-end CLI tests, from downloaded archives to the dashboard tables."""

import csv
from unittest import mock

import pytest

from closebook import cli, runtime
from tests.builders import add_rows, day, make_day_download, score
from tests.support import sorted_column_values


def test_pipeline_builds_reports_from_archives(spark, tmp_path):
    def run_cli(command: str, **options: str) -> None:
        flags = [f"--{name}={tmp_path}/{folder}" for name, folder in options.items()]
        cli.main([command, *flags, "--show=0"])

    def read_report(name: str, field: str) -> dict[str, str]:
        part_files = sorted((tmp_path / "reports" / f"table={name}").glob("part-*.csv"))
        rows = [
            row
            for path in part_files
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        return {row["stock"]: row[field] for row in rows}

    (tmp_path / "landed").mkdir()
    for offset in range(3):
        content = make_day_download(day(offset), "A", "B", "GOLDETF")["zip_bytes"]
        (tmp_path / "landed" / f"prices_{day(offset):%Y%m%d}.zip").write_bytes(content)
    add_rows(
        tmp_path, "stock_scores", [score("A", day(1), 50.0), score("B", day(2), 60.0)]
    )
    add_rows(tmp_path, "stock_master", [])

    run_cli("acquire", archive="landed", raw="raw", rejects="rejects")
    run_cli(
        "daily",
        raw="raw",
        processed="done",
        warehouse="bars",
        ledger="ledger",
        rejects="rejects",
    )
    run_cli("build-indicators", history="bars", indicator="indicators")
    tables = {"score": "stock_scores.parquet", "master": "stock_master.parquet"}
    run_cli("reports", history="bars", report="reports", **tables)

    indicators_df = spark.read.parquet(f"{tmp_path}/indicators")
    assert sorted_column_values(indicators_df, "lag_close") == [None] * 2 + [10.5] * 4
    assert read_report("daily_recommendations", "cmp") == {"B": "10.5"}
    assert read_report("yesterday_results", "outcome") == {"A": "Win"}
    (empty_report,) = (tmp_path / "reports" / "table=stock_sectors").glob("part-*.csv")
    assert empty_report.read_text() == "stock,sector,market_cap\n"


def test_runs_query_by_name(spark, data_dir, capsys):
    cli.main(["query", "--name=table_row_counts", f"--data-dir={data_dir}"])
    assert "stock_table_1" in capsys.readouterr().out
    with pytest.raises(ValueError, match="choose from .*table_row_counts"):
        cli.main(["query", "--name=nothing", f"--data-dir={data_dir}"])


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_work_folder(mock_spark, "job")
