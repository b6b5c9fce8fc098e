"""Check that full-history jobs avoid unnecessary shuffles and writes."""

import os
from contextlib import suppress
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from closebook.operators.bars import (
    deduplicate_bars_by_symbol,
    deduplicate_bars,
    with_clean_values,
)
from closebook.plans import models
from closebook.schema import BAR_COLUMNS, CLEAN_COLUMNS
from closebook.sources import filesystem, partitioned
from closebook.sources.clean_csv import read_clean_csv, write_clean_csv
from tests.builders import (
    add_rows,
    make_bar,
    day,
    make_dataframe,
    make_random_walk_bars,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    sorted_column_values,
    get_physical_plan,
)


def market(num_symbols: int, days: int) -> list[dict]:
    return [
        row
        for n in range(num_symbols)
        for row in make_random_walk_bars(f"S{n}", map(day, range(-days, 0)), n)
    ]


def get_file_sizes(folder: str) -> dict[Path, int]:
    """Return file sizes by path, skipping missing files as Spark may delete old checkpoints mid-listing."""
    sizes = {}
    for parent, _, names in os.walk(urlparse(folder).path):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[Path(parent, name)] = Path(parent, name).stat().st_size
    return sizes


def spy_on(target: object, attribute: str):
    return mock.patch.object(target, attribute, wraps=getattr(target, attribute))


def count_main_path_shuffles(df) -> int:
    """Count the shuffles between the physical plan's first scan and its output."""
    return get_physical_plan(df).partition("Scan")[0].count("- Exchange")


def test_clean_csv_round_trips_with_reordered_columns(spark, tmp_path):
    # Synthetic strings that exercise CSV edge cases.
    names = [
        " PAD\t",
        'A "B", C',
        '"',
        "#\\",
        "A\nB",
        "A\r\nB",
        "A\r",
        "A\0B",
        "NA",
        "उद्योग",
    ]
    rows = [make_bar(name, day(0), company=name) for name in [*names, None]]
    clean_df = with_clean_values(make_dataframe(spark, "stock_bars", rows))
    write_clean_csv(clean_df, str(tmp_path), CLEAN_COLUMNS[::-1])
    assert next(tmp_path.glob("*/part-*")).read_text().startswith("Trades,TradedValue,")
    actual_df = read_clean_csv(spark, str(tmp_path)).select(*BAR_COLUMNS)
    assert_same_rows(actual_df, [[row[name] for name in BAR_COLUMNS] for row in rows])


@pytest.mark.parametrize("crowded_rows", [0, 10, 1000])
def test_deduplicate_by_symbol_returns_latest_bars(spark, crowded_rows):
    rows = [make_bar("CROWD", day(n % 3), 10.0 + n) for n in range(30)] + market(
        2, 4
    ) * 2
    rows += [
        make_bar("S0", day(-1), 7.0),
        make_bar("S1", day(-1), low_price=None),
        make_bar(None, day(0)),
    ]
    bars_df = make_dataframe(spark, "stock_bars", rows)
    expected_df = deduplicate_bars(bars_df)
    assert_same_rows(
        deduplicate_bars_by_symbol(bars_df, crowded_rows).select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize(
    "step, calls", [("write_marker", 1), ("move_files", 1), ("write_marker", 2)]
)
def test_recovery_completes_rewrite_interrupted_at_any_step(
    spark, tmp_path, step, calls
):
    table = partitioned.PartitionedTable(
        spark, str(tmp_path), "id bigint, part string", "part"
    )
    partition_col = F.concat(F.lit("a=[b]*"), F.col("id") % 2)
    table.overwrite(spark.range(10).withColumn("part", partition_col))
    new_df = spark.range(5, 25, numPartitions=4).withColumn("part", partition_col)
    with spy_on(filesystem, step) as spy, pytest.raises(SimulatedCrash):
        spy.side_effect = [mock.DEFAULT] * calls + [SimulatedCrash]
        table.rewrite(table.stored_partitions(), new_df, task_order=["id"])
    table.recover()
    assert sorted_column_values(table.read(), "id") == list(range(5, 25))


def test_training_shuffles_once_and_materializes_only_training_rows(spark, tmp_path):
    history_path = add_rows(tmp_path, "stock_bars", market(2, 240))
    with spy_on(models, "materialize_as_table") as spy:
        models.train_model(spark, history_path, f"{tmp_path}/model", day(-11))
    (training_df,) = spy.call_args.args
    assert (training_df.count(), count_main_path_shuffles(training_df)) == (60, 1)
