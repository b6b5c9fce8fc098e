"""Tests that streams reach the same final state regardless of input order, batching or restarts."""

import os
import random
from datetime import date

import pytest
from closebook.operators.price_files import PriceFiles
from closebook.queries import streams_sql
from closebook.schema import CLEAN_COLUMNS, TABLE_SCHEMAS
from closebook.sources.partitioned import PartitionedTable
from closebook.sources.tables import read_table, read_stream_with_schema
from closebook.sources.warehouse import Warehouse
from closebook.streaming.ingest import ingest_lines
from tests.builders import (
    HEADER,
    add_rows,
    make_bar,
    day,
    day_file_name,
    line,
    make_raw_tables,
    score,
    make_random_walk_bars,
)
from tests.support import assert_matches_sql, sorted_column_values, stopped_at


@pytest.fixture
def market(tmp_path):
    """Return a data directory of empty tables for tests to populate."""
    for name in TABLE_SCHEMAS:
        add_rows(tmp_path, name, [])
    return tmp_path


def make_input_batches() -> list[dict[str, list[dict]]]:
    """Build three batches with one symbol's bars in order and all other bars and scores shuffled."""
    ordered_bars = make_random_walk_bars("STEADY", map(day, range(-200, 40)), seed=1)
    unordered_bars = make_random_walk_bars(
        "STRAY", map(day, range(40)), seed=2
    ) + make_random_walk_bars("STRAY", map(day, range(30, 40)), 3)
    unordered_bars += [
        make_bar("ONCE", day(5)),
        make_bar("STRAY", day(50), low_price=None),
        make_bar(None, day(1)),
    ]
    scores = [
        score(stock, day(offset), value)
        for stock in ("STEADY", "STRAY", "ONCE", "UNKNOWN")
        for offset in range(0, 45, 4)
        for value in (10.0, 20.0, None)
    ]
    scores += scores[::4]
    random.Random(4).shuffle(unordered_bars)
    random.Random(5).shuffle(scores)
    ordered_batches = [ordered_bars[:10], ordered_bars[10:225], ordered_bars[225:]]
    return [
        {
            "stock_bars": bars + unordered_bars[index::3],
            "stock_scores": scores[index::3],
        }
        for index, bars in enumerate(ordered_batches)
    ]


def test_file_split_across_runs_is_fully_ingested_exactly_once(spark, market):
    # The truncated line and the incomplete header are synthetic test data.
    files = {
        day_file_name(day(0)): [
            HEADER,
            *[line("A", day(0))] * 3,
            line("MISDATED", day(1)),
            '"cut',
        ],
        day_file_name(day(1)): [HEADER, line("LOADED", day(1)), line("LOADED", day(1))],
        day_file_name(day(2)): ["Date,Symbol", line("NARROW", day(2))],
        "latest.csv": [HEADER, line("UNDATED", day(3))],
    }
    tables = make_raw_tables(files)
    add_rows(market, "raw_files", tables["raw_files"])
    add_rows(market, "stock_bars", [make_bar("THERE", day(1))])
    existing_bars = read_table(spark, str(market), "stock_bars")
    warehouse = Warehouse(
        spark, f"{market}/warehouse", f"{market}/ledger", existing_bars
    )

    def run_ingestion():
        lines = read_stream_with_schema(
            spark, f"{market}/raw_lines.parquet", "raw_lines"
        )
        price_files = PriceFiles(read_table(spark, str(market), "raw_files"), lines)
        return ingest_lines(
            price_files, warehouse, f"{market}/rejects", f"{market}/state"
        )

    add_rows(market, "raw_lines", tables["raw_lines"][1::2])
    with stopped_at(Warehouse, "record"):
        run_ingestion()
    add_rows(market, "raw_lines", tables["raw_lines"][::2])
    loaded = run_ingestion().withColumnRenamed("row_id", "line_id")

    result = loaded.select("line_id", "file_name", *CLEAN_COLUMNS)
    assert_matches_sql(result, str(market), streams_sql.STREAM_INGEST)
    assert (result.count(), sorted_column_values(warehouse.ledger(), "file_date")) == (
        3,
        [day(0)],
    )
    rejected_files = spark.read.parquet(f"{market}/rejects/streamed_files")
    assert set(sorted_column_values(rejected_files, "outcome")) == {
        "bad_header",
        "bad_name",
        "date_loaded",
    }
    assert sorted_column_values(
        spark.read.parquet(f"{market}/rejects/streamed_lines"), "line_text"
    ) == ['"cut']
