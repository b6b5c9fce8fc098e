"""Check the ZIP archive jobs against a pure Python reference implementation."""

import csv
import io
import re
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from closebook.functions.headers import HEADER_ALIASES
from closebook.operators import archives
from closebook.plans.acquire import acquire_days, publish_snapshot
from closebook.queries import ingestion, streams
from closebook.sources.raw_folder import read_raw_folder
from tests.builders import (
    HEADER,
    MONDAY,
    NOON,
    add_rows,
    day,
    make_day_download,
    make_download,
    day_file_name,
    make_dataframe,
    line,
    table_rows,
    make_zip,
)
from tests.support import assert_same_rows, sorted_column_values, to_sorted_tuples


def read_member(content: bytes | None) -> list[dict] | None:
    """Return an archive's well-formed rows keyed by canonical column, or None if it is unusable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            header, *lines = re.split(
                r"\r?\n", archive.read(archive.namelist()[0]).decode()
            )
    except (zipfile.BadZipFile, IndexError):
        return None
    columns = [name.strip(" \t\N{BYTE ORDER MARK}") for name in header.split(",")]
    column_indices = {
        canonical: columns.index(matches[0])
        for canonical, aliases in HEADER_ALIASES.items()
        if (matches := [name for name in aliases if name in columns])
    }
    if not {"symbol", "volume", "close_price"} <= column_indices.keys():
        return None
    records = csv.reader(
        text for text in lines if text.strip() and text.count('"') % 2 == 0
    )
    padded = [
        fields + [""] * len(columns)
        for fields in records
        if len(fields) <= len(columns)
    ]
    return [
        {canonical: fields[index] for canonical, index in column_indices.items()}
        for fields in padded
    ]


def number(text: str) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r"\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*", text)
        else None
    )


def expected_price_lines(downloads: list[dict]) -> list[tuple]:
    """Return equity rows as (date, archive ID, symbol, volume, close), by date then descending volume."""
    latest_archives = {}
    for row in sorted(downloads, key=lambda row: row["archive_id"]):
        if (records := read_member(row["zip_bytes"])) is not None:
            latest_archives[row["archive_date"], row["segment_id"]] = (
                row["archive_id"],
                records,
            )
    equity_rows = []
    for (archive_date, _), (archive_id, records) in latest_archives.items():
        for record in records:
            is_fund = re.search(
                "(?ai)BEES|ETF|GOLD|LIQUID|CASE|SILVER|LIQ", record["symbol"]
            )
            if record.get("series", "EQ").strip(" \t") == "EQ" and not is_fund:
                volume, close = number(record["volume"]), number(record["close_price"])
                volume = None if volume is None or volume % 1 else int(volume)
                close = None if close is None else float(close)
                equity_rows.append(
                    (archive_date, archive_id, record["symbol"] or None, volume, close)
                )

    def sort_key(row: tuple) -> tuple:
        archive_date, _, symbol, volume, close = row
        return archive_date, *[
            (v is None, v) for v in (volume and -volume, symbol, close)
        ]

    return sorted(equity_rows, key=sort_key)


def filter_latest_weekday(rows: list[tuple]) -> list[tuple]:
    latest_weekday = max(row[0] for row in rows if row[0].weekday() < 5)
    return [row for row in rows if row[0] == latest_weekday]


@pytest.fixture(scope="module")
def expected(awkward_dir) -> list[tuple]:
    return expected_price_lines(table_rows(awkward_dir, "day_archives"))


@pytest.fixture(scope="module")
def acquired(spark, awkward_dir, tmp_path_factory):
    """Extract the generated archives and return the output directory and the job's result."""
    work_dir = tmp_path_factory.mktemp("acquired")
    archives_path = f"{awkward_dir}/day_archives.parquet"
    return work_dir, acquire_days(
        spark, archives_path, f"{work_dir}/raw", f"{work_dir}/rejects"
    )


def test_acquire_returns_latest_equity_rows_sorted_by_volume(acquired, expected):
    numbered_rows = [
        (day_file_name(archive_date), line_no, *row[2:])
        for archive_date, rows in groupby(expected, key=lambda row: row[0])
        for line_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(acquired[1], numbered_rows)


def test_raw_file_round_trip_preserves_row_order(spark, acquired, expected):
    raw_df = (
        read_raw_folder(spark, f"{acquired[0]}/raw")
        .rows()
        .orderBy("file_name", "line_id")
    )
    saved_rows = raw_df.select("file_name", "symbol", "volume", "close_price").collect()
    assert [tuple(row) for row in saved_rows] == [
        (day_file_name(row[0]), *row[2:]) for row in expected
    ]


def test_snapshot_contains_latest_weekday(spark, awkward_dir, expected):
    snapshot_df = ingestion.publish_latest_snapshot(spark, awkward_dir).drop(
        "status_text"
    )
    assert_same_rows(
        snapshot_df,
        [(n, *row[2:]) for n, row in enumerate(filter_latest_weekday(expected), 1)],
    )


def test_streaming_snapshot_contains_latest_weekday(spark, awkward_dir, expected):
    assert_same_rows(
        streams.stream_snapshot(spark, awkward_dir), filter_latest_weekday(expected)
    )


def test_audit_classifies_download_failures(spark):
    # The corrupt downloads are synthetic.
    valid_zip = make_zip(f'{HEADER}\r\n{line("A", MONDAY)}\r\n \r\n"open\n', "notes")
    corrupt_zip = valid_zip[:45] + bytes(8) + valid_zip[53:]
    cases = [
        (valid_zip, ("usable", 2, "member_9.csv", 2, False)),
        (make_zip(HEADER), ("usable", 1, "member_9.csv", 0, True)),
        (None, ("unreadable", None, None, None, False)),
        (b"<html>Not found</html>", ("unreadable", None, None, None, False)),
        (valid_zip[:-9], ("unreadable", None, None, None, False)),
        (corrupt_zip, ("unreadable", None, None, None, False)),
        (
            make_zip(HEADER.encode() + b"\n\xff"),
            ("unreadable", None, None, None, False),
        ),
        (make_zip(), ("no_member", 0, None, None, False)),
        (make_zip(""), ("missing_columns", 1, "member_9.csv", 0, False)),
        (
            make_zip("Symbol,Close\nA,1", HEADER),
            ("missing_columns", 2, "member_9.csv", 1, False),
        ),
    ]
    archives_df = make_dataframe(
        spark, "day_archives", [make_download(MONDAY, content) for content, _ in cases]
    )
    audit_rows = archives.audit_archives(archives_df).orderBy("archive_id").collect()
    assert [tuple(row)[2:] for row in audit_rows] == [
        expected_row for _, expected_row in cases
    ]


def test_audit_tolerates_corruption_at_any_byte_offset(spark):
    # Simulate corruption by overwriting each byte of a valid archive in turn.
    valid_zip = make_zip(f"{HEADER}\n{line('A', MONDAY)}")
    corrupt_downloads = [
        make_download(
            MONDAY, valid_zip[:offset] + bytes([value]) + valid_zip[offset + 1 :]
        )
        for offset in range(len(valid_zip))
        for value in (0, 1, 12, 14, 255)
    ]
    audit_df = archives.audit_archives(
        make_dataframe(spark, "day_archives", corrupt_downloads)
    )
    assert set(sorted_column_values(audit_df, "verdict")) == {
        "no_member",
        "unreadable",
        "usable",
    }
    assert set(
        sorted_column_values(audit_df.where("verdict = 'usable'"), "line_count")
    ) == {1}


def test_reads_all_rows_of_multi_block_member(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_CHARACTERS", 200)
    symbols = [f"S{i}" for i in range(100)]
    archives_df = make_dataframe(
        spark, "day_archives", [make_day_download(MONDAY, *symbols)]
    )
    inspected_df, blocks_df = archives.unpack_archives(archives_df)
    assert blocks_df.count() > 10
    result_df = (
        archives.read_archive_rows(blocks_df, inspected_df)
        .orderBy("line_id")
        .select("line_id", "symbol")
    )
    assert [tuple(row) for row in result_df.collect()] == list(enumerate(symbols, 2))


def read_saved_lines(raw_dir, archive_date: date) -> list[str]:
    (part_file,) = (raw_dir / f"file_name={day_file_name(archive_date)}").glob("part-*")
    return part_file.read_text().splitlines()


def test_acquire_preserves_source_columns_and_overwrites_only_updated_days(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    rejects_dir = tmp_path / "rejects"
    first_batch = [
        make_day_download(day(n), symbol)
        for n, symbol in enumerate(["OLD", "KEPT", "EMPTIED"])
    ]
    acquire_days(
        spark,
        add_rows(tmp_path / "first", "day_archives", first_batch),
        str(raw_dir),
        str(rejects_dir),
    )
    second_batch = [
        make_download(
            day(0),
            make_zip('SYMBOL,CLOSE,Volume,Note,Note\nA,1,5,"x,y",z\n"bad'),
            segment=1,
        ),
        make_download(
            day(0),
            make_zip("Symbol,SERIES,ClsPric,Volume\nB,EQ,2,9\nC,BE,3,9"),
            segment=2,
        ),
        make_download(day(0), None, segment=2),
        make_download(day(1), None),
        make_day_download(day(2), "GOLDETF"),
    ]
    acquire_days(
        spark,
        add_rows(tmp_path / "next", "day_archives", second_batch),
        str(raw_dir),
        str(rejects_dir),
    )

    assert read_saved_lines(raw_dir, day(1)) == [HEADER, line("KEPT", day(1))]
    assert read_saved_lines(raw_dir, day(2)) == []
    assert read_saved_lines(raw_dir, day(0)) == [
        "SYMBOL,CLOSE,Volume,Note,Note,Symbol,SERIES,ClsPric",
        "B,,9,,,B,EQ,2",
        'A,1,5,"x,y",z,,EQ,1',
    ]
    verdicts = sorted_column_values(
        spark.read.parquet(f"{rejects_dir}/archives"), "verdict"
    )
    reject_reasons = [text.split(":")[0] for text in verdicts]
    assert reject_reasons == ["incomplete_header"] * 2 + ["unreadable"] * 2
    assert sorted_column_values(
        spark.read.parquet(f"{rejects_dir}/archive_lines"), "line_text"
    ) == ['"bad']


def test_snapshot_looks_back_five_days_or_keeps_previous_snapshot(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for offset, symbols in {
        2: ["WED"],
        3: ["THU1", "THU2"],
        4: ["GOLDETF"],
        5: ["SAT"],
    }.items():
        content = make_day_download(day(offset), *symbols)["zip_bytes"]
        (landing_dir / f"prices_{day(offset):%Y%m%d}.csv.zip").write_bytes(content)

    def publish_and_collect(run_time: datetime) -> list[tuple]:
        snapshot_df = publish_snapshot(
            spark, str(landing_dir), str(tmp_path / "out"), run_time
        )
        return to_sorted_tuples(snapshot_df.select("symbol", "status_text"))

    status = "Data Date: 06-Mar-2025 | Last Update: 11-Mar 05:29 (IST)"
    monday_night = datetime(2025, 3, 10, 23, 59, tzinfo=UTC)
    assert publish_and_collect(monday_night) == [("THU1", status), ("THU2", status)]
    assert publish_and_collect(monday_night + timedelta(minutes=1)) == [
        ("THU1", status),
        ("THU2", status),
    ]
    assert [symbol for symbol, _ in publish_and_collect(NOON + timedelta(2))] == ["WED"]
