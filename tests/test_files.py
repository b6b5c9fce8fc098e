"""Tests for reading raw price files and writing processed and exported files.

The malformed lines and headers are synthetic.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from closebook.plans import history
from closebook.plans.clean import clean_folder
from closebook.schema import BAR_COLUMNS, CLEAN_COLUMNS
from closebook.sources.clean_csv import CLEAN_HEADER, read_clean_csv
from closebook.sources.raw_folder import read_raw_folder, write_raw_days
from closebook.sources.tables import NoInputError
from tests.builders import HEADER, MONDAY, add_rows, make_bar, day, line
from tests.support import assert_same_rows, sorted_column_values, to_sorted_tuples


def write_files(folder, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def clean(spark, tmp_path, files: dict[str, str], **options):
    raw_dir = write_files(tmp_path / "raw", files)
    return clean_folder(
        spark, raw_dir, f"{tmp_path}/processed", f"{tmp_path}/rejects", **options
    )


def test_line_order_is_preserved_across_splits_and_file_arrivals(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [f"line {number}\rstill the same line" for number in range(60)]
    files = {
        "z [1] 50%+.csv": "\r\n".join(["head", *lines]),
        "a.csv": "top\nlast",
        "empty.csv": "",
    }
    folder = write_files(tmp_path / "raw", files)
    os.utime(f"{folder}/z [1] 50%+.csv", (0, 1))

    raw = read_raw_folder(spark, folder)
    headers = dict(raw.files.select("file_name", "header_line").collect())
    assert headers == {"z [1] 50%+.csv": "head", "a.csv": "top", "empty.csv": None}
    assert [row.line_text for row in raw.lines.orderBy("line_id").collect()] == [
        *lines,
        "last",
    ]


def test_large_daily_file_is_split_into_parts_with_headers(
    spark, many_partitions, tmp_path
):
    lines_df = spark.range(1, 26).select(
        F.lit("50% day.csv").alias("file_name"),
        F.lit("head").alias("header_line"),
        "id",
        F.col("id").cast("string").alias("line_text"),
    )
    write_raw_days(lines_df, ["id"], ["50% day.csv"], str(tmp_path), lines_per_part=2)
    parts = [
        part.read_text().splitlines() for part in sorted(tmp_path.glob("*/part-*"))
    ]
    assert all(part[0] == "head" and len(part) in (2, 3) for part in parts)
    assert [text for part in parts for text in part[1:]] == [
        str(n) for n in range(1, 26)
    ]
    rows = (
        read_raw_folder(spark, str(tmp_path))
        .lines.orderBy("line_id")
        .drop("line_id")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        ("50% day.csv", str(n)) for n in range(1, 26)
    ]


def test_all_csv_dialects_normalize_to_same_row(spark, tmp_path):
    files = {
        "current.csv": "TradDt,TckrSymb,SctySrs,FinInstrmNm,OpnPric,HghPric,LwPric,ClsPric,"
        "PrvsClsgPric,TtlTradgVol,TtlTrfVal,TtlNbOfTxsExctd\n"
        "2025-03-03,NA,EQ,NA,10,11,9,10.504,8,100,250000,5",
        "padded.csv": "SYMBOL, SERIES, DATE1, PREV_CLOSE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, "
        "CLOSE_PRICE, TTL_TRD_QNTY, TURNOVER_LACS, NO_OF_TRADES\n"
        "NA, BE, 03-Mar-2025, 8, 10, 11, 9, 10.504, 100, 2.50, 5",
        "short.csv": "\N{BYTE ORDER MARK}DATE1,SYMBOL,NAME OF COMPANY,OPEN,HIGH,LOW,CLOSE,"
        "PREVCLOSE,TOTTRDQTY,TTL_TRD_VAL,NO_OF_TRADES\r\n"
        '03-03-2025,NA,"NA",10,11,9,10.504,8,100.0,2.5E5,5\r\n',
    }
    row = (
        MONDAY,
        "NA",
        "NA",
        10.0,
        11.0,
        9.0,
        10.5,
        8.0,
        31.3,
        2.0,
        20.0,
        25.0,
        100,
        250000.0,
        5,
    )
    assert_same_rows(clean(spark, tmp_path, files).select(*CLEAN_COLUMNS), [row] * 3)

    unscaled_df = read_raw_folder(spark, f"{tmp_path}/raw").rows(scale_lakhs=False)
    assert sorted_column_values(unscaled_df, "traded_value") == [
        2.5,
        250000.0,
        250000.0,
    ]


def test_cleaning_skips_processed_files_and_quarantines_invalid_input(spark, tmp_path):
    lines = [
        line("LOW", MONDAY, 1),
        line("NONE", MONDAY, "-"),
        '"cut',
        line("HIGH", MONDAY, 9),
    ]
    files = {
        "day.csv": "\n".join([HEADER, *lines]),
        "narrow.csv": HEADER.replace("Open,", "").replace(",Trades", "") + "\nx",
        "day.csv.tmp": f"{HEADER}\n{line('TMP', MONDAY)}",
    }
    assert clean(spark, tmp_path, files).count() == 3

    (part_file,) = (tmp_path / "processed").glob("*/part-*")
    stored_table = pq.ParquetFile(part_file).read()
    assert stored_table.column_names == list(CLEAN_COLUMNS)
    assert stored_table["symbol"].to_pylist() == ["HIGH", "LOW", "NONE"]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects/files")
    reasons = to_sorted_tuples(rejected_df.select("file_name", "missing_columns"))
    assert reasons == [("narrow.csv", ["open_price", "trades"])]
    assert sorted_column_values(
        spark.read.parquet(f"{tmp_path}/rejects/lines"), "line_text"
    ) == ['"cut']

    updated_files = {
        name: f"{HEADER}\n{line('NEW', MONDAY)}" for name in ("day.csv", "narrow.csv")
    }
    assert sorted_column_values(clean(spark, tmp_path, updated_files), "file_name") == [
        "narrow.csv"
    ]
    assert spark.read.parquet(f"{tmp_path}/rejects/files").isEmpty()


def test_hidden_csv_files_are_cleaned_once(spark, tmp_path):
    files = dict.fromkeys(
        ["_late.csv", ".late.csv", "_SUCCESS"], f"{HEADER}\n{line('A', MONDAY)}"
    )
    assert sorted_column_values(clean(spark, tmp_path, files), "file_name") == [
        ".late.csv",
        "_late.csv",
    ]
    assert clean(spark, tmp_path, {}).isEmpty()


def test_clean_csv_maps_columns_by_name_and_reads_multiline_fields(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    company = 'ONE\r\n\n"TWO",\nTHREE'
    escaped = company.replace('"', '""')
    records = [f'2025-03-03 00:00:00,S{n},"{escaped}",1.00,2.00' for n in range(12)]
    files = {
        "a.csv": "\r\n".join(["Date,Symbol,Company,Open,Close", *records]),
        "b.csv": "Close,Extra,Open,Symbol,Date\n4.00,x,3.00,NA,2025-03-04\n",
        "notes.txt": "not prices",
    }
    df = read_clean_csv(spark, write_files(tmp_path / "csv", files))
    expected = [(f"S{n}", company, 1.0, 2.0) for n in range(12)] + [
        ("NA", None, 3.0, 4.0)
    ]
    assert_same_rows(
        df.select("symbol", "company", "open_price", "close_price"), expected
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("Date,Symbol,Close\n2025-03-03,A,dear", "Unreadable Close 'dear' in a.csv"),
        ('Date,Symbol\n2025-03-03,"A', "never closed"),
        ("Day,Symbol\n2025-03-03,A", "no Date"),
    ],
)
def test_malformed_clean_csv_raises(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_clean_csv(spark, write_files(tmp_path / "csv", {"a.csv": text}))


def test_legacy_file_names_are_standardized_unless_they_collide(spark, tmp_path):
    names = ["3_3_2025.csv", "4_3_2025.csv", "04_03_2025.csv", "5_3_2025.csv"]
    text = f"{HEADER}\n{line('A', MONDAY)}"
    clean(spark, tmp_path, {"nse_2025-03-05.csv": text})
    cleaned_df = clean(spark, tmp_path, dict.fromkeys(names, text), standard_names=True)
    assert set(sorted_column_values(cleaned_df, "file_name")) == {
        "nse_2025-03-03.csv",
        *names[1:],
    }
    assert clean(spark, tmp_path, {}, standard_names=True).isEmpty()


def test_csv_export_matches_returned_lines_and_round_trips(spark, tmp_path):
    names = [" PADDED ", 'A "B", C', "#HASH \\", "TWO\nLINES", "उद्योग", None]
    rows = [
        make_bar(f"S{n}", MONDAY, company=name, volume=n)
        for n, name in enumerate(names)
    ]
    rows.append(
        make_bar("BIG", MONDAY, traded_value=17731354825.0, volume=None)
        | {"trade_date": None}
    )
    output_dir = tmp_path / "csv"
    lines_df = history.export_csv(
        spark, add_rows(tmp_path, "stock_bars", rows), str(output_dir)
    )

    csv_lines = [row.csv_line for row in lines_df.orderBy("row_id").collect()]
    assert csv_lines[0].startswith(
        "2025-03-03 00:00:00,S0, PADDED ,10.00,11.00,9.00,10.00,10.00,0.00,"
    )
    assert csv_lines[-1].endswith(",0.00,,17731354825.00,5")
    (part_file,) = output_dir.glob("*/part-*")
    assert part_file.read_text() == "\n".join(
        [CLEAN_HEADER, *csv_lines[-2::-1], csv_lines[-1], ""]
    )

    columns = ["file_name", *BAR_COLUMNS]
    round_trip_df = read_clean_csv(spark, str(output_dir)).select(columns)
    assert_same_rows(round_trip_df, [[row[name] for name in columns] for row in rows])


def test_split_tables_are_bounded_found_by_prefix_and_fully_overwritten(
    spark, tmp_path
):
    rows_per_day = {0: 2, 1: 3, 2: 4, 3: 1}
    rows = [
        make_bar(f"S{n}", day(offset))
        for offset, size in rows_per_day.items()
        for n in range(size)
    ]
    source_path = add_rows(tmp_path, "stock_bars", rows)
    output_dir = str(tmp_path / "tables")

    def split_and_count(row_limit: int, prefix: str = "stock_table_") -> dict:
        history.split_into_tables(spark, source_path, output_dir, row_limit)
        counts_df = history.count_tables(spark, output_dir, prefix)
        return dict(counts_df.select("table_name", "row_count").collect())

    assert split_and_count(4) == {
        "stock_table_1": 5,
        "stock_table_2": 4,
        "stock_table_3": 1,
        None: 10,
    }
    assert split_and_count(100) == {"stock_table_1": 10, None: 10}
    assert split_and_count(100, prefix="other_") == {None: 0}


def test_missing_input_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(NoInputError, match="no rows"):
        history.assemble(
            spark, f"{tmp_path}/warehouse", add_rows(tmp_path, "processed_rows", [])
        )
    with pytest.raises(NoInputError, match="no clean files"):
        read_clean_csv(spark, f"{tmp_path}/csv")
    with pytest.raises(FileNotFoundError, match="no raw folder"):
        read_raw_folder(spark, f"{tmp_path}/raw")
