"""Tests for column expressions against worked examples and the Python standard library."""

import csv
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.functions import fields
from closebook.functions.dates import freshness_status
from closebook.functions.file_names import file_date, standard_name
from closebook.functions.headers import (
    resolve_header_layout,
    header_names,
    missing_columns,
)
from closebook.functions.metrics import bar_metrics, round_to_cents
from closebook.functions.universe import fund_keyword, is_equity_series, is_fund
from tests.builders import MONDAY, make_bar, make_dataframe

NUMERIC_PATTERN = r"[+-]?[019]{1,20}(\.[05]{1,4})?([eE][+-]?[0-2]{1,2})?"

few_examples = hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, inputs, data_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(inputs, data_type)}))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, examples: dict) -> None:
    assert dict(zip(examples, evaluate(spark, column_fn, list(examples)))) == examples


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


@few_examples
@given(
    st.lists(
        st.lists(st.text('a," \\', max_size=5), min_size=1, max_size=5), min_size=40
    )
)
def test_quoted_fields_round_trip(spark, records):
    def to_csv_line(values):
        return F.array_join(F.transform(values, fields.quote_field), ",")

    lines = evaluate(spark, to_csv_line, records, pa.list_(pa.string()))
    assert evaluate(spark, fields.split_fields, lines) == records
    assert [record or [""] for record in csv.reader(lines)] == records


def test_quotes_are_literal_unless_they_enclose_the_field(spark):
    assert_maps(
        spark, fields.split_fields, {'a, "1,2",b""c': ["a", ' "1', '2"', 'b""c']}
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert evaluate(spark, fields.split_fields, ['"' + 'a"",' * 50_000 + '",z']) == [
        ['a",' * 50_000, "z"]
    ]


def test_parse_number(spark, either_ansi_mode):
    valid = {" 12.50\t": 12.5, "-3": -3.0, "+1.5E3": 1500.0, "1e-999": 0.0}
    invalid = [
        "",
        "-",
        "NaN",
        "Infinity",
        "1,204.50",
        "1e999",
        "9" * 400,
        ".5",
        "5.",
        "1f",
        "٣",
    ]
    assert_maps(spark, fields.parse_number, valid | dict.fromkeys([*invalid, None]))


def test_parse_whole_number(spark, either_ansi_mode):
    valid = {
        "1200.0": 1200,
        "1200e-2": 12,
        "0e999": 0,
        "-9223372036854775808": -(2**63),
        "9.223372036854775807e18": 2**63 - 1,
    }
    invalid = [
        "1.5",
        "1201e-2",
        "1." + "0" * 50 + "1",
        "1e-999999999",
        "1e19",
        "1e9999999999",
    ]
    assert_maps(spark, fields.parse_whole_number, valid | dict.fromkeys(invalid))


@few_examples
@given(
    st.lists(st.from_regex(NUMERIC_PATTERN, fullmatch=True), min_size=100, max_size=200)
)
def test_parse_whole_number_matches_exact_decimal_arithmetic(spark, texts):
    def parse_int64(text: str) -> int | None:
        value = Decimal(text)
        return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None

    assert evaluate(spark, fields.parse_whole_number, texts) == list(
        map(parse_int64, texts)
    )


def test_dates_are_day_first_unless_they_start_with_the_year(spark, either_ansi_mode):
    valid = [
        "2026-07-08",
        "2026-7-8 0:00:00",
        "08-07-2026 00:00",
        "8/7/2026",
        " 08-JUL-2026",
    ]
    invalid = [
        "31-02-2026",
        "junk",
        "08-07-26",
        "0000-01-01",
        "2026-07-08T00:00",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, date(2026, 7, 8)) | dict.fromkeys(invalid)
    assert_maps(spark, fields.parse_date, expected)


def test_header_layout_prefers_first_alias_and_leftmost_duplicate(spark):
    header = "\N{BYTE ORDER MARK}CLOSE, ClsPric ,ClsPric,close,TURNOVER_LACS"
    (layout,) = evaluate(
        spark, lambda line: resolve_header_layout(header_names(line)), [header]
    )
    assert (layout.close_price, layout.traded_value, layout.symbol) == (2, 5, None)
    assert (layout.width, layout.in_lakhs) == (5, True)


def test_all_missing_columns_are_reported(spark):
    header = "Date,Symbol,High,Low,Close,PrevClose,Volume,TradedValue"
    missing = evaluate(
        spark,
        lambda h: missing_columns(resolve_header_layout(header_names(h))),
        [header],
    )
    assert missing == [["open_price", "trades"]]


def test_rounding_matches_numpy_and_normalizes_negative_zero(spark):
    values = [1.015, 0.125, 0.545, -0.001, *(np.arange(-2000, 2000) / 1000)]
    rounded = evaluate(spark, round_to_cents, values, pa.float64())
    assert rounded[:4] == [1.01, 0.12, 0.55, 0.0]
    assert math.copysign(1, rounded[3]) == 1
    assert rounded == np.round(values, 2).tolist()


@pytest.mark.parametrize(
    ("prices", "metrics"),
    [
        ((20.1, 20.45, 19.8, 19.93, 20.2), (-1.34, 0.65, 3.23, -0.5)),
        ((0.0, 11.0, 9.0, 10.0, 8.0), (25.0, 2.0, None, None)),
        ((10.0, 11.0, 9.0, 10.0, 0.0), (None, 2.0, 20.0, None)),
        ((10.0, 11.0, 0.0, 0.0, 8.0), (-100.0, 11.0, 110.0, 25.0)),
        ((10.0, None, 9.0, 10.0, 10.0), (0.0, None, None, 0.0)),
    ],
)
def test_bar_metrics(spark, prices, metrics):
    columns = ("open_price", "high_price", "low_price", "close_price", "prev_close")
    df = make_dataframe(
        spark, "stock_bars", [make_bar("A", MONDAY, **dict(zip(columns, prices)))]
    )
    assert tuple(df.select(*bar_metrics().values()).first()) == metrics


def test_series_and_fund_filters(spark):
    series = {"EQ": True, " EQ\t": True, "eq": False, "BE": False, None: False}
    assert_maps(spark, is_equity_series, series)
    symbols = {
        "ABC": None,
        None: None,
        "XBEES": "BEES",
        "goldco": "GOLD",
        "LIQUIDCASE": "LIQUID",
    }
    assert_maps(spark, fund_keyword, symbols)


def test_fund_keywords_are_configurable_and_matched_literally(spark):
    assert_maps(
        spark, lambda s: is_fund(s, ["A.B"]), {"a.b": True, "AXB": False, "GOLD": False}
    )
    assert_maps(spark, lambda s: is_fund(s, []), {"GOLD": False})


def test_file_name_standardization_and_date_parsing(spark):
    renamed = {
        "8_7_2026.csv": "nse_2026-07-08.csv",
        "123_7_26.csv": "nse_26-07-123.csv",
    }
    unchanged = [
        "nse_2026-07-08.csv",
        "nse_7_2026.csv",
        "8_7_2026.CSV",
        "8_7_2026_1.csv",
    ]
    assert_maps(spark, standard_name, renamed | {name: name for name in unchanged})
    invalid = [
        "nse_2026-02-30.csv",
        "nse_2026-7-8.csv",
        "nse_2026-07-08.csv\n",
        "x.csv",
    ]
    assert_maps(
        spark,
        file_date,
        {"nse_2026-07-08.csv": date(2026, 7, 8)} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_freshness_status_uses_ist_regardless_of_session_time_zone(
    spark, settings, zone
):
    settings({"spark.sql.session.timeZone": zone})
    status = freshness_status(
        date(2025, 3, 7), datetime(2025, 3, 8, 20, 35, 59, tzinfo=UTC)
    )
    text = spark.range(1).select(status).first()[0]
    assert text == "Data Date: 07-Mar-2025 | Last Update: 09-Mar 02:05 (IST)"
