"""Column names and types shared by all jobs.

A *bar* is one symbol's prices and amounts for one trading day. Stored tables may contain multiple
rows for the same symbol and day; the row with the highest ``row_id`` is the latest.
"""

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "prev_close")
AMOUNT_COLUMNS = ("volume", "traded_value", "trades")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, *AMOUNT_COLUMNS)
METRIC_COLUMNS = ("daily_return_pct", "daily_range", "range_pct", "gap_pct")
IDENTIFIER_COLUMNS = ("trade_date", "symbol", "company")
BAR_COLUMNS = (*IDENTIFIER_COLUMNS, *NUMERIC_COLUMNS)
CLEAN_COLUMNS = (*IDENTIFIER_COLUMNS, *PRICE_COLUMNS, *METRIC_COLUMNS, *AMOUNT_COLUMNS)

# Name prefix for the numbered tables of a warehouse that is split by row count.
TABLE_PREFIX = "stock_table_"

COLUMN_TYPES = {
    "row_id": "bigint",
    "table_name": "string",
    "file_name": "string",
    "loaded_at": "timestamp",
    "trade_date": "date",
    "symbol": "string",
    "series": "string",
    "company": "string",
    **dict.fromkeys((*PRICE_COLUMNS, *METRIC_COLUMNS), "double"),
    "volume": "bigint",
    "traded_value": "double",
    "trades": "bigint",
}


def build_schema_ddl(*columns: str) -> str:
    """Return the DDL schema string for the given standard columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


TABLE_SCHEMAS = {
    "day_archives": (
        "archive_id bigint, archive_date date, segment_id bigint, fetched_at timestamp, "
        "zip_bytes binary"
    ),
    "raw_files": "file_name string, header_line string, arrived_at timestamp",
    "raw_lines": "line_id bigint, file_name string, line_text string",
    "processed_rows": build_schema_ddl("row_id", "file_name", *BAR_COLUMNS),
    "stock_bars": build_schema_ddl(
        "row_id", "table_name", "file_name", "loaded_at", *BAR_COLUMNS
    ),
    "import_history": "file_name string, file_date date, imported_at timestamp",
    "stock_master": "stock string, sector string, market_cap string",
    "stock_scores": (
        "score_id bigint, score_date date, stock string, score double, expected_return double, "
        "scored_at timestamp"
    ),
}
# Required columns for each table. All other columns are optional.
KEY_COLUMNS = {
    "day_archives": ("archive_id", "archive_date", "zip_bytes"),
    "processed_rows": ("row_id", "file_name", *BAR_KEY),
    "stock_bars": ("row_id", *BAR_KEY, "close_price"),
    "stock_master": ("stock",),
    "stock_scores": ("score_id", "score_date", "stock", "score"),
}
