"""CTEs and SQL expressions shared by the DuckDB queries."""

NUMERIC_COLUMNS_SQL = "open_price, high_price, low_price, close_price, prev_close, volume, traded_value, trades"
BAR_COLUMNS = f"trade_date, symbol, company, {NUMERIC_COLUMNS_SQL}"
SYMBOL_DATE_WINDOW = "PARTITION BY symbol ORDER BY trade_date"
IS_FUND = """coalesce(regexp_matches(
    translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
    'BEES|ETF|GOLD|LIQUID|CASE|SILVER|LIQ'), false)"""
TURNOVER = "sum(round(traded_value * 100)) / 100"
FILE_DATE = (
    r"try_cast(regexp_extract(file_name, '^nse_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)"
)


def _round_to_cents_sql(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100 + 0.0"


def trailing_window_sql(num_bars: int) -> str:
    """Return a per-symbol window spec over the trailing ``num_bars`` bars."""
    return f"({SYMBOL_DATE_WINDOW} ROWS {num_bars - 1} PRECEDING)"


DAILY_RETURN = _round_to_cents_sql(
    "(close_price - prev_close) / nullif(prev_close, 0) * 100"
)

CLEAN_COLUMNS = f"""
    trade_date, symbol, company,
    {_round_to_cents_sql("open_price")} AS open_price,
    {_round_to_cents_sql("high_price")} AS high_price,
    {_round_to_cents_sql("low_price")} AS low_price,
    {_round_to_cents_sql("close_price")} AS close_price,
    {_round_to_cents_sql("prev_close")} AS prev_close,
    {DAILY_RETURN} AS daily_return_pct,
    {_round_to_cents_sql("high_price - low_price")} AS daily_range,
    {_round_to_cents_sql("(high_price - low_price) / nullif(open_price, 0) * 100")} AS range_pct,
    {_round_to_cents_sql("(nullif(open_price, 0) - prev_close) / nullif(prev_close, 0) * 100")} AS gap_pct,
    volume,
    {_round_to_cents_sql("traded_value")} AS traded_value,
    trades"""

BARS_CTE = f"""
usable AS (
    SELECT * FROM stock_bars
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
      AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
),
bars AS (
    SELECT *, {DAILY_RETURN} AS bar_return, close_price::DECIMAL(18, 2) AS exact_close,
           row_number() OVER ({SYMBOL_DATE_WINDOW}) AS bar_no
    FROM (
        SELECT * FROM usable
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
    )
)"""

SECTORS_CTE = """
sectors AS (
    SELECT stock AS symbol, min(sector) AS sector, min(market_cap) AS market_cap
    FROM stock_master WHERE stock IS NOT NULL GROUP BY stock
)"""

IS_LOADABLE = f"""
    trade_date = {FILE_DATE}
    AND file_name NOT IN (SELECT file_name FROM import_history)
    AND trade_date NOT IN (SELECT trade_date FROM stock_bars WHERE trade_date IS NOT NULL)"""
