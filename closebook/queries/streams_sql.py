"""DuckDB SQL for the expected results of the streaming jobs after all input is processed."""

from closebook.queries.indicators_sql import INDICATOR_COLUMNS, INDICATORS_CTE
from closebook.queries.ingestion_sql import PRICE_LINES_CTE
from closebook.queries.reports_sql import SETTLED_CTE
from closebook.queries.shared_sql import (
    BARS_CTE,
    CLEAN_COLUMNS,
    IS_LOADABLE,
    SECTORS_CTE,
    TURNOVER,
)

_LATEST_PER_SYMBOL = "QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"

STREAM_INGEST = f"""
WITH {PRICE_LINES_CTE}
SELECT line_id, file_name, {CLEAN_COLUMNS}
FROM price_lines WHERE complete AND NOT malformed AND {IS_LOADABLE}
"""

STREAM_LATEST_QUOTES = f"""
WITH {BARS_CTE}
SELECT symbol, trade_date, row_id, company, close_price, volume, bar_return AS daily_return_pct
FROM bars {_LATEST_PER_SYMBOL}
"""

STREAM_DAILY_TOTALS = f"""
WITH {BARS_CTE}, {SECTORS_CTE}
SELECT trade_date, sector, count(*) AS bar_count, sum(volume)::BIGINT AS volume,
       {TURNOVER} AS traded_value, count(*) FILTER (bar_return > 0) AS advancers,
       count(*) FILTER (bar_return < 0) AS decliners
FROM bars LEFT JOIN sectors USING (symbol) GROUP BY trade_date, sector
"""

STREAM_INDICATORS = f"""
WITH {INDICATORS_CTE}
SELECT symbol, trade_date, bar_no AS bar_count, {INDICATOR_COLUMNS} FROM indicators {_LATEST_PER_SYMBOL}
"""

STREAM_PREDICTION_OUTCOMES = f"""
WITH {SETTLED_CTE}
SELECT score_date, stock, score, expected_return AS predicted_return, actual_date, actual_return,
       outcome
FROM settled
"""
