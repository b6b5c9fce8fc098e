"""DuckDB queries for market and sector analytics."""

from closebook.queries.indicators_sql import MOVING_AVERAGES_CTE
from closebook.queries.shared_sql import BARS_CTE, IS_FUND, SECTORS_CTE, TURNOVER

TOP_BY_VOLUME = f"""
WITH {BARS_CTE}
SELECT trade_date,
       row_number() OVER (PARTITION BY trade_date ORDER BY volume DESC NULLS LAST, symbol)::INT
           AS volume_rank,
       symbol, company, volume, close_price
FROM bars QUALIFY volume_rank <= 250
"""

TOP_MOVERS = f"""
WITH {BARS_CTE}
SELECT trade_date, if(bar_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(bar_return) DESC, symbol)::INT
           AS mover_rank,
       symbol, close_price, volume, bar_return AS daily_return_pct
FROM bars WHERE bar_return <> 0 AND NOT {IS_FUND}
QUALIFY mover_rank <= 10
"""

MARKET_BREADTH = f"""
WITH {MOVING_AVERAGES_CTE}
SELECT trade_date, count(*) AS bar_count,
       count(*) FILTER (bar_return > 0) AS advancers,
       count(*) FILTER (bar_return < 0) AS decliners,
       count(*) FILTER (bar_return = 0) AS unchanged,
       sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line,
       count(sum_200) AS with_sma_200,
       count(*) FILTER (exact_close * 200 > sum_200) AS above_sma_200
FROM moving GROUP BY trade_date
"""

WEEKLY_MONTHLY_BARS = f"""
WITH {BARS_CTE}
SELECT symbol, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
       first(open_price ORDER BY trade_date) FILTER (open_price <> 0) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY trade_date) AS close_price, sum(volume)::BIGINT AS volume,
       {TURNOVER} AS traded_value, sum(trades)::BIGINT AS trades, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM bars)
GROUP BY 1, 2, 3
"""

SYMBOL_RISK = f"""
WITH {BARS_CTE},
returns AS (
    SELECT symbol, bar_return,
           avg(bar_return::DECIMAL(18, 2)) OVER (PARTITION BY trade_date) AS market
    FROM bars WHERE bar_return IS NOT NULL
)
SELECT symbol, count(*) AS return_count, avg(bar_return) AS mean_return,
       stddev_samp(bar_return) AS volatility,
       CASE WHEN min(market) < max(market) THEN regr_slope(bar_return, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(bar_return, market) END AS alpha
FROM returns GROUP BY symbol HAVING count(*) >= 60
"""

SECTOR_PERFORMANCE = f"""
WITH {BARS_CTE}, {SECTORS_CTE}
SELECT date_trunc('month', trade_date)::DATE AS month_start,
       CASE grouping(sector, market_cap) WHEN 0 THEN 'size' WHEN 1 THEN 'sector' ELSE 'market' END
           AS grain,
       sector, market_cap, count(*) AS bar_count, count(DISTINCT symbol) AS stock_count,
       {TURNOVER} AS traded_value, avg(bar_return) AS mean_return
FROM bars LEFT JOIN sectors USING (symbol)
GROUP BY month_start, ROLLUP (sector, market_cap)
"""

_RETURNS_CTE = f"""{BARS_CTE}, {SECTORS_CTE},
returns AS (
    SELECT symbol, sector, trade_date, bar_return AS r
    FROM bars LEFT JOIN sectors USING (symbol) WHERE bar_return IS NOT NULL
)"""
_HAS_VALID_CORRELATION = (
    "count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)"
)

CLOSEST_PEERS = f"""
WITH {_RETURNS_CTE},
pairs AS (
    SELECT a.symbol, b.symbol AS peer, sector, count(*) AS common_days,
           corr(a.r, b.r) AS correlation
    FROM returns a JOIN returns b USING (sector, trade_date)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL HAVING {_HAS_VALID_CORRELATION}
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer)::INT
           AS peer_rank,
       peer, sector, common_days, correlation
FROM pairs QUALIFY peer_rank <= 5
"""

INFER_MISSING_SECTORS = f"""
WITH {_RETURNS_CTE},
profiles AS (
    SELECT sector, trade_date, avg(r::DECIMAL(18, 2)) AS r
    FROM returns WHERE sector IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT symbol, b.sector AS suggested_sector, corr(a.r, b.r) AS correlation,
           count(*) AS common_days
    FROM returns a JOIN profiles b USING (trade_date)
    WHERE a.sector IS NULL
    GROUP BY ALL HAVING {_HAS_VALID_CORRELATION}
)
SELECT * FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY round(correlation, 12) DESC, suggested_sector) = 1
"""
