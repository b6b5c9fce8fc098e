"""DuckDB queries for technical indicators. Recursive indicators use a bar-by-bar recursive CTE."""

from closebook.queries.shared_sql import (
    BARS_CTE,
    SYMBOL_DATE_WINDOW,
    SECTORS_CTE,
    trailing_window_sql,
)

INDICATOR_COLUMNS = """close_price, lag_close, sma_9, sma_44, sma_200, ema_20, rsi_14,
    macd_line, macd_signal, macd_hist, atr_14, avg_volume_20, volume_ratio"""


def _rolling_close_sum_sql(period: int) -> str:
    return f"CASE WHEN bar_no >= {period} THEN sum(exact_close) OVER {trailing_window_sql(period)} END"


MOVING_AVERAGES_CTE = f"""{BARS_CTE},
moving AS (
    SELECT *, (sum_9 * 100)::BIGINT / 900 AS sma_9, (sum_44 * 100)::BIGINT / 4400 AS sma_44,
           (sum_200 * 100)::BIGINT / 20000 AS sma_200, volume_sum / 20 AS avg_volume_20,
           volume / nullif(volume_sum / 20, 0) AS volume_ratio,
           greatest(close_price - lag_close, 0) AS gain,
           greatest(lag_close - close_price, 0) AS loss,
           greatest(high_price - low_price, abs(high_price - lag_close), abs(low_price - lag_close))
               AS true_range
    FROM (
        SELECT *, lag(close_price) OVER ({SYMBOL_DATE_WINDOW}) AS lag_close,
               lag(trade_date) OVER ({SYMBOL_DATE_WINDOW}) AS lag_date,
               {_rolling_close_sum_sql(9)} AS sum_9, {_rolling_close_sum_sql(44)} AS sum_44, {_rolling_close_sum_sql(200)} AS sum_200,
               CASE WHEN count(volume) OVER {trailing_window_sql(20)} = 20
                    THEN sum(volume) OVER {trailing_window_sql(20)} END AS volume_sum
        FROM bars
    )
)"""

INDICATORS_CTE = f"""RECURSIVE {MOVING_AVERAGES_CTE},
steps AS (
    SELECT symbol, bar_no, close_price AS e12, close_price AS e26, close_price AS e20,
           0::DOUBLE AS signal, 0::DOUBLE AS g, 0::DOUBLE AS l, true_range / 14 AS atr
    FROM moving WHERE bar_no = 1
    UNION ALL
    SELECT m.symbol, m.bar_no,
           e12 + (close_price - e12) * 2 / 13 AS next_e12,
           e26 + (close_price - e26) * 2 / 27 AS next_e26,
           e20 + (close_price - e20) * 2 / 21,
           signal + (next_e12 - next_e26 - signal) * 2 / 10,
           if(m.bar_no <= 15, g, g * 13 / 14) + gain / 14,
           if(m.bar_no <= 15, l, l * 13 / 14) + loss / 14,
           if(m.bar_no <= 14, atr, atr * 13 / 14) + true_range / 14
    FROM steps s JOIN moving m ON m.symbol = s.symbol AND m.bar_no = s.bar_no + 1
),
indicators AS (
    SELECT moving.*,
           CASE WHEN bar_no >= 20 THEN e20 END AS ema_20,
           CASE WHEN bar_no >= 15 THEN if(g + l = 0, 50, 100 * g / (g + l)) END AS rsi_14,
           CASE WHEN bar_no >= 26 THEN e12 - e26 END AS macd_line,
           CASE WHEN bar_no >= 34 THEN signal END AS macd_signal,
           CASE WHEN bar_no >= 34 THEN e12 - e26 - signal END AS macd_hist,
           CASE WHEN bar_no >= 14 THEN atr END AS atr_14
    FROM moving JOIN steps USING (symbol, bar_no)
)"""


def _build_indicator_query(columns: str) -> str:
    return f"WITH {INDICATORS_CTE} SELECT symbol, trade_date, {columns} FROM indicators"


PREVIOUS_CLOSE = f"""
WITH {MOVING_AVERAGES_CTE}
SELECT symbol, trade_date, close_price, prev_close, lag_close, lag_date,
       prev_close <> lag_close AS closes_differ
FROM moving
"""

SIMPLE_MOVING_AVERAGES = f"""
WITH {MOVING_AVERAGES_CTE} SELECT symbol, trade_date, close_price, sma_9, sma_44, sma_200 FROM moving
"""

VOLUME_RATIO = f"""
WITH {MOVING_AVERAGES_CTE} SELECT symbol, trade_date, volume, avg_volume_20, volume_ratio FROM moving
"""

EMA_20 = _build_indicator_query("close_price, ema_20")
RSI_14 = _build_indicator_query("close_price, rsi_14")
MACD = _build_indicator_query("close_price, macd_line, macd_signal, macd_hist")
ATR_14 = _build_indicator_query("true_range, atr_14")
BUILD_INDICATOR_TABLE = _build_indicator_query(INDICATOR_COLUMNS)

REFRESH_INDICATORS = f"""{BUILD_INDICATOR_TABLE}
WHERE trade_date >= (
    SELECT min(trade_date) FROM bars
    WHERE bars.symbol = indicators.symbol AND loaded_at >= TIMESTAMPTZ '2025-09-30 00:00:00+00'
)
"""

ADJUSTED_CLOSES = f"""
WITH {MOVING_AVERAGES_CTE},
splits AS (
    SELECT symbol, trade_date, close_price,
           CASE WHEN prev_close > 0 AND lag_close > 0
                     AND prev_close / lag_close NOT BETWEEN 0.7::DOUBLE AND 1.5::DOUBLE
                THEN prev_close / lag_close END AS split_ratio
    FROM moving
)
SELECT *,
       coalesce(product(split_ratio) OVER (
           {SYMBOL_DATE_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjust_factor,
       close_price * adjust_factor AS adjusted_close
FROM splits
"""

YEAR_HIGH_LOW = f"""
WITH {BARS_CTE}
SELECT symbol, trade_date, close_price,
       max(high_price) OVER with_today AS year_high, min(low_price) OVER with_today AS year_low,
       coalesce(high_price > max(high_price) OVER earlier, false) AS new_high,
       coalesce(low_price < min(low_price) OVER earlier, false) AS new_low
FROM bars
WINDOW with_today AS ({SYMBOL_DATE_WINDOW} RANGE INTERVAL 364 DAYS PRECEDING),
       earlier AS ({SYMBOL_DATE_WINDOW} RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def _states(*period_pairs: tuple[int, int]) -> str:
    return " UNION ALL ".join(
        f"""SELECT *, {fast} AS fast_period, {slow} AS slow_period,
                   sma_{fast} AS fast_sma, sma_{slow} AS slow_sma,
                   sum_{fast} * {slow} > sum_{slow} * {fast} AS is_above,
                   lag(is_above) OVER ({SYMBOL_DATE_WINDOW}) AS was_above
            FROM moving""" for fast, slow in period_pairs
    )


SMA_CROSSOVERS = f"""
WITH {MOVING_AVERAGES_CTE}
SELECT symbol, trade_date, fast_period, slow_period, if(is_above, 'up', 'down') AS direction,
       close_price, fast_sma, slow_sma
FROM ({_states((9, 44), (44, 200))})
WHERE is_above <> was_above
"""

CROSSOVER_BACKTEST = f"""
WITH {MOVING_AVERAGES_CTE}
SELECT symbol, fast_period, slow_period, count(*) AS tested_bars,
       count(*) FILTER (was_above) AS held_bars,
       coalesce(100 * (product(1 + bar_return / 100) FILTER (was_above) - 1), 0)
           AS strategy_return_pct,
       100 * (product(1 + bar_return / 100) - 1) AS always_return_pct
FROM ({_states((9, 44), (9, 200), (44, 200))})
WHERE bar_return IS NOT NULL AND bar_no > slow_period
GROUP BY ALL
"""

INDICATOR_SCREEN = f"""
WITH {MOVING_AVERAGES_CTE}, {SECTORS_CTE}
SELECT symbol, trade_date, sector, close_price, sma_44, sma_200, volume, volume_ratio
FROM moving LEFT JOIN sectors USING (symbol)
WHERE volume_sum > 0 AND volume::HUGEINT * 10 >= volume_sum
  AND exact_close * 44 > sum_44 AND sum_44 * 200 > sum_200 * 44
"""

SCREEN_TRADE_LOG = f"""
WITH {INDICATORS_CTE},
adjusted AS (
    SELECT symbol, trade_date, bar_no, atr_14 * adjust_factor AS atr,
           open_price * adjust_factor AS o, high_price * adjust_factor AS h,
           low_price * adjust_factor AS l, adjusted_close AS c
    FROM indicators JOIN ({ADJUSTED_CLOSES}) USING (symbol, trade_date)
),
entries AS (
    SELECT s.symbol, s.trade_date AS signal_date, e.trade_date AS entry_date, e.o AS entry_price,
           e.o - 2 * s.atr AS stop_price, e.o + 3 * s.atr AS target_price, s.bar_no AS signal_no
    FROM adjusted s SEMI JOIN ({INDICATOR_SCREEN}) USING (symbol, trade_date)
    JOIN adjusted e ON e.symbol = s.symbol AND e.bar_no = s.bar_no + 1 AND e.o > 0
),
exits AS (
    SELECT symbol, signal_no, trade_date AS exit_date, (bar_no - signal_no)::INT AS bars_held,
           CASE WHEN l <= stop_price THEN 'stop' WHEN h >= target_price THEN 'target'
                WHEN bars_held = 20 THEN 'time' END AS reason,
           CASE reason WHEN 'stop' THEN if(o > 0 AND o < stop_price, o, stop_price)
                       WHEN 'target' THEN if(o > 0 AND o > target_price, o, target_price)
                       ELSE c END AS exit_price
    FROM entries JOIN adjusted USING (symbol)
    WHERE bars_held BETWEEN 1 AND 20 AND reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, signal_no ORDER BY bar_no) = 1
)
SELECT entries.* EXCLUDE (signal_no), coalesce(reason, 'open') AS exit_reason, exit_date,
       exit_price, bars_held, (exit_price / entry_price - 1) * 100 AS return_pct
FROM entries LEFT JOIN exits USING (symbol, signal_no)
"""
