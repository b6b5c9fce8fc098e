"""DuckDB query for the model features. Fitted models cannot be expressed in SQL."""

from closebook.queries.indicators_sql import INDICATORS_CTE
from closebook.queries.shared_sql import SYMBOL_DATE_WINDOW, CLEAN_COLUMNS

MODEL_FEATURES = f"""
WITH {INDICATORS_CTE},
labelled AS (
    SELECT {CLEAN_COLUMNS}, rsi_14, volume_ratio, sma_9, sma_44, sma_200, ema_20, macd_hist, atr_14,
           lead(trade_date) OVER ({SYMBOL_DATE_WINDOW}) AS label_date,
           lead(bar_return) OVER ({SYMBOL_DATE_WINDOW}) AS next_return
    FROM indicators
)
SELECT symbol, trade_date, daily_return_pct, range_pct, gap_pct, rsi_14, volume_ratio,
       sma_9 / close_price AS sma_9_rel, sma_44 / close_price AS sma_44_rel,
       sma_200 / close_price AS sma_200_rel, ema_20 / close_price AS ema_20_rel,
       macd_hist / close_price AS macd_hist_rel, atr_14 / close_price AS atr_14_rel,
       label_date, next_return
FROM labelled
WHERE close_price <> 0
  AND daily_return_pct + range_pct + gap_pct + volume_ratio + sma_200 IS NOT NULL
"""
