"""DuckDB SQL for the recommendation and scorecard queries."""

from closebook.queries.shared_sql import BARS_CTE, SECTORS_CTE

SETTLED_CTE = f"""{BARS_CTE},
scores AS (
    SELECT *,
           row_number() OVER (PARTITION BY score_date ORDER BY score DESC, stock)::INT AS pick_rank
    FROM (
        SELECT score_date, stock, score, expected_return FROM stock_scores
        WHERE score_date IS NOT NULL AND stock IS NOT NULL AND score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY score_date, stock ORDER BY score_id DESC) = 1
    )
),
settled AS (
    SELECT scores.*, trade_date AS actual_date, bar_return AS actual_return, bar_no AS next_bar_no,
           CASE WHEN bar_return > 0 THEN 'Win' WHEN bar_return <= 0 THEN 'Loss' END AS outcome
    FROM scores ASOF LEFT JOIN bars ON symbol = stock AND score_date < trade_date
),
picks AS (SELECT * FROM settled WHERE pick_rank <= 10),
decided AS (SELECT * FROM picks WHERE actual_return IS NOT NULL)"""

DAILY_RECOMMENDATIONS = f"""
WITH {SETTLED_CTE}
SELECT score_date, pick_rank, stock, trade_date AS price_date, close_price AS cmp, volume,
       bar_return AS return_pct, score, expected_return
FROM scores ASOF LEFT JOIN bars ON symbol = stock AND score_date >= trade_date
"""

PREDICTION_HISTORY = f"""
WITH {SETTLED_CTE}
SELECT score_date, pick_rank, stock, score, expected_return AS predicted_return, actual_date,
       actual_return, outcome
FROM picks
"""

YESTERDAY_RESULTS = f"""
WITH {SETTLED_CTE}
SELECT score_date, stock, score AS yesterday_score, expected_return AS predicted_return,
       actual_return, outcome
FROM picks
WHERE score_date = (
    SELECT max(score_date) FROM picks WHERE score_date < (SELECT max(trade_date) FROM bars)
)
"""


def _scorecard_metrics_sql(over_clause: str = "") -> str:
    return f"""
    avg(if((expected_return > 0) = (actual_return > 0), 100, 0)) {over_clause} AS accuracy,
    avg(if(actual_return > 0, 100, 0)) {over_clause} AS win_rate,
    avg(actual_return) FILTER (actual_return > 0) {over_clause} AS average_return,
    avg(actual_return) FILTER (actual_return <= 0) {over_clause} AS average_loss,
    count(*) {over_clause} AS total_predictions,
    count(*) FILTER (actual_return > 0) {over_clause} AS successful_predictions"""


SCORECARD_DAILY = f"""
WITH {SETTLED_CTE}
SELECT DISTINCT ON (score_date) score_date, {_scorecard_metrics_sql("OVER (ORDER BY score_date)")} FROM decided
"""

SCORECARD_SUMMARY = f"""
WITH {SETTLED_CTE}
SELECT unnest(['Accuracy', 'Win Rate', 'Average Return', 'Average Loss', 'Total Predictions',
               'Successful Predictions']) AS metric,
       unnest([accuracy, win_rate, average_return, average_loss, total_predictions,
               successful_predictions]) AS metric_value
FROM (SELECT {_scorecard_metrics_sql()} FROM decided)
"""

SCORECARD_BY_SECTOR = f"""
WITH {SETTLED_CTE}, {SECTORS_CTE}
SELECT sector, count(*) AS pick_count, count(actual_return) AS total_predictions,
       count(*) FILTER (actual_return > 0) AS successful_predictions,
       100 * successful_predictions / nullif(total_predictions, 0) AS win_rate,
       avg(actual_return) AS mean_return
FROM picks LEFT JOIN sectors ON symbol = stock
GROUP BY sector
"""

SCORE_CALIBRATION = f"""
WITH {SETTLED_CTE}
SELECT least(greatest(floor(score / 10) * 10, 0), 90)::INT AS score_band, count(*) AS score_count,
       avg(if(actual_return > 0, 100, 0)) AS win_rate,
       avg(expected_return) AS mean_expected, avg(actual_return) AS mean_actual,
       avg(abs(expected_return - actual_return)) AS mean_abs_error,
       sqrt(avg((expected_return - actual_return) ** 2)) AS rms_error
FROM settled WHERE expected_return IS NOT NULL AND actual_return IS NOT NULL
GROUP BY score_band
"""


def _average_rank_sql(column: str) -> str:
    return f"""rank() OVER (PARTITION BY score_date ORDER BY {column})
        + (count(*) OVER (PARTITION BY score_date, {column}) - 1) / 2"""


SCORE_RANK_CORRELATION = f"""
WITH {SETTLED_CTE},
ranked AS (
    SELECT score_date, {_average_rank_sql("score")} AS x, {_average_rank_sql("actual_return")} AS y
    FROM settled WHERE actual_return IS NOT NULL
)
SELECT score_date, count(*) AS stock_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranked GROUP BY score_date
"""

BACKTEST_RETURNS = f"""
WITH {SETTLED_CTE}
SELECT score_date, count(*) AS pick_count, avg(actual_return) AS return_pct,
       100 * (product(1 + return_pct / 100) OVER (ORDER BY score_date) - 1) AS cum_return_pct
FROM decided GROUP BY score_date
"""

BACKTEST_AFTER_COSTS = f"""
WITH {SETTLED_CTE},
days AS (
    SELECT score_date, count(*) AS pick_count, avg(actual_return) AS return_pct,
           row_number() OVER (ORDER BY score_date) AS day_no
    FROM picks GROUP BY score_date
),
weights AS (SELECT day_no, stock, 1 / pick_count AS weight FROM picks JOIN days USING (score_date)),
bought AS (
    SELECT now.day_no, 100 * sum(greatest(now.weight - coalesce(old.weight, 0), 0)) AS turnover_pct
    FROM weights now LEFT JOIN weights old ON old.day_no = now.day_no - 1 AND old.stock = now.stock
    GROUP BY now.day_no
)
SELECT score_date, pick_count, turnover_pct,
       return_pct, coalesce(return_pct, 0) - 0.2 * turnover_pct / 100 AS net_return_pct,
       100 * (product(1 + return_pct / 100) OVER so_far - 1) AS cum_return_pct,
       100 * (product(1 + net_return_pct / 100) OVER so_far - 1) AS cum_net_return_pct
FROM days JOIN bought USING (day_no) WINDOW so_far AS (ORDER BY score_date)
"""

BACKTEST_SUMMARY = f"""
WITH {SETTLED_CTE},
baskets (basket, size) AS (VALUES ('top_5', 5), ('top_10', 10), ('top_50', 50), ('all', 2e9)),
days AS (
    SELECT basket, score_date, avg(actual_return) AS r,
           product(1 + r / 100) OVER (PARTITION BY basket ORDER BY score_date) AS wealth
    FROM baskets JOIN settled ON pick_rank <= size
    WHERE actual_return IS NOT NULL GROUP BY basket, score_date
),
peaks AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY basket ORDER BY score_date)) AS peak
    FROM days
)
SELECT basket, count(r) AS day_count,
       coalesce(100 * (arg_max(wealth, score_date) - 1), 0) AS total_return_pct,
       coalesce(max(100 * (peak - wealth) / peak), 0) AS max_drawdown_pct,
       stddev_samp(r) AS volatility
FROM baskets LEFT JOIN peaks USING (basket) GROUP BY basket
"""

HOLDING_PERIOD_RETURNS = f"""
WITH {SETTLED_CTE}
SELECT score_date, stock, holding_bars, pick_rank,
       CASE WHEN count(trade_date) = holding_bars THEN max(trade_date) END AS exit_date,
       CASE WHEN count(bar_return) = holding_bars
            THEN 100 * (product(1 + bar_return / 100) - 1) END AS holding_return_pct
FROM (SELECT *, unnest([1, 5, 20]) AS holding_bars FROM picks)
LEFT JOIN bars ON symbol = stock AND bar_no >= next_bar_no AND bar_no < next_bar_no + holding_bars
GROUP BY score_date, stock, holding_bars, pick_rank
"""


def _report_summary_sql(
    name: str, report_sql: str, day: str = "score_date", stock: str | None = "stock"
) -> str:
    return f"""
SELECT '{name}' AS report_name, count(*) AS row_count, min({day}) AS first_date,
       max({day}) AS last_date, {f"count(DISTINCT {stock})" if stock else "NULL"} AS stock_count
FROM ({report_sql})"""


_LATEST_RECOMMENDATIONS = (
    f"FROM ({DAILY_RECOMMENDATIONS}) QUALIFY score_date = max(score_date) OVER ()"
)

PUBLISH_REPORT_TABLES = " UNION ALL ".join(
    [
        _report_summary_sql("daily_recommendations", _LATEST_RECOMMENDATIONS),
        _report_summary_sql("prediction_history", PREDICTION_HISTORY),
        _report_summary_sql("yesterday_results", YESTERDAY_RESULTS),
        _report_summary_sql("scorecard_daily", SCORECARD_DAILY, stock=None),
        _report_summary_sql(
            "scorecard_summary", SCORECARD_SUMMARY, day="NULL::DATE", stock=None
        ),
        _report_summary_sql(
            "stock_sectors",
            f"WITH {SECTORS_CTE} FROM sectors",
            "NULL::DATE",
            stock="symbol",
        ),
    ]
)
