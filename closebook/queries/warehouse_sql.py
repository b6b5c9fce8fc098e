"""DuckDB SQL for the warehouse-wide queries on the price history."""

from closebook.queries.shared_sql import (
    BAR_COLUMNS,
    BARS_CTE,
    SYMBOL_DATE_WINDOW,
    CLEAN_COLUMNS,
    NUMERIC_COLUMNS_SQL,
    SECTORS_CTE,
)
from closebook.schema import METRIC_COLUMNS, NUMERIC_COLUMNS, PRICE_COLUMNS

ASSEMBLE_HISTORY = f"""
SELECT row_number() OVER (
           ORDER BY symbol NULLS LAST, trade_date NULLS LAST, table_name IS NULL, row_id
       ) AS history_no,
       row_id, table_name, file_name, {BAR_COLUMNS}
FROM (
    FROM stock_bars
    UNION ALL BY NAME
    FROM processed_rows ANTI JOIN stock_bars USING (file_name)
)
"""

HISTORY_STATS = f"""
SELECT count(*) AS row_count, count(DISTINCT symbol) AS stock_count FROM ({ASSEMBLE_HISTORY})
"""

PREVIEW_HISTORY = (
    f"SELECT * EXCLUDE (history_no) FROM ({ASSEMBLE_HISTORY}) WHERE history_no <= 5"
)

COMPACT_HISTORY = f"""
WITH {BARS_CTE},
copies AS (
    SELECT symbol, trade_date, count(*) AS copy_count, count(DISTINCT ({NUMERIC_COLUMNS_SQL})) AS version_count
    FROM usable GROUP BY ALL
)
SELECT row_id, {BAR_COLUMNS}, copy_count, version_count
FROM bars JOIN copies USING (symbol, trade_date)
"""


def _quote_csv_field_sql(column: str) -> str:
    return rf"""if(regexp_matches({column}, '[,"\r\n]'),
        '"' || replace({column}, '"', '""') || '"', {column})"""


_DECIMAL_FIELDS = ", ',', ".join(
    f"printf('%.2f', {c})" for c in (*PRICE_COLUMNS, *METRIC_COLUMNS)
)

EXPORT_CLEAN_CSV = f"""
SELECT row_id, file_name,
       concat(trade_date::TIMESTAMP, ',', {_quote_csv_field_sql("symbol")}, ',',
              {_quote_csv_field_sql("company")}, ',', {_DECIMAL_FIELDS}, ',',
              volume, ',', printf('%.2f', traded_value), ',', trades) AS csv_line
FROM (SELECT row_id, file_name, {CLEAN_COLUMNS} FROM stock_bars)
"""

WRITE_CAPPED_TABLES = """
WITH RECURSIVE files AS (
    SELECT file_name, count(*) AS file_rows, row_number() OVER (ORDER BY file_name) AS n,
           least(10000000, ceil(sum(count(*)) OVER () / 10)) AS row_limit
    FROM stock_bars GROUP BY file_name
),
dealt AS (
    SELECT 0::BIGINT AS n, 1 AS table_no, 0::BIGINT AS table_rows
    UNION ALL
    SELECT f.n, table_no + (table_rows >= row_limit)::INT,
           file_rows + if(table_rows >= row_limit, 0, table_rows)
    FROM dealt d JOIN files f ON f.n = d.n + 1
)
SELECT file_name, 'stock_table_' || table_no AS new_table, file_rows, table_rows
FROM files JOIN dealt USING (n)
"""

TABLE_ROW_COUNTS = """
SELECT table_name, grouping(table_name) = 1 AS is_total, count(*) AS row_count,
       count(DISTINCT symbol) AS stock_count, count(DISTINCT file_name) AS file_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM stock_bars
WHERE starts_with(table_name, 'stock_table_')
GROUP BY ROLLUP (table_name)
"""

LEDGER_RECONCILIATION = """
SELECT file_name, file_date, count(row_id) AS row_count, count(DISTINCT loaded_at) AS load_count,
       CASE WHEN file_date IS NOT NULL
            THEN count(row_id) FILTER (trade_date IS DISTINCT FROM file_date) END AS misdated_rows,
       CASE WHEN file_date IS NULL THEN 'not_in_ledger' WHEN row_count = 0 THEN 'no_rows'
            WHEN load_count > 1 THEN 'loaded_again' ELSE 'ok' END AS finding
FROM import_history FULL JOIN stock_bars USING (file_name)
GROUP BY file_name, file_date
"""

DAY_COVERAGE = """
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT trade_date AS day FROM stock_bars UNION SELECT archive_date FROM day_archives)
),
counted AS (
    SELECT calendar_date,
        (SELECT count(*) FROM day_archives WHERE archive_date = calendar_date) AS archive_count,
        day_file IN (SELECT file_name FROM raw_files) AS has_raw_file,
        (SELECT count(*) FROM processed_rows WHERE file_name = day_file) AS processed_count,
        day_file IN (SELECT file_name FROM import_history) AS in_ledger,
        (SELECT count(*) FROM stock_bars WHERE trade_date = calendar_date) AS warehouse_count
    FROM (SELECT *, 'nse_' || calendar_date || '.csv' AS day_file FROM calendar)
)
SELECT *, CASE WHEN warehouse_count > 0 THEN 'loaded' WHEN processed_count > 0 THEN 'processed'
               WHEN has_raw_file THEN 'raw' WHEN archive_count > 0 THEN 'archived'
               WHEN isodow(calendar_date) > 5 THEN 'weekend' ELSE 'missing' END AS stage
FROM counted
"""

_QUALITY_RULES = {
    "missing_key": "symbol IS NULL OR trade_date IS NULL",
    "missing_number": " OR ".join(f"{name} IS NULL" for name in NUMERIC_COLUMNS),
    "price_not_positive": """open_price <= 0 OR high_price <= 0
        OR low_price <= 0 OR close_price <= 0""",
    "high_below_low": "high_price < low_price",
    "close_outside_range": "close_price > high_price OR close_price < low_price",
    "negative_amount": "volume < 0 OR traded_value < 0 OR trades < 0",
    "superseded": """EXISTS (
        FROM stock_bars b WHERE b.symbol = a.symbol AND b.trade_date = a.trade_date
        AND b.row_id > a.row_id)""",
}

BAR_QUALITY_REPORT = " UNION ALL ".join(
    f"SELECT row_id, '{name}' AS rule_name, symbol, trade_date FROM stock_bars a WHERE {predicate}"
    for name, predicate in _QUALITY_RULES.items()
)

ENRICH_SECTOR = f"""
WITH {SECTORS_CTE}
SELECT row_id, trade_date, b.symbol, close_price, volume, sector, market_cap,
       s.symbol IS NOT NULL AS in_master
FROM stock_bars b LEFT JOIN sectors s ON b.symbol = s.symbol
"""

SYMBOL_GAPS = f"""
WITH {BARS_CTE},
sessions AS (SELECT DISTINCT trade_date AS session FROM bars),
steps AS (
    SELECT symbol, trade_date AS last_seen, lead(trade_date) OVER ({SYMBOL_DATE_WINDOW}) AS next_seen FROM bars
)
SELECT symbol, last_seen, next_seen, count(*) AS missed_sessions,
       (next_seen - last_seen)::INT AS calendar_days
FROM steps JOIN sessions ON session > last_seen AND session < next_seen
GROUP BY ALL
"""

COMPANY_NAME_HISTORY = f"""
WITH {BARS_CTE},
islands AS (
    SELECT symbol, company, trade_date,
           row_number() OVER ({SYMBOL_DATE_WINDOW})
               - row_number() OVER (PARTITION BY symbol, company ORDER BY trade_date) AS island
    FROM bars WHERE company <> symbol
)
SELECT symbol, min(trade_date) AS valid_from,
       lead(min(trade_date)) OVER (PARTITION BY symbol ORDER BY min(trade_date)) AS valid_to,
       company, count(*) AS bar_count
FROM islands GROUP BY symbol, company, island
"""

SYMBOL_LINEAGE = """
WITH RECURSIVE names AS (
    SELECT DISTINCT symbol, nullif(company, '') AS company FROM stock_bars WHERE symbol IS NOT NULL
),
reach AS (
    SELECT symbol, symbol AS member FROM names
    UNION
    SELECT reach.symbol, b.symbol
    FROM reach JOIN names a ON a.symbol = reach.member JOIN names b ON b.company = a.company
)
SELECT reach.symbol, min(member) AS lineage_id, count(DISTINCT member) AS lineage_size,
       first(member ORDER BY trade_date DESC NULLS LAST, row_id DESC) AS current_symbol
FROM reach JOIN stock_bars ON stock_bars.symbol = reach.member
GROUP BY reach.symbol
"""
