"""DuckDB queries that reproduce the output of the load and repair jobs."""

from closebook.queries.ingestion_sql import CLEAN_DAILY_FILES
from closebook.queries.shared_sql import (
    BAR_COLUMNS,
    CLEAN_COLUMNS,
    FILE_DATE,
    IS_LOADABLE,
)
from closebook.schema import NUMERIC_COLUMNS

LOAD_WAREHOUSE = f"""
WITH judged AS (
    SELECT file_name, trade_date, {FILE_DATE} AS file_date FROM processed_rows
),
decided AS (
    SELECT *, CASE WHEN file_date IS NULL THEN 'bad_name'
                   WHEN file_name IN (SELECT file_name FROM import_history) THEN 'in_ledger'
                   WHEN file_date IN (SELECT trade_date FROM stock_bars) THEN 'date_loaded'
                   ELSE 'loaded' END AS outcome
    FROM judged
),
files AS (
    SELECT file_name, file_date, outcome,
           count(*) FILTER (outcome = 'loaded' AND trade_date = file_date) AS rows_loaded,
           count(*) FILTER (outcome = 'loaded' AND trade_date IS DISTINCT FROM file_date)
               AS rows_rejected
    FROM decided GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM stock_bars) + sum(rows_loaded) OVER ())::BIGINT AS warehouse_rows
FROM files
"""

DAILY_CLEAN_AND_LOAD = f"""
SELECT * FROM (
    SELECT * EXCLUDE (line_id) FROM ({CLEAN_DAILY_FILES})
    UNION ALL
    SELECT file_name, {CLEAN_COLUMNS} FROM processed_rows
)
WHERE {IS_LOADABLE}
"""

APPEND_SQL_TABLE = f"""
SELECT row_id, file_name, {CLEAN_COLUMNS} FROM processed_rows WHERE trade_date = {FILE_DATE}
"""

RESUME_INTERRUPTED_LOAD = f"""
WITH interrupted AS (
    SELECT file_name, {FILE_DATE} AS file_date, count(*) AS held, sum(volume) AS volume
    FROM stock_bars
    WHERE file_name NOT IN (SELECT file_name FROM import_history) AND file_date IS NOT NULL
    GROUP BY ALL
),
sources AS (
    SELECT file_name, count(*) FILTER (trade_date = {FILE_DATE}) AS held,
           sum(volume) FILTER (trade_date = {FILE_DATE}) AS volume
    FROM processed_rows GROUP BY file_name
)
SELECT file_name, file_date, if(s.held IS NULL, 'no_source', 'reloaded') AS outcome,
       i.held AS rows_before, coalesce(s.held, i.held) AS rows_after,
       if(s.held IS NULL, i.volume, s.volume)::BIGINT AS volume_after
FROM interrupted i LEFT JOIN sources s USING (file_name)
"""

RELOAD_CORRECTED_DAYS = f"""
WITH replacements AS (
    SELECT * FROM processed_rows
    WHERE trade_date = {FILE_DATE} AND trade_date IN (SELECT trade_date FROM stock_bars)
)
SELECT 'kept' AS origin, row_id, file_name, {BAR_COLUMNS}
FROM stock_bars ANTI JOIN replacements USING (trade_date)
UNION ALL
SELECT 'reloaded', row_id, file_name, {BAR_COLUMNS} FROM replacements
"""

_VALUE_COLUMNS = ("company", *NUMERIC_COLUMNS)
_LATEST_PER_KEY = """symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1"""
_MERGED_COLUMNS = ", ".join(
    f"if(i.row_id IS NULL, t.{name}, i.{name}) AS {name}" for name in _VALUE_COLUMNS
)
_CHANGED_COLUMNS = ", ".join(
    f"if(t.{name} IS DISTINCT FROM i.{name}, '{name}', NULL)" for name in _VALUE_COLUMNS
)

UPSERT_BARS = f"""
WITH target AS (SELECT * FROM stock_bars WHERE {_LATEST_PER_KEY}),
incoming AS (SELECT * FROM processed_rows WHERE trade_date = {FILE_DATE} AND {_LATEST_PER_KEY})
SELECT trade_date, symbol, {_MERGED_COLUMNS},
       CASE WHEN t.row_id IS NULL THEN 'inserted'
            WHEN i.row_id IS NOT NULL AND concat_ws(',', {_CHANGED_COLUMNS}) <> '' THEN 'updated'
            ELSE 'unchanged' END AS change_kind,
       CASE change_kind WHEN 'updated' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM target t FULL JOIN incoming i USING (symbol, trade_date)
"""
