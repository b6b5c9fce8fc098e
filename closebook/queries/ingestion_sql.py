"""DuckDB queries for raw price files. Archive queries are omitted because SQL cannot read ZIPs."""

from closebook.functions.headers import HEADER_ALIASES, REQUIRED_COLUMNS
from closebook.functions.universe import FUND_KEYWORDS
from closebook.queries.shared_sql import CLEAN_COLUMNS, FILE_DATE, IS_FUND
from closebook.schema import NUMERIC_COLUMNS, PRICE_COLUMNS

_WHITESPACE = r"E' \t\r\n'"


def _split_fields_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"')
                       THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _parse_number_sql(column: str, sql_type: str = "DOUBLE") -> str:
    trimmed_expr = f"trim({column}_text, {_WHITESPACE})"
    return rf"""CASE WHEN regexp_full_match({trimmed_expr}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast({trimmed_expr} AS DOUBLE)) THEN try_cast({trimmed_expr} AS {sql_type}) END"""


def _parse_integer_sql(column: str) -> str:
    decimal_expr = _parse_number_sql(column, "DECIMAL(38, 18)")
    return f"CASE WHEN ({decimal_expr}) % 1 = 0 THEN try_cast({decimal_expr} AS BIGINT) END"


def _expand_template(template: str, columns=HEADER_ALIASES, between: str = ", ") -> str:
    return between.join(template.replace("@", column) for column in columns)


_COLUMN_POSITIONS = ", ".join(
    f"coalesce({_expand_template('''list_position(names, '@')''', aliases)}) AS {column}_at"
    for column, aliases in HEADER_ALIASES.items()
)

PRICE_LINES_CTE = rf"""
headers AS (
    SELECT *, {_COLUMN_POSITIONS}, {_expand_template("@_at IS NOT NULL", REQUIRED_COLUMNS, " AND ")} AS complete
    FROM (
        SELECT file_name, list_transform({_split_fields_sql("ltrim(header_line, chr(65279))")},
                                         lambda n: trim(n, {_WHITESPACE} || chr(65279))) AS names
        FROM raw_files
    )
),
cells AS (
    SELECT *, {_split_fields_sql("line_text")} AS fields,
           {_expand_template("nullif(fields[@_at], '') AS @_text")},
           trim(trade_date_text, {_WHITESPACE}) AS day,
           len(fields) > len(names) OR len(regexp_extract_all(line_text, '"')) % 2 = 1 AS malformed
    FROM raw_lines LEFT JOIN headers USING (file_name)
    WHERE trim(line_text, {_WHITESPACE}) <> ''
),
price_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '\d{{4}}-\d\d?-\d\d?( \d\d?:\d\d(:\d\d)?)?')
             THEN try_strptime(split_part(day, ' ', 1), '%Y-%m-%d')
             WHEN regexp_full_match(day, '\d\d?-\d\d?-\d{{4}}( \d\d?:\d\d(:\d\d)?)?')
             THEN try_strptime(split_part(day, ' ', 1), '%d-%m-%Y')
             WHEN regexp_full_match(day, '\d\d?(/\d\d?/|-[A-Za-z]{{3}}-)\d{{4}}')
             THEN try_strptime(day, ['%d/%m/%Y', '%d-%b-%Y'])
        END::DATE AS trade_date,
        symbol_text AS symbol,
        series_text AS series,
        CASE WHEN company_at IS NULL THEN symbol_text ELSE company_text END AS company,
        {", ".join(f"{_parse_number_sql(column)} AS {column}" for column in PRICE_COLUMNS)},
        {_parse_integer_sql("volume")} AS volume,
        {_parse_number_sql("traded_value")}
            * CASE names[traded_value_at] WHEN 'TURNOVER_LACS' THEN 100000 ELSE 1 END
            AS traded_value,
        {_parse_integer_sql("trades")} AS trades,
        series_at IS NOT NULL AND trim(series_text, {_WHITESPACE}) IS DISTINCT FROM 'EQ' AS other_series
    FROM cells
)"""

PENDING_FILES = f"""
WITH {PRICE_LINES_CTE}
SELECT file_name, {FILE_DATE} AS file_date,
       (SELECT count(*) FROM raw_lines WHERE file_name = headers.file_name) AS line_count,
       nullif(concat_ws(',', {_expand_template("if(@_at IS NULL, '@', NULL)", REQUIRED_COLUMNS)}), '')
           AS missing_columns
FROM headers
WHERE ends_with(file_name, '.csv') AND file_name NOT IN (SELECT file_name FROM processed_rows)
"""

CLEAN_DAILY_FILES = f"""
WITH {PRICE_LINES_CTE}
SELECT line_id, file_name, {CLEAN_COLUMNS}
FROM price_lines
WHERE complete AND NOT malformed AND ends_with(file_name, '.csv')
  AND file_name NOT IN (SELECT file_name FROM processed_rows)
"""

NORMALIZE_FILE_NAMES = f"""
WITH pieces AS (
    SELECT file_name, string_split(file_name[:-5], '_') AS p FROM raw_files
),
named AS (
    SELECT file_name AS old_name,
           CASE WHEN ends_with(file_name, '.csv') AND NOT starts_with(file_name, 'nse')
                     AND len(p) = 3
                THEN format('nse_{{}}-{{:0>2}}-{{:0>2}}.csv', p[3], p[2], p[1])
                ELSE file_name END AS file_name
    FROM pieces
)
SELECT old_name AS file_name, named.file_name AS normal_name, {FILE_DATE} AS file_date,
       count(*) OVER (PARTITION BY named.file_name) > 1 AS name_clash,
       (SELECT count(*) FROM raw_lines WHERE raw_lines.file_name = old_name) AS line_count
FROM named
"""

_COLUMN_AUDIT = """
SELECT h.file_name, '@' AS column_name, h.names[h.@_at] AS source_name, h.@_at::INT AS field_no,
       CASE WHEN h.@_at IS NOT NULL THEN count(line_id) FILTER (@_text IS NULL) END AS empty_cells,
       CASE WHEN h.@_at IS NOT NULL THEN count(@_text) - count(@) END AS unreadable_cells,
       h.complete AS header_complete
FROM headers h LEFT JOIN price_lines l ON l.file_name = h.file_name AND NOT malformed
GROUP BY h.file_name, h.names, h.@_at, h.complete"""

RAW_COLUMN_AUDIT = (
    f"WITH {PRICE_LINES_CTE} {_expand_template(_COLUMN_AUDIT, between=' UNION ALL ')}"
)

QUARANTINE_RAW_LINES = f"""
WITH {PRICE_LINES_CTE}
SELECT line_id, file_name,
       CASE WHEN complete IS NOT TRUE THEN 'bad_header'
            WHEN malformed THEN 'malformed'
            WHEN len(fields) < len(names) THEN 'short'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN {_expand_template("@_text IS NOT NULL AND @ IS NULL", NUMERIC_COLUMNS, " OR ")}
            THEN 'bad_number' END AS fault,
       line_text
FROM price_lines
WHERE fault IS NOT NULL
"""

EQUITY_FILTER_REPORT = f"""
WITH {PRICE_LINES_CTE},
judged AS (
    SELECT symbol, file_name,
           CASE WHEN other_series THEN 'other_series' WHEN {IS_FUND} THEN 'fund' ELSE 'kept' END
               AS verdict
    FROM price_lines
    WHERE ends_with(file_name, '.csv') AND symbol_at IS NOT NULL AND NOT malformed
)
SELECT symbol, verdict,
       CASE WHEN verdict <> 'fund' THEN NULL
            {_expand_template("WHEN symbol ILIKE '%@%' THEN '@'", FUND_KEYWORDS, " ")} END AS keyword,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM judged
GROUP BY symbol, verdict
"""

MOST_TRADED_EQUITIES = f"""
WITH {PRICE_LINES_CTE},
equities AS (
    SELECT {CLEAN_COLUMNS}
    FROM price_lines
    WHERE ends_with(file_name, '.csv') AND complete AND NOT malformed
      AND trade_date IS NOT NULL AND symbol IS NOT NULL AND NOT other_series AND NOT {IS_FUND}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_id DESC) = 1
)
SELECT trade_date,
       row_number() OVER (PARTITION BY trade_date ORDER BY volume DESC NULLS LAST, symbol)::INT
           AS volume_rank,
       symbol, volume, close_price, daily_return_pct, daily_range, range_pct, gap_pct
FROM equities
QUALIFY volume_rank <= 10
"""
