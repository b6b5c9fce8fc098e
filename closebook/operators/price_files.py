"""Parse price file lines into typed rows and report data quality issues."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions import fields
from closebook.functions.file_names import file_date, standard_name
from closebook.functions.headers import (
    HEADER_ALIASES,
    LAKH,
    has_columns,
    resolve_header_layout,
    header_names,
    missing_columns,
)
from closebook.functions.logic import all_not_null, any_of, first_matching_label
from closebook.functions.universe import (
    FUND_KEYWORDS,
    fund_keyword,
    is_equity_series,
    is_fund,
)
from closebook.operators.bars import latest_per_key, with_clean_values
from closebook.operators.joins import lookup_join
from closebook.operators.ranking import volume_sort_order, top_n_per_group
from closebook.schema import (
    BAR_KEY,
    COLUMN_TYPES,
    METRIC_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
)


class PriceFiles(NamedTuple):
    """Raw price files as two DataFrames: one for headers and one for data lines.

    ``files`` has ``file_name`` and ``header_line``; ``lines`` has ``line_id``, ``file_name`` and
    ``line_text``.
    """

    files: DataFrame
    lines: DataFrame

    def where(self, file_name_filter: Column) -> "PriceFiles":
        return PriceFiles(
            self.files.where(file_name_filter), self.lines.where(file_name_filter)
        )

    def csv_only(self) -> "PriceFiles":
        return self.where(F.col("file_name").endswith(".csv"))

    def rows(self, scale_lakhs: bool = True) -> DataFrame:
        """Parse each non-blank line using its file's header layout; see ``parse_lines``."""
        layouts = with_header_layout(self.files).select("file_name", "layout")
        lines = lookup_join(
            self.lines, layouts, ["file_name"], "left", spread_by="line_id"
        )
        return parse_lines(lines, scale_lakhs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but does not
    inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


@cache
def _layout() -> Column:
    return resolve_header_layout(F.col("header_names"))


def with_header_layout(files: DataFrame) -> DataFrame:
    """Resolve ``header_line`` into ``header_names`` and ``layout``."""
    headers = with_column_evaluated_once(
        files, "header_names", header_names(F.col("header_line"))
    )
    return with_column_evaluated_once(headers, "layout", _layout())


def cell(column: str) -> Column:
    """Return the raw field for a standard column, or null if the line or header lacks it."""
    return F.get("fields", F.col("layout")[column] - 1)


@cache
def _parse_line_values() -> dict[str, Column]:
    layout = F.col("layout")
    values = {
        name: fields.PARSERS_BY_TYPE[COLUMN_TYPES[name]](cell(name))
        for name in HEADER_ALIASES
    }
    has_extra_fields = F.size("fields") > layout["width"]
    return values | {
        "company": F.nvl2(layout["company"], values["company"], values["symbol"]),
        "is_malformed": fields.has_unbalanced_quotes(F.col("line_text"))
        | has_extra_fields,
    }


def parse_lines(lines: DataFrame, scale_lakhs: bool = True) -> DataFrame:
    """Parse ``line_text`` using ``layout``, dropping blank lines.

    Adds ``fields``, ``is_malformed`` and the standard columns, typed and unrounded. If a file has
    no company column, ``company`` falls back to the symbol. Turnover reported in lakhs is converted
    to base units unless ``scale_lakhs`` is false.
    """
    text, layout = F.col("line_text"), F.col("layout")
    parsed = with_column_evaluated_once(
        lines.where(fields.is_not_blank(text)), "fields", fields.split_fields(text)
    )
    parsed = parsed.withColumns(_parse_line_values())
    if not scale_lakhs:
        return parsed
    turnover = F.col("traded_value") * F.when(layout["in_lakhs"], LAKH).otherwise(1)
    return parsed.withColumn(
        "traded_value", F.when(F.abs(turnover) < float("inf"), turnover)
    )


def is_well_formed() -> Column:
    return ~F.col("is_malformed")


def _is_other_series() -> Column:
    return F.col("layout")["series"].isNotNull() & ~is_equity_series(F.col("series"))


def is_equity(keywords: Sequence[str] = FUND_KEYWORDS) -> Column:
    """Return true for ordinary equities. Files without a series column skip the series check."""
    return ~_is_other_series() & ~is_fund(F.col("symbol"), keywords)


def find_files_missing_columns(files: DataFrame) -> DataFrame:
    """Return files whose header lacks required columns, listed in ``missing_columns``."""
    incomplete = with_header_layout(files).where(~has_columns(F.col("layout")))
    missing = missing_columns(F.col("layout")).alias("missing_columns")
    return incomplete.select(*files.columns, missing)


def find_unprocessed_files(raw: PriceFiles, processed_names: DataFrame) -> DataFrame:
    """Return the ``.csv`` files that have no cleaned output yet."""
    return raw.csv_only().files.join(processed_names, "file_name", "left_anti")


def _with_line_count(files: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    return files.join(counts, "file_name", "left").fillna(0, "line_count")


def build_backlog_report(raw: PriceFiles, processed_names: DataFrame) -> DataFrame:
    """List unprocessed files with their date, line count and any missing required columns."""
    pending = _with_line_count(
        with_header_layout(find_unprocessed_files(raw, processed_names)), raw.lines
    )
    missing = F.nullif(F.array_join(missing_columns(F.col("layout")), ","), F.lit(""))
    return pending.select(
        "file_name",
        file_date(F.col("file_name")).alias("file_date"),
        "line_count",
        missing.alias("missing_columns"),
    )


def get_most_traded_equities(raw: PriceFiles, limit: int = 10) -> DataFrame:
    """Return each day's top equities by volume with metrics, keeping the latest line per bar."""
    is_valid = has_columns(F.col("layout")) & is_well_formed() & all_not_null(*BAR_KEY)
    equities = raw.csv_only().rows().where(is_valid & is_equity())
    projected = equities.select(
        "line_id", *BAR_KEY, *PRICE_COLUMNS, "volume", "traded_value"
    )
    bars = latest_per_key(projected, BAR_KEY, "line_id")
    top_bars = top_n_per_group(
        bars, ["trade_date"], volume_sort_order("symbol"), limit, "volume_rank"
    )
    return with_clean_values(top_bars).select(
        "trade_date", "volume_rank", "symbol", "volume", "close_price", *METRIC_COLUMNS
    )


def _is_empty(column: str) -> Column:
    return F.nvl(cell(column), F.lit("")) == ""


def _is_unparseable(column: str) -> Column:
    return F.col(column).isNull() & ~_is_empty(column)


def find_invalid_lines(raw: PriceFiles) -> DataFrame:
    """Return non-blank lines that fail validation, with the first failed check as ``fault``."""
    failure_reason = first_matching_label(
        {
            "bad_header": ~has_columns(F.col("layout")),
            "malformed": F.col("is_malformed"),
            "short": F.size("fields") < F.col("layout")["width"],
            "bad_date": F.col("trade_date").isNull(),
            "no_symbol": F.col("symbol").isNull(),
            "bad_number": any_of(map(_is_unparseable, NUMERIC_COLUMNS)),
        }
    )
    validated = with_column_evaluated_once(raw.rows(), "fault", failure_reason)
    return validated.where(all_not_null("fault")).select(
        "line_id", "file_name", "fault", "line_text"
    )


def audit_columns(raw: PriceFiles) -> DataFrame:
    """Report the source header and empty and unparseable counts per file and standard column."""
    count_exprs = [
        F.struct(
            F.count_if(_is_empty(name)).alias("empty"),
            F.count_if(_is_unparseable(name)).alias("unreadable"),
        ).alias(name)
        for name in HEADER_ALIASES
    ]
    counts = raw.rows().where(is_well_formed()).groupBy("file_name").agg(*count_exprs)
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("layout")[name].alias("field_no"),
            F.col(name).alias("cells"),
        )
        for name in HEADER_ALIASES
    ]
    files = with_header_layout(raw.files).join(counts, "file_name", "left")
    is_in_header = all_not_null("field_no")
    return files.select("*", F.inline(F.array(*column_structs))).select(
        "file_name",
        "column_name",
        F.get("header_names", F.col("field_no") - 1).alias("source_name"),
        "field_no",
        F.when(is_in_header, F.zeroifnull("cells.empty")).alias("empty_cells"),
        F.when(is_in_header, F.zeroifnull("cells.unreadable")).alias(
            "unreadable_cells"
        ),
        has_columns(F.col("layout")).alias("header_complete"),
    )


def build_equity_filter_report(
    raw: PriceFiles, keywords: Sequence[str] = FUND_KEYWORDS
) -> DataFrame:
    """Count, per symbol, the lines and files that the series and fund filters keep or drop."""
    filter_result = first_matching_label(
        {
            "other_series": _is_other_series(),
            "fund": is_fund(F.col("symbol"), keywords),
        },
        "kept",
    )
    parsed = (
        raw.csv_only()
        .rows()
        .where(has_columns(F.col("layout"), ["symbol"]) & is_well_formed())
    )
    counts = parsed.groupBy("symbol", filter_result.alias("verdict")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_name").alias("file_count"),
    )
    keyword = F.when(
        F.col("verdict") == "fund", fund_keyword(F.col("symbol"), keywords)
    )
    return counts.select(
        "symbol", "verdict", keyword.alias("keyword"), "line_count", "file_count"
    )


def _with_normalized_names(files: DataFrame) -> DataFrame:
    normalized = files.withColumn("normal_name", standard_name(F.col("file_name")))
    return normalized.withColumn(
        "name_clash", F.count("*").over(Window.partitionBy("normal_name")) > 1
    )


def build_file_name_report(raw: PriceFiles) -> DataFrame:
    """Report each file's standard name, date, name collision flag and line count."""
    return _with_line_count(_with_normalized_names(raw.files), raw.lines).select(
        "file_name",
        "normal_name",
        file_date(F.col("normal_name")).alias("file_date"),
        "name_clash",
        "line_count",
    )


def standardize_file_names(raw: PriceFiles) -> PriceFiles:
    """Standardize legacy file names for loading. Names that would collide are left unchanged."""
    renames = _with_normalized_names(raw.files).where(~F.col("name_clash"))

    def apply_renames(df: DataFrame, spread_by: str) -> DataFrame:
        name_mapping = renames.select("file_name", "normal_name")
        joined = lookup_join(df, name_mapping, ["file_name"], "left", spread_by)
        renamed = joined.withColumn("file_name", F.coalesce("normal_name", "file_name"))
        return renamed.select(df.columns)

    return PriceFiles(
        apply_renames(raw.files, "file_name"), apply_renames(raw.lines, "line_id")
    )
