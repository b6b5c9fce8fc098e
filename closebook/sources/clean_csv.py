"""Read and write the clean daily CSV files used to exchange bars with other tools."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions import fields
from closebook.functions.headers import header_names
from closebook.functions.metrics import bar_metrics, to_hundredths
from closebook.operators.joins import lookup_join
from closebook.operators.price_files import with_column_evaluated_once
from closebook.operators.ranking import volume_sort_order, with_row_number
from closebook.runtime import frees_tables, materialize, materialize_as_table
from closebook.schema import BAR_KEY, CLEAN_COLUMNS, COLUMN_TYPES
from closebook.sources import filesystem
from closebook.sources.partitioned import cluster_for_write, overwrite_partitions
from closebook.sources.tables import NoInputError, SchemaMismatchError
from closebook.sources.text_files import (
    list_files,
    read_text_files,
    strip_trailing_carriage_return,
)

# Header row of a clean CSV file; matches ``CLEAN_COLUMNS`` by position.
CLEAN_HEADER = (
    "Date,Symbol,Company,Open,High,Low,Close,PrevClose,"
    "DailyReturnPct,DailyRange,RangePct,GapPct,Volume,TradedValue,Trades"
)
CSV_HEADER_BY_COLUMN = dict(zip(CLEAN_COLUMNS, CLEAN_HEADER.split(",")))
# By default Spark trims whitespace, escapes quotes with a backslash and writes empty strings as "".
CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "multiLine": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_as_text(name: str) -> Column:
    value = F.col(name)
    if COLUMN_TYPES[name] == "date":
        return F.concat(value.cast("string"), F.lit(" 00:00:00"))
    return (
        _format_two_decimals(value)
        if COLUMN_TYPES[name] == "double"
        else value.cast("string")
    )


def _format_two_decimals(value: Column) -> Column:
    """Format to two decimals, using much faster integer cents where double precision allows."""
    formatted_from_cents = (
        to_hundredths(value).try_cast("bigint") * Decimal("0.01")
    ).cast("string")
    exceeds_precision = F.abs(value) >= 1e13
    return F.when(exceeds_precision, F.format_string("%.2f", value)).otherwise(
        formatted_from_cents
    )


def _format_csv_field(name: str) -> Column:
    return (
        fields.quote_field(F.col(name))
        if COLUMN_TYPES[name] == "string"
        else _format_as_text(name)
    )


def format_clean_line(columns: Sequence[str] = CLEAN_COLUMNS) -> Column:
    """Format a clean row as a CSV line matching the output of ``write_clean_csv``."""
    return F.array_join(F.array(*map(_format_csv_field, columns)), ",", "")


def write_clean_csv(
    df: DataFrame, folder: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> None:
    """Write clean rows as CSV, partitioned by ``file_name`` and sorted by descending volume."""
    sorted_df = cluster_for_write(df, "file_name", volume_sort_order("row_id"))
    formatted_df = sorted_df.select("file_name", *map(_format_as_text, columns))
    renamed_df = formatted_df.toDF("file_name", *map(CSV_HEADER_BY_COLUMN.get, columns))
    overwrite_partitions(renamed_df, folder, "file_name", **CSV_OPTIONS)


def _list_csv_entries(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        entry for entry in list_files(spark, folder).values() if entry.endswith(".csv")
    )


def is_csv_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains CSV files rather than Parquet partitions named ``*.csv``."""
    file_names = (
        file_name
        for entry in _list_csv_entries(spark, folder)
        for file_name in filesystem.list_names(spark, f"{folder}/{entry}") or [entry]
    )
    return not next(file_names, ".parquet").endswith(".parquet")


@frees_tables
def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.csv`` files into ``row_id``, ``file_name`` and the clean columns.

    Columns are matched by header name per file. Missing metrics are computed and other missing
    columns are null. A missing date or symbol column or an unparseable value raises an error.
    Large files are read in splits, even though quoted fields may contain line breaks.
    """
    entries = _list_csv_entries(spark, folder)
    if not entries:
        raise NoInputError(f"There are no clean files in {folder}")
    files_df, lines_df = read_text_files(
        spark, folder, entries, store=materialize_as_table
    )
    records_df = _merge_multiline_records(lines_df).withColumn(
        "line_text", strip_trailing_carriage_return("line_text")
    )
    records_df = records_df.where(fields.is_not_blank(F.col("line_text")))
    records_df = lookup_join(
        records_df,
        _resolve_header_layouts(files_df),
        ["file_name"],
        "inner",
        spread_by="line_id",
    )
    split_df = with_column_evaluated_once(
        records_df, "fields", fields.split_fields(F.col("line_text"))
    )
    parsed_df = split_df.withColumns(
        {name: _parse_column_value(name) for name in CLEAN_COLUMNS}
    )
    metric_exprs = {
        name: F.nvl2(f"layout.{name}", name, expr)
        for name, expr in bar_metrics().items()
    }
    row_id = F.col("line_id").alias("row_id")
    return materialize_as_table(
        parsed_df.withColumns(metric_exprs).select(row_id, "file_name", *CLEAN_COLUMNS)
    )


def _resolve_header_layouts(files_df: DataFrame) -> DataFrame:
    """Return each file's ``layout``: the 1-based position of each clean column, null if missing."""
    headers_df = with_column_evaluated_once(
        files_df, "names", header_names(F.col("header_line"))
    )
    positions = [
        F.nullifzero(F.array_position("names", CSV_HEADER_BY_COLUMN[name])).alias(name)
        for name in CSV_HEADER_BY_COLUMN
    ]
    layouts_df = materialize(
        headers_df.select("file_name", F.struct(*positions).alias("layout"))
    )
    file_missing_key = layouts_df.where(
        " OR ".join(f"layout.{name} IS NULL" for name in BAR_KEY)
    ).first()
    if file_missing_key:
        raise SchemaMismatchError(
            f"{file_missing_key.file_name} has no Date or no Symbol column"
        )
    return layouts_df


def _parse_column_value(name: str) -> Column:
    raw_value = F.get("fields", (F.col("layout")[name] - 1).cast("int"))
    error_message = F.format_string(
        f"Unreadable {CSV_HEADER_BY_COLUMN[name]} '%s' in %s", raw_value, "file_name"
    )
    parsed_value = fields.PARSERS_BY_TYPE[COLUMN_TYPES[name]](raw_value)
    return F.coalesce(
        parsed_value, F.when(raw_value != "", F.raise_error(error_message))
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of records with quoted line breaks; only those lines are shuffled.

    Lines with an odd number of quotes alternately start and end a multiline record.
    """
    unbalanced_df = lines_df.where(fields.has_unbalanced_quotes(F.col("line_text")))
    unbalanced_df = materialize(unbalanced_df.select("file_name", "line_id"))
    if unbalanced_df.isEmpty():
        return lines_df
    boundaries_df = with_row_number(unbalanced_df, ["file_name"], ["line_id"], "turn")
    spans_df = boundaries_df.groupBy("file_name", F.ceil(F.col("turn") / 2)).agg(
        F.min("line_id").alias("opening"), F.max("line_id").alias("closing")
    )
    if unclosed_span := spans_df.where("opening = closing").first():
        raise ValueError(f"{unclosed_span.file_name} has a quote that is never closed")
    span_lines_df = spans_df.select(
        F.explode(F.sequence("opening", "closing")).alias("line_id"), "opening"
    )
    tagged_df = lookup_join(
        lines_df, span_lines_df, ["line_id"], "left", spread_by="line_id"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))[
        "line_text"
    ]
    merged_df = (
        tagged_df.where(F.col("opening").isNotNull())
        .groupBy("opening", "file_name")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return (
        tagged_df.where(F.col("opening").isNull())
        .select(lines_df.columns)
        .union(merged_df)
    )
