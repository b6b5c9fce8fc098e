"""Align each day's segments, which may use different file formats, to a single header."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.fields import quote_field
from closebook.functions.headers import (
    HEADER_ALIASES,
    LAKH,
    resolve_header_layout,
    header_names,
)
from closebook.functions.universe import EQUITY_SERIES
from closebook.operators.joins import lookup_join
from closebook.operators.price_files import cell, is_well_formed

_DIALECT_COLUMNS = ["archive_date", "header_line"]


def unify_daily_headers(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Rewrite ``header_line`` and ``line_text`` of equity lines so that each day has one header.

    ``archives`` holds the date and header of each source archive. Days with a single dialect are
    unchanged. Otherwise the header becomes the union of all source columns, and each standard value
    is also copied to the column it will be read from under the merged header. Malformed lines are
    left unchanged.
    """
    rows = lookup_join(
        rows,
        _build_column_mappings(archives),
        _DIALECT_COLUMNS,
        "inner",
        spread_by="line_id",
    )
    standard_values = _standard_values()

    def resolve_field(source: Column) -> Column:
        source_field = F.when(source > 0, F.get("fields", source - 1))
        return source_field.when(source < 0, F.elt(-source, *standard_values))

    mapped_fields = F.transform("sources", resolve_field)
    quoted_fields = F.when(
        F.col("line_text").contains('"'), F.transform(mapped_fields, quote_field)
    )
    unified_line = F.array_join(quoted_fields.otherwise(mapped_fields), ",", "")
    needs_rewrite = F.col("is_mixed") & is_well_formed()
    return rows.withColumns(
        {
            "header_line": F.when(needs_rewrite, F.col("union")).otherwise(
                F.col("header_line")
            ),
            "line_text": F.when(needs_rewrite, unified_line).otherwise(
                F.col("line_text")
            ),
        }
    ).drop("is_mixed", "union", "union_in_lakhs", "sources")


def _standard_values() -> list[Column]:
    """Return a line's string value for each standard column, in ``HEADER_ALIASES`` order."""
    values = {name: cell(name) for name in HEADER_ALIASES}
    values["series"] = F.lit(EQUITY_SERIES)
    values["company"] = F.col("company")
    unit = F.when(F.col("union_in_lakhs"), LAKH).otherwise(1)
    values["traded_value"] = (F.col("traded_value") / unit).cast("string")
    return list(values.values())


def _with_occurrence_index(names: Column) -> Column:
    """Pair each header name with its occurrence number to disambiguate duplicates."""

    def build_label(name: Column, index: Column) -> Column:
        occurrences = F.filter(
            F.slice(names, 1, index + 1), lambda other: other == name
        )
        return F.struct(name.alias("name"), F.size(occurrences).alias("copy"))

    return F.transform(names, build_label)


def _build_column_mappings(archives: DataFrame) -> DataFrame:
    """Build the day's ``union`` header and its column ``sources`` for each day and dialect.

    A positive source is a 1-based field position in the dialect, a negative source is the negated
    position of a standard column, and zero means an empty field.
    """
    day_window = Window.partitionBy("archive_date")
    dialects = archives.select(_DIALECT_COLUMNS).distinct()
    dialects = dialects.withColumn(
        "own", _with_occurrence_index(header_names(F.col("header_line")))
    )
    # Each window partition has one row per exchange file format, not one per archive.
    all_labels = F.array_distinct(
        F.flatten(F.array_sort(F.collect_list("own").over(day_window)))
    )
    dialects = dialects.withColumns(
        {"labels": all_labels, "is_mixed": F.count("*").over(day_window) > 1}
    )
    dialects = dialects.withColumn(
        "layout", resolve_header_layout(F.col("labels.name"))
    )
    standard_positions = F.array(*[F.col("layout")[name] for name in HEADER_ALIASES])

    def resolve_source(label: Column, index: Column) -> Column:
        position = F.array_position("own", label)
        return (
            F.when(position > 0, position)
            .otherwise(-F.array_position(standard_positions, index + 1))
            .cast("int")
        )

    return dialects.select(
        *_DIALECT_COLUMNS,
        "is_mixed",
        F.array_join(F.transform("labels.name", quote_field), ",").alias("union"),
        F.col("layout.in_lakhs").alias("union_in_lakhs"),
        F.transform("labels", resolve_source).alias("sources"),
    )
