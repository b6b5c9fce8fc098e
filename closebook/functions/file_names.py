"""Build, parse and normalize standard daily file names (``nse_YYYY-MM-DD.csv``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_NAME_PATTERN = r"\Anse_((?!0000)\d{4}-\d\d-\d\d)\.csv\z"
_LEGACY_NAME_PATTERN = r"\A(?!nse)([^_]*)_([^_]*)_([^_]*)\.csv\z"


def daily_file_name(trade_date: Column) -> Column:
    return F.concat(F.lit("nse_"), trade_date.cast("string"), F.lit(".csv"))


def file_date(file_name: Column) -> Column:
    """Extract the date from a file name; return null for non-standard names and invalid dates."""
    date_text = F.regexp_extract(file_name, _STANDARD_NAME_PATTERN, 1)
    return F.nullif(date_text, F.lit("")).try_cast("date")


def matches_file_date() -> Column:
    """Return true if ``file_name`` is the standard name for ``trade_date``; never null."""
    return daily_file_name(F.col("trade_date")).eqNullSafe(F.col("file_name"))


def standard_name(file_name: Column) -> Column:
    """Normalize a legacy ``day_month_year.csv`` name; leave other names unchanged."""
    day, month, year = (
        F.regexp_extract(file_name, _LEGACY_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    renamed = F.format_string(
        "nse_%s-%s-%s.csv", year, _pad_to_two_digits(month), _pad_to_two_digits(day)
    )
    return F.when(file_name.rlike(_LEGACY_NAME_PATTERN), renamed).otherwise(file_name)


def _pad_to_two_digits(text: Column) -> Column:
    return F.when(F.length(text) < 2, F.lpad(text, 2, "0")).otherwise(text)
