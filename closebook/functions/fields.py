"""Parsers for the CSV fields, numbers and dates in price files.

Unparseable values become null. These expressions never raise, regardless of ANSI mode.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"

# Possessive quantifiers keep the regex engine from recursing on fields of thousands of characters.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_NEXT_FIELD = rf"\G({_QUOTED_FIELD}|[^,]*+),"

_PADDING = r"[ \t\r\n]*"
_EXPONENT = r"(?:[eE][+-]?\d+)?"
_NUMBER = rf"[+-]?\d+(?:\.\d+)?{_EXPONENT}"
_ZERO = rf"[+-]?0+(?:\.0+)?{_EXPONENT}"

# Date formats found in price files: each Spark pattern maps to the regex the text must match.
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?: \d\d?:\d\d(?::\d\d)?)?"
_DATE_FORMAT_PATTERNS = {
    "yyyy-M-d": rf"{_YEAR}-\d\d?-\d\d?{_TIME}",
    "d-M-yyyy": rf"\d\d?-\d\d?-{_YEAR}{_TIME}",
    "d-MMM-yyyy": rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
}


def trim(text: Column) -> Column:
    """Strip surrounding spaces, tabs and line endings; Spark's ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_not_blank(line: Column) -> Column:
    """Return true for a non-blank line. The cheaper comma check almost always short-circuits."""
    return line.contains(",") | (trim(line) != "")


def split_fields(line: Column) -> Column:
    """Split one CSV line into an array of unquoted fields.

    A field counts as quoted only if it is fully enclosed in quotes, as in RFC 4180.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unquoted).otherwise(field)


def quote_field(text: Column) -> Column:
    """Quote and escape a CSV field if it contains a comma, a double quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def has_unbalanced_quotes(line: Column) -> Column:
    """Return true if the line has an odd number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_PADDING}{pattern}{_PADDING}\z")


def _parse_without_codegen(text: Column, parser: Callable[[Column], Column]) -> Column:
    """Apply a rarely needed fallback parser outside Spark's code generation.

    Inlining every parser for a line generates a single method too large for the JVM to compile,
    which makes parsing several times slower.
    """
    return F.transform(F.array(text), parser)[0]


def parse_text(text: Column) -> Column:
    """Convert empty strings to null and return all other text as is, without trimming."""
    return F.when(text != "", text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    fast_path = F.when(
        _matches_pattern(text, r"[+-]?\d{1,300}(?:\.\d+)?"), text.try_cast("double")
    )
    return fast_path.otherwise(_parse_without_codegen(text, _parse_number_fallback))


def _parse_number_fallback(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(
        _matches_pattern(text, _NUMBER) & (F.abs(value) < float("inf")), value
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integer that fits in 64 bits, such as ``1200``, ``1200.0`` or ``1.2E3``."""
    fast_path = F.when(_matches_pattern(text, r"[+-]?\d+"), text.try_cast("bigint"))
    return fast_path.otherwise(_parse_without_codegen(text, _parse_integer_fallback))


def _parse_integer_fallback(text: Column) -> Column:
    """Parse an integer written in decimal or scientific notation.

    Integrality is checked on the digits because a double cannot represent every 64-bit integer.
    """
    decimal_places = F.length(F.regexp_extract(text, r"\.(\d*[1-9])", 1))
    trailing_zeros = F.length(F.regexp_extract(text, r"[1-9](0*+)(?!\d)", 1))
    exponent = F.zeroifnull(
        F.regexp_substr(text, F.lit(r"(?<=[eE])[+-]?\d+")).cast("double")
    )
    is_integer = exponent >= F.when(decimal_places > 0, decimal_places).otherwise(
        -trailing_zeros
    )
    return F.when(_matches_pattern(text, _ZERO), 0).when(
        _matches_pattern(text, _NUMBER) & is_integer,
        text.try_cast("decimal(38,0)").try_cast("bigint"),
    )


def parse_date(text: Column) -> Column:
    """Parse a date as year-month-day if it starts with the year, otherwise as day-month-year."""
    date_text = F.substring_index(trim(text), " ", 1)
    candidates = [
        F.when(_matches_pattern(text, pattern), F.try_to_date(date_text, date_format))
        for date_format, pattern in _DATE_FORMAT_PATTERNS.items()
    ]
    return F.coalesce(*candidates)


PARSERS_BY_TYPE = {
    "string": parse_text,
    "date": parse_date,
    "double": parse_number,
    "bigint": parse_whole_number,
}
