"""Map price file headers in any dialect to the standard columns.

Each header is resolved once into a *layout*: a struct of each standard column's field position
(1-based, null if absent). The struct is attached to every line, so one scan handles all dialects.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.fields import WHITESPACE, split_fields
from closebook.functions.logic import all_of

# Header aliases for each column across the exchange's file formats, in order of precedence.
HEADER_ALIASES = {
    "trade_date": ["TradDt", "DATE1", "Date"],
    "symbol": ["TckrSymb", "SYMBOL", "Symbol"],
    "series": ["SctySrs", "SERIES"],
    "company": ["FinInstrmNm", "NAME OF COMPANY", "Company"],
    "open_price": ["OpnPric", "OPEN", "OPEN_PRICE", "Open"],
    "high_price": ["HghPric", "HIGH", "HIGH_PRICE", "High"],
    "low_price": ["LwPric", "LOW", "LOW_PRICE", "Low"],
    "close_price": ["ClsPric", "CLOSE", "CLOSE_PRICE", "Close"],
    "prev_close": ["PrvsClsgPric", "PREVCLOSE", "PREV_CLOSE", "PrevClose"],
    "volume": [
        "TtlTradgVol",
        "TTL_TRD_QNTY",
        "TtlTrdQty",
        "TotTrdQty",
        "TOTTRDQTY",
        "Volume",
    ],
    "traded_value": ["TtlTrfVal", "TTL_TRD_VAL", "TURNOVER_LACS", "TradedValue"],
    "trades": ["TtlNbOfTxsExctd", "NO_OF_TRADES", "Trades"],
}
# One format reports turnover in lakhs (units of 100,000).
LAKH_HEADER = "TURNOVER_LACS"
LAKH = 100_000

REQUIRED_COLUMNS = tuple(
    name for name in HEADER_ALIASES if name not in ("series", "company")
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def header_names(header_line: Column) -> Column:
    """Split a header line into names, stripping surrounding whitespace and byte-order marks."""
    names = split_fields(F.btrim(header_line, F.lit(_BYTE_ORDER_MARK)))
    return F.transform(
        names, lambda name: F.btrim(name, F.lit(WHITESPACE + _BYTE_ORDER_MARK))
    )


def resolve_header_layout(names: Column) -> Column:
    """Resolve header names into a layout struct, including ``width`` and ``in_lakhs`` fields."""
    matched_aliases = {
        column: F.get(F.array_intersect(F.lit(aliases), names), 0)
        for column, aliases in HEADER_ALIASES.items()
    }
    return F.struct(
        *[
            F.array_position(names, name).cast("int").alias(col)
            for col, name in matched_aliases.items()
        ],
        F.size(names).alias("width"),
        matched_aliases["traded_value"].eqNullSafe(LAKH_HEADER).alias("in_lakhs"),
    )


def has_columns(layout: Column, columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return true if the header contains all of ``columns`` (the required columns by default)."""
    return all_of(layout[name].isNotNull() for name in columns)


def missing_columns(layout: Column) -> Column:
    """Return an array of the required columns missing from the header."""
    missing = [F.when(layout[name].isNull(), name) for name in REQUIRED_COLUMNS]
    return F.array_compact(F.array(*missing))
