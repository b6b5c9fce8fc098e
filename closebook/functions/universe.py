"""Distinguish ordinary equities from other series and exchange-traded funds."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.fields import trim
from closebook.functions.logic import first_matching_label

# The exchange's series code for ordinary shares, and the keywords that identify fund symbols.
EQUITY_SERIES = "EQ"
FUND_KEYWORDS = ("BEES", "ETF", "GOLD", "LIQUID", "CASE", "SILVER", "LIQ")


def is_equity_series(series: Column) -> Column:
    return trim(series).eqNullSafe(EQUITY_SERIES)


def is_fund(symbol: Column, keywords: Sequence[str] = FUND_KEYWORDS) -> Column:
    """Return true if the symbol contains a keyword, ignoring ASCII case; false if it is null."""
    if not keywords:
        return F.lit(False)
    return symbol.isNotNull() & symbol.rlike(
        "(?i)" + "|".join(map(re.escape, keywords))
    )


def fund_keyword(symbol: Column, keywords: Sequence[str] = FUND_KEYWORDS) -> Column:
    """Return the first of ``keywords`` that the symbol contains, or null if none match."""
    return first_matching_label(
        {keyword: is_fund(symbol, [keyword]) for keyword in keywords}
    )
