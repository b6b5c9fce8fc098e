"""Column expressions for per-bar price metrics and compounded returns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places using double arithmetic, never returning negative zero.

    Follows NumPy: multiply by 100, round half to even, divide by 100. Spark's ``round`` and
    ``bround`` use the decimal representation instead and round 1.015 to 1.02; this returns 1.01.
    """
    return F.rint(value * 100) / 100 + 0.0


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to whole hundredths. Sums never overflow and are exact to 2**53."""
    return F.rint(value * 100)


def to_decimal_hundredths(value: Column) -> Column:
    """Return ``to_hundredths`` as a decimal, so running totals stay precise despite outliers.

    Values that overflow 28 digits become null. Casting via ``bigint`` where possible is several
    times faster.
    """
    hundredths = to_hundredths(value)
    decimal_type = "decimal(28,0)"
    fast_path = F.when(
        F.abs(hundredths) < 2.0**63, hundredths.cast("bigint").cast(decimal_type)
    )
    return fast_path.otherwise(hundredths.try_cast(decimal_type))


def null_if_zero(column: str) -> Column:
    """Replace zero with null, since the exchange reports missing prices as zero."""
    return F.when(F.col(column) != 0, F.col(column))


def _pct_change_from_prev_close(price: Column) -> Column:
    return round_to_cents(
        (price - F.col("prev_close")) / null_if_zero("prev_close") * 100
    )


def daily_return_pct() -> Column:
    """Return the percentage change in the close from the exchange-reported previous close."""
    return _pct_change_from_prev_close(F.col("close_price"))


def bar_metrics() -> dict[str, Column]:
    """Compute daily return, range, range as a percentage of the open, and opening gap.

    Each metric is rounded only at the final step.
    """
    price_range = F.col("high_price") - F.col("low_price")
    return {
        "daily_return_pct": daily_return_pct(),
        "daily_range": round_to_cents(price_range),
        "range_pct": round_to_cents(price_range / null_if_zero("open_price") * 100),
        "gap_pct": _pct_change_from_prev_close(null_if_zero("open_price")),
    }


def sum_money(column: str) -> Column:
    """Sum two-decimal amounts, aggregating in cents to avoid accumulating floating-point error."""
    return F.sum(to_hundredths(F.col(column))) / 100


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def growth_factor(return_pct: Column) -> Column:
    return 1 + return_pct / 100


def gain_pct(growth: Column) -> Column:
    return (growth - 1) * 100


def win_or_loss(return_pct: Column) -> Column:
    """Label a return ``Win`` if positive and ``Loss`` otherwise. Null returns stay null."""
    return F.when(return_pct > 0, "Win").when(return_pct <= 0, "Loss")
