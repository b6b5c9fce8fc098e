"""Technical indicators over one bar per symbol and day.

Periods count bars, not calendar days. All indicators use built-in window functions with constant
work per bar regardless of the period, and share a single shuffle by symbol. Spark prunes unselected
columns, so only the requested indicators are computed.

RSI and ATR follow J. W. Wilder, *New Concepts in Technical Trading Systems* (1978).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.metrics import to_decimal_hundredths
from closebook.operators.recurrence import Recurrence, solve_recurrences


@dataclass(frozen=True)
class IndicatorPeriods:
    """The period of each indicator, in bars. Periods determine column names, e.g. ``sma_44``."""

    sma: tuple[int, ...] = (9, 44, 200)
    ema: int = 20
    rsi: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    atr: int = 14
    volume: int = 20

    def __post_init__(self) -> None:
        smoothing_periods = (
            self.ema,
            self.rsi,
            self.macd_fast,
            self.macd_slow,
            self.macd_signal,
            self.atr,
        )
        if min(*self.sma, *smoothing_periods, self.volume) < 2:
            raise ValueError("Every period must be at least two bars")

    @property
    def first_bars(self) -> dict[str, int]:
        """Map each indicator column to the number of the first bar on which it has a value."""
        signal_bar = self.macd_slow + self.macd_signal - 1
        return {
            "lag_close": 2,
            **{f"sma_{period}": period for period in self.sma},
            f"ema_{self.ema}": self.ema,
            f"rsi_{self.rsi}": self.rsi + 1,
            "macd_line": self.macd_slow,
            "macd_signal": signal_bar,
            "macd_hist": signal_bar,
            f"atr_{self.atr}": self.atr,
            f"avg_volume_{self.volume}": self.volume,
            "volume_ratio": self.volume,
        }

    @property
    def columns(self) -> list[str]:
        return list(self.first_bars)


STANDARD_PERIODS = IndicatorPeriods()
INDICATOR_COLUMNS = tuple(STANDARD_PERIODS.columns)


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_sequence_columns(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, ``lag_date``, ``lag_close``, and the running totals used for moving sums."""
    cumulative_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close = to_decimal_hundredths(F.col("close_price"))
    return bars.withColumns(
        {
            "bar_no": F.row_number().over(symbol_date_window()),
            "lag_date": F.lag("trade_date").over(symbol_date_window()),
            "lag_close": F.lag("close_price").over(symbol_date_window()),
            "close_total": F.sum(F.zeroifnull(close)).over(cumulative_window),
            "close_count": F.count(close).over(cumulative_window),
            "volume_total": F.sum(F.zeroifnull("volume").cast("decimal(20,0)")).over(
                cumulative_window
            ),
            "volume_count": F.count("volume").over(cumulative_window),
        }
    )


def null_before_bar(first_bar: int, value: Column) -> Column:
    """Return ``value`` from a symbol's ``first_bar`` onward, and null before it."""
    return F.when(F.col("bar_no") >= first_bar, value)


def _moving_sum(total_col: str, period: int, bars_ago: int = 0) -> Column:
    """Compute a ``period``-bar moving sum from a running total, lagged by ``bars_ago``."""
    end_total = (
        F.lag(total_col, bars_ago).over(symbol_date_window())
        if bars_ago
        else F.col(total_col)
    )
    return null_before_bar(
        period + bars_ago,
        end_total - F.lag(total_col, period + bars_ago, 0).over(symbol_date_window()),
    )


def _complete_sum(name: str, period: int, bars_ago: int = 0) -> Column:
    is_complete = _moving_sum(f"{name}_count", period, bars_ago) == period
    return F.when(is_complete, _moving_sum(f"{name}_total", period, bars_ago))


def sma(period: int) -> Column:
    """Return the mean of the last ``period`` closes, for bars from ``with_sequence_columns``.

    The result is null if any close in the window is too large to sum exactly (1e26 or more).
    """
    return _complete_sum("close", period).cast("double") / (100 * period)


def sma_exceeds(fast_period: int, slow_period: int, bars_ago: int = 0) -> Column:
    """Check whether the fast SMA is strictly above the slow SMA, using exact integer arithmetic."""
    fast_sum, slow_sum = (
        _complete_sum("close", period, bars_ago)
        for period in (fast_period, slow_period)
    )
    return fast_sum * slow_period > slow_sum * fast_period


def volume_sum(period: int) -> Column:
    """Return the exact sum of the last ``period`` volumes, or null if any of them is null."""
    return _complete_sum("volume", period)


def with_volume_ratio(
    sequenced_bars: DataFrame, period: int = STANDARD_PERIODS.volume
) -> DataFrame:
    """Add ``volume_sum``, the average volume, and each bar's volume-to-average ratio."""
    avg_volume = F.col("volume_sum").cast("double") / period
    return sequenced_bars.withColumn("volume_sum", volume_sum(period)).withColumns(
        {
            f"avg_volume_{period}": avg_volume,
            "volume_ratio": F.try_divide("volume", avg_volume),
        }
    )


def true_range(high: Column, low: Column, lag_close: Column) -> Column:
    """Return the high-low range, extended to include the previous close if there is one."""
    return F.greatest(high - low, F.abs(high - lag_close), F.abs(low - lag_close))


def relative_strength(gain: Column, loss: Column) -> Column:
    """Return the RSI: smoothed gain as a percentage of gain plus loss, or 50 with no movement."""
    return F.coalesce(100 * F.try_divide(gain, gain + loss), F.lit(50.0))


def _ema_from_zero(value: Column, period: int) -> Recurrence:
    """Build the EMA recurrence for a series whose first value is zero."""
    alpha = 2 / (period + 1)
    return Recurrence(value * alpha, 1 - alpha)


def _deviation_from_ema(change: Column, period: int) -> Recurrence:
    """Build the recurrence for a series minus its EMA.

    It depends only on bar-to-bar changes, which keeps rounding errors small.
    """
    decay = 1 - 2 / (period + 1)
    return Recurrence(change * decay, decay)


def _wilder_average(value: Column, period: int, seed_bar: int) -> Recurrence:
    """Build the recurrence for Wilder's moving average.

    Early values are scaled so that the result at ``seed_bar`` is their simple mean.
    """
    decay = 1 - 1 / period
    bars_since_seed = F.col("bar_no") - seed_bar
    scale = F.when(bars_since_seed < 0, F.pow(decay, bars_since_seed)).otherwise(1.0)
    return Recurrence(value * scale / period, decay)


def with_smoothed_indicators(
    sequenced_bars: DataFrame, periods: IndicatorPeriods = STANDARD_PERIODS
) -> DataFrame:
    """Add ``true_range`` and the recursive indicators: EMA, RSI, MACD and ATR."""
    close = F.col("close_price")
    lag_close = F.col("lag_close")
    change = F.zeroifnull(close - lag_close)
    base_recurrences = {
        "_over_ema": _deviation_from_ema(change, periods.ema),
        "_over_fast": _deviation_from_ema(change, periods.macd_fast),
        "_over_slow": _deviation_from_ema(change, periods.macd_slow),
        "_gain": _wilder_average(
            F.greatest(change, F.lit(0.0)), periods.rsi, seed_bar=periods.rsi + 1
        ),
        "_loss": _wilder_average(
            F.greatest(-change, F.lit(0.0)), periods.rsi, seed_bar=periods.rsi + 1
        ),
        "_atr": _wilder_average(F.col("true_range"), periods.atr, seed_bar=periods.atr),
    }
    macd_line = F.col("_over_slow") - F.col("_over_fast")
    signal_recurrence = {"_signal": _ema_from_zero(macd_line, periods.macd_signal)}
    indicators = {
        f"ema_{periods.ema}": close - F.col("_over_ema"),
        f"rsi_{periods.rsi}": relative_strength(F.col("_gain"), F.col("_loss")),
        "macd_line": macd_line,
        "macd_signal": F.col("_signal"),
        "macd_hist": macd_line - F.col("_signal"),
        f"atr_{periods.atr}": F.col("_atr"),
    }
    masked_indicators = {
        name: null_before_bar(periods.first_bars[name], value)
        for name, value in indicators.items()
    }
    bar_range = true_range(F.col("high_price"), F.col("low_price"), lag_close)
    smoothed = solve_recurrences(
        sequenced_bars.withColumn("true_range", bar_range),
        base_recurrences,
        signal_recurrence,
    )
    return smoothed.withColumns(masked_indicators).drop(
        *base_recurrences, *signal_recurrence
    )


def with_indicators(
    bars: DataFrame, periods: IndicatorPeriods = STANDARD_PERIODS
) -> DataFrame:
    """Add all indicators in ``periods.columns``. Each is null until its symbol has enough bars."""
    sma_columns = {f"sma_{period}": sma(period) for period in periods.sma}
    with_averages = with_volume_ratio(
        with_sequence_columns(bars).withColumns(sma_columns), periods.volume
    )
    return with_smoothed_indicators(with_averages, periods).select(
        *bars.columns, *periods.columns
    )
