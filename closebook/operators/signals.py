"""Trading signals, screens and split adjustments computed over each symbol's price history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null
from closebook.functions.metrics import gain_pct, growth_factor
from closebook.operators.bars import with_return
from closebook.operators.indicators import (
    with_sequence_columns,
    sma,
    sma_exceeds,
    with_volume_ratio,
)
from closebook.schema import BAR_KEY

CROSSOVER_PAIRS = ((9, 44), (44, 200))
BACKTEST_PAIRS = ((9, 44), (9, 200), (44, 200))


def _period_columns(fast: int, slow: int) -> list[Column]:
    return [F.lit(fast).alias("fast_period"), F.lit(slow).alias("slow_period")]


def _explode_pair_states(bars: DataFrame, states: list[Column]) -> DataFrame:
    """Explode each bar into one row per struct in ``states``, with the struct fields as columns."""
    return (
        with_sequence_columns(bars)
        .withColumn("states", F.array(*states))
        .select("*", F.inline("states"))
    )


def detect_crossovers(
    bars: DataFrame, pairs: Sequence[tuple[int, int]] = CROSSOVER_PAIRS
) -> DataFrame:
    """Return bars where a pair's fast SMA crosses above the slow SMA, or falls back to or below it."""
    states = [
        F.struct(
            *_period_columns(fast, slow),
            sma_exceeds(fast, slow).alias("is_above"),
            sma_exceeds(fast, slow, bars_ago=1).alias("was_above"),
            sma(fast).alias("fast_sma"),
            sma(slow).alias("slow_sma"),
        )
        for fast, slow in pairs
    ]
    return (
        _explode_pair_states(bars, states)
        .where(F.col("is_above") != F.col("was_above"))
        .select(
            *BAR_KEY,
            "fast_period",
            "slow_period",
            F.when(F.col("is_above"), "up").otherwise("down").alias("direction"),
            "close_price",
            "fast_sma",
            "slow_sma",
        )
    )


def backtest_crossovers(
    bars: DataFrame, pairs: Sequence[tuple[int, int]] = BACKTEST_PAIRS
) -> DataFrame:
    """Compare buy-and-hold with holding a symbol only while its fast SMA is above its slow SMA.

    Each bar's position depends only on prior closes, avoiding look-ahead bias. Transaction costs
    are ignored.
    """
    states = [
        F.struct(
            *_period_columns(fast, slow),
            sma_exceeds(fast, slow, bars_ago=1).alias("is_held"),
        )
        for fast, slow in pairs
    ]
    tested_bars = _explode_pair_states(with_return(bars), states).where(
        all_not_null("is_held", "daily_return_pct")
    )
    growth = growth_factor(F.col("daily_return_pct"))
    strategy_growth = F.when(F.col("is_held"), growth).otherwise(1.0)
    return tested_bars.groupBy("symbol", "fast_period", "slow_period").agg(
        F.count("*").alias("tested_bars"),
        F.count_if("is_held").alias("held_bars"),
        gain_pct(F.product(strategy_growth)).alias("strategy_return_pct"),
        gain_pct(F.product(growth)).alias("always_return_pct"),
    )


def with_screen_signal(bars: DataFrame, min_volume_ratio: float = 2) -> DataFrame:
    """Apply ``with_sequence_columns`` and add ``is_signal``; see ``filter_high_volume_uptrends``."""
    trends = with_sequence_columns(bars).withColumns(
        {
            "sma_44": sma(44),
            "sma_200": sma(200),
            "is_uptrend": sma_exceeds(1, 44) & sma_exceeds(44, 200),
        }
    )
    volume_sum = F.col("volume_sum")
    is_high_volume = (volume_sum > 0) & (
        F.col("volume").cast("decimal(20,0)") * 20 >= volume_sum * min_volume_ratio
    )
    return with_volume_ratio(trends, 20).withColumn(
        "is_signal", F.col("is_uptrend") & is_high_volume
    )


def filter_high_volume_uptrends(
    bars: DataFrame, min_volume_ratio: float = 2
) -> DataFrame:
    """Return bars with close > SMA 44 > SMA 200 and volume >= ``min_volume_ratio`` * 20-bar mean."""
    signals = with_screen_signal(bars, min_volume_ratio).where("is_signal")
    return signals.select(
        *BAR_KEY, "close_price", "sma_44", "sma_200", "volume", "volume_ratio"
    )


def compute_rolling_high_low(bars: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Compute the high and low over each bar and the prior ``lookback_days``, and flag new extremes.

    A sliding window frame would rescan the full lookback for every bar. Instead, dates are bucketed
    into spans of ``lookback_days``. Each lookback is then a prefix of the current span plus a suffix
    of the previous one, so two running extrema cover it (van Herk, 1992).
    """
    epoch_day = F.unix_date("trade_date")
    current_span = F.floor(epoch_day / lookback_days)
    span_window = Window.partitionBy("symbol", "span")
    suffix_window = span_window.orderBy(F.desc("offset"), "is_own").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = span_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )

    exploded = (
        bars.repartition("symbol")
        .withColumn("span", F.explode(F.array(current_span, current_span + 1)))
        .withColumns(
            {
                "offset": F.pmod(epoch_day, F.lit(lookback_days)),
                "is_own": F.col("span") == current_span,
            }
        )
    )
    suffix_extrema = {
        "old_high": F.max(F.when(~F.col("is_own"), F.col("high_price"))).over(
            suffix_window
        ),
        "old_low": F.min(F.when(~F.col("is_own"), F.col("low_price"))).over(
            suffix_window
        ),
    }
    combined_extrema = {
        "old_high": F.greatest("old_high", F.max("high_price").over(prefix_window)),
        "old_low": F.least("old_low", F.min("low_price").over(prefix_window)),
    }
    bars_with_extrema = (
        exploded.withColumns(suffix_extrema)
        .where("is_own")
        .withColumns(combined_extrema)
    )
    return bars_with_extrema.select(
        *BAR_KEY,
        "close_price",
        F.greatest("high_price", "old_high").alias("year_high"),
        F.least("low_price", "old_low").alias("year_low"),
        (F.col("high_price") > F.col("old_high")).eqNullSafe(True).alias("new_high"),
        (F.col("low_price") < F.col("old_low")).eqNullSafe(True).alias("new_low"),
    )


def with_adjust_factor(
    bars: DataFrame, no_split_range: tuple[float, float] = (0.7, 1.5)
) -> DataFrame:
    """Add ``split_ratio`` and the ``adjust_factor`` that back-adjusts prices to the latest bar.

    After a split the exchange restates ``prev_close``. A split is detected when its ratio to the
    previous bar's actual close falls outside ``no_split_range``.
    """
    date_desc_window = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    later_bars_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    restated_close = F.col("prev_close")
    actual_close = F.col("lag_close")
    ratio = F.when(
        (restated_close > 0) & (actual_close > 0),
        F.try_divide(restated_close, actual_close),
    )
    return (
        bars.withColumn("lag_close", F.lead("close_price").over(date_desc_window))
        .withColumn("split_ratio", F.when(~ratio.between(*no_split_range), ratio))
        .withColumn(
            "adjust_factor",
            F.coalesce(F.product("split_ratio").over(later_bars_window), F.lit(1.0)),
        )
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust closes for splits so they are comparable with each symbol's latest close."""
    adjusted_close = (F.col("close_price") * F.col("adjust_factor")).alias(
        "adjusted_close"
    )
    return with_adjust_factor(bars).select(
        *BAR_KEY, "close_price", "split_ratio", "adjust_factor", adjusted_close
    )
