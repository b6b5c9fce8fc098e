"""Simulate a trade for each screen signal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import first_matching_label
from closebook.functions.metrics import gain_pct
from closebook.operators.indicators import with_smoothed_indicators
from closebook.operators.signals import with_adjust_factor, with_screen_signal

_PRICE_AND_ATR_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "atr_14",
)


def simulate_trades(
    bars: DataFrame,
    stop_multiple: float = 2,
    target_multiple: float = 3,
    max_bars: int = 20,
) -> DataFrame:
    """Buy at the open after each signal; exit at the stop loss, the target or after ``max_bars``.

    The stop and target are offset from the entry price by the given multiples of the signal's ATR.
    If a bar hits both, the stop takes precedence. If it gaps past the exit level, the trade fills at
    the open. All prices are split-adjusted. A trade stays ``open`` if the data ends before an exit.
    """
    entry_price = F.get("held", 0)["open_price"]
    atr = F.col("signal.atr_14")
    trades = (
        _signals_with_next_bars(bars, max_bars)
        .where(entry_price > 0)
        .withColumns(
            {
                "entry_price": entry_price,
                "stop_price": entry_price - stop_multiple * atr,
                "target_price": entry_price + target_multiple * atr,
            }
        )
    )

    def evaluate_exit(bar: Column, index: Column) -> Column:
        is_stop_hit = bar["low_price"] <= F.col("stop_price")
        is_target_hit = bar["high_price"] >= F.col("target_price")
        reason = first_matching_label(
            {
                "stop": is_stop_hit,
                "target": is_target_hit,
                "time": index + 1 == max_bars,
            }
        )
        open_price = F.when(bar["open_price"] > 0, bar["open_price"])
        exit_price = F.when(is_stop_hit, F.least(open_price, F.col("stop_price")))
        exit_price = exit_price.when(
            is_target_hit, F.greatest(open_price, F.col("target_price"))
        )
        return F.struct(
            reason.alias("reason"),
            bar["trade_date"].alias("exit_date"),
            exit_price.otherwise(bar["close_price"]).alias("exit_price"),
            (index + 1).alias("bars_held"),
        )

    exits = F.filter(
        F.transform("held", evaluate_exit),
        lambda candidate: candidate["reason"].isNotNull(),
    )
    return trades.withColumn("end", F.get(exits, 0)).select(
        "symbol",
        F.col("signal.trade_date").alias("signal_date"),
        F.get("held", 0)["trade_date"].alias("entry_date"),
        "entry_price",
        "stop_price",
        "target_price",
        F.nvl("end.reason", F.lit("open")).alias("exit_reason"),
        "end.exit_date",
        "end.exit_price",
        "end.bars_held",
        gain_pct(F.col("end.exit_price") / F.col("entry_price")).alias("return_pct"),
    )


def _signals_with_next_bars(bars: DataFrame, max_bars: int) -> DataFrame:
    """Return each ``signal`` with its subsequent bars as ``held``, sliced from a per-symbol array."""
    enriched = with_adjust_factor(with_smoothed_indicators(with_screen_signal(bars)))
    adjusted_prices = [
        (F.col(name) * F.col("adjust_factor")).alias(name)
        for name in _PRICE_AND_ATR_COLUMNS
    ]
    bar_struct = F.struct("bar_no", "trade_date", "is_signal", *adjusted_prices)
    series = enriched.groupBy("symbol").agg(
        F.sort_array(F.collect_list(bar_struct)).alias("bars")
    )

    def with_next_bars(signal: Column) -> Column:
        next_bars = F.slice("bars", signal["bar_no"] + 1, max_bars)
        return F.struct(signal.alias("signal"), next_bars.alias("held"))

    signals = F.filter("bars", lambda bar: bar["is_signal"])
    return series.select("symbol", F.inline(F.transform(signals, with_next_bars)))
