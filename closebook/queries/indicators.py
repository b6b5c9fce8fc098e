"""Technical indicators, and the signals and screens built on them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import indicators, sectors, signals, trades
from closebook.plans import indicators as indicator_table
from closebook.queries import inputs
from closebook.runtime import create_work_folder
from closebook.schema import BAR_KEY

LAST_BUILD = datetime(2025, 9, 30, tzinfo=UTC)
_TABLE_COLUMNS = (*BAR_KEY, "close_price", *indicators.INDICATOR_COLUMNS)


def _load_sequenced_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.with_sequence_columns(inputs.bars(spark, data_dir))


def _compute_smoothed_indicators(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    smoothed = indicators.with_smoothed_indicators(
        _load_sequenced_bars(spark, data_dir)
    )
    return smoothed.select(*BAR_KEY, *columns)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lagged and exchange-reported previous closes; a mismatch suggests a gap or split."""
    closes_differ = (F.col("prev_close") != F.col("lag_close")).alias("closes_differ")
    return _load_sequenced_bars(spark, data_dir).select(
        *BAR_KEY, "close_price", "prev_close", "lag_close", "lag_date", closes_differ
    )


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 9, 44 and 200 bars."""
    averages = [
        indicators.sma(n).alias(f"sma_{n}") for n in indicators.STANDARD_PERIODS.sma
    ]
    return _load_sequenced_bars(spark, data_dir).select(
        *BAR_KEY, "close_price", *averages
    )


def ema_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-period exponential moving average of the close."""
    return _compute_smoothed_indicators(spark, data_dir, "close_price", "ema_20")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index of the close."""
    return _compute_smoothed_indicators(spark, data_dir, "close_price", "rsi_14")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving average convergence/divergence with periods 12, 26 and 9."""
    return _compute_smoothed_indicators(
        spark, data_dir, "close_price", "macd_line", "macd_signal", "macd_hist"
    )


def atr_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and the 14-period average true range."""
    return _compute_smoothed_indicators(spark, data_dir, "true_range", "atr_14")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar average volume and the ratio of each bar's volume to it."""
    bars = indicators.with_volume_ratio(_load_sequenced_bars(spark, data_dir))
    return bars.select(*BAR_KEY, "volume", "avg_volume_20", "volume_ratio")


def build_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full history with all ten indicators and save it as the indicator table."""
    history_location = inputs.history_location(data_dir)
    table_location = create_work_folder(spark, "indicators")
    return indicator_table.build(spark, history_location, table_location).select(
        *_TABLE_COLUMNS
    )


def refresh_indicators(
    spark: SparkSession, data_dir: str, last_build: datetime = LAST_BUILD
) -> DataFrame:
    """Build the indicator table as of ``last_build``, refresh it, and return the affected rows."""
    history_location = inputs.history_location(data_dir)
    table_location = create_work_folder(spark, "indicators")
    indicator_table.build(
        spark, history_location, table_location, loaded_before=last_build
    )
    return indicator_table.refresh(spark, history_location, table_location).select(
        *_TABLE_COLUMNS
    )


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits and back-adjust earlier closes to be comparable with current prices."""
    return signals.adjust_for_splits(inputs.bars(spark, data_dir))


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 52-week high and low, and flag new highs and lows."""
    return signals.compute_rolling_high_low(inputs.bars(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars on which a faster moving average crosses a slower one."""
    return signals.detect_crossovers(inputs.bars(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each stock only while a fast SMA is above a slow one, versus buy-and-hold."""
    return signals.backtest_crossovers(inputs.bars(spark, data_dir))


def indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each day for stocks in an uptrend that trade on unusually high volume."""
    matches = signals.filter_high_volume_uptrends(inputs.bars(spark, data_dir))
    return sectors.with_sector(matches, inputs.master(spark, data_dir)).select(
        *BAR_KEY, "sector", "close_price", "sma_44", "sma_200", "volume", "volume_ratio"
    )


def screen_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a trade per screen signal, entering at the next open with ATR-based stop and target."""
    return trades.simulate_trades(inputs.bars(spark, data_dir))
