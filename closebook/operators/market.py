"""Market-wide analytics. Inputs have one bar per symbol and day unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import month_start_date
from closebook.functions.logic import all_not_null, first_matching_label
from closebook.functions.metrics import to_hundredths, null_if_zero, sum_money
from closebook.functions.universe import FUND_KEYWORDS, is_fund
from closebook.operators.bars import (
    bars_with_non_null_return,
    is_usable,
    deduplicate_bars,
    with_return,
)
from closebook.operators.days import day_order_window, join_per_day
from closebook.operators.indicators import with_sequence_columns, sma_exceeds
from closebook.operators.joins import lookup_join
from closebook.operators.ranking import volume_sort_order, top_n_per_group
from closebook.schema import BAR_KEY

PERCENTILE_LEVELS = (1, 5, 25, 50, 75, 95, 99)


def get_volume_leaders(price_rows: DataFrame, limit: int = 250) -> DataFrame:
    """Return each day's top bars by volume, computed from stored warehouse rows.

    Company names are long and slow to aggregate, so they are joined only to the top-ranked bars.
    """
    bars = deduplicate_bars(price_rows).select(
        *BAR_KEY, "row_id", "volume", "close_price"
    )
    leaders = top_n_per_group(
        bars, ["trade_date"], volume_sort_order("symbol"), limit, "volume_rank"
    )
    company_names = price_rows.where(is_usable()).select(*BAR_KEY, "row_id", "company")
    enriched = lookup_join(
        company_names, leaders, [*BAR_KEY, "row_id"], "inner", spread_by="row_id"
    )
    return enriched.select(
        "trade_date", "volume_rank", "symbol", "company", "volume", "close_price"
    )


def get_top_movers(
    bars: DataFrame, limit: int = 10, fund_keywords: Sequence[str] = FUND_KEYWORDS
) -> DataFrame:
    """Return each day's top gainers and losers, excluding funds."""
    daily_return = F.col("daily_return_pct")
    movers = with_return(bars).where(
        ~is_fund(F.col("symbol"), fund_keywords) & (daily_return != 0)
    )
    labeled = movers.withColumn(
        "side", first_matching_label({"gainer": daily_return > 0}, "loser")
    )
    sort_order = [F.abs(daily_return).desc(), "symbol"]
    return top_n_per_group(
        labeled, ["trade_date", "side"], sort_order, limit, "mover_rank"
    ).select(
        "trade_date",
        "side",
        "mover_rank",
        "symbol",
        "close_price",
        "volume",
        "daily_return_pct",
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count each day's advancers, decliners and symbols above their 200-bar SMA."""
    daily_return = F.col("daily_return_pct")
    flagged = with_sequence_columns(with_return(bars)).withColumn(
        "is_above", sma_exceeds(1, 200)
    )
    net_advances = F.count_if(daily_return > 0) - F.count_if(daily_return < 0)
    return flagged.groupBy("trade_date").agg(
        F.count("*").alias("bar_count"),
        F.count_if(daily_return > 0).alias("advancers"),
        F.count_if(daily_return < 0).alias("decliners"),
        F.count_if(daily_return == 0).alias("unchanged"),
        F.sum(net_advances)
        .over(day_order_window("trade_date"))
        .alias("advance_decline_line"),
        F.count("is_above").alias("with_sma_200"),
        F.count_if("is_above").alias("above_sma_200"),
    )


def resample_bars(
    bars: DataFrame, frequencies: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to calendar ``frequencies``: any of week, month, quarter and year."""
    period_starts = F.array(
        *[F.trunc("trade_date", frequency) for frequency in frequencies]
    )
    periods = F.map_from_arrays(F.lit(list(frequencies)), period_starts)
    exploded_periods = F.explode(periods).alias("period_kind", "period_start")
    valid_open_date = F.when(
        null_if_zero("open_price").isNotNull(), F.col("trade_date")
    )
    # Repartition by symbol before exploding so each bar is shuffled once, not once per frequency.
    period_bars = bars.repartition("symbol").select("*", exploded_periods)
    return period_bars.groupBy("symbol", "period_kind", "period_start").agg(
        F.min_by("open_price", valid_open_date).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        F.sum("volume").alias("volume"),
        sum_money("traded_value").alias("traded_value"),
        F.sum("trades").alias("trades"),
        F.count("*").alias("bar_count"),
    )


def compute_risk_metrics(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each symbol's volatility, plus alpha and beta against the equal-weight market."""
    symbol_return = F.col("daily_return_pct")
    market_return = F.col("market_return")
    returns = bars_with_non_null_return(bars).select(*BAR_KEY, symbol_return)
    # Use an exact sum so that days with the same mean compare equal.
    mean_return = F.sum(to_hundredths(symbol_return)) / F.count("*") / 100
    daily_means = returns.groupBy("trade_date").agg(mean_return.alias("market_return"))
    has_market_variance = F.min(market_return) < F.max(market_return)
    metrics = (
        join_per_day(returns, daily_means, "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.avg(symbol_return).alias("mean_return"),
            F.stddev_samp(symbol_return).alias("volatility"),
            F.when(
                has_market_variance, F.regr_slope(symbol_return, market_return)
            ).alias("beta"),
            F.when(
                has_market_variance, F.regr_intercept(symbol_return, market_return)
            ).alias("alpha"),
        )
    )
    return metrics.where(F.col("return_count") >= min_returns)


def compute_monthly_quantiles(
    bars: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS, accuracy: int = 4000
) -> DataFrame:
    """Compute approximate monthly percentiles of return and volume.

    The relative rank error is at most ``1 / accuracy``.
    """
    metrics = with_return(bars).select(
        month_start_date("trade_date").alias("month_start"),
        F.col("daily_return_pct").alias("return"),
        F.col("volume").cast("double"),
    )
    unpivoted = metrics.unpivot("month_start", None, "metric", "value").where(
        all_not_null("value")
    )
    estimates = F.percentile_approx(
        "value", [level / 100 for level in levels], accuracy
    )
    quantiles = unpivoted.groupBy("month_start", "metric").agg(
        F.count("*").alias("value_count"),
        F.map_from_arrays(F.lit(list(levels)), estimates).alias("estimates"),
    )
    per_level = quantiles.select(
        "*", F.explode("estimates").alias("percent_level", "approx_value")
    )
    return per_level.select(
        "month_start", "metric", "percent_level", "value_count", "approx_value"
    )
