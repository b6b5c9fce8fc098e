"""Sector and market cap lookups from the manually maintained stock master, and sector metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import month_start_date
from closebook.functions.logic import all_not_null, first_matching_label
from closebook.functions.metrics import to_hundredths, sum_money
from closebook.operators.bars import bars_with_non_null_return, with_return
from closebook.operators.correlation import (
    MIN_COMMON_DAYS,
    collect_series,
    find_top_correlations,
)
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize


def stock_sectors(master: DataFrame) -> DataFrame:
    """Deduplicate the master by stock, taking the minimum non-null value of each field."""
    by_stock = master.where(all_not_null("stock")).groupBy("stock")
    return by_stock.agg(
        F.min("sector").alias("sector"), F.min("market_cap").alias("market_cap")
    )


def _get_sectors_by_symbol(master: DataFrame) -> DataFrame:
    return stock_sectors(master).withColumnRenamed("stock", "symbol")


def with_sector(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``sector`` and ``market_cap``. Expects at most one row per symbol per day."""
    return bars.join(_get_sectors_by_symbol(master), "symbol", "left")


def enrich_with_sector(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``sector``, ``market_cap`` and ``in_master`` to stored rows, handling symbol skew."""
    sector_lookup = _get_sectors_by_symbol(master).withColumn("in_master", F.lit(True))
    enriched = lookup_join(df, sector_lookup, ["symbol"], "left", spread_by="row_id")
    return enriched.withColumn("in_master", all_not_null("in_master"))


def compute_monthly_performance(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Roll up monthly turnover and mean return by sector and market cap, by sector, and overall."""
    bars_with_month = with_return(bars).withColumn(
        "month_start", month_start_date("trade_date")
    )
    symbol_totals = bars_with_month.groupBy("symbol", "month_start").agg(
        F.count("*").alias("bars"),
        sum_money("traded_value").alias("turnover"),
        F.count("daily_return_pct").alias("returns"),
        F.sum(to_hundredths(F.col("daily_return_pct"))).alias("return_sum"),
    )
    group_cols = ["month_start", "sector", "market_cap"]
    grain = first_matching_label(
        {"market": F.grouping("sector") == 1, "sector": F.grouping("market_cap") == 1},
        "size",
    )
    grouped = with_sector(symbol_totals, master).groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    )
    metrics = {
        "bar_count": F.sum("bars"),
        "stock_count": F.count("*"),
        "traded_value": sum_money("turnover"),
        "mean_return": F.try_divide(F.sum("return_sum"), F.sum("returns")) / 100,
    }
    totals = grouped.agg(
        grain.alias("grain"), *[expr.alias(name) for name, expr in metrics.items()]
    )
    return totals.select("month_start", "grain", "sector", "market_cap", *metrics)


def compute_daily_totals(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate volume, turnover, advancers and decliners per day and sector."""
    return (
        with_sector(with_return(bars), master)
        .groupBy("trade_date", "sector")
        .agg(
            F.count("*").alias("bar_count"),
            F.sum("volume").alias("volume"),
            sum_money("traded_value").alias("traded_value"),
            F.count_if(F.col("daily_return_pct") > 0).alias("advancers"),
            F.count_if(F.col("daily_return_pct") < 0).alias("decliners"),
        )
    )


def _get_daily_returns(bars: DataFrame) -> DataFrame:
    return_bps = to_hundredths(F.col("daily_return_pct")).alias("value")
    return bars_with_non_null_return(bars).select(
        F.col("symbol").alias("name"), "trade_date", return_bps
    )


def _get_sector_members(master: DataFrame) -> DataFrame:
    classified = stock_sectors(master).where(all_not_null("sector"))
    return classified.select(
        F.col("stock").alias("name"), F.col("sector").alias("pool")
    )


def find_sector_peers(
    bars: DataFrame, master: DataFrame, limit: int = 5, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Find each symbol's top peers in the same sector by daily return correlation."""
    series = collect_series(_get_daily_returns(bars), min_days).join(
        _get_sector_members(master), "name"
    )
    return find_top_correlations(series, None, limit, min_days).select(
        F.col("name").alias("symbol"),
        F.col("rank").alias("peer_rank"),
        F.col("match").alias("peer"),
        F.col("pool").alias("sector"),
        "common_days",
        "correlation",
    )


def infer_sectors(
    bars: DataFrame, master: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Match each unclassified symbol to the sector with the most correlated mean daily return."""
    daily_returns = materialize(
        _get_daily_returns(bars).join(_get_sector_members(master), "name", "left")
    )
    sector_returns = (
        daily_returns.where(all_not_null("pool"))
        .groupBy("pool", "trade_date")
        .agg((F.sum("value") / F.count("*")).alias("value"))
    )
    unclassified_series, sector_series = (
        collect_series(df, min_days).withColumn("pool", F.lit("market"))
        for df in (
            daily_returns.where(F.col("pool").isNull()),
            sector_returns.withColumnRenamed("pool", "name"),
        )
    )
    return find_top_correlations(
        unclassified_series, sector_series, 1, min_days
    ).select(
        F.col("name").alias("symbol"),
        F.col("match").alias("suggested_sector"),
        "correlation",
        "common_days",
    )
