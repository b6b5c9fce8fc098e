"""Market and sector rankings, aggregations and correlations."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import market, sectors
from closebook.queries import inputs


def top_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 250 symbols by volume."""
    return market.get_volume_leaders(inputs.stored_rows(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers, excluding funds."""
    return market.get_top_movers(inputs.bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers, decliners and symbols above their 200-bar moving average."""
    return market.compute_market_breadth(inputs.bars(spark, data_dir))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return market.resample_bars(inputs.bars(spark, data_dir))


def symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility and market beta."""
    return market.compute_risk_metrics(inputs.bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly return and volume percentiles for setting screen thresholds."""
    return market.compute_monthly_quantiles(inputs.bars(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly turnover and mean return by sector and market cap, including totals."""
    return sectors.compute_monthly_performance(
        inputs.bars(spark, data_dir), inputs.master(spark, data_dir)
    )


def closest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five most correlated sector peers to identify concentration risk."""
    return sectors.find_sector_peers(
        inputs.bars(spark, data_dir), inputs.master(spark, data_dir)
    )


def infer_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the sector with the highest return correlation for each unclassified symbol."""
    return sectors.infer_sectors(
        inputs.bars(spark, data_dir), inputs.master(spark, data_dir)
    )
