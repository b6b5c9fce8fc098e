"""Build bars from stored rows by dropping incomplete rows and deduplicating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null
from closebook.functions.metrics import bar_metrics, daily_return_pct, round_to_cents
from closebook.operators.joins import lookup_join
from closebook.schema import BAR_KEY, PRICE_COLUMNS

# Roughly 80 years of trading sessions, so a symbol with more rows must have duplicate dates.
SKEW_THRESHOLD_ROWS = 20_000


def with_clean_values(df: DataFrame) -> DataFrame:
    """Add the four metrics, computed from unrounded values, and round all doubles to two places."""
    rounded = {
        name: round_to_cents(F.col(name)) for name in (*PRICE_COLUMNS, "traded_value")
    }
    return df.withColumns({**bar_metrics(), **rounded})


def is_usable() -> Column:
    """Return a predicate that is true when the bar key, high, low and close are all non-null."""
    return all_not_null(*BAR_KEY, "high_price", "low_price", "close_price")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` for each key.

    Uses an aggregate rather than a window, so partial aggregation reduces skewed keys before the
    shuffle. Each column is aggregated separately so that unused columns are pruned from the scan.
    """
    agg_exprs = [
        F.max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def deduplicate_bars(df: DataFrame) -> DataFrame:
    """Return the most recently written usable row for each symbol and day."""
    # String columns force a sort-based aggregation, and rows are stored roughly in date order.
    return latest_per_key(df.where(is_usable()), ["trade_date", "symbol"], "row_id")


def deduplicate_bars_by_symbol(
    df: DataFrame, skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Deduplicate like ``deduplicate_bars``, sharing the shuffle that per-symbol windows need.

    A skewed symbol with more than ``skew_threshold`` rows would overload its task, so it is
    deduplicated across all tasks before repartitioning by symbol.
    """
    usable = df.where(is_usable())
    counts = usable.groupBy("symbol").agg(F.count("*").alias("_crowd"))
    skewed_symbols = counts.where(F.col("_crowd") > skew_threshold)
    flagged = lookup_join(
        usable, skewed_symbols, ["symbol"], "left", spread_by="row_id"
    )
    non_skewed = flagged.where(F.col("_crowd").isNull())
    combined = non_skewed.unionByName(
        deduplicate_bars(flagged.where(all_not_null("_crowd")))
    )
    return latest_per_key(
        combined.drop("_crowd").repartition("symbol"), BAR_KEY, "row_id"
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the duplicated (symbol, day) keys with their ``copy_count`` and ``last_row_id``."""
    key_counts = df.groupBy(*BAR_KEY).agg(
        F.count("*").alias("copy_count"), F.max("row_id").alias("last_row_id")
    )
    return key_counts.where(F.col("copy_count") > 1)


def recency_key() -> Column:
    """Return a sort key that orders rows by ``trade_date`` (nulls first), then ``row_id``."""
    return F.struct("trade_date", "row_id")


def latest_bar_per_symbol(df: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol. Also supports streaming DataFrames."""
    return latest_per_key(df.where(is_usable()), ["symbol"], recency_key())


def with_return(bars: DataFrame) -> DataFrame:
    return bars.withColumn("daily_return_pct", daily_return_pct())


def bars_with_non_null_return(bars: DataFrame) -> DataFrame:
    return with_return(bars).where(all_not_null("daily_return_pct"))
