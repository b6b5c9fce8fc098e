"""Helpers for DataFrames aggregated to at most one row per day.

These grow by only a few hundred rows a year regardless of market size, so they are safe to sort in
a single partition or to broadcast.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def day_order_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned, date-ordered window for a daily aggregate."""
    return Window.orderBy(date_col)


def join_per_day(
    df: DataFrame, daily_df: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Join a daily aggregate on ``date_col``, broadcasting it to avoid shuffling ``df``."""
    return df.join(F.broadcast(daily_df), date_col, how)
