"""Calendar helpers that are independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

INDIA_STANDARD_TIME = timezone(timedelta(hours=5, minutes=30))


def is_weekday(date_col: Column) -> Column:
    return F.weekday(date_col) < 5


def month_start_date(column: str) -> Column:
    """Truncate a date to the first day of its calendar month."""
    return F.trunc(column, "month")


def freshness_status(data_date: date, run_time: datetime) -> Column:
    """Format a price list's status line with its data date and last refresh time in IST."""
    local_time = run_time.astimezone(INDIA_STANDARD_TIME)
    return F.format_string(
        f"Data Date: %s | Last Update: %s {local_time:%H:%M} (IST)",
        F.date_format(F.lit(data_date), "dd-MMM-yyyy"),
        F.date_format(F.lit(local_time.date()), "dd-MMM"),
    )
