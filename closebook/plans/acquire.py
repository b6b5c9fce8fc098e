"""Jobs that process landed archives: write raw daily files and publish the latest price list."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import freshness_status
from closebook.functions.file_names import daily_file_name
from closebook.functions.universe import FUND_KEYWORDS
from closebook.operators.archives import (
    LIST_COLUMNS,
    read_archive_rows,
    get_latest_archives,
    get_invalid_archives,
    price_list_sort_order,
    find_latest_trading_day,
    unpack_archives,
)
from closebook.operators.day_files import unify_daily_headers
from closebook.operators.price_files import is_equity, is_well_formed
from closebook.operators.ranking import with_row_number
from closebook.runtime import materialize
from closebook.sources.landed import read_archives
from closebook.sources.partitioned import publish_table, published_location
from closebook.sources.raw_folder import write_raw_days
from closebook.sources.tables import read_table_if_exists
from closebook.sources.warehouse import set_aside

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 5
SNAPSHOT_SCHEMA = "line_no bigint, symbol string, volume bigint, close_price double, status_text string"
MALFORMED_COLUMNS = ("file_name", "archive_id", "line_id", "line_text")


def acquire_days(
    spark: SparkSession,
    archive_location: str,
    raw_location: str,
    rejects_location: str,
    keywords: Sequence[str] = FUND_KEYWORDS,
) -> DataFrame:
    """Unpack landed archives and write each day's ordinary equities to a raw price file.

    Lines keep all their source columns and are sorted by volume descending. Invalid archives,
    segments missing a required bar column, and malformed lines are written to the rejects location.
    Returns the file name, line number and price list columns of each written line.
    """
    archives, blocks = unpack_archives(read_archives(spark, archive_location))
    archives_by_day = archives.groupBy(daily_file_name(F.col("archive_date")))
    usable_by_file = dict(
        archives_by_day.agg(F.bool_or(F.col("verdict") == "usable")).collect()
    )
    file_names = [name for name in usable_by_file if usable_by_file[name]]
    set_aside(
        get_invalid_archives(archives),
        rejects_location,
        "archives",
        judged=usable_by_file,
    )

    latest_archives = get_latest_archives(archives)
    rows = read_archive_rows(blocks, latest_archives).where(
        ~is_well_formed() | is_equity(keywords)
    )
    rows = materialize(
        unify_daily_headers(rows, latest_archives).select(
            *MALFORMED_COLUMNS,
            "is_malformed",
            "archive_date",
            "header_line",
            *LIST_COLUMNS
        )
    )
    malformed = rows.where(~is_well_formed()).select(*MALFORMED_COLUMNS)
    set_aside(malformed, rejects_location, "archive_lines", judged=file_names)
    written = write_raw_days(
        rows.where(is_well_formed()), price_list_sort_order(), file_names, raw_location
    )
    return written.select("file_name", "line_no", *LIST_COLUMNS)


def publish_snapshot(
    spark: SparkSession,
    archive_location: str,
    output_location: str,
    run_time: datetime | None = None,
    keywords: Sequence[str] = FUND_KEYWORDS,
) -> DataFrame:
    """Publish the latest weekday's price list from the five days up to ``run_time`` (default: now).

    The price list and its status line share one table, so they are updated together. If the lookback
    window has no data, the existing snapshot is retained. Returns the currently published snapshot.
    """
    run_time = run_time or datetime.now(UTC)
    today = run_time.astimezone(UTC).date()
    is_recent = F.col("archive_date").between(
        today - timedelta(LOOKBACK_DAYS - 1), today
    )
    archives = read_archives(spark, archive_location).where(is_recent)
    latest = find_latest_trading_day(archives, keywords)
    if latest is None:
        log.warning(
            "No trading day in the %d days to %s; the old list stays",
            LOOKBACK_DAYS,
            today,
        )
        snapshot_location = published_location(output_location, "snapshot")
        return read_table_if_exists(spark, snapshot_location, SNAPSHOT_SCHEMA)
    trade_date, rows = latest
    status = freshness_status(trade_date, run_time).alias("status_text")
    price_list = with_row_number(rows, [], price_list_sort_order(), "line_no")
    return publish_table(
        price_list.select("line_no", *LIST_COLUMNS, status), output_location, "snapshot"
    )
