"""Incrementally maintain the published price list from a stream of archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import is_weekday
from closebook.functions.universe import FUND_KEYWORDS
from closebook.operators.archives import (
    read_listed_equities,
    unpack_archives,
    unusable_archives,
    get_usable_archives,
)
from closebook.runtime import materialize
from closebook.sources.partitioned import (
    PartitionedTable,
    cluster_for_write,
    collect_distinct_values,
    overwrite_partitions,
    publish_table,
    published_location,
)
from closebook.sources.tables import create_empty_df, read_table_if_exists
from closebook.streaming.batches import process_available

_PRICE_LIST_SCHEMA = "archive_date date, archive_id bigint, symbol string, volume bigint, close_price double"
_FETCH_SCHEMA = "archive_date date, segment_id bigint, archive_id bigint"


def maintain_price_list(
    archives: DataFrame,
    output_location: str,
    state_location: str,
    fund_keywords: Sequence[str] = FUND_KEYWORDS,
) -> DataFrame:
    """Maintain ``price_list``, a snapshot of ordinary equities for the latest weekday with any.

    Each archive is unpacked once. Its filtered rows are stored by date, because a later fetch can
    leave the latest date empty and force a fallback to an earlier one. A batch containing only
    older dates leaves the snapshot unchanged. Unusable archives are recorded in
    ``unusable_archives`` and otherwise ignored.
    """
    spark = archives.sparkSession
    lines_table, fetches_table = (
        PartitionedTable(
            spark, f"{state_location}/{name}", f"{schema}, batch bigint", "archive_date"
        )
        for name, schema in [("lines", _PRICE_LIST_SCHEMA), ("fetches", _FETCH_SCHEMA)]
    )

    def read_price_list() -> DataFrame:
        return read_table_if_exists(
            spark, published_location(output_location, "price_list"), _PRICE_LIST_SCHEMA
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def write_state(df: DataFrame, table: PartitionedTable) -> None:
            with_batch_id = cluster_for_write(df, "archive_date").withColumn(
                "batch", F.lit(batch_id)
            )
            overwrite_partitions(with_batch_id, table.location, "archive_date", "batch")

        on_weekday = is_weekday(F.col("archive_date"))
        inspected, blocks = unpack_archives(batch, with_text=on_weekday)
        unusable = unusable_archives(inspected).withColumn("batch", F.lit(batch_id))
        overwrite_partitions(unusable, f"{output_location}/unusable_archives", "batch")
        usable = get_usable_archives(inspected).where(on_weekday)
        if archive_dates := collect_distinct_values(usable, "archive_date"):
            write_state(
                read_listed_equities(blocks, usable, fund_keywords).drop("line_id"),
                lines_table,
            )
            write_state(
                usable.select("archive_date", "segment_id", "archive_id"), fetches_table
            )
            published_row = read_price_list().first()
            if (
                published_row is None
                or max(archive_dates) >= published_row.archive_date
            ):
                publish_table(
                    _get_latest_price_list(lines_table, fetches_table),
                    output_location,
                    "price_list",
                )

    process_available(archives, state_location, process_batch)
    return read_price_list()


def _get_latest_price_list(
    lines_table: PartitionedTable, fetches_table: PartitionedTable
) -> DataFrame:
    """Return the rows from each segment's latest fetch for the most recent non-empty date.

    Older partitions are not read.
    """
    for day in sorted(lines_table.stored_partitions(), reverse=True):
        latest_fetches = (
            fetches_table.read([day])
            .groupBy("segment_id")
            .agg(F.max("archive_id").alias("id"))
        )
        prices = lines_table.read([day]).join(
            latest_fetches, F.col("archive_id") == F.col("id"), "left_semi"
        )
        prices = materialize(prices.drop("batch"))
        if not prices.isEmpty():
            return prices
    return create_empty_df(lines_table.spark, _PRICE_LIST_SCHEMA)
