"""Incrementally maintain current quotes and daily sector totals from streaming warehouse rows."""

from pyspark.sql import DataFrame

from closebook.functions.dates import month_start_date
from closebook.functions.logic import null_safe_isin
from closebook.operators.bars import (
    deduplicate_bars,
    latest_per_key,
    latest_bar_per_symbol,
    recency_key,
    with_return,
)
from closebook.operators.sectors import compute_daily_totals
from closebook.runtime import materialize
from closebook.schema import build_schema_ddl
from closebook.sources.partitioned import PartitionedTable, collect_distinct_values
from closebook.streaming.batches import BarLog, process_available, symbol_bucket

_QUOTE_COLUMNS = (
    "symbol",
    "trade_date",
    "row_id",
    "company",
    "close_price",
    "volume",
    "daily_return_pct",
)
_TOTALS_SCHEMA = (
    "trade_date date, sector string, bar_count bigint, volume bigint, traded_value double, "
    "advancers bigint, decliners bigint, month date"
)


def maintain_quotes(
    bars: DataFrame,
    table_location: str,
    state_location: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Maintain each symbol's latest price, volume and return.

    The table is the only state: each micro-batch is merged with the stored quotes in the affected
    buckets, keeping the latest record per symbol.
    """
    spark = bars.sparkSession
    bucket = symbol_bucket(spark, table_location, num_buckets).alias("bucket")
    table = PartitionedTable(
        spark,
        table_location,
        f"{build_schema_ddl(*_QUOTE_COLUMNS)}, bucket int",
        "bucket",
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        updates = materialize(
            with_return(latest_bar_per_symbol(batch)).select(*_QUOTE_COLUMNS, bucket)
        )
        table.recover()
        existing = table.read(collect_distinct_values(updates, "bucket")).join(
            updates, "symbol", "left_semi"
        )
        latest_quotes = latest_per_key(
            updates.unionByName(existing), ["symbol"], recency_key()
        )
        table.upsert(materialize(latest_quotes), ["symbol"])

    process_available(bars, state_location, process_batch)
    return table.read().drop("bucket")


def maintain_daily_totals(
    bars: DataFrame, stock_master: DataFrame, table_location: str, state_location: str
) -> DataFrame:
    """Maintain volume, turnover and advancers per day and sector.

    Totals are fully recomputed for each date in a micro-batch, so a corrected bar replaces its
    previous version and replaying a batch is idempotent.
    """
    spark = bars.sparkSession
    bar_log = BarLog(
        spark, f"{state_location}/bars", ["prev_close", "volume", "traded_value"]
    )
    table = PartitionedTable(spark, table_location, _TOTALS_SCHEMA, "month")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_bars = bar_log.add(batch, batch_id)
        trade_dates = collect_distinct_values(new_bars, "trade_date")
        months = {day.replace(day=1) for day in trade_dates}
        daily_bars = deduplicate_bars(
            bar_log.read(months).where(null_safe_isin("trade_date", trade_dates))
        )
        totals = compute_daily_totals(daily_bars, stock_master).withColumn(
            "month", month_start_date("trade_date")
        )
        table.upsert(materialize(totals), ["trade_date", "sector"])

    process_available(bars, state_location, process_batch)
    return table.read().drop("month")
