"""Incrementally update each symbol's latest indicator values from a stream of bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.bars import deduplicate_bars
from closebook.operators.indicators import INDICATOR_COLUMNS
from closebook.operators.joins import lookup_join
from closebook.operators.running_indicators import (
    SUMMARY_SCHEMA,
    advance,
    with_current_values,
)
from closebook.runtime import materialize
from closebook.sources.partitioned import PartitionedTable, collect_distinct_values
from closebook.streaming.batches import BarLog, process_available, symbol_bucket

_VALUE_COLUMNS = ("close_price", *INDICATOR_COLUMNS)
_VALUES_SCHEMA = ", ".join(f"{name} double" for name in _VALUE_COLUMNS)
_SCHEMA = f"{SUMMARY_SCHEMA}, bar_count bigint, {_VALUES_SCHEMA}, bucket int"


def maintain_indicators(
    rows: DataFrame,
    table_location: str,
    state_location: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Maintain one row of current indicators per symbol.

    In-order bars update a symbol's stored summary incrementally, without reading its history.
    Only symbols with late or corrected bars are replayed, from their buckets of the log. A retried
    batch is also treated as late data, so it produces the same rows.
    """
    spark = rows.sparkSession
    bucket = symbol_bucket(spark, table_location, num_buckets)
    bar_log = BarLog(spark, f"{state_location}/bars", ["volume"], bucket)
    table = PartitionedTable(spark, table_location, _SCHEMA, "bucket")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bars = bar_log.add(batch, batch_id)
        table.recover()
        summaries = table.read(collect_distinct_values(bars, "bucket"))
        earliest_dates = bars.groupBy("symbol").agg(F.min("trade_date").alias("first"))
        late_symbols = earliest_dates.join(summaries, "symbol").where(
            F.col("first") <= F.col("trade_date")
        )
        if late_buckets := collect_distinct_values(late_symbols, "bucket"):
            late_symbols = materialize(late_symbols.select("symbol"))
            replayed_bars = lookup_join(
                bar_log.read(late_buckets),
                late_symbols,
                ["symbol"],
                "left_semi",
                "row_id",
            )
            bars = bars.unionByName(replayed_bars)
            summaries = summaries.join(late_symbols, "symbol", "left_anti")
        updated_summaries = materialize(advance(summaries, deduplicate_bars(bars)))
        table.upsert(
            with_current_values(updated_summaries).withColumn("bucket", bucket),
            ["symbol"],
        )

    process_available(rows, state_location, process_batch)
    return table.read().select("symbol", "trade_date", "bar_count", *_VALUE_COLUMNS)
