"""Helpers for processing a stream in micro-batches and persisting state between them."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import month_start_date
from closebook.operators.bars import is_usable
from closebook.runtime import materialize_as_table
from closebook.schema import BAR_KEY, build_schema_ddl
from closebook.sources import filesystem
from closebook.sources.partitioned import (
    PartitionedTable,
    cluster_for_write,
    overwrite_partitions,
)


def process_available(
    stream: DataFrame,
    state_location: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on all new data since the checkpoint in ``state_location``."""
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", f"{state_location}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()


class BarLog:
    """A log of the usable bars from a stream, projected to the core bar columns plus ``columns``.

    Any historical bar may be corrected, so all bars must be retained. Write-once Parquet files are
    far cheaper than the state store at this volume. The log is partitioned by ``month``, or by the
    symbol's ``bucket`` if one is given, and reads list only the requested partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Sequence[str],
        bucket: Column | None = None,
    ) -> None:
        self._columns = [
            "row_id",
            *BAR_KEY,
            "high_price",
            "low_price",
            "close_price",
            *columns,
        ]
        partition_column, partition_type = (
            ("month", "date") if bucket is None else ("bucket", "int")
        )
        self._partition = (
            month_start_date("trade_date") if bucket is None else bucket
        ).alias(partition_column)
        schema = f"{build_schema_ddl(*self._columns)}, {partition_column} {partition_type}, batch bigint"
        self._table = PartitionedTable(spark, location, schema, partition_column)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's usable rows, overwriting any previous attempt at the batch."""
        rows = materialize_as_table(
            batch.where(is_usable()).select(*self._columns, self._partition)
        )
        partition_column = self._table.partition
        batch_rows = cluster_for_write(rows, partition_column).withColumn(
            "batch", F.lit(batch_id)
        )
        overwrite_partitions(
            batch_rows, self._table.location, partition_column, "batch"
        )
        return rows

    def partitions(self) -> list:
        return self._table.stored_partitions()

    def read(self, partitions: Collection) -> DataFrame:
        return self._table.read(partitions).drop("batch")


def symbol_bucket(
    spark: SparkSession, table_location: str, num_buckets: int | None
) -> Column:
    """Return the hash bucket expression used to partition a table with one row per symbol.

    A batch rewrites only the buckets containing its symbols. The bucket count is fixed on first
    use and stored with the table. ``num_buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """
    marker = f"{table_location}/_buckets"
    stored_count = filesystem.read_latest_marker(spark, marker)
    if stored_count is None:
        stored_count = str(
            num_buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        filesystem.write_marker(spark, marker, stored_count)
    if num_buckets not in (None, int(stored_count)):
        raise ValueError(
            f"The table at {table_location} has {stored_count} buckets, not {num_buckets}"
        )
    return F.pmod(F.xxhash64("symbol"), F.lit(int(stored_count))).cast("int")
