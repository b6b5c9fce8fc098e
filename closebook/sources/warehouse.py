"""Storage for cleaned daily data: the processed folder, the warehouse and its ledger, and rejects."""

import json
import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.file_names import file_date
from closebook.functions.logic import null_safe_isin
from closebook.functions.metrics import bar_metrics
from closebook.operators.ranking import volume_sort_order
from closebook.runtime import materialize, create_work_folder
from closebook.schema import CLEAN_COLUMNS, TABLE_SCHEMAS, build_schema_ddl
from closebook.sources import filesystem
from closebook.sources.clean_csv import is_csv_folder, read_clean_csv
from closebook.sources.partitioned import (
    PartitionedTable,
    cluster_for_write,
    collect_distinct_values,
    partition_folder_name,
    overwrite_partitions,
    list_partition_folders,
)
from closebook.sources.tables import (
    NoInputError,
    create_empty_df,
    create_file_names_df,
    read_with_schema,
    read_table_if_exists,
)

log = logging.getLogger(__name__)

PROCESSED_COLUMNS = (*CLEAN_COLUMNS, "row_id", "file_name")
WAREHOUSE_COLUMNS = (*PROCESSED_COLUMNS, "loaded_at")


def set_aside(
    rows: DataFrame,
    rejects_location: str,
    table_name: str,
    judged: Collection[str] = (),
) -> None:
    """Quarantine rejected rows in ``table_name``, replacing earlier rejects from the same files.

    ``judged`` lists the revalidated files. Their old rejects are cleared even if they now pass.
    """
    location = f"{rejects_location}/{table_name}"
    partition_folders = list_partition_folders(rows.sparkSession, location, "file_name")
    stale_folders = [
        partition_folders[name] for name in judged if name in partition_folders
    ]
    overwrite_partitions(
        cluster_for_write(rows, "file_name"), location, "file_name", clear=stale_folders
    )


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Read warehouse rows from Parquet, or from clean CSV files with ``loaded_at`` set to now.

    Raises ``NoInputError`` if there are no rows, so jobs don't overwrite output with empty results.
    """
    rows = read_history_or_empty(spark, location)
    if rows.isEmpty():
        raise NoInputError(f"There is no price history at {location}")
    return rows


def read_history_or_empty(spark: SparkSession, location: str) -> DataFrame:
    """Like ``read_history``, but return an empty DataFrame if the history is missing or empty."""
    if is_csv_folder(spark, location):
        load_metadata = {
            "table_name": F.lit(None).cast("string"),
            "loaded_at": F.current_timestamp(),
        }
        return read_clean_csv(spark, location).withColumns(load_metadata)
    if filesystem.list_names(spark, location):
        return read_with_schema(spark, location, "stock_bars")
    return create_empty_df(spark, TABLE_SCHEMAS["stock_bars"])


def build_ledger_entries(spark: SparkSession, file_names: Collection[str]) -> DataFrame:
    """Build ledger rows for daily files, in a single partition so that they commit atomically."""
    entries = create_file_names_df(spark, sorted(file_names)).withColumns(
        {
            "file_date": file_date(F.col("file_name")),
            "imported_at": F.current_timestamp(),
        }
    )
    return entries.coalesce(1)


class ProcessedFolder:
    """Cleaned rows, stored as one Parquet partition per raw file with only ``CLEAN_COLUMNS``.

    Each file's rows are sorted by volume. Row IDs record the arrival order and are stored
    separately in ``_row_ids``, in part files with matching numbers and row counts. ``base`` is a
    read-only dataset of rows previously processed elsewhere.
    """

    def __init__(
        self, spark: SparkSession, location: str, base: DataFrame | None = None
    ) -> None:
        if base is not None:
            metrics = bar_metrics()
            base = base.withColumns(
                {name: metrics[name] for name in metrics.keys() - base.columns}
            )
        self._spark, self._base = spark, base
        self._table = PartitionedTable(
            spark, location, build_schema_ddl(*CLEAN_COLUMNS, "file_name"), "file_name"
        )
        self._ids = replace(
            self._table,
            location=f"{location}/_row_ids",
            schema=build_schema_ddl("row_id", "file_name"),
        )

    @classmethod
    def for_reading(cls, spark: SparkSession, location: str) -> "ProcessedFolder":
        """Open a processed folder, a folder of clean CSV files or a ``processed_rows`` table."""
        if is_csv_folder(spark, location):
            rows = read_clean_csv(spark, location)
        elif filesystem.exists(spark, f"{location}/_row_ids"):
            return cls(spark, location)
        elif filesystem.list_names(spark, location):
            rows = read_with_schema(spark, location, "processed_rows")
        else:
            log.warning("There are no processed files at %s", location)
            return cls(spark, location)
        return cls(spark, create_work_folder(spark, "processed"), rows)

    def stored_files(self) -> list[str]:
        """Return the names of the files stored here, based on the folder listing."""
        return self._table.stored_partitions()

    def file_names(self) -> DataFrame:
        """Return the names of all processed files, including those in the base."""
        names = create_file_names_df(self._spark, self.stored_files())
        if self._base is None:
            return names
        return names.union(self._base.select("file_name")).distinct()

    def rows(self, file_names: Collection[str] | None = None) -> DataFrame:
        stored_names = set(self.stored_files())
        selected_names = (
            stored_names
            if file_names is None
            else stored_names.intersection(file_names)
        )
        rows = create_empty_df(self._spark, build_schema_ddl(*PROCESSED_COLUMNS))
        if selected_names:
            values, ids = (
                _with_row_position(table.read(selected_names))
                for table in (self._table, self._ids)
            )
            rows = values.join(ids, ["file_name", "part", "index"]).select(
                *PROCESSED_COLUMNS
            )
        if self._base is None:
            return rows
        base_rows = self._base.where(~null_safe_isin("file_name", stored_names)).select(
            *PROCESSED_COLUMNS
        )
        if file_names is not None:
            base_rows = base_rows.where(null_safe_isin("file_name", file_names))
        return rows.unionByName(base_rows)

    def write(self, rows: DataFrame, file_names: Collection[str]) -> None:
        """Write a partition for each file, even if empty. Each is visible only once complete."""
        sorted_rows = cluster_for_write(
            rows.select(*PROCESSED_COLUMNS), "file_name", volume_sort_order("row_id")
        )
        sorted_rows = materialize(sorted_rows).sortWithinPartitions(
            "file_name", *volume_sort_order("row_id")
        )
        folders = [partition_folder_name("file_name", name) for name in file_names]
        for table, columns in [(self._ids, ["row_id"]), (self._table, CLEAN_COLUMNS)]:
            output_rows = sorted_rows.select("file_name", *columns)
            overwrite_partitions(
                output_rows, table.location, "file_name", clear=folders
            )


def _with_row_position(rows: DataFrame) -> DataFrame:
    """Add each row's ``part`` file name, without the write UUID, and its ``index`` in that file."""
    part = F.regexp_replace("_metadata.file_name", r"-\w{8}(-\w{4}){3}-\w{12}", "")
    return rows.select(
        "*", part.alias("part"), F.col("_metadata.row_index").alias("index")
    )


class LoadTarget(Protocol):
    """The warehouse interface required by the loader."""

    def ledger(self) -> DataFrame:
        """Return the ledger of fully loaded files."""

    def unfinished_files(self) -> list[str]:
        """Return the files with an incomplete ``load``. Their rows do not count as loaded."""

    def loaded_days(self, days: Collection[date]) -> list[date]:
        """Return the subset of ``days`` that have rows in the warehouse."""

    def load(self, rows: DataFrame, file_names: Collection[str]) -> None:
        """Mark files as in progress, write their rows idempotently, then add them to the ledger."""

    def row_count(self) -> int:
        """Return the number of rows in the warehouse."""


class DayFileRegistry:
    """A persistent set of daily file names, with at most one entry per calendar day."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location

    def read(self) -> set[str]:
        return set(
            json.loads(
                filesystem.read_latest_marker(self._spark, self._location) or "[]"
            )
        )

    def update(self, add: Collection[str] = (), drop: Collection[str] = ()) -> None:
        current_names = self.read()
        updated_names = current_names.union(add).difference(drop)
        if updated_names != current_names:
            filesystem.write_marker(
                self._spark, self._location, json.dumps(sorted(updated_names))
            )


class Warehouse:
    """A Parquet table partitioned by trading day, with a ledger of loaded files.

    ``base_rows`` and ``base_ledger`` come from an existing warehouse that this one extends. They
    are read-only: a day written here overrides the same day in the base.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ledger_location: str,
        base_rows: DataFrame | None = None,
        base_ledger: DataFrame | None = None,
    ) -> None:
        base = None if base_rows is None else base_rows.withColumns(bar_metrics())
        self.table = PartitionedTable(
            spark, location, build_schema_ddl(*WAREHOUSE_COLUMNS), "trade_date", base
        )
        self._spark = spark
        self._ledger_location = ledger_location
        self._base_ledger = base_ledger
        self._begun = DayFileRegistry(spark, f"{ledger_location}/_begun")

    @staticmethod
    def stamped(rows: DataFrame) -> DataFrame:
        """Set ``loaded_at`` to the current timestamp and select the warehouse columns."""
        return rows.withColumn("loaded_at", F.current_timestamp()).select(
            *WAREHOUSE_COLUMNS
        )

    def ledger(self) -> DataFrame:
        schema = TABLE_SCHEMAS["import_history"]
        entries = read_table_if_exists(self._spark, self._ledger_location, schema)
        return (
            entries
            if self._base_ledger is None
            else entries.unionByName(self._base_ledger)
        )

    def unfinished_files(self) -> list[str]:
        return sorted(self._begun.read())

    def loaded_days(self, days: Collection[date]) -> list[date]:
        self.table.recover()
        return (
            collect_distinct_values(self.table.read(days), "trade_date") if days else []
        )

    def load(self, rows: DataFrame, file_names: Collection[str]) -> None:
        self._begun.update(add=file_names)
        self.table.overwrite(self.stamped(rows))
        self.record(file_names)

    def record(self, file_names: Collection[str]) -> None:
        """Atomically append entries for the given files to the ledger."""
        build_ledger_entries(self._spark, file_names).write.mode("append").parquet(
            self._ledger_location
        )
        self._begun.update(drop=file_names)

    def row_count(self) -> int:
        return self.table.read().count()
