"""Idempotent writes, built on Spark's dynamic partition overwrite.

Spark stages the output and commits each partition only after all tasks have succeeded. A failed
run therefore leaves no partially written partition, a rerun creates no duplicates, and other data
in the location is unaffected. Each table is assumed to have one writer at a time.
"""

import json
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.logic import null_safe_isin
from closebook.operators.joins import fits_broadcast
from closebook.runtime import WRITE_SETTINGS, default_settings
from closebook.sources import filesystem
from closebook.sources.tables import create_empty_df, read_table_if_exists

# Spark's encoding of partition values in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_IN_FOLDERS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def cluster_for_write(
    rows: DataFrame, partition: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Repartition rows so that each output partition's file count scales with its size.

    Both range partitioning and rebalancing split a large partition across tasks. With
    ``order_by``, a partition's rows are sorted when its files are read in name order.
    """
    if order_by:
        return rows.repartitionByRange(partition, *order_by).sortWithinPartitions(
            partition, *order_by
        )
    return rows.hint("rebalance", partition)


def overwrite_partitions(
    rows: DataFrame,
    location: str,
    *partition: str,
    clear: Iterable[str] = (),
    **options,
) -> None:
    """Overwrite the partitions present in ``rows``, passing ``options`` to Spark's writer.

    The partition folders listed in ``clear`` are overwritten even if they receive no rows.
    """
    spark = rows.sparkSession
    if options.setdefault("format", "parquet") == "parquet":
        options.setdefault("compression", "zstd")
    files_before_write = {
        name: filesystem.list_names(spark, f"{location}/{name}") for name in clear
    }
    with default_settings(spark, WRITE_SETTINGS):
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition).save(location, **options)
    for name, old_files in files_before_write.items():
        if filesystem.list_names(spark, f"{location}/{name}") == old_files:
            empty_df = rows.drop(*partition).limit(0)
            empty_df.write.mode("overwrite").save(f"{location}/{name}", **options)


def overwrite_table(rows: DataFrame, location: str, partition: str, **options) -> None:
    """Overwrite an entire partitioned table with ``rows``."""
    folders = list_partition_folders(rows.sparkSession, location, partition)
    overwrite_partitions(rows, location, partition, clear=folders.values(), **options)


def list_partition_folders(
    spark: SparkSession, location: str, partition: str
) -> dict[str | None, str]:
    """Map each stored partition value, as a string, to its folder name."""
    prefix = f"{partition}="
    names = [
        name
        for name in filesystem.list_names(spark, location)
        if name.startswith(prefix)
    ]
    values = (unquote(name.removeprefix(prefix)) for name in names)
    return {
        None if value == _NULL_PARTITION else value: name
        for value, name in zip(values, names)
    }


def partition_folder_name(partition: str, value: object) -> str:
    text = _NULL_PARTITION if value is None else str(value)
    return f"{partition}=" + _ESCAPED_IN_FOLDERS.sub(
        lambda match: f"%{ord(match[0]):02X}", text
    )


def published_location(folder: str, name: str) -> str:
    return f"{folder}/table={name}"


def publish_table(rows: DataFrame, folder: str, name: str, **options) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` and return a DataFrame that reads it back."""
    options.setdefault("format", "parquet")
    labelled_rows = rows.withColumn("table", F.lit(name))
    overwrite_partitions(
        labelled_rows, folder, "table", clear=[f"table={name}"], **options
    )
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.load(published_location(folder, name), **options)


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a day or a month."""
    return [row[0] for row in rows.select(column).distinct().collect()]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table that is updated at the partition level.

    ``base`` lets the table extend an existing, read-only dataset without copying it: a partition
    written here overrides the base rows with the same partition value.
    """

    spark: SparkSession
    location: str
    schema: str
    partition: str
    base: DataFrame | None = None

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        rows = self.stored_rows(partitions)
        if self.base is None:
            return rows
        if partitions is None:
            base_filter = ~null_safe_isin(self.partition, self.stored_partitions())
        else:
            base_filter = null_safe_isin(
                self.partition, set(partitions).difference(self.stored_partitions())
            )
        return rows.unionByName(self.base.where(base_filter).select(rows.columns))

    def stored_rows(self, partitions: Collection | None = None) -> DataFrame:
        """Like ``read``, but exclude the base. Only files in the requested partitions are listed."""
        if partitions is None:
            return read_table_if_exists(self.spark, self.location, self.schema)
        existing_partitions = set(partitions).intersection(self.stored_partitions())
        folders = [
            partition_folder_name(self.partition, value)
            for value in existing_partitions
        ]
        paths = [
            filesystem.escape_glob_path(self.location, folder) for folder in folders
        ]
        empty_df = create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths).select(empty_df.columns) if paths else empty_df

    def stored_partitions(self) -> list:
        """Return the stored partition values, parsed from the folder names."""
        partition_type = StructType.fromDDL(self.schema)[
            self.partition
        ].dataType.simpleString()
        parse = {"date": date.fromisoformat, "int": int, "string": str}[partition_type]
        values = list_partition_folders(self.spark, self.location, self.partition)
        return [None if value is None else parse(value) for value in values]

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``."""
        overwrite_partitions(
            cluster_for_write(rows, self.partition), self.location, self.partition
        )

    def replace(self, rows: DataFrame, task_order: Sequence[str] = ()) -> None:
        """Replace all stored partitions.

        With ``task_order``, each task sorts and writes its own rows. This avoids a shuffle for
        evenly distributed data, at the cost of one file per task in each partition.
        """
        self.recover()
        overwrite_table(self._arranged(rows, task_order), self.location, self.partition)

    def _arranged(self, rows: DataFrame, task_order: Sequence[str]) -> DataFrame:
        if task_order:
            return rows.sortWithinPartitions(self.partition, *task_order)
        return cluster_for_write(rows, self.partition)

    def insert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Like ``upsert``, but optimized for keys that are usually new. Keys must not be null.

        Rows with new keys are appended, and the check for existing keys scans only the incoming
        range of the last key column. A retry finds and replaces rows written by an interrupted run.
        """
        self.recover()
        key_ranges = (
            rows.groupBy(self.partition).agg(F.min(keys[-1]), F.max(keys[-1])).collect()
        )
        if not key_ranges:
            return
        affected_partitions, min_keys, max_keys = zip(*key_ranges)
        existing_rows = self.read(affected_partitions)
        rows_in_range = existing_rows.where(
            F.col(keys[-1]).between(min(min_keys), max(max_keys))
        )
        base_only_rows = self.read(
            set(affected_partitions).difference(self.stored_partitions())
        )
        if existing_rows.isEmpty():
            self.overwrite(rows)
        elif (
            base_only_rows.isEmpty()
            and rows_in_range.join(rows, list(keys), "left_semi").isEmpty()
        ):
            self._append(rows)
        else:
            self.upsert(rows, keys)

    def _append(self, rows: DataFrame) -> None:
        """Append via staging, as Spark's append would also commit a killed run's task output."""
        with filesystem.staging_folder(self.spark, self.location) as staging_dir:
            overwrite_partitions(
                cluster_for_write(rows, self.partition), staging_dir, self.partition
            )
            for name in filesystem.list_names(self.spark, staging_dir):
                filesystem.move_files(
                    self.spark, f"{staging_dir}/{name}", f"{self.location}/{name}"
                )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], moved_from: Collection = ()
    ) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys.

        Keys are matched in the partitions present in ``rows`` or listed in ``moved_from``. ``rows``
        is read more than once, so it should be materialized.
        """
        self.recover()
        affected_partitions = {
            *collect_distinct_values(rows, self.partition),
            *moved_from,
        }
        existing_rows = self.read(affected_partitions)
        if not existing_rows.isEmpty():
            new_keys = rows.select(*keys).alias("new")
            new_keys = F.broadcast(new_keys) if fits_broadcast(new_keys) else new_keys
            join_condition = [
                F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
            ]
            rows = (
                existing_rows.alias("old")
                .join(new_keys, join_condition, "left_anti")
                .unionByName(rows)
            )
        if affected_partitions:
            self.rewrite(affected_partitions, rows)

    def rewrite(
        self, partitions: Collection, rows: DataFrame, task_order: Sequence[str] = ()
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be derived from them.

        A crash during Spark's partition swap could lose the only copy of the data, so the new rows
        are staged next to the table first, allowing ``recover`` to complete the swap.
        See ``replace`` for ``task_order``.
        """
        rows = self._arranged(rows, task_order)
        folders = [partition_folder_name(self.partition, value) for value in partitions]
        if set(partitions).isdisjoint(self.stored_partitions()):
            overwrite_partitions(rows, self.location, self.partition, clear=folders)
            return
        with filesystem.staging_folder(self.spark, self.location) as staging_dir:
            overwrite_partitions(rows, f"{staging_dir}/rows", self.partition)
            pending = {"staged": f"{staging_dir}/rows", "folders": folders}
            filesystem.write_marker(self.spark, self._journal, json.dumps(pending))
            self.recover()

    def recover(self) -> None:
        """Complete an interrupted ``rewrite``. Call this before deriving changes from the table."""
        journal_entry = filesystem.read_latest_marker(self.spark, self._journal)
        if journal_entry:
            pending = json.loads(journal_entry)
            if "copied" not in pending:
                pending["copied"] = self._displace(
                    pending["staged"], pending["folders"]
                )
                filesystem.write_marker(self.spark, self._journal, json.dumps(pending))
            for name, copied_file in pending["copied"].items():
                source = f"{pending['staged']}/{name}"
                target = f"{self.location}/{name}"
                filesystem.move_files(self.spark, source, target, skip=[copied_file])
            filesystem.write_marker(self.spark, self._journal, "")

    def _displace(self, staged: str, folders: Collection[str]) -> dict[str, str]:
        """Overwrite each partition with its smallest staged file and return those file names.

        The remaining files can then be moved into place instead of being written again.
        """
        names = list_partition_folders(self.spark, staged, self.partition).values()
        files = {
            name: filesystem.find_smallest_file(self.spark, f"{staged}/{name}")
            for name in names
        }
        paths = [
            filesystem.escape_glob_path(staged, f"{name}/{file}")
            for name, file in files.items()
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", staged)
        rows = reader.parquet(*(paths or [staged]))
        overwrite_partitions(rows, self.location, self.partition, clear=folders)
        return files

    @property
    def _journal(self) -> str:
        return f"{self.location}/_rewrites"
