"""Read folders of text files in input splits, extracting each header and numbering the lines.

A logical file is either a plain file such as ``nse_2025-10-01.csv``, or a partition folder named
``file_name=nse_2025-10-01.csv`` whose part files all start with the same header. If both exist, the
folder takes precedence.
"""

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.operators.price_files import PriceFiles
from closebook.operators.ranking import with_cumulative_offsets
from closebook.runtime import materialize, create_work_folder
from closebook.schema import TABLE_SCHEMAS
from closebook.sources import filesystem
from closebook.sources.partitioned import partition_folder_name, list_partition_folders
from closebook.sources.tables import create_empty_df

_ID_EPOCH = datetime(2020, 1, 1, tzinfo=UTC)
_IDS_PER_SECOND = 1 << 32


def get_time_based_id_offset() -> int:
    """Return an offset from the current time, so a corrected file's IDs exceed the original's."""
    return int((datetime.now(UTC) - _ID_EPOCH).total_seconds() * _IDS_PER_SECOND)


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map logical file names to folder entries, skipping hidden files that don't end in ``.csv``."""
    partition_folders = list_partition_folders(spark, folder, "file_name")
    plain_files = set(filesystem.list_names(spark, folder, with_hidden=True)) - set(
        partition_folders.values()
    )
    data_files = (
        name
        for name in plain_files
        if name.endswith(".csv") or not filesystem.is_hidden(name)
    )
    return {name: name for name in data_files} | partition_folders


def read_text_files(
    spark: SparkSession,
    folder: str,
    entries: Collection[str],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> PriceFiles:
    """Read the given folder entries, splitting on line feeds and preserving carriage returns.

    ``line_id`` is consecutive within a file, and increases with file arrival time and across reads.
    The files are read once, and their text is materialized by ``store``.
    """
    if not entries:
        files = TABLE_SCHEMAS["raw_files"]
        lines = TABLE_SCHEMAS["raw_lines"]
        return PriceFiles(create_empty_df(spark, files), create_empty_df(spark, lines))
    paths = [_ensure_readable_path(spark, folder, entry) for entry in entries]
    id_offset = get_time_based_id_offset()
    raw_lines = store(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            F.col("value").alias("line_text"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    splits = raw_lines.groupBy("path", "start", "written_at").agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )
    splits = splits.withColumn(
        "file_name", logical_file_name(F.col("path"))
    ).withColumn(
        "arrived_at", F.max("written_at").over(Window.partitionBy("file_name"))
    )
    splits = materialize(splits.drop("written_at"))
    splits = with_cumulative_offsets(
        splits, ["arrived_at", "file_name"], ["path", "start"], "lines"
    )
    lines = lookup_join(
        raw_lines, splits, ["path", "start"], "inner", spread_by="place"
    )

    index_in_split = F.col("place") - F.col("first_place")
    is_header = (F.col("start") == 0) & (index_in_split == 0)
    files = (
        lines.where(is_header)
        .groupBy("file_name")
        .agg(
            F.min_by("line_text", "path").alias("header_line"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )
    line_id = (id_offset + F.col("before") + index_in_split + 1).alias("line_id")
    return PriceFiles(
        files, lines.where(~is_header).select(line_id, "file_name", "line_text")
    )


def _ensure_readable_path(spark: SparkSession, folder: str, entry: str) -> str:
    """Return a readable path for ``entry``, copying it if hidden since Spark skips hidden files."""
    if filesystem.is_hidden(entry):
        source = f"{folder}/{entry}"
        folder = create_work_folder(spark, "unhidden")
        entry = partition_folder_name("file_name", entry)
        filesystem.copy_file(spark, source, f"{folder}/{entry}/whole.txt")
    return filesystem.escape_glob_path(folder, entry)


def strip_trailing_carriage_return(column: str) -> Column:
    return F.regexp_replace(column, r"\r\z", "")


def logical_file_name(uri: Column) -> Column:
    """Extract the ``file_name=`` partition value from a URI, falling back to its base name."""

    def decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract(uri, r"/file_name=([^/]+)/[^/]+\z", 1)
    base_name = decode(F.substring_index(uri, "/", -1))
    return F.when(partition_value != "", decode(decode(partition_value))).otherwise(
        base_name
    )
