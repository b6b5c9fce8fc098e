"""Raw folder I/O: one price file per day, each with its own header. See ``text_files``."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.price_files import PriceFiles
from closebook.operators.ranking import with_row_number
from closebook.sources import filesystem
from closebook.sources.partitioned import overwrite_partitions, list_partition_folders
from closebook.sources.tables import create_file_names_df
from closebook.sources.text_files import (
    list_files,
    read_text_files,
    strip_trailing_carriage_return,
)

LINES_PER_PART = 1_000_000


def read_raw_folder(
    spark: SparkSession,
    folder: str,
    only: Collection[str] | None = None,
    skip: Collection[str] = (),
) -> PriceFiles:
    """Read a raw folder, or just the files in ``only``. Files in ``skip`` are listed but not read.

    ``line_id`` increases within a file, across files by arrival time, and across successive reads.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no raw folder at {folder}")
    entries = list_files(spark, folder)
    names = entries.keys() if only is None else entries.keys() & set(only)
    headers, lines = read_text_files(
        spark, folder, [entries[name] for name in names - set(skip)]
    )
    files = create_file_names_df(spark, list(names)).join(headers, "file_name", "left")
    return PriceFiles(
        files.withColumn("header_line", strip_trailing_carriage_return("header_line")),
        lines.withColumn("line_text", strip_trailing_carriage_return("line_text")),
    )


def write_raw_days(
    lines: DataFrame,
    order_by: Sequence[Column | str],
    file_names: Collection[str],
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Overwrite the given daily files in a raw folder with ``lines``, leaving the rest unchanged.

    ``lines`` has the columns ``file_name``, ``header_line`` and ``line_text``. Each day's lines are
    sorted by ``order_by`` when its part files are read in name order. Returns the lines with a
    ``line_no`` assigned in the same order.
    """
    partition_folders = list_partition_folders(lines.sparkSession, folder, "file_name")
    stale_folders = [
        partition_folders[name] for name in file_names if name in partition_folders
    ]
    numbered_lines = with_row_number(
        lines, ["file_name"], order_by, "line_no", index_name="_index"
    )
    header = F.when(F.col("_index") % lines_per_part == 0, F.col("header_line"))
    output_lines = numbered_lines.select(
        "file_name", "line_no", F.concat_ws("\n", header, "line_text")
    )
    sorted_lines = output_lines.sortWithinPartitions("file_name", "line_no").drop(
        "line_no"
    )
    options = {"format": "text", "maxRecordsPerFile": lines_per_part}
    overwrite_partitions(
        sorted_lines, folder, "file_name", clear=stale_folders, **options
    )
    return numbered_lines.drop("_index")
