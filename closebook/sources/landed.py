"""Read exchange downloads from an archive table or a folder of ZIP files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.operators.ranking import with_row_number
from closebook.sources.tables import read_with_schema

_FILE_DATE_PATTERN = r"(?<!\d)\d{8}(?!\d)"


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read a ``day_archives`` table if the location ends in ``.parquet``, else a folder of ZIPs."""
    if location.rstrip("/").endswith(".parquet"):
        return read_with_schema(spark, location, "day_archives")
    return read_zip_folder(spark, location)


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.zip`` files under ``folder`` whose name contains a ``YYYYMMDD`` date.

    The rest of the name identifies the segment. Files with the same name in different subfolders
    are repeat downloads of that date and segment; the most recently modified gets the highest ID.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    metadata_df = files_df.select("path", F.col("modificationTime").alias("fetched_at"))
    archive_ids_df = with_row_number(
        metadata_df, [], ["fetched_at", "path"], "archive_id"
    )
    file_name = F.substring_index("path", "/", -1)
    archives_df = lookup_join(
        files_df, archive_ids_df, ["path"], "inner", spread_by="path"
    ).select(
        "archive_id",
        F.try_to_date(
            F.regexp_extract(file_name, _FILE_DATE_PATTERN, 0), "yyyyMMdd"
        ).alias("archive_date"),
        F.xxhash64(F.regexp_replace(file_name, _FILE_DATE_PATTERN, "")).alias(
            "segment_id"
        ),
        "fetched_at",
        F.col("content").alias("zip_bytes"),
    )
    return archives_df.where(F.col("archive_date").isNotNull())
