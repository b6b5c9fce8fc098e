"""Jobs that clean new raw price files and quarantine unparseable lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.headers import has_columns
from closebook.functions.logic import null_safe_isin
from closebook.operators.bars import with_clean_values
from closebook.operators.price_files import (
    PriceFiles,
    find_invalid_lines,
    find_files_missing_columns,
    is_well_formed,
    standardize_file_names,
    find_unprocessed_files,
)
from closebook.runtime import materialize
from closebook.sources.partitioned import collect_distinct_values, publish_table
from closebook.sources.raw_folder import read_raw_folder
from closebook.sources.warehouse import PROCESSED_COLUMNS, ProcessedFolder, set_aside

log = logging.getLogger(__name__)


def split_clean_and_malformed(
    lines: DataFrame, reject_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split lines in a single pass into clean rows and the ``reject_columns`` of malformed lines."""
    malformed_struct = F.when(~is_well_formed(), F.struct(*reject_columns)).alias(
        "malformed"
    )
    parsed = materialize(
        with_clean_values(lines).select(*PROCESSED_COLUMNS, malformed_struct)
    )
    is_clean = F.col("malformed").isNull()
    return parsed.where(is_clean).drop("malformed"), parsed.where(~is_clean).select(
        "malformed.*"
    )


def parse_raw_files(
    raw: PriceFiles, scale_lakhs: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Parse the listed files that have a complete header into clean rows and malformed lines."""
    lines = raw.rows(scale_lakhs).where(has_columns(F.col("layout")))
    return split_clean_and_malformed(
        lines.withColumn("row_id", F.col("line_id")), raw.lines.columns
    )


def clean_pending_files(
    raw: PriceFiles,
    processed: ProcessedFolder,
    rejects_location: str,
    scale_lakhs: bool = True,
) -> DataFrame:
    """Clean every unprocessed ``.csv`` file and return the new rows.

    A file whose header lacks required columns is rejected with a list of the missing columns and
    remains pending. Rejected files and malformed lines do not fail the run.
    """
    pending = materialize(find_unprocessed_files(raw, processed.file_names()))
    file_names = collect_distinct_values(pending, "file_name")
    files = PriceFiles(pending, raw.lines).where(
        null_safe_isin("file_name", file_names)
    )
    rows, malformed = parse_raw_files(files, scale_lakhs)
    rejected = materialize(find_files_missing_columns(pending))
    missing_by_file = dict(rejected.select("file_name", "missing_columns").collect())
    for name, missing_columns in missing_by_file.items():
        log.warning("%s lacks %s", name, ", ".join(missing_columns))
    set_aside(rejected, rejects_location, "files", judged=file_names)
    set_aside(malformed, rejects_location, "lines", judged=file_names)
    processed.write(rows, [name for name in file_names if name not in missing_by_file])
    log.info(
        "Cleaned %d files and rejected %d",
        len(file_names) - len(missing_by_file),
        len(missing_by_file),
    )
    return rows


def clean_folder(
    spark: SparkSession,
    raw_location: str,
    processed_location: str,
    rejects_location: str,
    standard_names: bool = False,
    scale_lakhs: bool = True,
) -> DataFrame:
    """Clean the new files in a raw folder and write them to a processed folder.

    With ``standard_names``, a file named ``day_month_year.csv`` is processed under its standard
    name, unless that would collide with another file's current or standardized name.
    """
    processed = ProcessedFolder(spark, processed_location)
    raw = read_raw_folder(spark, raw_location, skip=processed.stored_files())
    if standard_names:
        raw = standardize_file_names(raw)
    return clean_pending_files(raw, processed, rejects_location, scale_lakhs)


def quarantine_lines(raw: PriceFiles, output_location: str) -> DataFrame:
    """Quarantine lines that cannot be fully parsed, with the failure reason, for later repair."""
    return publish_table(find_invalid_lines(raw), output_location, "quarantine")
