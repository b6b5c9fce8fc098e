"""Ingestion queries that turn downloaded archives and raw price files into cleaned rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import archives, price_files
from closebook.plans import acquire, clean
from closebook.queries import inputs
from closebook.runtime import create_work_folder
from closebook.schema import CLEAN_COLUMNS
from closebook.sources.tables import read_table, table_location


def acquire_daily_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each daily archive's ordinary equities to a raw price file, by descending volume."""
    work_dir = create_work_folder(spark, "acquire")
    archives_path = table_location(data_dir, "day_archives")
    return acquire.acquire_days(
        spark, archives_path, f"{work_dir}/raw", f"{work_dir}/rejects"
    )


def publish_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest trading day's price snapshot as of the last download time."""
    archives_path = table_location(data_dir, "day_archives")
    run_time = inputs.get_last_download_time(spark, data_dir)
    return acquire.publish_snapshot(
        spark, archives_path, create_work_folder(spark, "snapshot"), run_time
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify downloaded archives as corrupt, incomplete or usable, and flag the active ones."""
    return archives.audit_archives(read_table(spark, data_dir, "day_archives"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files that the next cleaning run will process or reject."""
    processed_files = (
        read_table(spark, data_dir, "processed_rows").select("file_name").distinct()
    )
    return price_files.build_backlog_report(
        inputs.read_price_files(spark, data_dir), processed_files
    )


def clean_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse unprocessed raw files into cleaned bars with return, range and gap metrics."""
    work_dir = create_work_folder(spark, "clean")
    processed = inputs.create_processed_folder(spark, data_dir, work_dir)
    cleaned_df = clean.clean_pending_files(
        inputs.read_price_files(spark, data_dir), processed, f"{work_dir}/rejects"
    )
    return cleaned_df.select(
        F.col("row_id").alias("line_id"), "file_name", *CLEAN_COLUMNS
    )


def normalize_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy raw file names to standard names and dates, and flag name collisions."""
    return price_files.build_file_name_report(inputs.read_price_files(spark, data_dir))


def raw_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw headers map to the standard columns, and count empty and invalid values."""
    return price_files.audit_columns(inputs.read_price_files(spark, data_dir))


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw line that cannot be fully parsed, with the failure reason."""
    raw_files = inputs.read_price_files(spark, data_dir)
    return clean.quarantine_lines(raw_files, create_work_folder(spark, "quarantine"))


def equity_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols the series and fund filters exclude, to help spot false positives."""
    return price_files.build_equity_filter_report(
        inputs.read_price_files(spark, data_dir)
    )


def most_traded_equities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten ordinary equities by volume, with metrics, from the raw files."""
    return price_files.get_most_traded_equities(
        inputs.read_price_files(spark, data_dir)
    )
