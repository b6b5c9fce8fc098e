"""Queries that load daily data into the warehouse and repair previously loaded dates."""

from pyspark.sql import DataFrame, SparkSession

from closebook.plans import load, repair
from closebook.queries import inputs
from closebook.runtime import create_work_folder
from closebook.sources.database import Database, SqlWarehouse
from closebook.sources.tables import read_table
from closebook.sources.warehouse import ProcessedFolder, Warehouse

DATABASE_URL_SETTING = "spark.closebook.database.url"


def _create_job_stores(
    spark: SparkSession, data_dir: str, job: str
) -> tuple[ProcessedFolder, Warehouse, str]:
    """Return the processed folder, warehouse and rejects path for a single job run."""
    work_dir = create_work_folder(spark, job)
    processed = inputs.create_processed_folder(spark, data_dir, work_dir)
    return (
        processed,
        inputs.create_warehouse(spark, data_dir, work_dir),
        f"{work_dir}/rejects",
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append processed files idempotently, skipping files in the ledger and loaded dates."""
    return load.load_processed(*_create_job_stores(spark, data_dir, "load"))


def daily_clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean new raw files, then load all processed dates missing from the warehouse."""
    raw_files = inputs.read_price_files(spark, data_dir)
    return load.clean_and_load(raw_files, *_create_job_stores(spark, data_dir, "daily"))


def backfill_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, filter, clean and load all missing dates directly from the downloaded archives."""
    work_dir = create_work_folder(spark, "backfill")
    archives_df = read_table(spark, data_dir, "day_archives")
    return load.backfill(
        archives_df,
        inputs.create_warehouse(spark, data_dir, work_dir),
        f"{work_dir}/rejects",
    )


def append_sql_table(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the processed files into a SQL database and return the table's rows.

    The load runs twice; the second run skips files already in the ledger. If ``database`` is
    omitted, use ``spark.closebook.database.url`` or, if that is unset, a new embedded database
    (single machine only).
    """
    work_dir = create_work_folder(spark, "database")
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if database is None:
        database = Database(spark, url) if url else Database.embedded(spark, work_dir)
    processed = inputs.create_processed_folder(spark, data_dir, work_dir)
    warehouse = SqlWarehouse(database)
    for _ in range(2):
        load.load_processed(processed, warehouse, f"{work_dir}/rejects")
    return warehouse.rows().drop("table_name")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume loads interrupted after writing rows but before updating the ledger."""
    return repair.resume_interrupted(*_create_job_stores(spark, data_dir, "resume"))


def reload_corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite loaded dates with their corrected files, and return all warehouse rows."""
    processed, warehouse, _ = _create_job_stores(spark, data_dir, "reload")
    return repair.reload_days(processed, warehouse)


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected bars by symbol and date, and report the changes."""
    work_dir = create_work_folder(spark, "upsert")
    processed = inputs.create_processed_folder(spark, data_dir, work_dir)
    base_df = inputs.stored_rows(spark, data_dir)
    return repair.merge_bars(
        processed, f"{work_dir}/bars", f"{work_dir}/rejects", base_df
    )
