"""Helpers that load tables from a data directory as inputs for jobs and operators."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.bars import deduplicate_bars
from closebook.operators.picks import deduplicate_scores
from closebook.operators.price_files import PriceFiles
from closebook.sources.tables import read_table, read_stream_with_schema, table_location
from closebook.sources.warehouse import ProcessedFolder, Warehouse


def history_location(data_dir: str) -> str:
    return table_location(data_dir, "stock_bars")


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_bars")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_bars(stored_rows(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_scores(read_table(spark, data_dir, "stock_scores"))


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_master")


def read_price_files(spark: SparkSession, data_dir: str) -> PriceFiles:
    return PriceFiles(
        *(read_table(spark, data_dir, name) for name in ("raw_files", "raw_lines"))
    )


def get_last_download_time(spark: SparkSession, data_dir: str) -> datetime | None:
    archives_df = read_table(spark, data_dir, "day_archives")
    epoch_seconds = archives_df.agg(F.unix_seconds(F.max("fetched_at"))).first()[0]
    return None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_stream_with_schema(
        spark, table_location(data_dir, table_name), table_name
    )


def create_processed_folder(
    spark: SparkSession, data_dir: str, work_dir: str
) -> ProcessedFolder:
    """Create a processed folder under ``work_dir``, seeded with the existing processed rows."""
    base_df = read_table(spark, data_dir, "processed_rows")
    return ProcessedFolder(spark, f"{work_dir}/processed", base_df)


def create_warehouse(spark: SparkSession, data_dir: str, work_dir: str) -> Warehouse:
    """Create a warehouse under ``work_dir``, seeded with the existing rows and import ledger."""
    ledger_df = read_table(spark, data_dir, "import_history")
    base_df = stored_rows(spark, data_dir)
    return Warehouse(
        spark, f"{work_dir}/warehouse", f"{work_dir}/ledger", base_df, ledger_df
    )
