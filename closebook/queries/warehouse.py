"""Warehouse-wide queries on the price history: ordering, storage layout, size and data quality."""

import math

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import audits, sectors, symbols
from closebook.operators.history import history_preview, history_size, stacked_history
from closebook.plans import history
from closebook.queries import inputs
from closebook.runtime import create_work_folder
from closebook.sources.tables import read_table, table_location


def assemble_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union loaded and pending cleaned rows and number them in symbol and date order."""
    processed_path = table_location(data_dir, "processed_rows")
    return history.assemble(spark, inputs.history_location(data_dir), processed_path)


def _load_combined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    processed_df = read_table(spark, data_dir, "processed_rows")
    return stacked_history(inputs.stored_rows(spark, data_dir), processed_df)


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct symbols across loaded and pending cleaned data."""
    return history_size(_load_combined_history(spark, data_dir))


def preview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the combined history without building it in full."""
    return history_preview(_load_combined_history(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the warehouse into one table, deduplicated by symbol and trade date."""
    return history.compact(
        spark, inputs.history_location(data_dir), create_work_folder(spark, "compact")
    )


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as clean daily CSV files, including the four derived metrics."""
    output_dir = create_work_folder(spark, "export")
    return history.export_csv(spark, inputs.history_location(data_dir), output_dir)


def write_capped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole files to tables, rolling over at the lesser of 10M rows or 10% of all rows."""
    tenth_of_rows = math.ceil(inputs.stored_rows(spark, data_dir).count() / 10)
    row_limit = min(history.ROWS_PER_TABLE, max(tenth_of_rows, 1))
    output_dir = create_work_folder(spark, "tables")
    return history.split_into_tables(
        spark, inputs.history_location(data_dir), output_dir, row_limit
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, stocks and files per numbered table and in total."""
    return history.count_tables(spark, inputs.history_location(data_dir))


def approx_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and symbol-days per month, per year and overall."""
    return audits.estimate_cardinalities(inputs.stored_rows(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the import ledger with the warehouse for each file."""
    ledger_df = read_table(spark, data_dir, "import_history")
    return audits.reconcile_ledger(ledger_df, inputs.stored_rows(spark, data_dir))


def day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each calendar day's pipeline stage to find days still to fetch, clean or load."""
    stage_tables = (
        "day_archives",
        "raw_files",
        "processed_rows",
        "import_history",
        "stock_bars",
    )
    return audits.calendar_coverage(
        *(read_table(spark, data_dir, name) for name in stage_tables)
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every warehouse row that violates a data quality rule for daily bars."""
    output_dir = create_work_folder(spark, "quality")
    return history.check_quality(spark, inputs.history_location(data_dir), output_dir)


def enrich_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sector and market cap category to warehouse rows without dropping or duplicating any."""
    enriched_df = sectors.enrich_with_sector(
        inputs.stored_rows(spark, data_dir), inputs.master(spark, data_dir)
    )
    bar_columns = ("row_id", "trade_date", "symbol", "close_price", "volume")
    return enriched_df.select(*bar_columns, "sector", "market_cap", "in_master")


def symbol_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's missing trading sessions. Indicator windows silently span these gaps."""
    return symbols.missed_sessions(inputs.bars(spark, data_dir))


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's company name history with validity date ranges (SCD Type 2)."""
    return symbols.build_company_name_history(inputs.bars(spark, data_dir))


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track companies across symbol and name changes."""
    return symbols.build_symbol_lineage(inputs.stored_rows(spark, data_dir))
