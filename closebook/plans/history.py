"""Jobs that assemble, validate, compact and export the full price history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null, first_matching_label
from closebook.operators.audits import find_rule_violations, table_counts
from closebook.operators.bars import with_clean_values
from closebook.operators.history import (
    PREVIEW_ROWS,
    deal_out_files,
    history_size,
    mark_copies,
    numbered_history,
    stacked_history,
)
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize
from closebook.schema import BAR_COLUMNS, TABLE_PREFIX
from closebook.sources.clean_csv import format_clean_line, write_clean_csv
from closebook.sources.partitioned import (
    cluster_for_write,
    overwrite_partitions,
    publish_table,
    published_location,
    overwrite_table,
)
from closebook.sources.tables import NoInputError, read_with_schema
from closebook.sources.warehouse import ProcessedFolder, read_history_or_empty

log = logging.getLogger(__name__)

ROWS_PER_TABLE = 10_000_000


def assemble(
    spark: SparkSession, history_location: str, processed_location: str
) -> DataFrame:
    """Order all cleaned rows, loaded or not, by symbol and date, and log counts and a preview."""
    processed = ProcessedFolder.for_reading(spark, processed_location)
    combined = stacked_history(
        read_history_or_empty(spark, history_location), processed.rows()
    )
    counts = history_size(combined).first()
    if counts.row_count == 0:
        raise NoInputError(
            f"There are no rows in {history_location} or {processed_location}"
        )
    log.info(
        "The history has %d rows of %d symbols", counts.row_count, counts.stock_count
    )
    history = numbered_history(combined)
    for row in history.take(PREVIEW_ROWS):
        log.info("%s", row)
    return history


def compact(
    spark: SparkSession, history_location: str, output_location: str
) -> DataFrame:
    """Deduplicate the warehouse into ``compacted`` (one bar per key) and ``set_aside`` (the rest).

    A single write produces both tables, so every row is in exactly one. Returns the compacted table.
    """
    flagged = mark_copies(read_with_schema(spark, history_location, "stock_bars"))
    target_table = first_matching_label(
        {"set_aside": all_not_null("reason")}, "compacted"
    )
    partitions = ["table=compacted", "table=set_aside"]
    overwrite_partitions(
        flagged.withColumn("table", target_table),
        output_location,
        "table",
        clear=partitions,
    )
    compacted_location = published_location(output_location, "compacted")
    compacted = spark.read.schema(flagged.schema).parquet(compacted_location)
    return compacted.select("row_id", *BAR_COLUMNS, "copy_count", "version_count")


def check_quality(
    spark: SparkSession, history_location: str, output_location: str
) -> DataFrame:
    """Write data quality violations to ``findings`` and their counts per rule to ``rule_counts``."""
    violations = find_rule_violations(
        read_with_schema(spark, history_location, "stock_bars")
    )
    findings = publish_table(violations, output_location, "findings")
    counts = publish_table(
        findings.groupBy("rule_name").count(), output_location, "rule_counts"
    )
    log.info("Breaches per rule: %s", dict(counts.collect()))
    return findings


def export_csv(
    spark: SparkSession, history_location: str, output_location: str
) -> DataFrame:
    """Export the warehouse as one clean CSV output per source file; return each row's CSV line."""
    rows = with_clean_values(read_with_schema(spark, history_location, "stock_bars"))
    write_clean_csv(rows, output_location)
    return rows.select("row_id", "file_name", format_clean_line().alias("csv_line"))


def split_into_tables(
    spark: SparkSession,
    history_location: str,
    output_location: str,
    row_limit: int = ROWS_PER_TABLE,
) -> DataFrame:
    """Shard the warehouse into numbered tables of bounded size; return the file-to-table mapping.

    Files are never split across tables, so a table's last file may take it over ``row_limit``.
    """
    rows = read_with_schema(spark, history_location, "stock_bars").drop("table_name")
    file_row_counts = rows.groupBy("file_name").agg(F.count("*").alias("file_rows"))
    assignments = materialize(deal_out_files(file_row_counts, row_limit))
    table_lookup = assignments.select(
        "file_name", F.col("new_table").alias("table_name")
    )
    assigned_rows = lookup_join(
        rows, table_lookup, ["file_name"], "inner", spread_by="row_id"
    )
    overwrite_table(
        cluster_for_write(assigned_rows, "table_name"), output_location, "table_name"
    )
    return assignments


def count_tables(
    spark: SparkSession, history_location: str, prefix: str = TABLE_PREFIX
) -> DataFrame:
    """Count rows, symbols and files in the tables whose name starts with ``prefix``.

    The input is either partitioned by table, as written by ``split_into_tables``, in which case only
    matching partitions are read, or a single dataset with a ``table_name`` column.
    """
    return table_counts(read_with_schema(spark, history_location, "stock_bars"), prefix)
