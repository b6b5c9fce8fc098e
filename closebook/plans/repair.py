"""Jobs that modify previously loaded days, which the regular load never does.

Each job rewrites only the affected date partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.file_names import file_date, matches_file_date
from closebook.functions.logic import all_not_null, null_safe_isin, first_matching_label
from closebook.operators.history import keyed_bars, merged_bars
from closebook.runtime import materialize
from closebook.schema import BAR_COLUMNS, BAR_KEY, build_schema_ddl
from closebook.sources.partitioned import PartitionedTable, collect_distinct_values
from closebook.sources.warehouse import ProcessedFolder, Warehouse, set_aside


def resume_interrupted(
    processed: ProcessedFolder, warehouse: Warehouse, rejects_location: str
) -> DataFrame:
    """Reload the files that have warehouse rows but no ledger entry, and return a per-file report.

    These files may be partially loaded, but the already-loaded date check would always skip them.
    Files that are no longer in the processed folder are reported and their rows left unchanged.
    """
    table = warehouse.table
    table.recover()
    missing_from_ledger = materialize(
        _find_files_missing_from_ledger(processed, warehouse)
    )
    interrupted = missing_from_ledger.where(all_not_null("file_date"))
    reloadable = interrupted.where("has_source")
    file_names = collect_distinct_values(reloadable, "file_name")
    rows = processed.rows(file_names)
    replacements = rows.where(matches_file_date())
    if file_names:
        exploded_dates = F.explode(F.array("trade_date", "file_date")).alias("day")
        affected_days = collect_distinct_values(
            reloadable.select(exploded_dates), "day"
        )
        retained_rows = table.read(affected_days).where(
            ~null_safe_isin("file_name", file_names)
        )
        set_aside(rows.where(~matches_file_date()), rejects_location, "misdated_rows")
        table.rewrite(
            affected_days, retained_rows.unionByName(warehouse.stamped(replacements))
        )
        warehouse.record(file_names)
    return _build_repair_report(interrupted, replacements)


def _find_files_missing_from_ledger(
    processed: ProcessedFolder, warehouse: Warehouse
) -> DataFrame:
    """Return row count and total volume per file and trade date, for files not in the ledger."""
    file_stats = (
        warehouse.table.read()
        .groupBy("file_name", "trade_date")
        .agg(F.count("*").alias("rows"), F.try_sum("volume").alias("volume"))
    )
    source_files = processed.file_names().withColumn("has_source", F.lit(True))
    return (
        file_stats.withColumn("file_date", file_date(F.col("file_name")))
        .join(warehouse.ledger(), "file_name", "left_anti")
        .join(source_files, "file_name", "left")
    )


def _build_repair_report(interrupted: DataFrame, replacements: DataFrame) -> DataFrame:
    stats_before = interrupted.groupBy("file_name", "file_date", "has_source").agg(
        F.sum("rows").alias("rows_before"), F.sum("volume").alias("old_volume")
    )
    stats_after = replacements.groupBy("file_name").agg(
        F.count("*").alias("new_rows"), F.sum("volume").alias("new_volume")
    )
    return stats_before.join(stats_after, "file_name", "left").select(
        "file_name",
        "file_date",
        first_matching_label({"reloaded": F.col("has_source")}, "no_source").alias(
            "outcome"
        ),
        "rows_before",
        F.nvl2("has_source", F.zeroifnull("new_rows"), "rows_before").alias(
            "rows_after"
        ),
        F.nvl2("has_source", "new_volume", "old_volume").alias("volume_after"),
    )


def reload_days(processed: ProcessedFolder, warehouse: Warehouse) -> DataFrame:
    """Overwrite each loaded day with the rows from its processed file, if it has one.

    Returns the full warehouse after the write, with ``origin`` marking rows as reloaded or kept.
    """
    incoming = processed.rows().where(matches_file_date())
    affected_days = warehouse.loaded_days(
        collect_distinct_values(incoming, "trade_date")
    )
    is_reloaded = null_safe_isin("trade_date", affected_days)
    warehouse.table.rewrite(
        affected_days, warehouse.stamped(incoming.where(is_reloaded))
    )
    origin = first_matching_label({"reloaded": is_reloaded}, "kept").alias("origin")
    return warehouse.table.read().select(origin, "row_id", "file_name", *BAR_COLUMNS)


def merge_bars(
    processed: ProcessedFolder,
    location: str,
    rejects_location: str,
    seed_rows: DataFrame | None = None,
) -> DataFrame:
    """Upsert processed rows into a table with one bar per symbol and day.

    ``seed_rows`` holds the warehouse rows used to initialize the table. Returns the full table, with
    ``change_kind`` and ``changed_columns`` describing the changes made by this run.
    """
    rows = processed.rows()
    seed_bars = None if seed_rows is None else keyed_bars(seed_rows)
    table = PartitionedTable(
        rows.sparkSession,
        location,
        build_schema_ddl(*BAR_COLUMNS),
        "trade_date",
        seed_bars,
    )
    table.recover()

    reject_conditions = {
        "null_key": ~all_not_null(*BAR_KEY),
        "wrong_date": ~matches_file_date(),
    }
    rows = rows.withColumn("reason", first_matching_label(reject_conditions))
    set_aside(rows.where(all_not_null("reason")), rejects_location, "unmerged_rows")
    incoming = rows.where(F.col("reason").isNull())

    affected_days = collect_distinct_values(incoming, "trade_date")
    merged = materialize(merged_bars(table.read(affected_days), keyed_bars(incoming)))
    table.rewrite(affected_days, merged.select(*BAR_COLUMNS))
    unchanged = table.read().where(~null_safe_isin("trade_date", affected_days))
    return merged.unionByName(
        unchanged.withColumn("change_kind", F.lit("unchanged")),
        allowMissingColumns=True,
    )
