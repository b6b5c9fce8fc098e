"""Clean and load raw price files as they arrive, either as whole files or line by line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.file_names import matches_file_date
from closebook.functions.logic import null_safe_isin
from closebook.operators.price_files import PriceFiles, find_files_missing_columns
from closebook.plans.clean import parse_raw_files
from closebook.plans.load import accepted, plan_load
from closebook.runtime import materialize
from closebook.sources.partitioned import collect_distinct_values, overwrite_partitions
from closebook.sources.raw_folder import read_raw_folder
from closebook.sources.tables import FILES_PER_BATCH, create_file_stream_reader
from closebook.sources.text_files import logical_file_name
from closebook.sources.warehouse import DayFileRegistry, Warehouse
from closebook.streaming.batches import process_available

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_folder(
    spark: SparkSession,
    raw_location: str,
    warehouse: Warehouse,
    rejects_location: str,
    state_location: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and load the price files that appear in a raw folder, and return the ledger.

    Files must be added atomically. The stream carries only file names, so files rejected by the
    load checks are never opened, and large files are read in splits.
    """

    def process_batch(listing: DataFrame, batch_id: int) -> None:
        plan = plan_load(listing.distinct(), warehouse)
        raw = read_raw_folder(spark, raw_location, only=accepted(plan))
        rows = _clean_batch(raw, plan, rejects_location, batch_id)
        if file_names := collect_distinct_values(rows, "file_name"):
            warehouse.load(rows.where(matches_file_date()), file_names)

    reader = create_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    file_name = logical_file_name(F.col("_metadata.file_path")).alias("file_name")
    file_stream = reader.load(raw_location, "binaryFile", _LISTING_SCHEMA).select(
        file_name
    )
    process_available(file_stream, state_location, process_batch)
    return warehouse.ledger()


def ingest_lines(
    raw: PriceFiles, warehouse: Warehouse, rejects_location: str, state_location: str
) -> DataFrame:
    """Clean and load a stream of ``raw.lines``, using the headers in the table ``raw.files``.

    A file may span several batches and runs. Once its first lines are loaded, the ledger and date
    checks would reject the rest, so accepted files are tracked and bypass both checks.
    Returns the warehouse rows that this stream has loaded so far; ``row_id`` is the line ID.
    """
    accepted_files = DayFileRegistry(
        raw.files.sparkSession, f"{state_location}/admitted"
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch_file_names = lines.select("file_name").distinct()
        files = materialize(batch_file_names.join(raw.files, "file_name", "left"))
        candidate_files = files.where(
            ~null_safe_isin("file_name", accepted_files.read())
        )
        plan = plan_load(candidate_files.select("file_name"), warehouse)
        accepted_files.update(add=accepted(plan))

        accepted_input = PriceFiles(files, lines).where(
            null_safe_isin("file_name", accepted_files.read())
        )
        rows = _clean_batch(accepted_input, plan, rejects_location, batch_id)
        warehouse_rows = warehouse.stamped(rows.where(matches_file_date()))
        warehouse.table.insert(warehouse_rows, ["trade_date", "row_id"])
        loaded_files = rows.select("file_name").distinct()
        unrecorded_files = loaded_files.join(
            warehouse.ledger(), "file_name", "left_anti"
        )
        if file_names := collect_distinct_values(unrecorded_files, "file_name"):
            warehouse.record(file_names)

    process_available(raw.lines, state_location, process_batch)
    return warehouse.table.stored_rows().where(
        null_safe_isin("file_name", accepted_files.read())
    )


def _clean_batch(
    raw: PriceFiles, plan: DataFrame, rejects_location: str, batch_id: int
) -> DataFrame:
    """Clean a batch and quarantine the files, lines and rows that will not be loaded."""
    rows, malformed_lines = parse_raw_files(raw)
    bad_header_files = find_files_missing_columns(raw.files).select(
        "file_name", F.lit("bad_header").alias("outcome"), "missing_columns"
    )
    skipped_files = plan.where(F.col("outcome") != "loaded").select(
        "file_name", "outcome"
    )
    rejects_by_type = {
        "files": bad_header_files.unionByName(skipped_files, allowMissingColumns=True),
        "lines": malformed_lines,
        "misdated_rows": rows.where(~matches_file_date()),
    }
    for reject_type, rejects in rejects_by_type.items():
        batch_rejects = rejects.withColumn("batch", F.lit(batch_id))
        overwrite_partitions(
            batch_rejects, f"{rejects_location}/streamed_{reject_type}", "batch"
        )
    return rows
