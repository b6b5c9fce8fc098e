"""Readers for the standard Parquet tables, using their declared schemas."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closebook.schema import KEY_COLUMNS, TABLE_SCHEMAS
from closebook.sources import filesystem

FILES_PER_BATCH = 10_000


class NoInputError(FileNotFoundError):
    """Raised when a job's required input is missing or empty."""


class SchemaMismatchError(ValueError):
    """Raised when an input is missing required columns."""


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``. It may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``location`` using the schema of the table ``name``.

    Missing non-key columns are read as null. Missing key columns raise ``SchemaMismatchError``, so
    that a job given the wrong table does not overwrite its output with an empty result.
    """
    actual_columns = spark.read.parquet(location).columns
    if missing := [
        column for column in KEY_COLUMNS[name] if column not in actual_columns
    ]:
        raise SchemaMismatchError(
            f"{location} is no {name} table: it lacks {', '.join(missing)}"
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def read_table_if_exists(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if it is missing."""
    empty_df = create_empty_df(spark, schema)
    if not filesystem.list_names(spark, location):
        return empty_df
    return spark.read.schema(schema).parquet(location).select(empty_df.columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    null_struct = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def create_file_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_name`` column from ``names``."""
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that accepts files regardless of age."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def read_stream_with_schema(
    spark: SparkSession,
    location: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at ``location`` using the schema of the table ``name``."""
    location = location.rstrip("/")
    if filesystem.list_names(spark, location) == [location.rpartition("/")[2]]:
        # The file source accepts a single file only if its path is a glob pattern.
        location = f"{location[:-1]}[{location[-1]}]"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(location)
    )
