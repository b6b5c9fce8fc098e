"""Spark session setup and checkpoint storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from closebook.sources import filesystem

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Upstream shuffle files are no longer needed once a table is written.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_TABLE_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Folders of the tables materialized so far in the innermost ``frees_tables`` scope.
_owned_table_folders: ContextVar[list[filesystem.ManagedFolder]] = ContextVar(
    "own_tables"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master and resource settings come from ``spark-submit``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("closebook").config(map=config).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = filesystem.create_session_folder(
            spark, tempfile.gettempdir(), "closebook"
        ).location
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that later reads benefit from column pruning.

    Iterative algorithms must use this variant. A checkpoint retains the optimizer's size estimate,
    which every join multiplies. After a dozen iterations, computing that estimate takes minutes.
    """
    spark = rows.sparkSession
    folder = filesystem.create_session_folder(
        spark, get_checkpoint_root(spark), "closebook-table"
    )
    _owned_table_folders.get([]).append(folder)
    with default_settings(spark, _TABLE_SETTINGS):
        rows.write.parquet(f"{folder.location}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(f"{folder.location}/rows")


def frees_tables(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """On return, remove the tables that ``function`` materialized but its result does not scan."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _owned_table_folders.set(created_folders := [])
        try:
            result_df = function(*args, **kwargs)
        finally:
            _owned_table_folders.reset(token)
        input_path_parts = {
            part for path in result_df.inputFiles() for part in path.split("/")
        }
        for folder in created_folders:
            if folder.location.rpartition("/")[2] in input_path_parts:
                _owned_table_folders.get([]).append(folder)
            else:
                folder.remove()
        return result_df

    return wrapper


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a unique folder under the checkpoint root that is deleted on application exit."""
    return filesystem.create_session_folder(
        spark, get_checkpoint_root(spark), f"closebook-{label}"
    ).location
