"""End-of-day pipeline: ingest landed archives and raw files, then make picks with the saved model."""

import json
import logging
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from closebook.functions.logic import null_safe_isin, first_matching_label
from closebook.models import returns
from closebook.models.features import after, with_all_features
from closebook.operators.picks import PICKS_PER_DAY
from closebook.operators.price_files import PriceFiles
from closebook.plans.acquire import publish_snapshot
from closebook.plans.clean import clean_pending_files
from closebook.plans.indicators import IndicatorTable
from closebook.plans.load import (
    accepted,
    backfill,
    load_files,
    plan_backfill,
    plan_load,
)
from closebook.runtime import materialize
from closebook.schema import BAR_KEY
from closebook.sources import filesystem
from closebook.sources.landed import read_archives
from closebook.sources.model_store import load_model_if_exists
from closebook.sources.partitioned import cluster_for_write, overwrite_partitions
from closebook.sources.warehouse import ProcessedFolder, Warehouse

log = logging.getLogger(__name__)

_ORIGINS = ("processed", "raw", "archive")
_REPORT_COLUMNS = (
    "close_price",
    "volume",
    "sma_200",
    "ema_20",
    "rsi_14",
    "expected_return",
    "pick_rank",
)


class _PendingDayTracker:
    """Track the days scheduled for loading but not yet scored, and the original source of each.

    Each day is recorded before it is loaded, so the next run can resume it after an interruption.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location
        self._origins = json.loads(
            filesystem.read_latest_marker(spark, location) or "{}"
        )

    def note(self, plan: DataFrame, origin: str) -> None:
        self._save(
            dict.fromkeys(map(str, accepted(plan, "file_date")), origin) | self._origins
        )

    def days(self, *origins: str) -> list[date]:
        return [
            date.fromisoformat(day)
            for day, origin in self._origins.items()
            if origin in origins
        ]

    def close(self) -> None:
        self._save({})

    def _save(self, origins: dict[str, str]) -> None:
        if origins != self._origins:
            filesystem.write_marker(self._spark, self._location, json.dumps(origins))
            self._origins = origins


def run_end_of_day(
    archive_location: str,
    raw: PriceFiles,
    processed: ProcessedFolder,
    warehouse: Warehouse,
    indicators: IndicatorTable,
    model_location: str,
    output_location: str,
    cutoff: date,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load all new data, refresh the indicators, and score the new days after ``cutoff``.

    Processed and raw files are loaded first, then missing days are backfilled from archives. Writes
    ``snapshot``, ``recommendations`` (partitioned by date) and ``rejects`` to the output location. A
    failed stage fails the run, and the next run resumes from there. Returns the new days' bars.
    """
    spark = raw.files.sparkSession
    rejects_location = f"{output_location}/rejects"
    tracker = _PendingDayTracker(spark, f"{output_location}/_open_days")

    tracker.note(plan_load(processed.file_names(), warehouse), "processed")
    clean_pending_files(raw, processed, rejects_location)
    plan = plan_load(processed.file_names(), warehouse)
    tracker.note(plan, "raw")
    file_names = accepted(plan)
    load_files(processed.rows(file_names), file_names, warehouse, rejects_location)

    archives = read_archives(spark, archive_location)
    tracker.note(plan_backfill(archives, warehouse), "archive")
    backfill(archives, warehouse, rejects_location)
    publish_snapshot(spark, archive_location, output_location, run_time)

    indicators.refresh(warehouse.table.read())
    bars = indicators.read(tracker.days(*_ORIGINS))
    model = load_model_if_exists(spark, model_location)
    if model is None:
        log.warning(
            "No model has been saved in %s, so there are no picks", model_location
        )
    predictions = _write_recommendations(
        after(bars, cutoff), model, f"{output_location}/recommendations"
    )
    origin = first_matching_label(
        {name: null_safe_isin("trade_date", tracker.days(name)) for name in _ORIGINS}
    )
    tracker.close()
    scored = bars.join(predictions, list(BAR_KEY), "left")
    return scored.select(*BAR_KEY, origin.alias("origin"), *_REPORT_COLUMNS)


def _write_recommendations(
    bars: DataFrame, model: PipelineModel | None, location: str
) -> DataFrame:
    """Write each day's picks and return all predictions, with a rank for those that were picked."""
    predictions = returns.with_expected_return(model, with_all_features(bars))
    predictions = materialize(
        predictions.select(*BAR_KEY, "close_price", "volume", "expected_return")
    )
    picks = materialize(returns.top_n_per_day(predictions, PICKS_PER_DAY))
    overwrite_partitions(cluster_for_write(picks, "trade_date"), location, "trade_date")
    ranked = predictions.join(
        picks.select(*BAR_KEY, "pick_rank"), list(BAR_KEY), "left"
    )
    return ranked.drop("close_price", "volume")
