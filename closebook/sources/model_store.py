"""Versioned model storage. Each model is saved in a unique folder; a marker tracks the current one."""

import uuid
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from closebook.sources import filesystem
from closebook.sources.tables import NoInputError


def save_model(
    spark: SparkSession, model: PipelineModel, location: str, name: str
) -> None:
    """Save a model under ``name`` and mark it as current only after the save completes."""
    folder = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}-{name}"
    model.save(f"{location}/{folder}")
    filesystem.write_marker(spark, f"{location}/_current", folder)


def model_name(spark: SparkSession, location: str) -> str | None:
    """Return the name of the current model, or ``None`` if no model has been saved."""
    folder = filesystem.read_latest_marker(spark, f"{location}/_current")
    return folder and folder.split("-", 2)[-1]


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    folder = filesystem.read_latest_marker(spark, f"{location}/_current")
    if folder is None:
        raise NoInputError(f"No model has been saved in {location}")
    return PipelineModel.load(f"{location}/{folder}")


def load_model_if_exists(spark: SparkSession, location: str) -> PipelineModel | None:
    return load_model(spark, location) if model_name(spark, location) else None
