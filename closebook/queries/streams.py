"""Streaming queries that run on a data directory's tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.price_files import PriceFiles
from closebook.queries import inputs
from closebook.runtime import create_work_folder
from closebook.schema import CLEAN_COLUMNS
from closebook.sources.tables import read_table
from closebook.streaming import indicators, ingest, outcomes, quotes, snapshot


def _prepare_stream_locations(spark: SparkSession, job: str) -> tuple[str, str]:
    work_dir = create_work_folder(spark, job)
    return f"{work_dir}/table", f"{work_dir}/state"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load each incoming raw price file exactly once, including late arrivals."""
    work_dir = create_work_folder(spark, "ingest")
    lines_df = inputs.read_stream(spark, data_dir, "raw_lines")
    raw_files = PriceFiles(read_table(spark, data_dir, "raw_files"), lines_df)
    warehouse = inputs.create_warehouse(spark, data_dir, work_dir)
    ingested_df = ingest.ingest_lines(
        raw_files, warehouse, f"{work_dir}/rejects", f"{work_dir}/state"
    )
    return ingested_df.select(
        F.col("row_id").alias("line_id"), "file_name", *CLEAN_COLUMNS
    )


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest trading day's price list as archives arrive."""
    archives_df = inputs.read_stream(spark, data_dir, "day_archives")
    return snapshot.maintain_price_list(
        archives_df, *_prepare_stream_locations(spark, "price-list")
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest price, volume and return as warehouse rows arrive."""
    bars_df = inputs.read_stream(spark, data_dir, "stock_bars")
    return quotes.maintain_quotes(bars_df, *_prepare_stream_locations(spark, "quotes"))


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per sector, accounting for late data and corrections."""
    bars_df = inputs.read_stream(spark, data_dir, "stock_bars")
    master_df = inputs.master(spark, data_dir)
    return quotes.maintain_daily_totals(
        bars_df, master_df, *_prepare_stream_locations(spark, "totals")
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest indicator values, accounting for late data and corrections."""
    bars_df = inputs.read_stream(spark, data_dir, "stock_bars")
    return indicators.maintain_indicators(
        bars_df, *_prepare_stream_locations(spark, "current-indicators")
    )


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each score as a win or a loss once the stock's next bar arrives."""
    scores_df, bars_df = (
        inputs.read_stream(spark, data_dir, name)
        for name in ("stock_scores", "stock_bars")
    )
    return outcomes.maintain_outcomes(
        scores_df, bars_df, *_prepare_stream_locations(spark, "outcomes")
    )
