"""Jobs that write recommendations, prediction history and the dashboard tables."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import picks, scorecards
from closebook.operators.days import join_per_day
from closebook.operators.sectors import stock_sectors
from closebook.plans.models import store_stock_scores
from closebook.runtime import materialize
from closebook.schema import TABLE_SCHEMAS
from closebook.sources.clean_csv import CSV_OPTIONS
from closebook.sources.model_store import model_name
from closebook.sources.partitioned import overwrite_partitions, publish_table
from closebook.sources.tables import (
    create_empty_df,
    read_with_schema,
    read_table_if_exists,
)

log = logging.getLogger(__name__)

_MODEL_REPORT_SCHEMA = (
    "score_date date, stock string, score_id bigint, model_name string, score double, "
    "expected_return double, actual_return double, pick_rank int, outcome string, "
    "accuracy double, win_rate double"
)


def _read_scores_and_history(
    spark: SparkSession, score_location: str, history_location: str
) -> tuple[DataFrame, DataFrame]:
    scores = picks.deduplicate_scores(
        read_with_schema(spark, score_location, "stock_scores")
    )
    return scores, read_with_schema(spark, history_location, "stock_bars")


def store_recommendations(
    spark: SparkSession,
    score_location: str,
    history_location: str,
    output_location: str,
) -> DataFrame:
    """Rank each day's scored stocks and overwrite the matching ``score_date`` partitions."""
    ranked = picks.recommendations(
        *_read_scores_and_history(spark, score_location, history_location)
    )
    overwrite_partitions(ranked, output_location, "score_date")
    return ranked


def store_prediction_history(
    spark: SparkSession,
    score_location: str,
    history_location: str,
    output_location: str,
) -> DataFrame:
    """Write all picks with their outcomes. A rerun settles the picks that were still open."""
    settled_picks = picks.get_settled_picks(
        *_read_scores_and_history(spark, score_location, history_location)
    )
    return publish_table(
        settled_picks.hint("rebalance"), output_location, "prediction_history"
    )


def publish_reports(
    spark: SparkSession,
    score_location: str,
    history_location: str,
    master_location: str,
    report_location: str,
) -> DataFrame:
    """Refresh the six dashboard CSV tables and return a summary of each published table.

    All tables are built from the same read of the scores and prices, and each is fully overwritten.
    """
    scores, history = _read_scores_and_history(spark, score_location, history_location)
    master = read_with_schema(spark, master_location, "stock_master")
    published = _publish_dashboard_tables(scores, history, master, report_location)
    return reduce(
        DataFrame.union, [_summarize_report(*report) for report in published.items()]
    )


def publish_model_reports(
    spark: SparkSession,
    history_location: str,
    master_location: str,
    model_location: str,
    score_location: str,
    report_location: str,
    cutoff: date,
) -> DataFrame:
    """Write a saved model's scores after ``cutoff``, and publish the six reports from that table.

    Returns the new scores joined with their published rank, outcome and daily scorecard metrics.
    Without a saved model, returns an empty DataFrame and leaves the existing reports unchanged.
    """
    history = read_with_schema(spark, history_location, "stock_bars")
    master = read_with_schema(spark, master_location, "stock_master")
    name = model_name(spark, model_location)
    if name is None:
        log.warning(
            "No model has been saved in %s, so nothing is published", model_location
        )
        return create_empty_df(spark, _MODEL_REPORT_SCHEMA)
    scores = store_stock_scores(
        spark, history_location, model_location, score_location, cutoff
    )
    all_scores = read_table_if_exists(
        spark, score_location, TABLE_SCHEMAS["stock_scores"]
    )
    published = _publish_dashboard_tables(
        picks.deduplicate_scores(all_scores), history, master, report_location
    )

    pick_outcomes = published["prediction_history"].fillna("", "stock")
    pick_outcomes = pick_outcomes.select(*picks.SCORE_KEY, "pick_rank", "outcome")
    scores = scores.withColumns(
        {"model_name": F.lit(name), "actual_return": F.col("next_return")}
    )
    scores = scores.join(pick_outcomes, list(picks.SCORE_KEY), "left")
    scores = join_per_day(scores, published["scorecard_daily"], "score_date", "left")
    return scores.select(create_empty_df(spark, _MODEL_REPORT_SCHEMA).columns)


def _publish_dashboard_tables(
    scores: DataFrame, history: DataFrame, master: DataFrame, location: str
) -> dict[str, DataFrame]:
    settled_picks = materialize(
        picks.get_settled_picks(scores, history).orderBy("score_date", "pick_rank")
    )
    reports = {
        "daily_recommendations": picks.recommendations(
            picks.filter_latest_day(scores), history
        ),
        "prediction_history": settled_picks,
        "yesterday_results": picks.format_results_report(
            picks.filter_previous_day(settled_picks, history)
        ),
        "scorecard_daily": scorecards.build_cumulative_scorecard(settled_picks),
        "scorecard_summary": scorecards.build_overall_scorecard(settled_picks),
        "stock_sectors": stock_sectors(master),
    }
    return {
        name: publish_table(table, location, name, **CSV_OPTIONS)
        for name, table in reports.items()
    }


def _summarize_report(name: str, report: DataFrame) -> DataFrame:
    score_date = F.lit(None).cast("date")
    stock_count = F.lit(None).cast("bigint")
    if "score_date" in report.columns:
        score_date = F.col("score_date")
    if "stock" in report.columns:
        # Reports never contain a null stock, so a null read back from CSV was an empty string.
        stock_count = F.count_distinct(F.nvl("stock", F.lit("")))
    return report.agg(
        F.lit(name).alias("report_name"),
        F.count("*").alias("row_count"),
        F.min(score_date).alias("first_date"),
        F.max(score_date).alias("last_date"),
        stock_count.alias("stock_count"),
    )
