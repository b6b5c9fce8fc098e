"""Recommendation and performance reports based on an external model's daily scores."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import picks, scorecards
from closebook.plans import reports
from closebook.queries import inputs
from closebook.runtime import create_work_folder
from closebook.sources.tables import table_location


def _read_scores_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.scores(spark, data_dir), inputs.stored_rows(spark, data_dir)


def _load_settled_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return picks.get_settled_picks(*_read_scores_and_history(spark, data_dir))


def _load_settled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return picks.settle_scores(*_read_scores_and_history(spark, data_dir))


def _get_input_locations(data_dir: str, *extra_tables: str) -> list[str]:
    return [
        table_location(data_dir, name)
        for name in ("stock_scores", "stock_bars", *extra_tables)
    ]


def daily_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's scored stocks, including their price, volume and return."""
    output_dir = create_work_folder(spark, "recommendations")
    return reports.store_recommendations(
        spark, *_get_input_locations(data_dir), output_dir
    )


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten picks with predicted return, actual return and win/loss outcome."""
    output_dir = create_work_folder(spark, "predictions")
    return reports.store_prediction_history(
        spark, *_get_input_locations(data_dir), output_dir
    )


def yesterday_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of the last picks made before the latest trading day."""
    scores_df, history_df = _read_scores_and_history(spark, data_dir)
    return picks.format_results_report(
        picks.get_settled_picks(
            picks.filter_previous_day(scores_df, history_df), history_df
        )
    )


def scorecard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's six cumulative performance metrics for each day."""
    return scorecards.build_cumulative_scorecard(_load_settled_picks(spark, data_dir))


def scorecard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's six overall performance metrics as metric/value rows."""
    return scorecards.build_overall_scorecard(_load_settled_picks(spark, data_dir))


def scorecard_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize winning and losing picks by sector."""
    master_df = inputs.master(spark, data_dir)
    return scorecards.build_sector_scorecard(
        _load_settled_picks(spark, data_dir), master_df
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how realized returns vary with score, and the error in expected returns."""
    return scorecards.compute_score_calibration(_load_settled_scores(spark, data_dir))


def score_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between all scores and their forward returns."""
    return scorecards.rank_correlation(_load_settled_scores(spark, data_dir))


def backtest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weight return of each day's picks and the compounded cumulative return."""
    return scorecards.compute_compounded_returns(_load_settled_picks(spark, data_dir))


def backtest_after_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily portfolio turnover and returns net of transaction costs."""
    return scorecards.compute_net_returns(_load_settled_picks(spark, data_dir))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top 5, 10 and 50 baskets with all scores on return, max drawdown and volatility."""
    return scorecards.compare_baskets(_load_settled_scores(spark, data_dir))


def holding_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pick's return over holding periods of 1, 5 and 20 bars."""
    return picks.compute_holding_returns(*_read_scores_and_history(spark, data_dir))


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the six dashboard tables, then read back and summarize each one."""
    output_dir = create_work_folder(spark, "reports")
    return reports.publish_reports(
        spark, *_get_input_locations(data_dir, "stock_master"), output_dir
    )
