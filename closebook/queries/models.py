"""Feature engineering, prediction and clustering queries on the stored price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.models import drift, profiles, returns, walk_forward
from closebook.models.features import build_features
from closebook.operators.picks import PICKS_PER_DAY
from closebook.operators.scorecards import compute_net_returns
from closebook.plans import end_of_day, models, reports
from closebook.plans.indicators import IndicatorTable
from closebook.queries import inputs
from closebook.runtime import materialize_as_table, create_work_folder
from closebook.sources.tables import table_location

TRAINING_CUTOFF = date(2025, 6, 30)


def _prepare_job_locations(
    spark: SparkSession, data_dir: str, job: str
) -> tuple[str, str]:
    return inputs.history_location(data_dir), create_work_folder(spark, job)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trading features and next-bar label used to train the prediction models."""
    return models.store_features(
        spark, *_prepare_job_locations(spark, data_dir, "features")
    )


def predict_returns(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a next-bar return model on data up to the cutoff, and score all later bars."""
    return models.score_returns(
        spark, *_prepare_job_locations(spark, data_dir, "returns"), cutoff
    )


def predict_win_probability(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data up to the cutoff, and predict next-bar win probability for all later bars."""
    return models.score_wins(
        spark, *_prepare_job_locations(spark, data_dir, "wins"), cutoff
    )


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at the start of each month and predict only that month, avoiding look-ahead bias."""
    return models.score_month_by_month(
        spark, *_prepare_job_locations(spark, data_dir, "walk-forward")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net returns for the monthly retrained model's top ten daily picks."""
    features = materialize_as_table(build_features(inputs.bars(spark, data_dir)))
    picks = returns.top_n_per_day(
        walk_forward.predict_by_month(features), PICKS_PER_DAY
    )
    return compute_net_returns(returns.as_settled_picks(picks))


def model_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Build features, train a model, and return its top ten daily picks with their outcomes."""
    return models.recommend(
        spark, *_prepare_job_locations(spark, data_dir, "recommend"), cutoff
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compute feature contributions to each recommended stock's expected return."""
    return models.explain_picks(
        spark, *_prepare_job_locations(spark, data_dir, "explain"), cutoff
    )


def select_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate return models on consecutive periods, and save the best for daily scoring."""
    return models.select_model(
        spark, *_prepare_job_locations(spark, data_dir, "selection")
    )


def cluster_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into five trading profiles by return, volatility and liquidity."""
    return profiles.with_cluster(
        profiles.build_trading_profiles(inputs.bars(spark, data_dir))
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Measure monthly feature drift from the training data to indicate when to retrain."""
    return drift.monthly_drift(build_features(inputs.bars(spark, data_dir)), cutoff)


def publish_model_reports(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Select the best model up to the cutoff, store scores for later bars, and publish reports."""
    history_path, work_dir = _prepare_job_locations(spark, data_dir, "model-reports")
    models.select_model(spark, history_path, work_dir, cutoff)
    output_paths = [f"{work_dir}/{name}" for name in ("model", "scores", "reports")]
    master_path = table_location(data_dir, "stock_master")
    return reports.publish_model_reports(
        spark, history_path, master_path, *output_paths, cutoff
    )


def end_of_day_run(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Load new dates, refresh the indicators, and generate picks with a previously saved model."""
    history_path, work_dir = _prepare_job_locations(spark, data_dir, "end-of-day")
    models.train_model(spark, history_path, f"{work_dir}/model", cutoff)
    return end_of_day.run_end_of_day(
        table_location(data_dir, "day_archives"),
        inputs.read_price_files(spark, data_dir),
        inputs.create_processed_folder(spark, data_dir, work_dir),
        inputs.create_warehouse(spark, data_dir, work_dir),
        IndicatorTable(spark, f"{work_dir}/indicators"),
        f"{work_dir}/model",
        work_dir,
        cutoff,
        inputs.get_last_download_time(spark, data_dir),
    )
