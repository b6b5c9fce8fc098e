"""Jobs that train models on the stored history and write their predictions.

Each job writes named tables to its output location, and any fitted model to the ``model`` subfolder.
"""

import logging
from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.metrics import win_or_loss
from closebook.models import returns, selection, walk_forward
from closebook.models.features import (
    FEATURES,
    LABEL_COLUMNS,
    after,
    build_features,
    fit,
    filter_labelled_as_of,
)
from closebook.operators.bars import deduplicate_bars_by_symbol, deduplicate_bars
from closebook.operators.picks import PICKS_PER_DAY
from closebook.operators.ranking import with_row_number
from closebook.operators.scorecards import (
    compute_compounded_returns,
    build_overall_scorecard,
)
from closebook.runtime import materialize, materialize_as_table
from closebook.schema import BAR_KEY
from closebook.sources.model_store import load_model_if_exists, load_model, save_model
from closebook.sources.partitioned import (
    cluster_for_write,
    overwrite_partitions,
    publish_table,
    overwrite_table,
)
from closebook.sources.tables import read_with_schema
from closebook.sources.text_files import get_time_based_id_offset

log = logging.getLogger(__name__)


def _load_features(spark: SparkSession, history_location: str) -> DataFrame:
    return build_features(
        deduplicate_bars(read_with_schema(spark, history_location, "stock_bars"))
    )


def store_features(
    spark: SparkSession, history_location: str, output_location: str
) -> DataFrame:
    """Write the ``features`` table: every bar with all features, and its label where available."""
    features = _load_features(spark, history_location).select(
        *BAR_KEY, *FEATURES, *LABEL_COLUMNS
    )
    return publish_table(features, output_location, "features")


def _fit_and_save_model(
    features: DataFrame, model_location: str, cutoff: date
) -> PipelineModel | None:
    """Fit and save a least-squares model, and return it reloaded from storage."""
    model = returns.fit_return_model(filter_labelled_as_of(features, cutoff))
    spark = features.sparkSession
    if model is None:
        log.warning("No label is known by %s, so there is nothing to train on", cutoff)
        return None
    save_model(spark, model, model_location, selection.PLAIN_MODEL)
    return load_model(spark, model_location)


def train_model(
    spark: SparkSession, history_location: str, model_location: str, cutoff: date
) -> None:
    """Train and save a least-squares model on the labels available as of ``cutoff``, if any."""
    features = build_features(
        deduplicate_bars_by_symbol(
            read_with_schema(spark, history_location, "stock_bars")
        )
    )
    training_data = filter_labelled_as_of(features, cutoff).select(
        *FEATURES, *LABEL_COLUMNS
    )
    _fit_and_save_model(materialize_as_table(training_data), model_location, cutoff)


def _prepare_features_and_model(
    spark: SparkSession,
    history_location: str,
    output_location: str,
    cutoff: date,
    model_location: str | None,
) -> tuple[DataFrame, PipelineModel | None]:
    """Return all feature rows and a model, loaded from ``model_location`` if given, else trained."""
    features = materialize_as_table(_load_features(spark, history_location))
    if model_location is None:
        return features, _fit_and_save_model(
            features, f"{output_location}/model", cutoff
        )
    return features, load_model(spark, model_location)


def _store_scores(predictions: DataFrame, output_location: str) -> DataFrame:
    scored = returns.with_score(
        predictions.select(*BAR_KEY, "expected_return", "next_return")
    )
    scored = scored.select(*BAR_KEY, "expected_return", "score", "next_return")
    scores = publish_table(scored, output_location, "scores")
    errors = publish_table(
        scores.agg(*returns.error_metrics()), output_location, "errors"
    )
    log.info("Error on the scored rows: %s", errors.first())
    return scores


def score_returns(
    spark: SparkSession, history_location: str, output_location: str, cutoff: date
) -> DataFrame:
    """Train on next-bar returns up to ``cutoff``; write ``scores`` and ``errors`` for later bars."""
    features, model = _prepare_features_and_model(
        spark, history_location, output_location, cutoff, None
    )
    predictions = returns.with_expected_return(model, after(features, cutoff))
    return _store_scores(predictions, output_location)


def score_with_saved_model(
    spark: SparkSession,
    history_location: str,
    model_location: str,
    output_location: str,
    cutoff: date,
) -> DataFrame:
    """Score the bars after ``cutoff`` with a saved model, and write ``scores`` and ``errors``."""
    scoring_data = after(_load_features(spark, history_location), cutoff)
    predictions = returns.with_expected_return(
        load_model(spark, model_location), scoring_data
    )
    return _store_scores(predictions, output_location)


def store_stock_scores(
    spark: SparkSession,
    history_location: str,
    model_location: str,
    score_location: str,
    cutoff: date,
) -> DataFrame:
    """Score the bars after ``cutoff`` with a saved model and write the table used by the reports.

    The table has the ``stock_scores`` schema, and each scored day's partition is overwritten.
    Without a saved model nothing is scored. Returns the new scores, each with its ``next_return``.
    """
    scoring_data = after(_load_features(spark, history_location), cutoff)
    predictions = returns.with_expected_return(
        load_model_if_exists(spark, model_location), scoring_data
    )
    scored = returns.with_score(
        predictions.select(*BAR_KEY, "expected_return", "next_return")
    )
    scores = with_row_number(scored, [], ["trade_date", "symbol"], "number").select(
        (get_time_based_id_offset() + F.col("number")).alias("score_id"),
        F.col("trade_date").alias("score_date"),
        F.col("symbol").alias("stock"),
        "score",
        "expected_return",
        F.lit(datetime.now(UTC)).alias("scored_at"),
        "next_return",
    )
    overwrite_partitions(scores.drop("next_return"), score_location, "score_date")
    return scores


def score_wins(
    spark: SparkSession, history_location: str, output_location: str, cutoff: date
) -> DataFrame:
    """Train a next-bar win classifier, and write ``win_probabilities`` and ``win_figures``."""
    features = materialize_as_table(_load_features(spark, history_location))
    model = returns.fit_win_model(filter_labelled_as_of(features, cutoff))
    if model is None:
        log.warning("The labels known by %s do not hold both wins and losses", cutoff)
    else:
        save_model(spark, model, f"{output_location}/model", "logistic")
    predictions = returns.with_win_probability(model, after(features, cutoff))
    predictions = predictions.select(
        *BAR_KEY, "win_probability", "predicted_win", "is_win"
    )
    published = publish_table(predictions, output_location, "win_probabilities")
    metrics = publish_table(
        returns.win_figures(published), output_location, "win_figures"
    )
    log.info("Results on the later rows: %s", metrics.first())
    return published


def score_month_by_month(
    spark: SparkSession, history_location: str, output_location: str
) -> DataFrame:
    """Write walk-forward ``predictions`` and ``monthly_errors``, refitting at each month's start."""
    predictions = walk_forward.predict_by_month(
        materialize_as_table(_load_features(spark, history_location))
    )
    published = publish_table(predictions, output_location, "predictions")
    errors = published.groupBy("month_start").agg(*returns.error_metrics())
    publish_table(errors, output_location, "monthly_errors")
    return published


def recommend(
    spark: SparkSession,
    history_location: str,
    output_location: str,
    cutoff: date,
    picks_per_day: int = PICKS_PER_DAY,
    model_location: str | None = None,
) -> DataFrame:
    """Write ``recommendations`` after ``cutoff``, along with their ``scorecard`` and ``backtest``.

    If ``model_location`` is omitted, a model is trained on data up to ``cutoff``.
    """
    features, model = _prepare_features_and_model(
        spark, history_location, output_location, cutoff, model_location
    )
    predictions = returns.with_expected_return(model, after(features, cutoff))
    picks = materialize(returns.daily_picks(predictions.drop(*FEATURES), picks_per_day))
    recommendations = picks.select(
        "trade_date",
        "pick_rank",
        "symbol",
        F.col("close_price").alias("cmp"),
        "volume",
        "score",
        "expected_return",
        F.col("next_return").alias("actual_return"),
        win_or_loss(F.col("next_return")).alias("outcome"),
    )
    clustered = cluster_for_write(recommendations, "trade_date")
    overwrite_table(clustered, f"{output_location}/recommendations", "trade_date")
    settled_picks = returns.as_settled_picks(picks)
    publish_table(build_overall_scorecard(settled_picks), output_location, "scorecard")
    publish_table(
        compute_compounded_returns(settled_picks), output_location, "backtest"
    )
    return recommendations


def explain_picks(
    spark: SparkSession,
    history_location: str,
    output_location: str,
    cutoff: date,
    picks_per_day: int = PICKS_PER_DAY,
    model_location: str | None = None,
) -> DataFrame:
    """Write ``explanations``: the feature contributions for each pick that ``recommend`` makes.

    Pass the location of the model that made the picks; if omitted, one is trained up to ``cutoff``.
    """
    features, model = _prepare_features_and_model(
        spark, history_location, output_location, cutoff, model_location
    )
    predictions = returns.with_expected_return(model, after(features, cutoff))
    picks = returns.top_n_per_day(predictions, picks_per_day)
    contributions = returns.compute_feature_contributions(
        model, filter_labelled_as_of(features, cutoff), picks
    )
    return publish_table(contributions, output_location, "explanations")


def select_model(
    spark: SparkSession,
    history_location: str,
    output_location: str,
    cutoff: date = date.max,
    periods: int = selection.VALIDATION_PERIODS,
) -> DataFrame:
    """Write the ``comparison`` of candidate models, and save the best one refitted on all labels.

    Only labels available as of ``cutoff`` are used. Months with enough prior history are split into
    ``periods`` validation periods. If no month qualifies, the job falls back to least squares.
    """
    features = materialize_as_table(
        filter_labelled_as_of(_load_features(spark, history_location), cutoff)
    )
    candidates = selection.standard_candidates()
    model_location = f"{output_location}/model"
    errors = selection.compare_models(features, candidates, periods)
    comparison = publish_table(errors, output_location, "comparison")
    best = comparison.where(F.col("model_rank") == 1).first()
    if best is None:
        log.warning("The history is too short to validate a model")
        _fit_and_save_model(features, model_location, cutoff)
    else:
        log.info(
            "%s does best, with an error of %.4f",
            best.model_name,
            best.overall_rms_error,
        )
        save_model(
            spark,
            fit(candidates[best.model_name], features),
            model_location,
            best.model_name,
        )
    return comparison
