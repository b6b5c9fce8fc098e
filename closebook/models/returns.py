"""Next-bar return models, and the scores, picks and metrics derived from their predictions."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null
from closebook.functions.metrics import percentage
from closebook.models.features import FEATURES, fit
from closebook.operators.joins import lookup_join
from closebook.operators.ranking import top_n_per_group, compute_rank_counts
from closebook.runtime import materialize

RETURN_COLUMNS = {"labelCol": "next_return", "predictionCol": "expected_return"}


def fit_return_model(training: DataFrame) -> PipelineModel | None:
    """Fit least squares with an intercept in one pass, or return None if ``training`` is empty."""
    if training.isEmpty():
        return None
    return fit(LinearRegression(solver="normal", **RETURN_COLUMNS), training)


def with_expected_return(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``expected_return``, in percent. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return features.withColumn("expected_return", F.lit(None).cast("double")).limit(
            0
        )
    return model.transform(features).drop("features")


def with_score(predictions: DataFrame) -> DataFrame:
    """Add ``score``: the percentage of the day's other rows that have a lower expected return."""
    predictions = materialize(predictions)
    join_keys = ["trade_date", "expected_return"]
    score = F.zeroifnull(
        percentage(F.col("lower_rows"), F.col("group_rows") - 1)
    ).alias("score")
    scores = compute_rank_counts(predictions, ["trade_date"], "expected_return").select(
        *join_keys, score
    )
    return lookup_join(predictions, scores, join_keys, "inner", spread_by="symbol")


def top_n_per_day(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per day by expected return, with their ``pick_rank``."""
    sort_order = [F.desc("expected_return"), "symbol"]
    return top_n_per_group(predictions, ["trade_date"], sort_order, limit, "pick_rank")


def as_settled_picks(picks: DataFrame) -> DataFrame:
    """Project a model's picks to the schema expected by scorecards and backtests."""
    return picks.select(
        F.col("trade_date").alias("score_date"),
        F.col("symbol").alias("stock"),
        F.col("expected_return").alias("predicted_return"),
        F.col("next_return").alias("actual_return"),
    )


def daily_picks(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per day, with the same ``score`` as ``with_score``.

    Every row ranked above a pick is also a pick, so scoring does not require ranking the whole
    day. It only needs the daily row count and the number of rows tied with each pick.
    """
    predictions = materialize(predictions)
    join_keys = ["trade_date", "expected_return"]
    picks = materialize(top_n_per_day(predictions, limit))
    higher_counts = picks.groupBy(join_keys).agg(
        (F.min("pick_rank") - 1).alias("higher")
    )
    tied_rows = lookup_join(
        predictions, higher_counts, join_keys, "inner", spread_by="symbol"
    )
    tie_counts = tied_rows.groupBy(*join_keys, "higher").agg(
        F.count("*").alias("equal")
    )
    daily_counts = predictions.groupBy("trade_date").agg(F.count("*").alias("rows"))
    lower_count = F.col("rows") - F.col("higher") - F.col("equal")
    score = F.zeroifnull(percentage(lower_count, F.col("rows") - 1)).alias("score")
    return (
        picks.join(tie_counts, join_keys)
        .join(daily_counts, "trade_date")
        .select(*picks.columns, score)
    )


def error_metrics() -> list[Column]:
    """Return aggregate expressions that evaluate ``expected_return`` against ``next_return``."""
    expected = F.col("expected_return")
    actual = F.col("next_return")
    error = expected - actual
    corr_denominator = F.sqrt(
        F.regr_sxx(actual, expected) * F.regr_syy(actual, expected)
    )
    return [
        F.count(error).alias("labelled_rows"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rms_error"),
        F.try_divide(F.regr_sxy(actual, expected), corr_denominator).alias(
            "correlation"
        ),
    ]


def compute_feature_contributions(
    model: PipelineModel | None, training: DataFrame, picks: DataFrame
) -> DataFrame:
    """Compute model-agnostic feature contributions to each pick's expected return.

    Starting from the training means, features are replaced with the pick's values one at a time.
    A feature's contribution is the resulting change in the prediction, averaged over the forward
    and reverse feature orders. The contributions and ``baseline_return`` (the prediction at the
    training means) sum to the expected return.
    """
    num_features = len(FEATURES)
    pick_keys = ["trade_date", "pick_rank", "symbol"]
    feature_means = F.lit(
        list(training.agg(*(F.zeroifnull(F.avg(name)) for name in FEATURES)).first())
    )
    steps = picks.select(*pick_keys, F.array(*FEATURES).alias("own"))
    steps = steps.withColumn("is_forward", F.explode(F.lit([True, False])))
    steps = steps.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(num_features)))
    )
    is_forward = F.col("is_forward")
    step = F.col("step")
    expected = F.col("expected_return")

    def feature_value_at_step(index: int) -> Column:
        is_replaced = (
            F.when(is_forward, index).otherwise(num_features - 1 - index) < step
        )
        return F.when(is_replaced, F.col("own")[index]).otherwise(feature_means[index])

    step_features = steps.withColumns(
        {name: feature_value_at_step(index) for index, name in enumerate(FEATURES)}
    )
    step_window = Window.partitionBy(*pick_keys, "is_forward").orderBy("step")
    feature_index = F.when(is_forward, step - 1).otherwise(num_features - step)
    effects = with_expected_return(model, step_features).withColumns(
        {
            "baseline_return": F.first(expected).over(step_window),
            "effect": expected - F.lag(expected).over(step_window),
            "expected_return": F.last(expected).over(
                step_window.rowsBetween(0, num_features)
            ),
            "feature": F.get(F.lit(list(FEATURES)), feature_index),
            "feature_value": F.get("own", feature_index),
            "typical_value": F.get(feature_means, feature_index),
        }
    )
    pick_columns = [*pick_keys, "expected_return", "baseline_return"]
    feature_columns = ["feature", "feature_value", "typical_value"]
    contributions = (
        effects.where(step > 0)
        .groupBy(*pick_columns, *feature_columns)
        .agg(F.avg("effect").alias("contribution"))
    )
    rank_window = Window.partitionBy(*pick_keys).orderBy(
        F.abs("contribution").desc(), "feature"
    )
    rank = F.row_number().over(rank_window).alias("feature_rank")
    return contributions.select(*pick_columns, rank, *feature_columns, "contribution")


def is_win() -> Column:
    return F.col("next_return") > 0


def fit_win_model(training: DataFrame) -> PipelineModel | None:
    """Fit logistic regression on ``next_return > 0``, or return None if either class is absent."""
    if training.where(is_win()).isEmpty() or training.where(~is_win()).isEmpty():
        return None
    return fit(
        LogisticRegression(), training.withColumn("label", is_win().cast("double"))
    )


def with_win_probability(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``win_probability``, ``predicted_win`` and ``is_win``.

    Return an empty DataFrame if ``model`` is None.
    """
    if model is None:
        predictions = features.limit(0)
        probability = F.lit(None).cast("double")
    else:
        predictions = model.transform(features)
        probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(
        *features.columns, probability.alias("win_probability")
    ).withColumns({"predicted_win": F.col("win_probability") > 0.5, "is_win": is_win()})


def win_figures(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, win rate and precision (win rate among predicted wins), in percent."""
    actual_win = F.col("is_win")
    predicted_win = F.col("predicted_win")
    return predictions.where(all_not_null("is_win")).agg(
        F.count("*").alias("labelled_rows"),
        percentage(F.count_if(actual_win == predicted_win), F.count("*")).alias(
            "accuracy"
        ),
        percentage(F.count_if(actual_win), F.count("*")).alias("win_rate"),
        percentage(
            F.count_if(actual_win & predicted_win), F.count_if(predicted_win)
        ).alias("predicted_win_rate"),
    )
