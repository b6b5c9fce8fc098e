"""Select a return model by out-of-sample error, using walk-forward validation."""

from calendar import monthrange
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise, product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import month_start_date
from closebook.functions.logic import all_not_null
from closebook.models.features import fit, filter_labelled_as_of
from closebook.models.returns import RETURN_COLUMNS, error_metrics, with_expected_return
from closebook.models.walk_forward import MIN_TRAINING_ROWS
from closebook.sources.tables import create_empty_df

VALIDATION_PERIODS = 3
PARALLEL_FITS = 6
PLAIN_MODEL = "least_squares"

_TRIAL = ("model_name", "period_start", "period_end")
_PREDICTIONS = (
    "model_name string, period_start date, period_end date, "
    "expected_return double, next_return double"
)


def standard_candidates() -> dict[str, Estimator]:
    """Return the default estimators: OLS, ridge, lasso, decision tree and random forest."""
    tree_params = {"minInstancesPerNode": 50, "seed": 1, **RETURN_COLUMNS}
    return {
        PLAIN_MODEL: LinearRegression(**RETURN_COLUMNS),
        "ridge": LinearRegression(regParam=1.0, **RETURN_COLUMNS),
        "lasso": LinearRegression(regParam=0.02, elasticNetParam=1.0, **RETURN_COLUMNS),
        "tree_depth_3": DecisionTreeRegressor(maxDepth=3, **tree_params),
        "forest_depth_5": RandomForestRegressor(numTrees=10, maxDepth=5, **tree_params),
    }


def validation_periods(
    features: DataFrame, count: int, min_rows: int
) -> list[tuple[date, date]]:
    """Split the eligible months into up to ``count`` consecutive, inclusive date ranges.

    A month is eligible if it has labelled rows and at least ``min_rows`` labels predate it.
    """
    labelled = features.where(all_not_null("next_return"))
    monthly_counts = (
        labelled.groupBy(month_start_date("trade_date"), month_start_date("label_date"))
        .count()
        .collect()
    )
    eligible_months = [
        month
        for month in sorted({month for month, _, _ in monthly_counts})
        if sum(
            row_count
            for _, label_month, row_count in monthly_counts
            if label_month < month
        )
        >= min_rows
    ]
    boundaries = sorted(
        {len(eligible_months) * index // count for index in range(count + 1)}
    )
    return [
        (eligible_months[start], _last_day_of_month(eligible_months[end - 1]))
        for start, end in pairwise(boundaries)
    ]


def _last_day_of_month(month: date) -> date:
    return month.replace(day=monthrange(month.year, month.month)[1])


def compare_models(
    features: DataFrame,
    candidates: Mapping[str, Estimator],
    num_periods: int = VALIDATION_PERIODS,
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Evaluate each candidate on each validation period, training on all earlier labels.

    Return one row per candidate and period. ``model_rank`` orders candidates by the sum of their
    per-period ranks, so a single outlier return cannot dominate. Ties are broken by
    ``overall_rms_error``, the RMSE over all validation rows. ``features`` is read repeatedly, so
    it should be materialized.
    """

    def fit_and_predict(name: str, period: tuple[date, date]) -> DataFrame:
        model = fit(
            candidates[name],
            filter_labelled_as_of(features, period[0] - timedelta(days=1)),
        )
        predictions = with_expected_return(
            model, features.where(F.col("trade_date").between(*period))
        )
        return predictions.select(
            *map(F.lit, (name, *period)), "expected_return", "next_return"
        )

    spark = features.sparkSession
    trials = product(candidates, validation_periods(features, num_periods, min_rows))
    with ThreadPool(PARALLEL_FITS) as pool:
        trial_predictions = pool.starmap(
            inheritable_thread_target(spark)(fit_and_predict), trials
        )
    all_predictions = reduce(
        DataFrame.union, trial_predictions, create_empty_df(spark, _PREDICTIONS)
    )
    metrics = all_predictions.groupBy(*_TRIAL).agg(*error_metrics())

    model_window = Window.partitionBy("model_name")
    row_count = F.col("labelled_rows")
    overall_rmse = F.sqrt(
        F.sum(row_count * F.col("rms_error") ** 2).over(model_window)
        / F.sum(row_count).over(model_window)
    )
    period_rank = F.rank().over(Window.partitionBy("period_start").orderBy("rms_error"))
    model_rank = F.dense_rank().over(
        Window.orderBy("places", "overall_rms_error", "model_name")
    )
    ranked = metrics.withColumns(
        {"overall_rms_error": overall_rmse, "place": period_rank}
    )
    ranked = ranked.withColumn("places", F.sum("place").over(model_window))
    return ranked.withColumn("model_rank", model_rank).drop("place", "places")
