"""Walk-forward return model, refitted monthly on past labels only to avoid look-ahead bias.

Least squares only needs the Gram matrix of its columns, which is additive across months. A single
aggregation therefore supports every monthly fit, instead of scanning the data once per month.
Only one small matrix per month is collected to the driver.
"""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import month_start_date
from closebook.functions.logic import all_not_null
from closebook.models.features import FEATURES
from closebook.operators.days import join_per_day
from closebook.schema import BAR_KEY

MIN_TRAINING_ROWS = 200

# Variance below this fraction of a column's mean square is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12
_MODEL_SCHEMA = pa.schema(
    {
        "month_start": pa.date32(),
        "training_rows": pa.int64(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
)


def predict_by_month(
    features: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Predict each month's returns with a model trained on labels dated before that month.

    Months with fewer than ``min_rows`` earlier labels are skipped. ``features`` is read three
    times, so it should be materialized.
    """
    gram_matrices = _monthly_gram_matrices(features)
    features_with_month = features.withColumn(
        "month_start", month_start_date("trade_date")
    )
    models = []
    for (month,) in features_with_month.select("month_start").distinct().collect():
        prior_matrices = [
            matrix
            for label_month, matrix in sorted(gram_matrices.items())
            if label_month < month
        ]
        if prior_matrices and sum(prior_matrices)[0, 0] >= min_rows:
            models.append(
                {"month_start": month, **_solve_least_squares(sum(prior_matrices))}
            )
    models_df = features.sparkSession.createDataFrame(
        pa.Table.from_pylist(models, _MODEL_SCHEMA)
    )
    terms = (
        F.col("weights")[index] * F.col(name) for index, name in enumerate(FEATURES)
    )
    return join_per_day(features_with_month, models_df, "month_start").select(
        *BAR_KEY,
        "month_start",
        "training_rows",
        sum(terms, F.col("intercept")).alias("expected_return"),
        "next_return",
    )


def _monthly_gram_matrices(features: DataFrame) -> dict[date, np.ndarray]:
    """Compute the Gram matrix of the intercept, feature and label columns per label month."""
    columns = [F.lit(1.0), *map(F.col, FEATURES), F.col("next_return")]
    product_sums = [
        F.sum(left * right) for left, right in combinations_with_replacement(columns, 2)
    ]
    by_month = features.where(all_not_null("next_return")).groupBy(
        month_start_date("label_date")
    )
    upper_indices = np.triu_indices(len(columns))
    gram_matrices = {}
    for month, *values in by_month.agg(*product_sums).collect():
        matrix = gram_matrices[month] = np.zeros((len(columns), len(columns)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
    return gram_matrices


def _solve_least_squares(gram_matrix: np.ndarray) -> dict:
    """Solve the normal equations, using the minimum-norm solution for collinear features."""
    row_count = gram_matrix[0, 0]
    means = gram_matrix[0, 1:] / row_count
    mean_products = gram_matrix[1:, 1:] / row_count
    covariance = mean_products - np.outer(means, means)
    variance = covariance.diagonal()[:-1]
    has_variance = variance > _NUMERICAL_TOLERANCE * mean_products.diagonal()[:-1]
    scale = np.where(has_variance, variance, np.inf) ** -0.5
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    weights = (
        scale
        * np.linalg.lstsq(
            correlation, covariance[:-1, -1] * scale, rcond=_NUMERICAL_TOLERANCE
        )[0]
    )
    return {
        "training_rows": int(row_count),
        "intercept": means[-1] - weights @ means[:-1],
        "weights": weights,
    }
