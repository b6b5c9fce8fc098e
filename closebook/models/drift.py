"""Feature drift relative to a model's training data."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import month_start_date
from closebook.models.features import FEATURES
from closebook.runtime import materialize

QUANTILES = 1_000


def monthly_drift(
    features: DataFrame, cutoff: date, num_quantiles: int = QUANTILES
) -> DataFrame:
    """Compute counts, means and Kolmogorov-Smirnov distance per feature and month after ``cutoff``.

    A single aggregation summarizes the training set and each month as ``num_quantiles`` evenly
    spaced quantiles. The estimated distance is within ``1.5 / num_quantiles`` of the exact value.
    """
    is_after_cutoff = F.col("trade_date") > cutoff
    is_training = F.col("next_return").isNotNull() & (F.col("label_date") <= cutoff)
    month = F.when(is_after_cutoff, month_start_date("trade_date")).alias("month_start")
    rows = features.where(is_after_cutoff | is_training).select(month, *FEATURES)
    probabilities = F.expr(
        f"array({', '.join(f'{(n + 0.5) / num_quantiles}D' for n in range(num_quantiles))})"
    )

    def build_sketch(name: str) -> Column:
        quantiles = F.percentile_approx(name, probabilities, 4 * num_quantiles)
        return F.struct(F.avg(name).alias("mean"), quantiles.alias("at")).alias(name)

    monthly_stats = rows.groupBy("month_start").agg(
        F.count("*").alias("rows"), *map(build_sketch, FEATURES)
    )
    sketches = materialize(
        monthly_stats.unpivot(["month_start", "rows"], None, "feature_name", "sketch")
    )

    training = sketches.where("month_start IS NULL").drop("month_start")
    pairs = sketches.where("month_start IS NOT NULL").join(
        training.toDF("training_rows", "feature_name", "training"), "feature_name"
    )
    metrics = {
        "month_rows": F.col("rows"),
        "training_mean": F.col("training.mean"),
        "month_mean": F.col("sketch.mean"),
    }
    keys = ["month_start", "feature_name", "training_rows", *metrics]
    pooled_quantiles = F.concat("training.at", "sketch.at")
    points = pairs.withColumns(metrics).select(*keys, F.posexplode(pooled_quantiles))
    cumulative_window = Window.partitionBy(*keys).orderBy(F.round("col", 6))
    count_diff = F.sum(F.when(F.col("pos") < num_quantiles, 1).otherwise(-1)).over(
        cumulative_window
    )
    cdf_gaps = points.withColumn("gap", F.abs(count_diff) / num_quantiles)
    return cdf_gaps.groupBy(*keys).agg(F.max("gap").alias("distance"))
