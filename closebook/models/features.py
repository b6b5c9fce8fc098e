"""Feature engineering: eleven features per bar, with the next bar's return as the label."""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null
from closebook.functions.metrics import bar_metrics, null_if_zero
from closebook.operators.indicators import symbol_date_window, with_indicators
from closebook.schema import BAR_KEY

# Price-denominated indicators are normalized by the close so they are comparable across symbols.
_PRICE_INDICATORS = ("sma_9", "sma_44", "sma_200", "ema_20", "macd_hist", "atr_14")
FEATURES = (
    "daily_return_pct",
    "range_pct",
    "gap_pct",
    "rsi_14",
    "volume_ratio",
    *(f"{name}_rel" for name in _PRICE_INDICATORS),
)
LABEL_COLUMNS = ("label_date", "next_return")


def build_features(bars: DataFrame) -> DataFrame:
    """Return complete feature rows with close, volume and label. Only the label looks ahead."""
    labelled = bars.withColumns(bar_metrics()).withColumns(
        {
            "label_date": F.lead("trade_date").over(symbol_date_window()),
            "next_return": F.lead("daily_return_pct").over(symbol_date_window()),
        }
    )
    complete_rows = with_all_features(with_indicators(labelled))
    return complete_rows.select(
        *BAR_KEY, *FEATURES, *LABEL_COLUMNS, "close_price", "volume"
    )


def with_all_features(enriched_bars: DataFrame) -> DataFrame:
    """Add relative features to bars with metrics and indicators; drop rows with a null feature."""
    relative_features = {
        f"{name}_rel": F.col(name) / null_if_zero("close_price")
        for name in _PRICE_INDICATORS
    }
    return enriched_bars.withColumns(relative_features).where(all_not_null(*FEATURES))


def filter_labelled_as_of(features: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows whose label was known at market close on ``cutoff``."""
    return features.where(all_not_null("next_return") & (F.col("label_date") <= cutoff))


def after(features: DataFrame, cutoff: date) -> DataFrame:
    return features.where(F.col("trade_date") > cutoff)


def fit(estimator: Estimator, training: DataFrame) -> PipelineModel:
    """Fit an MLlib estimator in a pipeline that assembles the feature columns into a vector."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(training)
