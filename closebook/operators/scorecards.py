"""Score evaluation: scorecards, calibration and backtests over settled picks or scores.

Actual returns have two decimal places and are summed as integer hundredths to keep the metrics
deterministic across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null
from closebook.functions.metrics import (
    gain_pct,
    growth_factor,
    to_hundredths,
    percentage,
)
from closebook.operators.days import day_order_window, join_per_day
from closebook.operators.joins import lookup_join
from closebook.operators.picks import select_top_picks
from closebook.operators.ranking import compute_rank_counts
from closebook.operators.sectors import stock_sectors
from closebook.runtime import materialize

# Maps scorecard metric columns to their dashboard labels.
METRIC_LABELS = {
    "accuracy": "Accuracy",
    "win_rate": "Win Rate",
    "average_return": "Average Return",
    "average_loss": "Average Loss",
    "total_predictions": "Total Predictions",
    "successful_predictions": "Successful Predictions",
}
BASKET_SIZES = (5, 10, 50)
TRADING_COST_PCT = 0.2


def _filter_known_returns(df: DataFrame) -> DataFrame:
    return df.where(all_not_null("actual_return"))


def _is_win() -> Column:
    return F.col("actual_return") > 0


def _win_rate() -> Column:
    return percentage(F.count_if(_is_win()), F.count("actual_return"))


def _mean_return() -> Column:
    return (
        F.try_divide(
            F.sum(to_hundredths(F.col("actual_return"))), F.count("actual_return")
        )
        / 100
    )


def _scorecard_aggregates() -> dict[str, Column]:
    """Return the additive counts and sums used to derive the scorecard metrics."""
    return_bps = to_hundredths(F.col("actual_return"))
    return {
        "total": F.count("*"),
        "wins": F.count_if(_is_win()),
        "right": F.count_if((F.col("predicted_return") > 0) == _is_win()),
        "won": F.sum(F.when(_is_win(), return_bps)),
        "lost": F.sum(F.when(~_is_win(), return_bps)),
    }


def _scorecard_metrics() -> list[Column]:
    total, wins = F.col("total"), F.col("wins")
    return [
        percentage(F.col("right"), total).alias("accuracy"),
        percentage(wins, total).alias("win_rate"),
        (F.try_divide("won", wins) / 100).alias("average_return"),
        (F.try_divide("lost", total - wins) / 100).alias("average_loss"),
        total.alias("total_predictions"),
        wins.alias("successful_predictions"),
    ]


def build_cumulative_scorecard(picks: DataFrame) -> DataFrame:
    """Compute cumulative scorecard metrics through each day, over picks with known returns."""
    date_window = day_order_window("score_date")
    running_totals = [
        F.sum(expr).over(date_window).alias(name)
        for name, expr in _scorecard_aggregates().items()
    ]
    return (
        _filter_known_returns(picks)
        .groupBy("score_date")
        .agg(*running_totals)
        .select("score_date", *_scorecard_metrics())
    )


def build_overall_scorecard(picks: DataFrame) -> DataFrame:
    """Compute the scorecard over all picks with known returns, as ``metric`` and ``metric_value``."""
    totals = _filter_known_returns(picks).agg(
        *[expr.alias(name) for name, expr in _scorecard_aggregates().items()]
    )
    metrics = totals.select(_scorecard_metrics()).select(
        [
            F.col(name).cast("double").alias(label)
            for name, label in METRIC_LABELS.items()
        ]
    )
    return metrics.unpivot([], None, "metric", "metric_value")


def build_sector_scorecard(picks: DataFrame, master: DataFrame) -> DataFrame:
    """Compute pick counts, wins, win rate and mean return per sector."""
    return (
        picks.join(stock_sectors(master), "stock", "left")
        .groupBy("sector")
        .agg(
            F.count("*").alias("pick_count"),
            F.count("actual_return").alias("total_predictions"),
            F.count_if(_is_win()).alias("successful_predictions"),
            _win_rate().alias("win_rate"),
            _mean_return().alias("mean_return"),
        )
    )


def compute_score_calibration(settled_scores: DataFrame) -> DataFrame:
    """Compute the win rate and expected-return error for each 10-point score bucket."""
    clamped_score = F.greatest(F.least("score", F.lit(90)), F.lit(0)).cast("int")
    error = F.col("expected_return") - F.col("actual_return")
    valid_scores = _filter_known_returns(settled_scores).where(
        all_not_null("expected_return")
    )
    return valid_scores.groupBy(
        (clamped_score - clamped_score % 10).alias("score_band")
    ).agg(
        F.count("*").alias("score_count"),
        _win_rate().alias("win_rate"),
        F.avg("expected_return").alias("mean_expected"),
        _mean_return().alias("mean_actual"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rms_error"),
    )


def rank_correlation(settled_scores: DataFrame) -> DataFrame:
    """Compute the daily Spearman correlation of score and actual return, averaging tied ranks."""
    measures = ("score", "actual_return")
    ranked = pairs = materialize(
        _filter_known_returns(settled_scores).select("score_date", "stock", *measures)
    )
    # Center ranks on the day's mean rank and double them, giving integers with zero mean.
    centered_rank = 2 * F.col("lower_rows") + F.col("equal_rows") - F.col("group_rows")
    for measure in measures:
        join_keys = ["score_date", measure]
        ranks = compute_rank_counts(pairs, ["score_date"], measure)
        ranks = ranks.select(
            *join_keys, centered_rank.cast("double").alias(f"{measure}_rank")
        )
        ranked = lookup_join(ranked, ranks, join_keys, "inner", spread_by="stock")
    x, y = (F.col(f"{measure}_rank") for measure in measures)
    correlation = F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x) * F.sum(y * y)))
    clamped_correlation = F.when(
        F.abs(correlation) > 1, F.signum(correlation)
    ).otherwise(correlation)
    return ranked.groupBy("score_date").agg(
        F.count("*").alias("stock_count"), clamped_correlation.alias("rank_correlation")
    )


def compute_compounded_returns(picks: DataFrame) -> DataFrame:
    """Compute daily and compounded equal-weight returns over picks with known returns."""
    daily_returns = (
        _filter_known_returns(picks)
        .groupBy("score_date")
        .agg(F.count("*").alias("pick_count"), _mean_return().alias("return_pct"))
    )
    return daily_returns.withColumn("cum_return_pct", _cumulative_return("return_pct"))


def _cumulative_return(return_col: str) -> Column:
    growth = growth_factor(F.col(return_col))
    return gain_pct(F.product(growth).over(day_order_window("score_date")))


def compute_net_returns(
    picks: DataFrame, cost_pct: float = TRADING_COST_PCT
) -> DataFrame:
    """Compute the daily picks' returns before and after rebalancing costs.

    Each day's picks are equally weighted, whether or not their returns are known yet.
    ``turnover_pct`` is the sum of all weight increases, each of which is charged a round-trip cost
    of ``cost_pct``. On a day with no known returns, the net return reflects only that cost.
    """
    picks = materialize(picks)
    date_window = day_order_window("score_date")
    dates = picks.select("score_date").distinct()
    dates = dates.withColumn("day_before", F.lag("score_date").over(date_window))
    last_held = F.lag("score_date").over(
        Window.partitionBy("stock").orderBy("score_date")
    )
    holdings = join_per_day(picks, dates, "score_date").withColumn(
        "last_held", last_held
    )
    daily = holdings.groupBy("score_date").agg(
        F.count("*").alias("pick_count"),
        F.count_if(F.col("last_held") == F.col("day_before")).alias("held_on"),
        _mean_return().alias("return_pct"),
    )
    # A retained stock incurs no turnover on the smaller of its old and new weights.
    max_basket_size = F.greatest("pick_count", F.lag("pick_count").over(date_window))
    turnover = 100 - percentage(F.col("held_on"), max_basket_size)
    net_return = F.zeroifnull("return_pct") - cost_pct * turnover / 100
    daily = daily.select(
        "score_date",
        "pick_count",
        turnover.alias("turnover_pct"),
        "return_pct",
        net_return.alias("net_return_pct"),
    )
    return daily.withColumns(
        {
            f"cum_{name}": _cumulative_return(name)
            for name in ("return_pct", "net_return_pct")
        }
    )


def compare_baskets(
    settled_scores: DataFrame, sizes: Sequence[int] = BASKET_SIZES
) -> DataFrame:
    """Compare total return, max drawdown and volatility of daily top-N baskets and all scores."""
    scores = materialize(
        settled_scores.select("score_date", "stock", "score", "actual_return")
    )
    top_picks = select_top_picks(scores, max(sizes)).withColumn(
        "size", F.explode(F.lit(list(sizes)))
    )
    constituents = (
        top_picks.where(F.col("pick_rank") <= F.col("size"))
        .select(*scores.columns, F.format_string("top_%d", "size").alias("basket"))
        .unionByName(scores.withColumn("basket", F.lit("all")))
    )
    daily_returns = (
        _filter_known_returns(constituents)
        .groupBy("basket", "score_date")
        .agg(_mean_return().alias("return_pct"))
    )

    basket_window = Window.partitionBy("basket").orderBy("score_date")
    equity_curve = daily_returns.withColumn(
        "wealth", F.product(growth_factor(F.col("return_pct"))).over(basket_window)
    )
    equity_curve = equity_curve.withColumn(
        "peak", F.greatest(F.max("wealth").over(basket_window), F.lit(1.0))
    )
    basket_names = F.lit([*(f"top_{size}" for size in sizes), "all"])
    baskets = settled_scores.sparkSession.range(1).select(
        F.explode(basket_names).alias("basket")
    )
    return (
        baskets.join(equity_curve, "basket", "left")
        .groupBy("basket")
        .agg(
            F.count("score_date").alias("day_count"),
            F.zeroifnull(gain_pct(F.max_by("wealth", "score_date"))).alias(
                "total_return_pct"
            ),
            F.zeroifnull(F.max((1 - F.col("wealth") / F.col("peak")) * 100)).alias(
                "max_drawdown_pct"
            ),
            F.stddev_samp("return_pct").alias("volatility"),
        )
    )
