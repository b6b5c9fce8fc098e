"""Derive ranked recommendations, top picks and realized returns from daily scores.

``price_rows`` always refers to stored warehouse rows. They are filtered to the relevant stocks and
dates before being deduplicated into bars.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.logic import all_not_null
from closebook.functions.metrics import (
    daily_return_pct,
    gain_pct,
    growth_factor,
    win_or_loss,
)
from closebook.operators.bars import (
    is_usable,
    deduplicate_bars,
    latest_per_key,
    latest_bar_per_symbol,
)
from closebook.operators.indicators import symbol_date_window
from closebook.operators.joins import as_of_join, lookup_join
from closebook.operators.ranking import with_row_number, top_n_per_group
from closebook.runtime import materialize

SCORE_KEY = ("score_date", "stock")
PICKS_PER_DAY = 10
HOLDING_BARS = (1, 5, 20)


def filter_valid_scores(score_rows: DataFrame) -> DataFrame:
    return score_rows.where(all_not_null(*SCORE_KEY, "score"))


def deduplicate_scores(score_rows: DataFrame) -> DataFrame:
    """Keep the most recently written valid score for each day and stock."""
    scores = latest_per_key(filter_valid_scores(score_rows), SCORE_KEY, "score_id")
    return scores.select(*SCORE_KEY, "score", "expected_return")


def _score_sort_order() -> list[Column]:
    return [F.desc("score"), F.asc("stock")]


def select_top_picks(scores: DataFrame, limit: int = PICKS_PER_DAY) -> DataFrame:
    """Return each day's top ``limit`` scores with their ``pick_rank``."""
    return top_n_per_group(
        scores, ["score_date"], _score_sort_order(), limit, "pick_rank"
    )


def _min_score_date(scores: DataFrame) -> Column:
    return scores.agg(F.min("score_date")).scalar()


def filter_latest_day(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("score_date") == scores.agg(F.max("score_date")).scalar())


def _join_bars_as_of(
    scores: DataFrame, bars: DataFrame, forward: bool, **values: Column
) -> DataFrame:
    series = bars.select(
        F.col("symbol").alias("stock"),
        F.col("trade_date").alias("score_date"),
        *[value.alias(name) for name, value in values.items()],
    )
    return as_of_join(scores, series, "stock", "score_date", forward)


def recommendations(scores: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Rank all scores within each day and add each stock's latest price as of that day."""
    is_older = F.col("trade_date") <= _min_score_date(scores)
    bars = latest_bar_per_symbol(price_rows.where(is_older)).unionByName(
        deduplicate_bars(price_rows.where(~is_older))
    )
    quote_columns = {
        "price_date": F.col("trade_date"),
        "cmp": F.col("close_price"),
        "volume": F.col("volume"),
        "return_pct": daily_return_pct(),
    }
    priced_scores = _join_bars_as_of(scores, bars, forward=False, **quote_columns)
    return with_row_number(
        priced_scores, ["score_date"], _score_sort_order(), "pick_rank"
    ).select(
        "score_date",
        F.col("pick_rank").cast("int"),
        "stock",
        *quote_columns,
        "score",
        "expected_return",
    )


def _get_bars_after_first_score(scores: DataFrame, price_rows: DataFrame) -> DataFrame:
    return deduplicate_bars(
        price_rows.where(F.col("trade_date") > _min_score_date(scores))
    )


def filter_scored_stocks(price_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter ``price_rows`` to the stocks present in ``scores``."""
    stocks = scores.select(F.col("stock").alias("symbol")).distinct()
    return lookup_join(price_rows, stocks, ["symbol"], "left_semi", spread_by="row_id")


def settle_scores(scores: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Add ``actual_date``, ``actual_return`` and ``outcome`` from the stock's next bar."""
    settled = _join_bars_as_of(
        scores,
        _get_bars_after_first_score(scores, price_rows),
        forward=True,
        actual_date=F.col("trade_date"),
        actual_return=daily_return_pct(),
    )
    return settled.withColumn("outcome", win_or_loss(F.col("actual_return")))


def get_settled_picks(
    scores: DataFrame, price_rows: DataFrame, limit: int = PICKS_PER_DAY
) -> DataFrame:
    """Return each day's picks with their predicted and realized returns."""
    picks = materialize(select_top_picks(scores, limit))
    return settle_scores(picks, filter_scored_stocks(price_rows, picks)).select(
        "score_date",
        "pick_rank",
        "stock",
        "score",
        F.col("expected_return").alias("predicted_return"),
        "actual_date",
        "actual_return",
        "outcome",
    )


def filter_previous_day(scores: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Filter scores or picks to the last score date before the latest trading session."""
    latest_session = price_rows.where(is_usable()).agg(F.max("trade_date")).scalar()
    return filter_latest_day(scores.where(F.col("score_date") < latest_session))


def format_results_report(picks: DataFrame) -> DataFrame:
    """Project one day's settled picks to the results report schema."""
    return picks.select(
        *SCORE_KEY,
        F.col("score").alias("yesterday_score"),
        "predicted_return",
        "actual_return",
        "outcome",
    )


def compute_holding_returns(
    scores: DataFrame,
    price_rows: DataFrame,
    horizons: Sequence[int] = HOLDING_BARS,
    limit: int = PICKS_PER_DAY,
) -> DataFrame:
    """Compute each pick's forward return over each holding period in ``horizons``, in bars."""

    def build_holding_result(horizon: int) -> Column:
        holding_window = symbol_date_window().rowsBetween(0, horizon - 1)
        holding_return = gain_pct(F.product("growth").over(holding_window))
        return F.struct(
            F.lead("trade_date", horizon - 1)
            .over(symbol_date_window())
            .alias("exit_date"),
            F.when(
                F.count("growth").over(holding_window) == horizon, holding_return
            ).alias("holding_return_pct"),
        )

    picks = materialize(select_top_picks(scores, limit))
    bars = _get_bars_after_first_score(picks, filter_scored_stocks(price_rows, picks))
    bars = bars.withColumn("growth", growth_factor(daily_return_pct()))
    positions = _join_bars_as_of(
        picks,
        bars,
        forward=True,
        holdings=F.array(*map(build_holding_result, horizons)),
    )
    exploded_horizons = F.posexplode(F.lit(list(horizons))).alias(
        "index", "holding_bars"
    )
    per_horizon = positions.select("*", exploded_horizons).withColumn(
        "held", F.get("holdings", "index")
    )
    return per_horizon.select(*SCORE_KEY, "holding_bars", "pick_rank", "held.*")
