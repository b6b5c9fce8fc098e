"""Tests for scorecards and backtests, using small inputs with hand-calculated results."""

from closebook.operators import scorecards
from tests.builders import day
from tests.support import assert_same_rows

SCHEMA = "score_date date, stock string, score double, predicted_return double, actual_return double"


def test_scorecard_counts_zero_return_as_loss_and_null_prediction_as_incorrect(spark):
    returns = [(1.0, 3.0), (-1.0, 0.0), (None, -2.0), (-1.0, 1.0), (1.0, None)]
    picks = spark.createDataFrame(
        [(day(0), "A", 1.0, *pair) for pair in returns], SCHEMA
    )
    assert dict(scorecards.build_overall_scorecard(picks).collect()) == {
        "Accuracy": 50.0,
        "Win Rate": 50.0,
        "Average Return": 2.0,
        "Average Loss": -1.0,
        "Total Predictions": 4.0,
        "Successful Predictions": 2.0,
    }


def test_scorecard_returns_all_six_metrics_for_empty_input(spark):
    metrics = dict(
        scorecards.build_overall_scorecard(spark.createDataFrame([], SCHEMA)).collect()
    )
    assert list(metrics.values()) == [None, None, None, None, 0.0, 0.0]


def test_compounded_return_does_not_recover_after_total_loss(spark):
    rows = [
        (day(n), "A", 1.0, 1.0, actual) for n, actual in enumerate([10.0, -100.0, 50.0])
    ]
    picks = spark.createDataFrame(rows, SCHEMA)
    compounded = scorecards.compute_compounded_returns(picks).select(
        "score_date", "cum_return_pct"
    )
    assert_same_rows(compounded, [(day(0), 10.0), (day(1), -100.0), (day(2), -100.0)])
    baskets = scorecards.compare_baskets(picks, sizes=[1]).drop("volatility")
    assert_same_rows(baskets, [(name, 3, -100.0, 100.0) for name in ("top_1", "all")])


def test_transaction_costs_apply_only_to_picks_entering_basket(spark):
    baskets = {0: "AB", 3: "BC", 4: "AB"}
    rows = [
        (day(n), stock, 1.0, 1.0, 2.0)
        for n, stocks in baskets.items()
        for stock in stocks
    ]
    result = scorecards.compute_net_returns(
        spark.createDataFrame(rows, SCHEMA), cost_pct=1.0
    )
    expected = [(day(0), 100.0, 1.0), (day(3), 50.0, 1.5), (day(4), 50.0, 1.5)]
    assert_same_rows(
        result.select("score_date", "turnover_pct", "net_return_pct"), expected
    )


def test_turnover_sums_weight_increases_regardless_of_null_returns(spark):
    rows = [
        (day(n), stock, 1.0, 1.0, None if (n, stock) == (1, "B") else 2.0)
        for n, stocks in enumerate(["AB", "AB", "AB", "A"])
        for stock in stocks
    ]
    result = scorecards.compute_net_returns(spark.createDataFrame(rows, SCHEMA))
    assert [row.turnover_pct for row in result.orderBy("score_date").collect()] == [
        100,
        0,
        0,
        50,
    ]
