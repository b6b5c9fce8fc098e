"""Tests for technical indicators against worked examples and pandas reference results."""

import numpy as np
import pandas as pd
import pytest

from closebook.operators.indicators import (
    STANDARD_PERIODS,
    IndicatorPeriods,
    with_indicators,
)
from closebook.operators.market import compute_risk_metrics
from tests.builders import make_bar, day, make_dataframe, make_random_walk_bars

SHORT_PERIODS = IndicatorPeriods(
    sma=(3,), ema=3, rsi=3, macd_fast=2, macd_slow=4, macd_signal=2, atr=3, volume=2
)


def test_indicators_match_worked_example(spark):
    bars = [
        make_bar("A", day(n), close)
        for n, close in enumerate([10.0, 11.0, 13.0, 12.0, 15.0])
    ]
    result = with_indicators(
        make_dataframe(spark, "stock_bars", bars), SHORT_PERIODS
    ).orderBy("trade_date")
    np.testing.assert_allclose(
        result.select("sma_3", "ema_3", "rsi_3", "atr_3").toPandas(),
        [
            [np.nan, np.nan, np.nan, np.nan],
            [np.nan, np.nan, np.nan, np.nan],
            [11.3333, 11.75, np.nan, 2.3333],
            [12.0, 11.875, 75.0, 2.2222],
            [13.3333, 13.4375, 88.2353, 2.8148],
        ],
        atol=1e-4,
    )


def wilder_moving_average(values: pd.Series, period: int) -> pd.Series:
    seeded = values.iloc[period - 1 :].copy()
    seeded.iloc[0] = values.iloc[:period].mean()
    return seeded.ewm(alpha=1 / period, adjust=False).mean()


@pytest.mark.parametrize(
    "periods", [STANDARD_PERIODS, IndicatorPeriods(ema=2000, rsi=2, macd_signal=26)]
)
def test_recursive_indicators_match_pandas_over_long_history(spark, periods):
    bars = make_random_walk_bars("A", map(day, range(-9000, 0)), seed=3)
    result = with_indicators(
        make_dataframe(spark, "stock_bars", bars), periods
    ).orderBy("trade_date")
    result = result.toArrow().to_pandas()
    close = result["close_price"]

    def ema(values: pd.Series, period: int) -> pd.Series:
        return values.ewm(span=period, adjust=False).mean()

    change = close.diff().iloc[1:]
    gain, loss = (
        wilder_moving_average((sign * change).clip(lower=0), periods.rsi)
        for sign in (1, -1)
    )
    macd_line = ema(close, periods.macd_fast) - ema(close, periods.macd_slow)
    range_prices = pd.concat(
        [result["high_price"], result["low_price"], close.shift()], axis=1
    )
    expected = {
        f"ema_{periods.ema}": ema(close, periods.ema),
        f"rsi_{periods.rsi}": 100 * gain / (gain + loss),
        "macd_line": macd_line,
        "macd_signal": ema(macd_line, periods.macd_signal),
        f"atr_{periods.atr}": wilder_moving_average(
            range_prices.max(axis=1) - range_prices.min(axis=1), periods.atr
        ),
    }
    for name, values in expected.items():
        actual = result[name].dropna()
        assert actual.index[0] + 1 == periods.first_bars[name]
        np.testing.assert_allclose(
            actual, values.loc[actual.index[0] :], rtol=1e-12, atol=1e-9
        )


def test_period_below_two_raises():
    with pytest.raises(ValueError, match="at least two"):
        IndicatorPeriods(ema=1)


@pytest.mark.parametrize(
    "close, average", [(1e17, pytest.approx(1e17 / 3)), (1e300, None)]
)
def test_extreme_close_does_not_raise_or_affect_later_averages(spark, close, average):
    closes = [10.01, 10.02, close, 10.03, 10.04, 10.05]
    bars_df = make_dataframe(
        spark,
        "stock_bars",
        [make_bar("A", day(n), value) for n, value in enumerate(closes)],
    )
    result = with_indicators(bars_df, SHORT_PERIODS).orderBy("trade_date").collect()
    assert [row.sma_3 for row in result] == [
        None,
        None,
        average,
        average,
        average,
        10.04,
    ]
    assert compute_risk_metrics(bars_df, min_returns=1).count() == 1
