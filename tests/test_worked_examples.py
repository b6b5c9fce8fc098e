"""Edge-case tests for each report, using small inputs with hand-calculated results.

The malformed lines and headers are synthetic test data.
"""

import math
from datetime import timedelta

import pytest

from closebook.operators import market as market_operators
from closebook.operators import signals, trades
from closebook.operators.bars import deduplicate_bars
from closebook.queries import indicators, ingestion, market, reports, warehouse
from closebook.schema import TABLE_SCHEMAS
from tests.builders import (
    HEADER,
    NOON,
    add_rows,
    make_bar,
    day,
    make_download,
    day_file_name,
    make_dataframe,
    line,
    make_raw_tables,
    score,
)
from tests.support import assert_same_rows

MARCH = day(-2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query and selects columns. Unspecified input tables are empty."""

    def run_query(query, columns: str, **tables):
        for name in TABLE_SCHEMAS:
            add_rows(tmp_path, name, tables.get(name, []))
        return query(spark, str(tmp_path)).select(*columns.split())

    return run_query


def series(closes, symbol="A", **overrides):
    """Build daily bars starting on a Monday, setting ``prev_close`` from the preceding close."""
    pairs = enumerate(zip([closes[0], *closes], closes))
    return [
        make_bar(
            symbol, day(n), float(close), prev_close=float(prev_close), **overrides
        )
        for n, (prev_close, close) in pairs
    ]


def test_year_high_low_uses_364_day_lookback_and_ignores_tied_highs(run):
    bars = [
        make_bar("A", day(n), close)
        for n, close in [(0, 50.0), (364, 40.0), (365, 45.0), (366, 45.0)]
    ]
    result = run(
        indicators.year_high_low,
        "trade_date year_high new_high new_low",
        stock_bars=bars,
    )
    expected = [
        (0, 51.0, False, False),
        (364, 51.0, False, True),
        (365, 46.0, True, False),
        (366, 46.0, False, False),
    ]
    assert_same_rows(result, [(day(n), *rest) for n, *rest in expected])


def test_split_detection_requires_ratio_strictly_outside_thresholds(run):
    bars = [
        make_bar("A", day(n), 10.0, prev_close=prev_close)
        for n, prev_close in enumerate([1.0, 5.0, 15.0, 0.0, 16.0])
    ]
    result = run(
        indicators.adjusted_closes,
        "trade_date split_ratio adjusted_close",
        stock_bars=bars,
    )
    ratios = [None, 0.5, None, None, 1.6]
    closes = [8.0, 16.0, 16.0, 16.0, 10.0]
    assert_same_rows(result, list(zip(map(day, range(5)), ratios, closes)))


def test_equal_moving_averages_do_not_trigger_upward_crossover(run):
    bars = series([10.1] * 45 + [10.11, 10.09])
    result = run(
        indicators.sma_crossovers, "trade_date slow_period direction", stock_bars=bars
    )
    assert_same_rows(result, [(day(45), 44, "up"), (day(46), 44, "down")])


def test_crossover_backtest_has_no_lookahead_bias(spark):
    bars = make_dataframe(spark, "stock_bars", series([10, 10, 20, 10, 30]))
    assert_same_rows(
        signals.backtest_crossovers(bars, [(1, 2)]), [("A", 1, 2, 3, 1, -50.0, 200.0)]
    )


def make_signal_bars(symbol: str, last_volume: int = 190) -> list[dict]:
    """Build 200 bars with true range 2. A last volume of 190 is exactly twice the 20-bar mean."""
    bars = series([100] * 199 + [101], symbol, volume=90)
    return [*bars[:-1], bars[-1] | {"volume": last_volume}]


def test_indicator_screen_requires_200_bars_and_at_least_twice_mean_volume(run):
    bars = make_signal_bars("A") + make_signal_bars("QUIET", 189)
    bars += make_signal_bars("YOUNG")[1:]
    result = run(indicators.indicator_screen, "symbol volume_ratio", stock_bars=bars)
    assert_same_rows(result, [("A", 2.0)])


def test_trade_exit_prioritizes_stop_over_target_and_fills_gaps_at_open(spark):
    second_bar_overrides = {
        "BOTH": {"low_price": 96.0, "high_price": 106.0},
        "GAP": {"open_price": 110.0, "high_price": 111.0},
        "TIME": {"close_price": 100.5},
        "OPEN": {"close_price": None},
    }
    rows = [
        row
        for symbol in second_bar_overrides
        for row in [
            *make_signal_bars(symbol),
            make_bar(symbol, day(200), 100.0, prev_close=101.0),
        ]
    ]
    rows += [
        make_bar(symbol, day(201), 100.0, prev_close=100.0, **overrides)
        for symbol, overrides in second_bar_overrides.items()
    ]
    trade_log = trades.simulate_trades(
        deduplicate_bars(make_dataframe(spark, "stock_bars", rows)),
        1.5,
        2.5,
        max_bars=2,
    )
    assert_same_rows(
        trade_log.select("symbol", "exit_reason", "exit_price", "bars_held"),
        [
            ("BOTH", "stop", 97.0, 2),
            ("GAP", "target", 110.0, 2),
            ("TIME", "time", 100.5, 2),
            ("OPEN", "open", None, None),
        ],
    )


def test_symbol_gaps_ignore_dates_without_any_bars(run):
    bars = [make_bar("A", day(n)) for n in (0, 5, 9)] + [
        make_bar("B", day(n)) for n in (0, 2, 5)
    ]
    result = run(warehouse.symbol_gaps, "*", stock_bars=bars)
    assert_same_rows(result, [("A", day(0), day(5), 1, 5)])


def test_name_history_starts_new_interval_for_recurring_name_and_ignores_placeholders(
    run,
):
    bars = [
        make_bar("A", day(n), company=name)
        for n, name in enumerate(["X", "A", None, "X", "x", "X"])
    ]
    result = run(
        warehouse.company_name_history,
        "company valid_from valid_to bar_count",
        stock_bars=bars,
    )
    assert_same_rows(
        result,
        [("X", day(0), day(4), 2), ("x", day(4), day(5), 1), ("X", day(5), None, 1)],
    )


def test_weekly_bar_ends_on_sunday_and_uses_first_valid_open(run):
    bars = [
        make_bar("A", day(0), open_price=0.0),
        make_bar("A", day(6), 20.0),
        make_bar("A", day(7), 30.0, volume=None),
    ]
    columns = "period_kind period_start open_price close_price volume"
    assert_same_rows(
        run(market.weekly_monthly_bars, columns, stock_bars=bars),
        [
            ("week", day(0), 20.0, 20.0, 200),
            ("week", day(7), 30.0, 30.0, None),
            ("month", MARCH, 20.0, 30.0, 200),
        ],
    )


def test_beta_regresses_on_mean_return_and_requires_nonzero_market_variance(spark):
    closes = {
        "A": [10.0, 10.2, 10.4],
        "B": [10.0] * 3,
        "LATE": [None] * 3 + [11.0] * 3,
        "FEW": [None] * 6 + [9.0] * 2,
    }
    rows = [
        make_bar(symbol, day(n), close)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
        if close
    ]
    assert_same_rows(
        market_operators.compute_risk_metrics(
            make_dataframe(spark, "stock_bars", rows), min_returns=3
        ),
        [
            ("A", 3, 2.0, 2.0, 2.0, 0.0),
            ("B", 3, 0.0, 0.0, 0.0, 0.0),
            ("LATE", 3, 10.0, 0.0, None, None),
        ],
    )


def test_null_sector_is_grouped_separately_from_market_total(run):
    master = [
        {"stock": "A", "sector": "Oil"},
        {"stock": "A", "sector": "Gas", "market_cap": "Big"},
    ]
    bars = [
        make_bar("A", day(0), 11.0),
        make_bar("A", day(1), prev_close=0.0),
        make_bar("a", day(0), 13.0),
    ]
    columns = "grain sector market_cap bar_count stock_count mean_return"
    assert_same_rows(
        run(market.sector_performance, columns, stock_bars=bars, stock_master=master),
        [
            ("size", "Gas", "Big", 2, 1, 10.0),
            ("sector", "Gas", None, 2, 1, 10.0),
            ("size", None, None, 1, 1, 30.0),
            ("sector", None, None, 1, 1, 30.0),
            ("market", None, None, 3, 2, 20.0),
        ],
    )


def test_market_breadth_uses_rounded_returns_and_excludes_nulls(run):
    bars = [
        make_bar("UP", day(0), 11.0),
        make_bar("TINY", day(0), 1000.01, prev_close=1000.0),
    ]
    bars += [
        make_bar("NEW", day(0), prev_close=0.0),
        make_bar("UP", day(1), 9.0),
        make_bar("NEW", day(1), 9.0),
    ]
    columns = "bar_count advancers decliners unchanged advance_decline_line"
    assert_same_rows(
        run(market.market_breadth, columns, stock_bars=bars),
        [(3, 1, 0, 1, 1), (2, 0, 2, 0, -1)],
    )


def test_volume_rank_breaks_ties_by_symbol_and_sorts_nulls_last(run):
    bars = [
        make_bar(symbol, day(0), volume=volume)
        for symbol, volume in [("A", None), ("b", 5), ("C", 5), ("D", -1)]
    ]
    result = run(market.top_by_volume, "volume_rank symbol", stock_bars=bars)
    assert_same_rows(result, list(enumerate("CbDA", 1)))


def test_holding_period_starts_after_score_date_and_requires_all_returns(run):
    bars = series([10, 20, 10, 10, 10, 30]) + series([10, 10, 0, 10, 10, 10], "B")
    scores = [score(stock, day(0), 1.0) for stock in "AB"]
    columns = "stock holding_bars exit_date holding_return_pct"
    assert_same_rows(
        run(
            reports.holding_period_returns,
            columns,
            stock_bars=bars,
            stock_scores=scores,
        ),
        [("A", 1, day(1), 100.0), ("A", 5, day(5), 200.0), ("A", 20, None, None)]
        + [("B", 1, day(1), 0.0), ("B", 5, day(5), None), ("B", 20, None, None)],
    )


def make_score_outcome_tables(cases: list[tuple[float, float]]) -> dict:
    """Build tables with one stock per (score, next-day close) pair and a previous close of 10."""
    return {
        "stock_scores": [
            score(f"S{n}", day(0), value) for n, (value, _) in enumerate(cases)
        ],
        "stock_bars": [
            make_bar(f"S{n}", day(1), close) for n, (_, close) in enumerate(cases)
        ],
    }


def test_out_of_range_scores_are_clamped_to_lowest_and_highest_bands(run):
    tables = make_score_outcome_tables(
        [(-5.0, 10.0), (9.99, 10.8), (10.0, 10.1), (250.0, 9.9)]
    )
    result = run(
        reports.score_calibration,
        "score_band win_rate mean_abs_error rms_error",
        **tables,
    )
    assert_same_rows(
        result, [(0, 50.0, 4.0, 5.0), (10, 100.0, 0.0, 0.0), (90, 0.0, 2.0, 2.0)]
    )


def test_rank_correlation_uses_average_rank_for_tied_scores(run):
    tables = make_score_outcome_tables([(1.0, 11.0), (1.0, 12.0), (7.0, 90.0)])
    result = run(
        reports.score_rank_correlation, "stock_count rank_correlation", **tables
    )
    assert_same_rows(result, [(3, math.sqrt(3) / 2)])


def test_day_coverage_reports_furthest_pipeline_stage_per_date(run):
    result = run(
        warehouse.day_coverage,
        "calendar_date stage",
        stock_bars=[make_bar("A", day(0), file_name="other.csv")],
        processed_rows=[
            make_bar("A", day(0)),
            make_bar("A", None, file_name=day_file_name(day(1))),
        ],
        raw_files=[{"file_name": day_file_name(day(n))} for n in (1, 2, 9)],
        day_archives=[make_download(day(n), None) for n in (2, 3, 6)],
    )
    stages = [
        "loaded",
        "processed",
        "raw",
        "archived",
        "missing",
        "weekend",
        "archived",
    ]
    assert_same_rows(result, [(day(n), stage) for n, stage in enumerate(stages)])


def test_ledger_and_rows_are_reconciled_in_both_directions(run):
    ledger = [
        {"file_name": day_file_name(day(n)), "file_date": day(n)} for n in (0, 1, 2)
    ]
    bars = [
        make_bar("A", day(0)),
        make_bar("A", None, file_name=day_file_name(day(0))),
        make_bar("A", day(3)),
    ]
    bars += [make_bar("A", day(1), loaded_at=NOON + timedelta(n)) for n in (0, 1)]
    columns = "row_count load_count misdated_rows finding"
    assert_same_rows(
        run(
            warehouse.ledger_reconciliation,
            columns,
            stock_bars=bars,
            import_history=ledger,
        ),
        [
            (2, 1, 1, "ok"),
            (2, 2, 0, "loaded_again"),
            (0, 0, 0, "no_rows"),
            (1, 1, None, "not_in_ledger"),
        ],
    )


def test_column_audit_follows_header_precedence_and_counts_only_well_formed_lines(run):
    tables = make_raw_tables(
        {"a.txt": ["Close, ClsPric ,Symbol", "1,x,-", "1", "1,,A", "1,x,A,too many"]}
    )
    columns = (
        "column_name source_name field_no empty_cells unreadable_cells header_complete"
    )
    result = run(ingestion.raw_column_audit, columns, **tables)
    assert result.count() == 12
    assert_same_rows(
        result.dropna(),
        [
            ("close_price", "ClsPric", 2, 2, 1, False),
            ("symbol", "Symbol", 3, 1, 0, False),
        ],
    )


def test_quarantine_reports_first_validation_error_per_line(run):
    errors_by_line = {
        'x,"open': "malformed",
        "x,,short": "short",
        line("", "31-02-2025", "-"): "bad_date",
        line("", day(0), "-"): "no_symbol",
        line("A", day(0), "1.5"): "bad_number",
    }
    tables = make_raw_tables(
        {
            "a.csv": [HEADER, *errors_by_line, line("A", day(0), ""), " "],
            "b": ["Date", '"x'],
        }
    )
    result = run(ingestion.quarantine_raw_lines, "line_text fault", **tables)
    assert_same_rows(result, [*errors_by_line.items(), ('"x', "bad_header")])


def test_equity_filter_checks_series_then_fund_keywords_in_list_order(run):
    lines = ["Symbol,SERIES", "liquidBees, EQ", "GOLD,BE", "A,eq", ",EQ"]
    tables = make_raw_tables(
        {"a.csv": lines, "b.csv": ["Symbol", "A", "A"], "c.CSV": ["Symbol", "A"]}
    )
    assert_same_rows(
        run(
            ingestion.equity_filter_report,
            "symbol verdict keyword line_count",
            **tables,
        ),
        [
            ("liquidBees", "fund", "BEES", 1),
            ("GOLD", "other_series", None, 1),
            ("A", "other_series", None, 1),
            ("A", "kept", None, 2),
            (None, "kept", None, 1),
        ],
    )
