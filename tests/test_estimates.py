"""Check that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from closebook.queries import market, warehouse
from closebook.queries.shared_sql import BARS_CTE
from tests.support import run_sql, to_sorted_tuples

EXACT_COUNTS_SQL = """
SELECT label, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, trade_date))
FROM (
    SELECT *, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS label
    FROM stock_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
)
GROUP BY label
"""

SORTED_VALUES_SQL = f"""
WITH {BARS_CTE}
SELECT date_trunc('month', trade_date)::DATE, metric, list(value ORDER BY value)
FROM (
    SELECT trade_date, unnest(['return', 'volume']) AS metric, unnest([bar_return, volume]) AS value
    FROM bars
)
WHERE value IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["awkward", "large"])
def tables(request, awkward_dir, data_root) -> str:
    """Return the path to the edge-case dataset or one large enough to make the sketches approximate."""
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, tables):
    estimates = to_sorted_tuples(warehouse.approx_symbol_counts(spark, tables))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_sql(tables, EXACT_COUNTS_SQL)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert all(
            abs(e - n) <= max(2, 0.05 * n) for e, n in zip(estimate[2:], exact[2:])
        )


def test_percentile_rank_error_is_within_one_thousandth(spark, many_partitions, tables):
    exact = {
        row[:2]: row[2] for row in to_sorted_tuples(run_sql(tables, SORTED_VALUES_SQL))
    }
    estimates = market.approx_return_quantiles(spark, tables).collect()
    assert len(estimates) == 7 * len(exact)
    for month, metric, percentile, count, estimate in estimates:
        values = exact[month, metric]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
