"""Solve ``s[n] = decay * s[n - 1] + term[n]`` over each symbol's bars with window functions.

A window function cannot reference its own output, but the closed form is a scaled cumulative sum::

    s[n] = decay**n * sum(term[k] / decay**k for k <= n)

The powers would overflow on a long history, so the sum is computed in fixed-size blocks of bars and
the carry from earlier blocks is added afterwards. The history is never truncated.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum orders of magnitude for a power within a block; leaves headroom in a double for any price.
_POWER_DIGITS = 200


class Recurrence(NamedTuple):
    term: Column
    decay: float


def solve_recurrences(bars: DataFrame, *stages: Mapping[str, Recurrence]) -> DataFrame:
    """Add a column for each named recurrence, with an initial value of zero before ``bar_no`` 1.

    A stage's terms may reference the results of earlier stages. All stages share one sort.
    """
    min_decay = min(
        recurrence.decay for stage in stages for recurrence in stage.values()
    )
    block_size = int(_POWER_DIGITS / -math.log10(min_decay))
    index = F.col("bar_no") - 1
    bars = bars.withColumns(
        {"_block": F.floor(index / block_size), "_place": index % block_size}
    )
    for stage in stages:
        bars = _solve_stage(bars, stage, block_size)
    return bars.drop("_block", "_place")


def _solve_stage(
    bars: DataFrame, stage: Mapping[str, Recurrence], block_size: int
) -> DataFrame:
    block_window = Window.partitionBy("symbol", "_block").orderBy("bar_no")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    powers, block_values, final_values = {}, {}, {}
    for name, (term, decay) in stage.items():
        power = F.col(f"{name}_power")
        powers[f"{name}_power"] = F.pow(decay, "_place")
        block_values[name] = power * F.sum(term / power).over(cumulative_window)
        final_values[name] = (
            F.col(name) + _previous_block_value(name, decay, block_size) * decay * power
        )
    return (
        bars.withColumns(powers)
        .withColumns(block_values)
        .withColumns(final_values)
        .drop(*powers)
    )


def _previous_block_value(name: str, decay: float, block_size: int) -> Column:
    """Return the recurrence value just before this block, from earlier blocks' final partial sums."""
    symbol_window = Window.partitionBy("symbol").orderBy("_block", "bar_no")
    block_end_value = F.when(F.col("_place") == block_size - 1, F.col(name))
    prior_end_values = F.collect_list(block_end_value).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.aggregate(
        prior_end_values, F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    return F.when(F.col("_block") == 0, 0.0).otherwise(carry)
