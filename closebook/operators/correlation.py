"""Exact top-N Pearson correlations between daily series, computed over their common days.

Pairs are never materialized as rows. Series are hash-partitioned into tiles of bounded size. Each
task scores one pair of tiles using blockwise matrix products and keeps only the top matches per
series. Computation is quadratic in the pool size, as an exact result requires, but it is evenly
distributed across tasks regardless of pool skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.operators.ranking import top_n_per_group
from closebook.runtime import materialize

MIN_COMMON_DAYS = 60
TILE_SIZE = 2048

# Scoring allocates about a dozen pairwise matrices, so limit the series per side to bound memory.
_SERIES_BLOCK_SIZE = 256
# A variance this small relative to the sum of squares has lost precision and is recomputed.
_CANCELLATION_TOLERANCE = 1e-5
_NO_MATCH = -np.inf
_MATCH_SCHEMA = pa.schema(
    {
        "pool": pa.string(),
        "name": pa.string(),
        "match": pa.string(),
        "common_days": pa.int64(),
        "correlation": pa.float64(),
    }
)


def collect_series(points: DataFrame, min_days: int) -> DataFrame:
    """Collect each series into arrays, dropping those with fewer than ``min_days`` points.

    Expects one ``value`` per ``name`` and ``trade_date``.
    """
    point = F.struct(F.unix_date("trade_date").alias("day"), "value")
    series = (
        points.repartition("name")
        .groupBy("name")
        .agg(F.collect_list(point).alias("points"))
    )
    return series.where(F.size("points") >= min_days).select(
        "name", F.col("points.day").alias("days"), F.col("points.value").alias("values")
    )


def find_top_correlations(
    series: DataFrame,
    candidates: DataFrame | None,
    limit: int,
    min_days: int = MIN_COMMON_DAYS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Rank the top ``limit`` candidates by correlation for each series within its ``pool``.

    Both inputs come from ``collect_series``, with a ``pool`` column added. If ``candidates`` is
    None, the series are matched against each other. A pair needs at least ``min_days`` common days,
    over which neither series is constant. Ties are broken by name, ascending.
    """
    is_self_join = candidates is None
    if is_self_join:
        tile_pairs = _self_pair_tiles(series, tile_size)
    else:
        tile_pairs = _cross_pair_tiles(series, candidates, tile_size)

    def match_tile_pair(tiles: pa.Table) -> pa.Table:
        return _match_tiles(tiles, is_self_join, limit, min_days)

    top_matches = tile_pairs.groupBy("pool", "left_tile", "right_tile").applyInArrow(
        match_tile_pair,
        "pool string, name string, match string, common_days bigint, correlation double",
    )
    return top_n_per_group(
        top_matches, ["name"], [F.desc("correlation"), "match"], limit, "rank"
    )


def _assign_tiles(series: DataFrame, tile_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the series with a ``tile`` assigned, and the number of ``tiles`` per pool."""
    series = materialize(series)
    tile_counts = series.groupBy("pool").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    joined = lookup_join(series, tile_counts, ["pool"], "inner", spread_by="name")
    return joined.withColumn("tile", F.pmod(F.xxhash64("name"), "tiles")), tile_counts


def _replicate_per_tile(series: DataFrame) -> DataFrame:
    return series.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )


def _with_task_key(replicated: DataFrame, is_left: Column) -> DataFrame:
    """Key each replicated series by the task that scores its (``tile``, ``other``) pair."""
    tile, other_tile = F.col("tile"), F.col("other")
    return replicated.select(
        "pool",
        F.when(is_left, tile).otherwise(other_tile).alias("left_tile"),
        F.when(is_left, other_tile).otherwise(tile).alias("right_tile"),
        is_left.alias("is_left"),
        "name",
        "days",
        "values",
    )


def _self_pair_tiles(series: DataFrame, tile_size: int) -> DataFrame:
    """Build one task per unordered pair of tiles in a pool, including self-pairs."""
    tiled, _ = _assign_tiles(series, tile_size)
    return _with_task_key(_replicate_per_tile(tiled), F.col("tile") <= F.col("other"))


def _cross_pair_tiles(
    series: DataFrame, candidates: DataFrame, tile_size: int
) -> DataFrame:
    """Build one task per (series tile, candidate tile) pair in the same pool."""

    def replicate_side(
        tiled: DataFrame, other_counts: DataFrame, is_left: bool
    ) -> DataFrame:
        joined = lookup_join(
            tiled.drop("tiles"), other_counts, ["pool"], "inner", spread_by="name"
        )
        return _with_task_key(_replicate_per_tile(joined), F.lit(is_left))

    left, left_counts = _assign_tiles(series, tile_size)
    right, right_counts = _assign_tiles(candidates, tile_size)
    return replicate_side(left, right_counts, True).unionByName(
        replicate_side(right, left_counts, False)
    )


class _SeriesBlock(NamedTuple):
    """A dense series-by-day matrix for the given ``rows`` of a task's input.

    ``known`` is the validity mask. Missing entries are 0 in both ``known`` and ``values``.
    """

    rows: np.ndarray
    values: np.ndarray
    known: np.ndarray


def _iter_series_blocks(
    tiles: pa.Table, is_left: bool, calendar: np.ndarray
) -> Iterator[_SeriesBlock]:
    """Yield one side's series in blocks, sorted by name."""
    sorted_indices = pc.sort_indices(tiles["name"]).to_numpy().astype(np.int64)
    side_indices = sorted_indices[
        tiles["is_left"].to_numpy()[sorted_indices] == is_left
    ]
    for start in range(0, side_indices.size, _SERIES_BLOCK_SIZE):
        rows = side_indices[start : start + _SERIES_BLOCK_SIZE]
        series = tiles.take(rows)
        series_indices = pc.list_parent_indices(series["days"]).to_numpy()
        day_indices = np.searchsorted(
            calendar, pc.list_flatten(series["days"]).to_numpy()
        )
        values, valid_mask = np.zeros((2, rows.size, calendar.size))
        values[series_indices, day_indices] = pc.list_flatten(
            series["values"]
        ).to_numpy()
        valid_mask[series_indices, day_indices] = 1
        yield _SeriesBlock(rows, values, valid_mask)


class _TopMatches:
    """Accumulates the top matches per series by descending score. Ties keep insertion order."""

    def __init__(self, series: int, limit: int) -> None:
        self._scores = np.full((series, limit), _NO_MATCH)
        self._days, self._matches = np.zeros((2, series, limit), np.int64)

    def offer(
        self,
        queries: _SeriesBlock,
        candidates: _SeriesBlock,
        scores: np.ndarray,
        days: np.ndarray,
    ) -> None:
        current = self._scores, self._days, self._matches
        incoming = scores, days, np.broadcast_to(candidates.rows, scores.shape)
        merged = [
            np.hstack([old[queries.rows], new]) for old, new in zip(current, incoming)
        ]
        remaining_scores = merged[0]
        for rank in range(self._scores.shape[1]):
            best_indices = np.arange(queries.rows.size), remaining_scores.argmax(axis=1)
            for target, source in zip(current, merged):
                target[queries.rows, rank] = source[best_indices]
            remaining_scores[best_indices] = _NO_MATCH

    def as_matches(self, tiles: pa.Table) -> pa.Table:
        indices = np.nonzero(self._scores > _NO_MATCH)
        query_cols = tiles.select(["pool", "name"]).take(indices[0]).columns
        match_cols = [
            tiles["name"].take(self._matches[indices]),
            self._days[indices],
            self._scores[indices],
        ]
        return pa.table([*query_cols, *match_cols], _MATCH_SCHEMA.names).cast(
            _MATCH_SCHEMA
        )


def _match_tiles(
    tiles: pa.Table, is_self_join: bool, limit: int, min_days: int
) -> pa.Table:
    calendar = np.sort(pc.unique(pc.list_flatten(tiles["days"])))
    is_same_tile = is_self_join and tiles["left_tile"][0] == tiles["right_tile"][0]
    right_blocks = list(_iter_series_blocks(tiles, is_same_tile, calendar))
    left_blocks = (
        right_blocks if is_same_tile else _iter_series_blocks(tiles, True, calendar)
    )
    top_matches = _TopMatches(tiles.num_rows, limit)
    for block_index, left in enumerate(left_blocks):
        for right in right_blocks[block_index:] if is_same_tile else right_blocks:
            scores, days = _correlate(left, right, min_days)
            if left is right:
                np.fill_diagonal(scores, _NO_MATCH)
            elif is_self_join:
                top_matches.offer(right, left, scores.T, days.T)
            top_matches.offer(left, right, scores, days)
    return top_matches.as_matches(tiles)


def _correlate(
    left: _SeriesBlock, right: _SeriesBlock, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise correlations and common-day counts between two blocks."""
    x, y = left.values, right.values
    days = left.known @ right.known.T
    x_sum, y_sum = x @ right.known.T, left.known @ y.T
    x_squares = days * ((x * x) @ right.known.T)
    y_squares = days * (left.known @ (y * y).T)
    x_scaled_var = x_squares - x_sum * x_sum
    y_scaled_var = y_squares - y_sum * y_sum
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = (days * (x @ y.T) - x_sum * y_sum) / np.sqrt(
            x_scaled_var * y_scaled_var
        )
    np.clip(scores, -1, 1, out=scores)

    is_eligible = (days >= min_days) & (x_squares > 0) & (y_squares > 0)
    is_stable = (x_scaled_var > _CANCELLATION_TOLERANCE * x_squares) & (
        y_scaled_var > _CANCELLATION_TOLERANCE * y_squares
    )
    scores[~(is_eligible & is_stable)] = _NO_MATCH
    for i, j in np.argwhere(is_eligible & ~is_stable):
        common_mask = (left.known[i] * right.known[j]) > 0
        if np.ptp(x[i, common_mask]) and np.ptp(y[j, common_mask]):
            scores[i, j] = np.corrcoef(x[i, common_mask], y[j, common_mask])[0, 1]
    return scores, days
