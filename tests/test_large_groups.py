"""Tests that skew-handling operators give exact results and physical plans do not regress."""

import random
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebook.operators.components import connected_components
from closebook.operators.correlation import (
    TILE_SIZE,
    _match_tiles,
    collect_series,
    find_top_correlations,
)
from closebook.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_SALT_SETTING,
    join_group_summary,
    lookup_join,
)
from closebook.operators.ranking import (
    with_row_number,
    top_n_per_group,
    compute_rank_counts,
)
from closebook.queries import indicators, market
from tests.builders import day
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark, many_partitions):
    """Return skewed rows with many ties: half share one group key and a quarter have a null key."""
    group = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id") % 7)
    value = F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") * 37 % 101)
    return spark.range(2000).select("id", group.alias("group"), value.alias("value"))


@pytest.mark.parametrize("group", [[], ["group"]])
def test_row_number_matches_window_function_without_partition_skew(skewed, group):
    order_by = [F.desc("value"), "id"]
    numbered_df = with_row_number(skewed, group, order_by, "n")
    window_row_number = F.row_number().over(
        Window.partitionBy(*group).orderBy(*order_by)
    )
    assert_same_rows(numbered_df, skewed.withColumn("n", window_row_number))
    partition_sizes = Counter(numbered_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 500


def test_rank_counts_match_window_functions(skewed):
    group_window = Window.partitionBy("group")
    expected = skewed.select(
        "group",
        "value",
        F.rank().over(group_window.orderBy("value")) - 1,
        F.count("*").over(Window.partitionBy("group", "value")),
        F.count("*").over(group_window),
    )
    assert_same_rows(
        compute_rank_counts(skewed, ["group"], "value"), expected.distinct()
    )


def test_top_n_returns_same_rows_above_window_group_limit_threshold(skewed, settings):
    args = (skewed, ["group"], ["value", "id"], 50, "n")
    expected = top_n_per_group(*args).toArrow()
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert "Window" not in get_physical_plan(top_n_per_group(*args))
    assert_same_rows(top_n_per_group(*args), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_salting_above_broadcast_threshold(
    spark, skewed, settings, how
):
    settings({BROADCAST_BYTES_SETTING: "10", ROWS_PER_SALT_SETTING: "20"})
    lookup_df = spark.range(4).select(
        F.col("id").alias("group"), (F.col("id") * 10).alias("extra")
    )
    joined_df = lookup_join(skewed, lookup_df, ["group"], how, spread_by="id")
    assert_same_rows(joined_df, skewed.join(lookup_df, "group", how))
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 500


def test_known_hot_key_is_distributed_across_partitions(
    spark, settings, many_partitions
):
    settings({ROWS_PER_SALT_SETTING: "20"})
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined_df = join_group_summary(
        df, df.groupBy("key").count(), "key", "count", spread_by="id"
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(600))
    assert len({row.task for row in rows if row.key == -1}) > 3


def test_connected_components_with_long_chain_large_group_and_isolated_node(spark):
    chain = [f"chain{number}" for number in range(20_000)]
    edges = [
        (node, f"link{n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    edges += [(f"group{number}", "shared") for number in range(300)] + [
        ("loner", "own")
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "node string, link string")
    )
    components = labels_df.groupBy("component").agg(F.collect_set("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == [
        sorted(chain),
        sorted(f"group{number}" for number in range(300)),
    ]


@pytest.fixture(scope="module")
def returns() -> pd.DataFrame:
    """Build series with gaps; two are constant on overlapping dates and one is nearly constant."""
    rng = random.Random(4)

    def generate_noise() -> dict[int, float]:
        return {offset: rng.gauss(0, 1) for offset in range(40) if rng.random() < 0.8}

    returns_pdf = pd.DataFrame(
        {f"S{number:02d}": generate_noise() for number in range(16)}
    )
    returns_pdf["ZERO"] = 0.0
    returns_pdf["NEARLY"] = 1e6 + returns_pdf["S00"] + returns_pdf["S01"]
    flat_series = pd.Series({**dict.fromkeys(range(40), 0.1), 99: 5.0}, name="FLAT")
    return returns_pdf.join(flat_series, how="outer")


def build_series(spark, returns_pdf: pd.DataFrame):
    rows = [(name, day(d), value) for (d, name), value in returns_pdf.stack().items()]
    df = spark.createDataFrame(rows, "name string, trade_date date, value double")
    return collect_series(df, 20).withColumn("pool", F.lit("all"))


def brute_force_top_pairs(returns_pdf: pd.DataFrame, pairs, limit: int) -> list[tuple]:
    scored_pairs = []
    for name, match in pairs:
        overlap = returns_pdf[[name, match]].dropna()
        if len(overlap) >= 20 and (overlap.nunique() > 1).all():
            scored_pairs.append(
                (name, -np.corrcoef(overlap.T)[0, 1], match, len(overlap))
            )
    ranks, top_pairs = Counter(), []
    for name, negated_corr, match, overlap_days in sorted(scored_pairs):
        ranks[name] += 1
        if ranks[name] <= limit:
            top_pairs.append(
                ("all", name, match, overlap_days, float(-negated_corr), ranks[name])
            )
    return top_pairs


@pytest.mark.parametrize("tile_size", [3, 100])
def test_all_pairs_correlations_match_brute_force_for_any_tile_size(
    spark, returns, tile_size
):
    matches_df = find_top_correlations(
        build_series(spark, returns), None, 3, min_days=20, tile_size=tile_size
    )
    assert_same_rows(
        matches_df, brute_force_top_pairs(returns, permutations(returns, 2), 3)
    )


def test_correlations_with_separate_candidates_match_brute_force(spark, returns):
    targets = returns.iloc[:, :9]
    candidates = returns.iloc[:, 9:]
    matches_df = find_top_correlations(
        build_series(spark, targets),
        build_series(spark, candidates),
        2,
        20,
        tile_size=4,
    )
    pairs = [(name, match) for name in targets for match in candidates]
    assert_same_rows(matches_df, brute_force_top_pairs(returns, pairs, 2))


@pytest.mark.parametrize("tiles", [1, 2])
def test_full_tile_matching_is_exact_without_materializing_correlation_matrix(tiles):
    num_series, num_days = tiles * TILE_SIZE, 30
    patterns = (
        np.random.default_rng(0).integers(-500, 500, (700, num_days)).astype(float)
    )
    pattern_ids = np.arange(num_series) % len(patterns)
    is_left = np.arange(num_series) < TILE_SIZE
    series = {
        "pool": ["all"] * num_series,
        "left_tile": [0] * num_series,
        "right_tile": [tiles - 1] * num_series,
        "is_left": is_left,
        "name": [f"{number:04d}" for number in range(num_series)],
        "days": [list(range(num_days))] * num_series,
        "values": list(patterns[pattern_ids]),
    }
    input_table = pa.table(series).sort_by([("name", "descending")])
    tracemalloc.start()
    try:
        result = _match_tiles(input_table, True, 4, num_days)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * TILE_SIZE**2

    correlations = np.corrcoef(patterns)[np.ix_(pattern_ids, pattern_ids)]
    correlations[
        is_left[:, None] == is_left if tiles == 2 else np.diag_indices(num_series)
    ] = -np.inf
    expected = np.argsort(-correlations, kind="stable")[:, :4]
    matches = result.sort_by("name")["match"].to_pylist()
    assert list(map(int, matches)) == expected.ravel().tolist()


def test_indicator_plan_prunes_columns_and_avoids_python_udfs(spark, data_dir):
    plan = get_physical_plan(indicators.macd(spark, data_dir))
    assert plan.count("Exchange") == 2
    assert "partial_max_by" in plan and "PushedFilters: [IsNotNull(symbol)" in plan
    assert not any(
        word in plan for word in ("company", "volume", "_gain", "Python", "Arrow")
    )


def test_top_movers_applies_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(market.top_movers(spark, data_dir))
    assert "WindowGroupLimit" in plan and "10, Partial" in plan
