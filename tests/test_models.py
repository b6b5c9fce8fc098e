"""Tests that models match NumPy reference fits on the same rows and have no look-ahead bias."""

from datetime import date
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from closebook.models import profiles, returns, selection
from closebook.models.features import FEATURES, fit
from closebook.plans import models
from closebook.queries import models as queries
from closebook.queries.models_sql import MODEL_FEATURES
from closebook.sources.model_store import save_model
from closebook.sources.partitioned import published_location
from tests.builders import add_rows, day, table_rows, make_random_walk_bars
from tests.support import assert_same_rows, run_sql

CUTOFF = queries.TRAINING_CUTOFF
KEY_COLUMNS = ["symbol", "trade_date"]


@pytest.fixture(scope="module")
def features(awkward_dir) -> pd.DataFrame:
    return (
        run_sql(awkward_dir, MODEL_FEATURES)
        .to_pandas()
        .sort_values(KEY_COLUMNS, ignore_index=True)
    )


@pytest.fixture(scope="module")
def history(awkward_dir) -> str:
    return f"{awkward_dir}/stock_bars.parquet"


def to_sorted_pandas(df, order_by=KEY_COLUMNS) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(order_by, ignore_index=True)


def filter_labelled_before(features: pd.DataFrame, cutoff_date: date) -> pd.DataFrame:
    labelled = features.dropna()
    return labelled[labelled.label_date < cutoff_date]


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[list(FEATURES)]])


def least_squares(train_pdf: pd.DataFrame, test_pdf: pd.DataFrame) -> np.ndarray:
    return (
        build_design_matrix(test_pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf.next_return)[0]
    )


@pytest.fixture(scope="module")
def expected(features) -> pd.DataFrame:
    """Return the rows after the training cutoff with least-squares predictions and scores."""
    test_pdf = features[features.trade_date > CUTOFF].reset_index(drop=True)
    test_pdf["expected_return"] = least_squares(
        filter_labelled_before(features, date(2025, 7, 1)), test_pdf
    )
    by_day = test_pdf.expected_return.round(11).groupby(test_pdf.trade_date)
    test_pdf["score"] = (
        100 * (by_day.rank(method="min") - 1) / (by_day.transform("size") - 1)
    )
    return test_pdf


@pytest.fixture(scope="module")
def expected_picks(expected) -> pd.DataFrame:
    ranked = expected.sort_values(
        ["trade_date", "score", "symbol"], ascending=[True, False, True]
    )
    return ranked.groupby("trade_date").head(10).reset_index(drop=True)


def test_return_scores_match_least_squares_and_saved_model_reproduces_them(
    spark, history, expected, tmp_path
):
    scores = to_sorted_pandas(
        models.score_returns(spark, history, str(tmp_path), CUTOFF)
    )
    pd.testing.assert_frame_equal(scores, expected[scores.columns], atol=1e-7)

    error_metrics = spark.read.parquet(
        published_location(str(tmp_path), "errors")
    ).first()
    residuals = expected.expected_return - expected.next_return
    assert error_metrics.rms_error == pytest.approx((residuals**2).mean() ** 0.5)
    model_path = f"{tmp_path}/model"
    rescored_df = models.score_with_saved_model(
        spark, history, model_path, f"{tmp_path}/again", CUTOFF
    )
    pd.testing.assert_frame_equal(to_sorted_pandas(rescored_df), scores)


def test_recommendations_are_top_daily_predictions(
    spark, history, expected_picks, tmp_path
):
    picks = models.recommend(spark, history, str(tmp_path), CUTOFF)
    picks = picks.withColumnRenamed("actual_return", "next_return")
    picks = to_sorted_pandas(picks, ["trade_date", "pick_rank"])
    columns = [*KEY_COLUMNS, "expected_return", "score", "next_return"]
    pd.testing.assert_frame_equal(picks[columns], expected_picks[columns], atol=1e-7)

    scorecard = dict(
        spark.read.parquet(published_location(str(tmp_path), "scorecard")).collect()
    )
    assert scorecard["Successful Predictions"] == (picks.outcome == "Win").sum()
    backtest_df = spark.read.parquet(published_location(str(tmp_path), "backtest"))
    growth_factor = (1 + picks.groupby("trade_date").next_return.mean() / 100).prod()
    total_return_pct = to_sorted_pandas(backtest_df, "score_date").cum_return_pct.iloc[
        -1
    ]
    assert total_return_pct == pytest.approx(100 * growth_factor - 100)
    assert spark.read.parquet(f"{tmp_path}/recommendations").count() == len(picks)


def test_feature_contributions_sum_to_expected_return(
    spark, awkward_dir, expected_picks
):
    pick_keys = ["trade_date", "pick_rank"]
    contributions = to_sorted_pandas(
        queries.explain_recommendations(spark, awkward_dir),
        [*pick_keys, "feature_rank"],
    )
    by_pick = contributions.groupby(pick_keys)
    totals = by_pick.contribution.sum() + by_pick.baseline_return.first()
    np.testing.assert_allclose(totals, expected_picks.expected_return, atol=1e-7)
    assert (by_pick.feature.nunique() == len(FEATURES)).all()
    assert by_pick.contribution.apply(
        lambda values: values.abs().is_monotonic_decreasing
    ).all()


def test_tied_predictions_share_score_in_full_ranking_and_daily_picks(spark):
    rows = [
        (day(0), symbol, value)
        for symbol, value in zip("ABCDE", [3.0, 2.0, 2.0, 2.0, 1.0])
    ]
    schema = "trade_date date, symbol string, expected_return double"
    predictions_df = spark.createDataFrame([*rows, (day(1), "F", 9.0)], schema)
    scores = list(zip("ABCDEF", [100.0, 25.0, 25.0, 25.0, 0.0, 0.0]))
    assert_same_rows(
        returns.with_score(predictions_df).select("symbol", "score"), scores
    )
    picks_df = returns.daily_picks(predictions_df, 2).select("symbol", "score")
    assert_same_rows(picks_df, [*scores[:2], scores[5]])


def test_win_probabilities_match_logistic_regression(
    spark, awkward_dir, features, expected
):
    train_pdf = filter_labelled_before(features, date(2025, 7, 1))
    design_matrix = build_design_matrix(train_pdf)
    weights = np.zeros(len(FEATURES) + 1)
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix
        weights += np.linalg.solve(
            hessian, design_matrix.T @ ((train_pdf.next_return > 0) - probs)
        )

    result = to_sorted_pandas(queries.predict_win_probability(spark, awkward_dir))
    expected_probs = 1 / (1 + np.exp(-build_design_matrix(expected) @ weights))
    np.testing.assert_allclose(result.win_probability, expected_probs, atol=2e-3)
    assert (result.predicted_win == (result.win_probability > 0.5)).all()
    assert (result.is_win.isna() == expected.next_return.isna()).all()


@pytest.fixture(scope="module")
def monthly_fits(features) -> pd.DataFrame:
    """Return walk-forward predictions, fitting each month on labels dated before that month."""
    monthly_predictions = []
    for month, test_pdf in features.groupby(
        features.trade_date.map(lambda d: d.replace(day=1))
    ):
        train_pdf = filter_labelled_before(features, month)
        if len(train_pdf) >= 200:
            fit_columns = {
                "training_rows": len(train_pdf),
                "expected_return": least_squares(train_pdf, test_pdf),
            }
            monthly_predictions.append(
                test_pdf.assign(month_start=month, **fit_columns)
            )
    return pd.concat(monthly_predictions).sort_values(KEY_COLUMNS, ignore_index=True)


def test_walk_forward_predictions_use_only_earlier_labels(
    spark, awkward_dir, monthly_fits
):
    result = to_sorted_pandas(queries.walk_forward_predictions(spark, awkward_dir))
    pd.testing.assert_frame_equal(
        result, monthly_fits[result.columns], rtol=1e-7, atol=1e-7
    )


def test_walk_forward_backtest_holds_daily_top_ten(spark, awkward_dir, monthly_fits):
    ranked = monthly_fits.sort_values("expected_return", ascending=False, kind="stable")
    by_day = ranked.groupby("trade_date").head(10).groupby("trade_date")
    weights = [
        {},
        *(
            dict.fromkeys(holdings, 1 / len(holdings))
            for holdings in by_day.symbol.apply(set)
        ),
    ]
    turnover = [
        sum(max(new[s] - old.get(s, 0), 0) for s in new)
        for old, new in pairwise(weights)
    ]

    result = to_sorted_pandas(
        queries.walk_forward_backtest(spark, awkward_dir), "score_date"
    )
    expected = by_day.next_return.mean().fillna(0) - 0.2 * np.array(turnover)
    np.testing.assert_allclose(result.net_return_pct, expected, atol=1e-9)


def test_feature_drift_approximates_exact_ks_statistic(
    spark, awkward_dir, features, expected
):
    train_pdf = filter_labelled_before(features, date(2025, 7, 1))
    drift_df = queries.feature_drift(spark, awkward_dir)
    by_month = dict(
        list(expected.groupby(expected.trade_date.map(lambda d: d.replace(day=1))))
    )
    rows = drift_df.collect()
    assert {(row.month_start, row.feature_name) for row in rows} == set(
        product(by_month, FEATURES)
    )
    for row in rows:
        baseline, current = (
            train_pdf[row.feature_name],
            by_month[row.month_start][row.feature_name],
        )
        assert row[2:6] == pytest.approx(
            (len(baseline), len(current), baseline.mean(), current.mean())
        )
        samples = [np.sort(sample.round(6)) for sample in (baseline, current)]
        ecdfs = [
            np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
            for sample in samples
        ]
        assert row.distance == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.002
        )


def test_model_reports_use_best_standard_candidate(spark, awkward_dir, expected):
    scores = to_sorted_pandas(
        queries.publish_model_reports(spark, awkward_dir), ["stock", "score_date"]
    )
    assert (
        scores[["stock", "score_date"]].values.tolist()
        == expected[KEY_COLUMNS].values.tolist()
    )
    assert (
        scores.score_id.is_unique
        and scores.model_name[0] in selection.standard_candidates()
    )
    mean_squared_errors = [
        ((pdf.expected_return - expected.next_return) ** 2).mean()
        for pdf in (scores, expected)
    ]
    assert mean_squared_errors[0] <= 1.05 * mean_squared_errors[1]

    ranks = scores.groupby("score_date").score.rank(method="first", ascending=False)
    pd.testing.assert_series_equal(
        scores.pick_rank, ranks.where(ranks <= 10), check_names=False
    )
    resolved_picks = scores.dropna(subset="outcome").sort_values("score_date")
    assert resolved_picks.win_rate.iloc[-1] == pytest.approx(
        100 * (resolved_picks.actual_return > 0).mean()
    )


def test_picks_and_explanations_support_saved_nonlinear_model(spark, tmp_path):
    rows = [
        row
        for n in range(4)
        for row in make_random_walk_bars(f"S{n}", map(day, range(-260, 5)), seed=n)
    ]
    history_path = add_rows(tmp_path, "stock_bars", rows)
    model_path = f"{tmp_path}/saved"
    train_df = models.store_features(spark, history_path, str(tmp_path)).dropna()
    save_model(
        spark,
        fit(DecisionTreeRegressor(**returns.RETURN_COLUMNS), train_df),
        model_path,
        "tree",
    )

    args = spark, history_path, str(tmp_path), day(0), 2, model_path
    picks, contributions = (
        to_sorted_pandas(job(*args)) for job in (models.recommend, models.explain_picks)
    )
    totals = (
        contributions.groupby(KEY_COLUMNS).contribution.sum()
        + contributions.groupby(KEY_COLUMNS).baseline_return.first()
    )
    np.testing.assert_allclose(totals, picks.expected_return, atol=1e-9)
    assert len(picks) == 8 and not (tmp_path / "model").exists()


def test_selection_saves_model_that_learns_synthetic_signal(
    spark, tmp_path, monkeypatch
):
    candidates = {
        "linear": LinearRegression(**returns.RETURN_COLUMNS),
        "blind": LinearRegression(regParam=1e6, **returns.RETURN_COLUMNS),
    }
    monkeypatch.setattr(selection, "standard_candidates", lambda: candidates)
    rows = [
        row
        for n in range(8)
        for row in make_random_walk_bars(f"S{n}", map(day, range(-260, 120)), seed=n)
    ]
    history_path = add_rows(tmp_path, "stock_bars", rows)

    comparison = to_sorted_pandas(
        models.select_model(spark, history_path, str(tmp_path)), "model_rank"
    )
    assert list(comparison.model_name) == ["linear"] * 3 + ["blind"] * 3
    periods = set(zip(comparison.period_start.map(str), comparison.period_end.map(str)))
    assert sorted(periods) == [
        ("2025-02-01", "2025-02-28"),
        ("2025-03-01", "2025-04-30"),
        ("2025-05-01", "2025-06-30"),
    ]
    model_path = f"{tmp_path}/model"
    scores_df = models.score_with_saved_model(
        spark, history_path, model_path, str(tmp_path), day(60)
    )
    assert scores_df.dropna().corr("expected_return", "next_return") > 0.25


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_returns,
        queries.predict_win_probability,
        queries.walk_forward_predictions,
        queries.model_recommendations,
        queries.explain_recommendations,
        queries.select_return_model,
        queries.cluster_stocks,
    ],
)
def test_insufficient_history_returns_no_rows(spark, tmp_path, query):
    add_rows(
        tmp_path, "stock_bars", make_random_walk_bars("A", map(day, range(5)), seed=1)
    )
    assert query(spark, str(tmp_path)).isEmpty()


def standardize(profiles_pdf: pd.DataFrame) -> np.ndarray:
    values = profiles_pdf[list(profiles.PROFILE_COLUMNS)].to_numpy()
    return (values - values.mean(axis=0)) / values.std(axis=0)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, awkward_dir):
    result = to_sorted_pandas(queries.cluster_stocks(spark, awkward_dir), "symbol")
    raw_bars = pd.DataFrame(table_rows(awkward_dir, "stock_bars")).sort_values("row_id")
    bars = raw_bars.dropna(
        subset=[*KEY_COLUMNS, "high_price", "low_price", "close_price"]
    )
    bars = bars.drop_duplicates(KEY_COLUMNS, keep="last").query(
        "volume > 0 and abs(prev_close) > 0"
    )
    return_pct = ((bars.close_price - bars.prev_close) / bars.prev_close * 100).round(2)
    expected_profiles = (
        return_pct.groupby(bars.symbol).agg(["size", "mean", "std"]).query("size >= 60")
    )
    expected_profiles["log_volume"] = np.log(bars.volume).groupby(bars.symbol).mean()
    actual_profiles = result[list(profiles.PROFILE_COLUMNS)]
    np.testing.assert_allclose(
        actual_profiles, expected_profiles.drop(columns="size"), atol=1e-9
    )

    points = standardize(result)
    rng = np.random.default_rng(0)
    best_cost = np.inf
    for _ in range(300):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(10):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_cost = min(best_cost, within_cluster_sum_of_squares(points, labels))
    assert set(result.cluster_no) == set(range(5))
    assert (
        within_cluster_sum_of_squares(points, result.cluster_no.to_numpy())
        <= 1.02 * best_cost
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, kinds):
    rows = [
        (f"S{n}{copy}", float(n), 1.0, 2.0 * n)
        for n, copy in product(range(kinds), range(4))
    ]
    profiles_df = spark.createDataFrame(rows, ["symbol", *profiles.PROFILE_COLUMNS])
    clusters = (
        to_sorted_pandas(profiles.with_cluster(profiles_df), "symbol")
        .groupby("cluster_no")
        .mean_return
    )
    assert clusters.nunique().to_dict() == dict.fromkeys(range(kinds), 1)
