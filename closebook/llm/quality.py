"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping labelling functions vote on every distinct text. Expectation-maximisation estimates
their accuracies from vote pattern counts alone (Dawid and Skene, 1979), giving each text a
posterior probability of being good. These soft labels train a linear classifier on hashed words
and word shapes (Ratner et al., 2016), which also scores texts where the labelling functions abstain.

Toxicity is detected separately with a word list, which can be extended from documents labelled toxic.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import frames
from closebook.llm.heuristics import (
    BAD,
    NUM_FEATURES,
    GOOD,
    INSULTS,
    LABELLING_FUNCTIONS,
    TextProfile,
    votes,
)
from closebook.llm.insults import learn_insults
from closebook.llm.texts import Texts, counts_to_bounds, bounds_to_group_ids
from closebook.runtime import materialize_as_table

MAX_TRAINING_DOCS = 20_000

_DOCS_PER_LEARNER = 2_500
# Label model priors, and their strength as a pseudo-count of texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_TEXTS = 20
# Added to the word count when normalising features, so very short texts give a weak signal.
_DAMPING_WORDS = 8
_STEPS, _RIDGE = 100, 1e-5
_LEAST_INSULTS, _WORDS_PER_INSULT = 2, 2_000
# Learned words may have benign uses, so they need a higher frequency to flag a text.
_WORDS_PER_LEARNED_INSULT = 100
_VOTE_SCHEMA = "variant long, votes binary, features array<int>, shares array<float>"


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (vote_matrix == GOOD) @ good_log_ratio
            + (vote_matrix == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``weights`` has one entry per hashed feature, followed by the intercept."""

    labels: LabelModel
    weights: np.ndarray
    learned_insults: tuple[str, ...] = ()


def fit_quality_model(
    docs: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    toxic_labels: DataFrame | None = None,
) -> QualityModel:
    """Fit the label model on all distinct texts and the classifier on up to ``max_training_docs``.

    Texts are sampled by hash. Separate tasks train on shards of the sample, and their weights are
    averaged (Mann et al., 2009). With no training text, the classifier accepts any non-blank text.
    ``learn_insults`` uses at most ``max_training_docs`` of the ``toxic_labels``, which do not
    affect the quality score.
    """
    sample_fraction = max_training_docs / max(docs.count(), max_training_docs)
    is_sampled = F.pmod("variant", F.lit(1 << 40)) < sample_fraction * (1 << 40)
    texts = frames.get_keyed_texts(docs).select(
        "variant", "text", is_sampled.alias("is_drawn")
    )
    text_votes = frames.map_batches(texts, _apply_labelling_functions, _VOTE_SCHEMA)
    text_votes = materialize_as_table(text_votes.dropDuplicates(["variant"]))

    # Safe to collect: there are at most 3 ** len(LABELLING_FUNCTIONS) vote patterns.
    patterns = (
        text_votes.groupBy("votes").agg(F.count("*"), F.count_if(is_sampled)).toArrow()
    )
    label_model = fit_label_model(
        _vote_matrix(patterns["votes"]), patterns[1].to_numpy()
    )

    num_shards = max(1, round(patterns[2].to_numpy().sum() / _DOCS_PER_LEARNER))

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _fit_logistic_regression(
            label_model, shard.sort_by("variant")[: max_training_docs // num_shards]
        )

    sample = text_votes.where(is_sampled).withColumn(
        "learner", F.pmod("variant", F.lit(num_shards))
    )
    shard_weights = sample.groupBy("learner").applyInArrow(
        fit_shard, "feature long, weight double"
    )
    features, weight_sums = (
        shard_weights.groupBy("feature").sum("weight").toArrow().columns
    )
    weights = (
        np.bincount(features.to_numpy(), weight_sums.to_numpy(), NUM_FEATURES + 1)
        / num_shards
    )
    insults = (
        ()
        if toxic_labels is None
        else learn_insults(docs, toxic_labels, max_training_docs)
    )
    return QualityModel(label_model, weights, insults)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    insults: Collection[str] = INSULTS,
) -> DataFrame:
    """Add ``quality_score`` (0 to 1), ``is_low_quality``, ``is_toxic`` and ``kept`` to each row.

    Only ``text`` is read, so identical texts get identical results. A null or blank text scores 0.
    Toxic text can be well written, so toxicity is checked separately: a text is toxic if it has
    two or more ``insults`` at a rate of at least 1 in 2,000 words, or two or more learned insults
    at a rate of at least 1 in 100. A row is kept if it is neither toxic nor low quality.
    """
    return frames.with_struct_fields(
        docs, _build_quality_column(docs.sparkSession, model, threshold, insults)
    )


def drop_rejected(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    insults: Collection[str] = INSULTS,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all columns unchanged."""
    return docs.where(
        _build_quality_column(docs.sparkSession, model, threshold, insults)["kept"]
    )


def _build_quality_column(
    spark: SparkSession, model: QualityModel, threshold: float, insults: Collection[str]
) -> Column:
    weights = spark.sparkContext.broadcast(model.weights)
    word_lists = (insults, _WORDS_PER_INSULT), (
        model.learned_insults,
        _WORDS_PER_LEARNED_INSULT,
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        profile = TextProfile(Texts.of(batch["text"]))
        (row_idx, features), word_counts = profile.features(), profile.word_counts
        weight_sums = np.bincount(
            row_idx, weights.value[features].sum(axis=1), len(batch)
        )
        quality = _sigmoid(
            weights.value[-1] + weight_sums / (word_counts + _DAMPING_WORDS)
        ) * (word_counts > 0)
        is_toxic = np.zeros(len(batch), bool)
        for word_list, words_per_insult in word_lists:
            is_toxic |= profile.count_of(word_list) >= np.maximum(
                _LEAST_INSULTS, word_counts / words_per_insult
            )
        return {
            "quality_score": quality,
            "is_low_quality": quality < threshold,
            "is_toxic": is_toxic,
            "kept": (quality >= threshold) & ~is_toxic,
        }

    schema = (
        "quality_score double, is_low_quality boolean, is_toxic boolean, kept boolean"
    )
    return frames.compute_struct_column(score_batch, schema, text=frames.text_bytes())


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, num_iterations: int = 100
) -> LabelModel:
    """Fit the label model by expectation-maximisation over vote patterns and their counts."""
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    has_vote = voted_good | voted_bad
    num_labellers = patterns.shape[1]

    def smoothed_rate(successes, trials, prior: float):
        return (successes + prior * _PRIOR_TEXTS) / (trials + _PRIOR_TEXTS)

    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        np.full(num_labellers, _PRIOR_ON_GOOD),
        np.full(num_labellers, _PRIOR_ON_BAD),
    )
    for _ in range(num_iterations):
        expected_good = counts * model.posterior(patterns)
        model = LabelModel(
            smoothed_rate(expected_good.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            smoothed_rate(
                expected_good @ voted_good, expected_good @ has_vote, _PRIOR_ON_GOOD
            ),
            smoothed_rate(
                (counts - expected_good) @ voted_bad,
                (counts - expected_good) @ has_vote,
                _PRIOR_ON_BAD,
            ),
        )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _vote_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return (
        Texts.of(column.combine_chunks())
        .data.view(np.int8)
        .reshape(-1, len(LABELLING_FUNCTIONS))
    )


def _apply_labelling_functions(batch: pa.RecordBatch) -> dict:
    """Compute votes for every text, and features for the texts sampled for training."""
    profile = TextProfile(Texts.of(batch["text"]))
    row_idx, features = profile.features()
    is_sampled = batch["is_drawn"].to_numpy(zero_copy_only=False)[row_idx]
    flat_idx, counts = np.unique(
        row_idx[is_sampled, None] * NUM_FEATURES + features[is_sampled],
        return_counts=True,
    )
    row_idx, features = np.divmod(flat_idx, NUM_FEATURES)
    to_list_array = partial(
        pa.ListArray.from_arrays,
        counts_to_bounds(np.bincount(row_idx, minlength=len(batch))),
    )
    return {
        "variant": batch["variant"],
        "votes": [row_votes.tobytes() for row_votes in votes(profile)],
        "features": to_list_array(features),
        "shares": to_list_array(
            counts / (profile.word_counts[row_idx] + _DAMPING_WORDS)
        ),
    }


def _fit_logistic_regression(label_model: LabelModel, sample: pa.Table) -> pa.Table:
    """Fit L2-regularised logistic regression on soft labels using Nesterov accelerated gradient."""
    targets = label_model.posterior(_vote_matrix(sample["votes"]))
    feature_lists = sample["features"].combine_chunks()
    row_idx = bounds_to_group_ids(
        counts_to_bounds(feature_lists.value_lengths().to_numpy())
    )
    active_features, col_idx = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    values = sample["shares"].combine_chunks().flatten().to_numpy()

    # Fix the intercept at the prior log-odds so that very short texts score close to the prior.
    intercept = math.log(label_model.good_share / (1 - label_model.good_share))
    weights = lookahead = np.zeros(len(active_features))
    # The step size is the inverse of an upper bound on the curvature of the loss.
    step_size = (
        4 * len(targets) / max(np.bincount(col_idx, values).max(initial=0) * 3, 1)
    )
    for iteration in range(_STEPS):
        logits = intercept + np.bincount(
            row_idx, lookahead[col_idx] * values, len(targets)
        )
        errors = _sigmoid(logits) - targets
        gradient = (
            np.bincount(col_idx, errors[row_idx] * values, len(active_features))
            / len(targets)
            + _RIDGE * lookahead
        )
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    features = np.append(active_features, NUM_FEATURES).astype(np.int64)
    return pa.table({"feature": features, "weight": np.append(weights, intercept)})
