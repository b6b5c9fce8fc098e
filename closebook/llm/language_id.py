"""Language identification with unigram models that sum over all segmentations.

Each language has its own probabilities for the pieces of one fixed public vocabulary. A word's
likelihood is the sum over all its segmentations into those pieces, computed with the forward
algorithm, and a text's likelihood is the product over its words. Training counts the words of all
labelled texts once, and then runs expectation-maximisation over the distinct words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import frames
from closebook.llm.segmentations import SegmentationLattice, PieceTrie, read_pieces
from closebook.llm.texts import (
    Texts,
    counts_to_bounds,
    is_ascii_letter,
    bounds_to_group_ids,
)
from closebook.llm.word_memo import WordCache
from closebook.runtime import materialize_as_table

UNDETERMINED = "und"
# Limits the broadcast model to this many probabilities per piece.
MAX_LANGUAGES = 256

_MAX_WORD_LENGTH = 64
_SMOOTHING_WEIGHT = 0.01
_LATTICE_BYTES = 1 << 16
_TEXT_BYTES_PER_BATCH = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model whose ``log_probabilities`` has a row per piece and a column per language."""

    languages: Sequence[str]
    log_priors: np.ndarray
    pieces: Sequence[bytes]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, vocabulary_path: str, passes: int = 3
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``."""
    pieces = read_pieces(vocabulary_path)
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter())
    doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages")
    languages = [name for name, _ in doc_counts]
    log_priors = np.log([count for _, count in doc_counts])

    log_probabilities = np.full(
        (len(pieces), len(languages)), -np.log(len(pieces)), np.float32
    )
    if languages:
        language_id = (
            F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
        )
        texts = labelled.select(
            language_id.alias("language"), frames.text_bytes().alias("text")
        )
        schema = "language long, text binary, count long"
        partial_counts = frames.map_batches(
            texts, _count_words, schema, _TEXT_BYTES_PER_BATCH
        )
        word_counts = partial_counts.groupBy("language", "text").agg(
            F.sum("count").alias("count")
        )
        word_counts = materialize_as_table(word_counts)
        for _ in range(passes):
            log_probabilities = _smooth_counts(
                _expected_counts(word_counts, pieces, log_probabilities)
            )
    return LanguageModel(languages, log_priors, pieces, log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language as ``lang_pred``, and its posterior probability as ``score``.

    Only ``text`` is read. If it is null or has no letter, or if the model has no languages, the
    result is ``und`` with score 0. Ties go to the language whose name sorts first.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    get_scorer = frames.broadcast_with_worker_cache(
        docs.sparkSession, dict(vars(model)), lambda params: _LanguageScorer(**params)
    )
    prediction = frames.compute_struct_column(
        lambda batch: get_scorer().identify(batch),
        "lang_pred string, score double",
        _TEXT_BYTES_PER_BATCH,
        text=frames.text_bytes(),
        has_letter=_has_letter(),
    )
    return frames.with_struct_fields(docs, prediction)


class _LanguageScorer:
    def __init__(self, languages, log_priors, pieces, log_probabilities) -> None:
        self._languages = np.array(languages, object)
        self._log_priors = log_priors
        self._trie = PieceTrie(pieces)
        self._log_probabilities = log_probabilities
        self._memo = WordCache(self._score_words)

    def identify(self, batch: pa.RecordBatch) -> dict:
        words, row_ids = _words(Texts.of(batch["text"]))
        score_table, indices = self._memo.look_up(words)
        scores = score_table.flatten().to_numpy().reshape(-1, len(self._languages))
        log_likelihoods = [
            np.bincount(row_ids, column[indices.to_numpy()], len(batch))
            for column in scores.T
        ]
        log_joint = np.column_stack(log_likelihoods) + self._log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        predictions = np.where(
            has_letter, self._languages[log_joint.argmax(axis=1)], UNDETERMINED
        )
        return {"lang_pred": predictions, "score": posterior * has_letter}

    def _score_words(self, words: pa.Array) -> pa.Array:
        num_languages = len(self._languages)
        chunk_size = max(64, _LATTICE_BYTES // (4 * num_languages))
        scores = np.zeros((len(words), num_languages), "f4")
        for start in range(0, len(words), chunk_size):
            lattice = SegmentationLattice(
                self._trie, _normalize_words(words[start : start + chunk_size])
            )
            scores[start : start + chunk_size] = lattice.log_likelihoods(
                self._log_probabilities
            )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), num_languages)


def _has_letter():
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into runs of ASCII letters and non-ASCII bytes, each with its row index.

    A long run, as in a script without spaces, is split into several words at character boundaries.
    """
    texts = texts.ascii_lower()
    is_letter = is_ascii_letter(texts.data) | (texts.data >= 0x80)
    runs = texts.runs(is_letter)
    letters = texts.data[is_letter]
    lengths = runs.ends - runs.starts
    word_bounds = counts_to_bounds(-(-lengths // _MAX_WORD_LENGTH))
    run_ids = bounds_to_group_ids(word_bounds)
    offsets_in_run = (np.arange(len(run_ids)) - word_bounds[run_ids]) * _MAX_WORD_LENGTH
    starts = counts_to_bounds(lengths)[run_ids] + offsets_in_run
    continuations = np.flatnonzero(offsets_in_run)
    for _ in range(3):
        starts[continuations] -= letters[starts[continuations]] & 0xC0 == 0x80
    return (
        Texts(letters, np.append(starts, len(letters))).to_arrow(),
        bounds_to_group_ids(runs.bounds)[run_ids],
    )


def _normalize_words(words: pa.Array) -> Texts:
    """Lowercase each word and prepend a space, matching how vocabularies encode running text."""
    normalized = [
        " " + word.decode(errors="replace").lower() for word in words.to_pylist()
    ]
    return Texts.of(pa.array(normalized, pa.string()))


def _count_words(batch: pa.RecordBatch) -> dict:
    words, row_ids = _words(Texts.of(batch["text"]))
    encoded = words.dictionary_encode()
    pair_keys = (
        encoded.indices.to_numpy() * np.int64(MAX_LANGUAGES)
        + batch["language"].to_numpy()[row_ids]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    word_ids, language_ids = np.divmod(pair_keys, MAX_LANGUAGES)
    return {
        "language": language_ids,
        "text": encoded.dictionary.take(word_ids),
        "count": counts,
    }


def _expected_counts(
    word_counts: DataFrame, pieces: Sequence[bytes], log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language under the given probabilities (the E-step)."""
    shape = log_probabilities.shape
    spark = word_counts.sparkSession
    get_model = frames.broadcast_with_worker_cache(
        spark,
        (pieces, log_probabilities.ravel()),
        lambda params: (PieceTrie(params[0]), params[1]),
    )

    def run_e_step(batch: pa.RecordBatch) -> dict:
        trie, weights = get_model()
        lattice = SegmentationLattice(trie, _normalize_words(batch["text"]))
        cells = lattice.pieces * shape[1] + batch["language"].to_numpy()[lattice.words]
        counts = (
            lattice.posteriors(weights[cells])
            * batch["count"].to_numpy()[lattice.words]
        )
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        return {"cell": unique_cells, "uses": np.bincount(inverse, counts)}

    partial_counts = frames.map_batches(
        word_counts, run_e_step, "cell long, uses double", _LATTICE_BYTES
    )
    cells, counts = partial_counts.groupBy("cell").sum("uses").toArrow().columns
    return np.bincount(
        cells.to_numpy(), counts.to_numpy(), shape[0] * shape[1]
    ).reshape(shape)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log probabilities, interpolated with a background distribution.

    All languages share the background, so an unseen piece has the same penalty in each.
    """
    frequencies = counts / counts.sum(axis=0)
    background = (frequencies.mean(axis=1, keepdims=True) + 1 / len(counts)) / 2
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT * background
    ).astype(np.float32)
