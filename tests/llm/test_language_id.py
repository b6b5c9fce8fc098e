import math

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import queries
from closebook.llm.language_id import fit_language_model, identify_languages
from closebook.llm.segmentations import SegmentationLattice, PieceTrie
from closebook.llm.texts import Texts
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

PIECES = [b"a", b"b", b"ab", b"ba", b"abab", b"bb"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_marginalizes_over_all_segmentations():
    words = [b"a", b"ababab", b"bbabba", b"ab"]
    probs = np.array([0.3, 0.2, 0.2, 0.1, 0.15, 0.05])
    lattice = SegmentationLattice(PieceTrie(PIECES), Texts.of(pa.array(words)))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in words:
        likelihoods.append(
            sum(math.prod(probs[path]) for path in enumerate_segmentations(word))
        )
        for path in enumerate_segmentations(word):
            np.add.at(expected_counts, path, math.prod(probs[path]) / likelihoods[-1])
    assert np.exp(lattice.log_likelihoods(np.log(probs))) == pytest.approx(likelihoods)
    posteriors = lattice.posteriors(np.log(probs)[lattice.pieces])
    assert np.bincount(lattice.pieces, posteriors) == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels_df = queries.read_documents(spark, data_dir).select("doc_id", "lang")
    rows = (
        queries.language_id(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 100 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97


def test_handles_edge_cases_and_non_latin_scripts(spark):
    def generate_han_text(seed):
        return (
            generate_text(seed, 80, list("東京大阪山川日本語"))
            .replace(" ", "")
            .replace(".", "")
        )

    training_rows = [(generate_text(i, 50), "latin") for i in range(9)]
    training_rows += [(generate_han_text(i), "han") for i in range(9)]
    training_rows += [
        (None, "void"),
        ("12 34", "digits"),
        (generate_text("unlabelled", 50), None),
    ]
    vocabulary_path = queries.get_tokenizer_path(queries.LANGUAGE_VOCABULARY)
    model = fit_language_model(
        spark.createDataFrame(training_rows, "text string, lang string"),
        vocabulary_path,
    )
    assert model.languages == ["han", "latin"]

    docs_df = documents(
        spark, [*make_edge_case_rows(), (1, generate_han_text("new")), (2, "42 … 🙂 !")]
    )
    rows = identify_languages(docs_df, model).collect()
    predictions = {row.doc_id: (row.lang_pred, round(row.score, 3)) for row in rows}
    assert len(rows) == docs_df.count() and (predictions[1], predictions[9006]) == (
        ("han", 1),
        ("latin", 1),
    )
    assert {predictions[doc_id] for doc_id in (2, 9001, 9002, 9003)} == {("und", 0)}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = spark.createDataFrame([], "text string, lang string")
    model = fit_language_model(
        empty_df, queries.get_tokenizer_path(queries.LANGUAGE_VOCABULARY)
    )
    row = identify_languages(documents(spark, [(1, "words")]), model).first()
    assert (row.lang_pred, row.score) == ("und", 0)
