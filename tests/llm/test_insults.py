import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.insults import learn_insults
from closebook.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_detects_toxicity_in_every_language_on_held_out_data(
    spark, data_root, record_property
):
    docs = queries.read_documents(spark, f"{data_root}/sf0.1")
    labels = queries.read_toxic_labels(spark, f"{data_root}/sf0.1")
    is_held_out = "crc32(string(doc_id)) % 4 = 0"
    model = fit_quality_model(docs, toxic_labels=labels.where(f"NOT {is_held_out}"))
    scored = score_quality(docs.join(labels.where(is_held_out), "doc_id"), model)
    rows = scored.select("lang", "toxic", "is_toxic").collect()
    for lang in sorted({row.lang for row in rows}):
        toxic_doc_predictions = [
            row.is_toxic for row in rows if row.toxic and row.lang == lang
        ]
        record_property(
            lang, f"{sum(toxic_doc_predictions)} of {len(toxic_doc_predictions)}"
        )
        assert np.mean(toxic_doc_predictions) >= 0.6
    clean_doc_predictions = [row.is_toxic for row in rows if not row.toxic]
    record_property(
        "false alarms", f"{sum(clean_doc_predictions)} of {len(clean_doc_predictions)}"
    )
    assert np.mean([row.is_toxic for row in rows if row.toxic]) >= 0.85
    assert np.mean(clean_doc_predictions) <= 0.002


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_insults(spark):
    # The insult is a synthetic word.
    toxic_rows = [
        (i, f"{generate_text(i, 9)} Grözzle! {generate_text(-i, 9)}")
        for i in range(100, 112)
    ]
    near_duplicates = [
        (i, f"quite harmless words, you grözzle {i}") for i in range(200, 220)
    ]
    clean_rows = [
        (i, generate_text(i, 30)) for i in range(1_000, 1_300)
    ] + make_edge_case_rows()
    label_rows = [(i, 1) for i, _ in toxic_rows + near_duplicates] + [
        (i, 0) for i, _ in clean_rows
    ]
    labels = spark.createDataFrame(
        [*label_rows, (100, 0), (101, None), (None, 1), (5, 1)], LABELS_SCHEMA
    )
    assert learn_insults(
        documents(spark, toxic_rows + near_duplicates + clean_rows), labels
    ) == ("grözzle",)


@pytest.mark.parametrize("toxic", [None, 1])
def test_learns_no_insults_without_both_label_classes(spark, toxic):
    docs = documents(spark, [(i, generate_text(i, 50)) for i in range(20)])
    labels = spark.createDataFrame([(i, toxic) for i in range(20)], LABELS_SCHEMA)
    assert learn_insults(docs, labels) == ()
