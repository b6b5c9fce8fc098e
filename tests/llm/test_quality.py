import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.heuristics import ABSTAIN, BAD, GOOD
from closebook.llm.quality import fit_label_model, fit_quality_model, score_quality
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracy, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy, abs=0.02)


def test_predictions_match_unseen_quality_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.quality_classifier(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.99
    assert np.mean([row.is_low_quality for row in rows if not row.quality]) >= 0.93
    assert not any(row.is_toxic for row in rows if not row.toxic)


def test_handles_edge_cases_and_rejects_spam_and_toxic_text(spark):
    # The spam and toxic samples are synthetic.
    spam_texts = [generate_text(i, 60).upper().replace(" ", "!!! ") for i in range(8)]
    spam_texts += [f"buy{i} " * 90 for i in range(8)]
    toxic_text = generate_text("rude", 50) + " You stupid, worthless idiot."
    rows = [
        *make_edge_case_rows(),
        *((i, generate_text(i, 80)) for i in range(60)),
        *enumerate(spam_texts, 100),
        (200, toxic_text),
    ]
    docs_df = documents(spark, rows)
    result = score_quality(
        docs_df, fit_quality_model(docs_df, max_training_docs=70)
    ).collect()
    rejected_ids = {row.doc_id for row in result if not row.kept}
    assert len(result) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in result
    )
    assert rejected_ids == {None, 9001, 9002, 9003, 200, *range(100, 116)}
    assert [(row.doc_id, row.is_low_quality) for row in result if row.is_toxic] == [
        (200, False)
    ]


@pytest.mark.parametrize("count", [0, 1, 40])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs_df = documents(spark, [(i, generate_text(i, 1 + 5 * i)) for i in range(count)])
    assert (
        score_quality(docs_df, fit_quality_model(docs_df)).where("kept").count()
        == count
    )
