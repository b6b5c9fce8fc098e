from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from closebook.llm.queries import PACKING_TOKENIZER, read_documents, get_tokenizer_path
from closebook.runtime import materialize_as_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def test_each_stage_removes_only_expected_content(spark):
    # The low-quality text is synthetic.
    clean_texts = {i: generate_text(i, 200) for i in range(40)}
    passage = " ".join(generate_text(3, 200).split()[50:110])
    injected_texts = {
        100: generate_text("junk", 80).upper().replace(" ", "$$$ "),
        101: clean_texts[1],
        102: clean_texts[2] + " and more",
        103: f"Before\n{passage}\nafter.",
        104: " ".join(generate_text(4, 200).split()[:60]),
    }
    docs = documents(
        spark, [*make_edge_case_rows(), *clean_texts.items(), *injected_texts.items()]
    )
    docs = docs.selectExpr("*", "length(text) AS n_chars")
    dropped_ids_by_stage = [
        [100, 9001, 9002, 9003, None],
        [1, 9008, None, -(2**63)],
        [102],
        [104],
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_docs, docs = docs, materialize_as_table(stage(spark, docs, "unused"))
        ids = [Counter(row.doc_id for row in df.collect()) for df in (input_docs, docs)]
        assert docs.dtypes == input_docs.dtypes and ids[0] == ids[1] + Counter(
            dropped_ids
        )
    remaining = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert remaining[103] == ("Before\nafter.", 13)
    assert all(remaining[i][0] == clean_texts[i] for i in clean_texts if i != 1)

    pieces = corpus_pipeline.pack_sequences(spark, docs, "unused").collect()
    (ids,) = (
        np.frombuffer(piece.ids, "<u4").tolist()
        for piece in pieces
        if piece.doc_id == 103
    )
    assert {piece.doc_id for piece in pieces} == remaining.keys()
    assert (
        Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER)).decode(ids[:-1])
        == remaining[103][0]
    )


def test_quality_stage_drops_unlabelled_texts_with_learned_insult(spark, tmp_path):
    # The insult is a synthetic word.
    clean_rows = [(i, generate_text(i, 40)) for i in range(100)] + [
        (100, generate_text(100, 40) + " grözzle")
    ]
    toxic_rows = [
        (i, f"{generate_text(i, 20)} grözzle {generate_text(-i, 20)} grözzle")
        for i in range(200, 210)
    ]
    label_rows = [(i, int(i >= 200)) for i in (*range(100), *range(200, 206))]
    documents(spark, clean_rows + toxic_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_documents(spark, str(tmp_path))
    result = corpus_pipeline.filter_by_quality(spark, docs, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result) == list(range(101))


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
