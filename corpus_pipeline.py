"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema. Each result is materialized as Parquet in the shared
directory to avoid recomputation. The first stage drops null and blank texts, and the second drops
duplicate rows. Null and duplicate ids are passed through, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import queries
from closebook.llm.exact_dedup import drop_exact_duplicates
from closebook.llm.minhash_dedup import MinHashConfig, drop_near_duplicates
from closebook.llm.packing import pack_pieces, tokenize_into_pieces
from closebook.llm.quality import drop_rejected, fit_quality_model
from closebook.llm.substring_dedup import remove_repeated_passages
from closebook.runtime import build_session, frees_tables, materialize_as_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and empty texts using a classifier trained on these documents."""
    model = fit_quality_model(
        docs, toxic_labels=queries.read_toxic_labels(spark, sf_dir)
    )
    return drop_rejected(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% similarity on five-word shingles and keep each cluster's smallest id."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur under a smaller id, and drop documents emptied by this."""
    nested_docs = docs.select("doc_id", "text", F.struct("*").alias("document"))
    deduplicated = remove_repeated_passages(nested_docs, queries.PASSAGE_WORDS)
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    document = F.when(F.col("n_removed") > 0, updated_doc).otherwise(F.col("document"))
    remaining_docs = deduplicated.where("n_removed = 0 OR n_removed < n_words")
    return remaining_docs.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids`` and sequence position."""
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    capacity = queries.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, capacity, queries.END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_passages),
    ("packing", pack_sequences),
]


@frees_tables
def _materialize_stage(
    stage: Callable, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize_as_table(stage(spark, docs, sf_dir))


@frees_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _materialize_stage(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
