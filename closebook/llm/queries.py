"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains ``documents.parquet``, ``embeddings.parquet`` and, optionally,
``labels.parquet``. Texts and token ids are reported as digests, so results are cheap to store and
compare across runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.bpe import encode_documents
from closebook.llm.embedding_dedup import mark_near_vectors
from closebook.llm.exact_dedup import mark_exact_duplicates
from closebook.llm.frames import text_bytes
from closebook.llm.language_id import fit_language_model, identify_languages
from closebook.llm.minhash_dedup import MinHashConfig, mark_near_duplicates
from closebook.llm.packing import pack_pieces, tokenize_into_pieces
from closebook.llm.quality import fit_quality_model, score_quality
from closebook.llm.sharding import assign_shards
from closebook.llm.substring_dedup import remove_repeated_passages
from closebook.llm.suffix_dedup import remove_repeated_bytes
from closebook.sources import filesystem
from closebook.sources.tables import table_location

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PASSAGE_WORDS = 13
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, "documents"))


def read_toxic_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read ``doc_id`` and ``toxic`` from the labels table, or return None if it does not exist."""
    location = table_location(data_dir, "labels")
    if not filesystem.exists(spark, location):
        return None
    return spark.read.parquet(location).select("doc_id", "toxic")


def get_tokenizer_path(name: str) -> str:
    """Return the path to a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, holding out 20% of ids from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_language_model(
        docs.where(fold != 0), get_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    held_out = fold.eqNullSafe(0).alias("held_out")
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the corpus, then score each document and flag those to keep."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(docs, toxic_labels=read_toxic_labels(spark, data_dir))
    return score_quality(docs, model).drop("text")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicate texts, keeping the largest id in each group."""
    return mark_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once and summarize each result."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    spans = F.col("removed_spans")
    removed_bytes = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_bytes(docs, 400).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by size in bytes."""
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    assignments = assign_shards(
        read_documents(spark, data_dir), 8, carry=["doc_id", checksum]
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and component at a cosine similarity of at least 0.95."""
    return mark_near_vectors(
        spark.read.parquet(table_location(data_dir, "embeddings")), 0.95
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams also found in a document with a smaller id and summarize each result."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark near-duplicates with a Jaccard similarity of at least 0.85 on three-word shingles."""
    similarity = MinHashConfig(shingle_words=3, percent=85)
    return mark_near_duplicates(read_documents(spark, data_dir), similarity)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text using a BPE vocabulary with end-of-word markers."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
