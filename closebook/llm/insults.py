"""Extend the quality filter's insult lexicon to any language, using documents labelled toxic."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.runtime import materialize_as_table

MAX_LABELLED_DOCS = 20_000
MAX_LEARNED_WORDS = 10_000

_LEAST_USES, _LEAST_LIFT = 5, 20


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_docs: int = MAX_LABELLED_DOCS,
    max_words: int = MAX_LEARNED_WORDS,
) -> tuple[str, ...]:
    """Return words at least 20 times as frequent in toxic texts as in others, highest lift first.

    ``labels`` has ``doc_id`` and ``toxic``, and at most ``max_labelled_docs`` of its ids are
    sampled by hash. An id is toxic if any of its rows is labelled toxic. Null ids, labels and texts
    are ignored, and the result is empty unless the sample has both toxic and non-toxic texts.
    """
    sample = materialize_as_table(
        _tokenize_labelled_sample(docs, labels, max_labelled_docs)
    )
    toxic_docs = sample.where("is_toxic")
    non_toxic_docs = sample.where("NOT is_toxic")
    class_counts = sample.agg(F.count_if("is_toxic"), F.count_if(~F.col("is_toxic")))
    num_toxic, num_non_toxic = class_counts.first()
    if not (num_toxic and num_non_toxic):
        return ()

    non_toxic_words = non_toxic_docs.select(F.explode("words").alias("word"))
    word_counts = _count_distinct_contexts(toxic_docs).join(
        non_toxic_words.groupBy("word").count(), "word", "left"
    )
    lift = (F.col("uses") / num_toxic) / (
        (F.zeroifnull("count") + 1) / (num_non_toxic + 1)
    )
    top_words = (
        word_counts.where(lift >= _LEAST_LIFT)
        .orderBy(lift.desc(), "word")
        .limit(max_words)
    )
    return tuple(row.word for row in top_words.collect())


def _tokenize_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample labelled texts and tokenize them into letter runs, as in ``TextProfile.count_of``."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or("toxic").alias("is_toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(r"[a-z\P{ASCII}]+"), 0).alias(
        "words"
    )
    texts = docs.select("doc_id", "text").dropna()
    return texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id", "is_toxic", words
    )


def _count_distinct_contexts(texts: DataFrame) -> DataFrame:
    """Count distinct preceding words as ``uses`` for each frequent ``word`` in multiple documents.

    Duplicates of one toxic text repeat each word in the same context, so they count about once.
    """
    prev_words = F.array_prepend("words", "").alias("before")
    bigrams = texts.select(
        "doc_id", F.inline(F.arrays_zip(F.col("words").alias("word"), prev_words))
    )
    word_stats = (
        bigrams.dropna()
        .groupBy("word")
        .agg(
            F.count_distinct("before").alias("uses"),
            (F.min("doc_id") < F.max("doc_id")).alias("in_several"),
        )
    )
    return word_stats.where(F.col("in_several") & (F.col("uses") >= _LEAST_USES))
