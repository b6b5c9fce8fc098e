"""Cross-document passage deduplication with suffix automata, keeping the earliest occurrence.

The corpus is matched against itself. Comparing all of it with every reference shard would be
quadratic, so word windows are first partitioned by minimizer, which identical windows share:

1. Windows whose minimizer occurs in only one document are pruned. The rest form short passages.
2. The distinct passages, each with its smallest document id, form the reference shards.
3. Each shard is sent to every task that matches passages against it: by broadcast if the measured
   reference size is small enough, and otherwise replicated through a shuffle. Each task builds the
   shard's automaton, which is many times larger than its text, and computes matching statistics.
4. Maximal spans that meet the length threshold are removed from their documents.

A minimizer with too much text for one shard is a hot key (``is_crowded``); its windows are
partitioned individually by window hash.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import frames
from closebook.llm.automaton import SuffixAutomaton
from closebook.llm.frames import KEY_COLUMNS, KEY_SCHEMA, SPANS_TYPE, take_keys
from closebook.llm.texts import (
    Spans,
    Texts,
    counts_to_bounds,
    spans_from_arrow,
    merge_spans,
    minimizer_runs,
    bounds_to_group_ids,
    expand_ranges,
    rolling_hashes,
    spans_to_arrow,
)
from closebook.operators.joins import join_group_summary, lookup_join
from closebook.runtime import frees_tables, materialize_as_table

SHARD_BYTES = 256 << 10
BROADCAST_BYTES = 16 << 20

_STREAMED_PER_SHARD = 4
_MAX_RUN_LENGTH = 1_024
_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, end int, minimizer long"
_PASSAGE_SCHEMA = f"{KEY_SCHEMA}, start int, route long, is_source boolean, is_suspect boolean, text binary"
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary"
)


@frees_tables
def remove_repeated_passages(
    docs: DataFrame,
    min_words: int,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (in words) and ``kept_text`` to each row.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and compared without normalization.
    Whitespace following a removed word is also removed; everything else is preserved. Duplicates
    within a document are kept, rows with the same id are not deduplicated against each other, and
    null ids sort last. A null text has no words and an empty ``kept_text``.
    """
    passages = _find_shared_passages(docs, min_words, shard_bytes)
    work_items = _route_candidates_to_shards(passages, shard_bytes, broadcast_bytes)
    spans = frames.map_batches(
        work_items, partial(_find_duplicate_spans, min_words), _SPAN_SCHEMA
    )

    def remove_spans(annotations):
        return frames.compute_struct_column(
            _remove_word_spans,
            _RESULT_SCHEMA,
            text=frames.text_bytes(),
            notes=annotations,
        )

    result = frames.apply_annotations(docs, spans, remove_spans)
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


@frees_tables
def _find_shared_passages(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Find passages that share a minimizer with a later (source) or earlier (suspect) document."""
    texts = frames.get_keyed_texts(docs)
    runs = materialize_as_table(
        frames.map_batches(texts, partial(_extract_minimizer_runs, width), _RUN_SCHEMA)
    )
    minimizer_stats = runs.groupBy("minimizer").agg(
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        F.sum(F.col("end") - F.col("start") + width - 1).alias("words"),
    )
    shared_minimizers = materialize_as_table(
        minimizer_stats.where(F.col("first_doc") < F.col("last_doc"))
    )
    shared_runs = join_group_summary(
        runs, shared_minimizers, "minimizer", "words", spread_by="doc"
    ).select(
        *runs.columns,
        (F.col("doc") < F.col("last_doc")).alias("is_source"),
        (F.col("doc") > F.col("first_doc")).alias("is_suspect"),
        (2 * F.col("words") > shard_bytes).alias("is_crowded"),
    )
    annotated = frames.get_annotated_texts(docs, shared_runs, "inner")
    return materialize_as_table(
        frames.map_batches(
            annotated, partial(_extract_passages, width), _PASSAGE_SCHEMA
        )
    )


def _route_candidates_to_shards(
    passages: DataFrame, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Pair each shard's ``sources`` with size-bounded batches of its candidates (``suspects``)."""
    total_bytes = F.zeroifnull(F.sum(F.length("text")))
    reference_bytes = passages.where("is_source").agg(total_bytes).first()[0]
    num_shards = max(1, math.ceil(reference_bytes / shard_bytes))
    passages = passages.withColumn(
        "shard", F.pmod(F.xxhash64("route"), F.lit(num_shards))
    )

    candidates = passages.where("is_suspect")
    num_parts = F.ceil(total_bytes / (_STREAMED_PER_SHARD * shard_bytes)).alias("parts")
    part_counts = materialize_as_table(candidates.groupBy("shard").agg(num_parts))
    candidate_batches = (
        lookup_join(candidates, part_counts, ["shard"], "inner", spread_by="doc")
        .groupBy(
            "shard", F.pmod(F.xxhash64(*KEY_COLUMNS, "start"), "parts").alias("part")
        )
        .agg(
            F.collect_set(F.struct(*KEY_COLUMNS, "start", "text")).alias("suspects"),
            total_bytes.alias("bytes"),
        )
    )

    sources = (
        passages.where("is_source")
        .groupBy("shard", "text")
        .agg(F.min("doc").alias("doc"))
    )
    source_list = F.sort_array(F.collect_list(F.struct("doc", "text"))).alias("sources")
    if reference_bytes <= broadcast_bytes:
        return candidate_batches.join(
            F.broadcast(sources.groupBy("shard").agg(source_list)), "shard"
        )
    part_id = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    replicated = lookup_join(
        sources, part_counts, ["shard"], "inner", "doc"
    ).withColumn("part", part_id)
    return candidate_batches.join(
        replicated.groupBy("shard", "part").agg(source_list), ["shard", "part"]
    )


def _extract_minimizer_runs(width: int, batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    words = texts.words()
    hashes = texts.hashes(words.starts, words.ends)
    ngram_size = math.ceil(width / 3)
    first_word, num_windows, minimizer = minimizer_runs(
        hashes, words.bounds, width, ngram_size, _MAX_RUN_LENGTH
    )
    row_ids = np.searchsorted(words.bounds, first_word, "right") - 1
    start = first_word - words.bounds[row_ids]
    run_columns = {"start": start, "end": start + num_windows, "minimizer": minimizer}
    return take_keys(batch, row_ids) | run_columns


def _extract_passages(width: int, batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    annotations = batch["notes"].flatten()
    words = texts.words()
    runs = spans_from_arrow(batch["notes"], words.bounds)
    is_hot_key = annotations.field("is_crowded").to_numpy(zero_copy_only=False)
    counts = np.where(is_hot_key, runs.ends - runs.starts, 1)
    run_ids = bounds_to_group_ids(counts_to_bounds(counts))
    first_word = expand_ranges(runs.starts, runs.starts + counts)
    last_word = (
        np.where(is_hot_key[run_ids], first_word, runs.ends[run_ids] - 1) + width - 1
    )
    window_hashes = rolling_hashes(texts.hashes(words.starts, words.ends), width).view(
        np.int64
    )
    row_ids = bounds_to_group_ids(runs.bounds)[run_ids]
    minimizer = annotations.field("minimizer").to_numpy()[run_ids]
    return take_keys(batch, row_ids) | {
        "start": first_word - words.bounds[row_ids],
        "route": np.where(is_hot_key[run_ids], window_hashes[first_word], minimizer),
        "is_source": annotations.field("is_source").take(run_ids),
        "is_suspect": annotations.field("is_suspect").take(run_ids),
        "text": texts.excerpts(
            words.starts[first_word], words.ends[last_word]
        ).to_arrow(),
    }


def _find_duplicate_spans(width: int, batch: pa.RecordBatch) -> dict:
    def iter_rows(structs: pa.ListScalar):
        return zip(*(field.to_pylist() for field in structs.values.flatten()))

    matches = []
    for sources, candidates in zip(batch["sources"], batch["suspects"]):
        automaton = SuffixAutomaton(
            (doc, text.split()) for doc, text in iter_rows(sources)
        )
        for doc, variant, offset, text in iter_rows(candidates):
            for start, end in automaton.matched_spans(text.split(), doc, width):
                matches.append((doc, variant, offset + start, offset + end))
    return dict(
        zip(
            (*KEY_COLUMNS, "start", "end"), np.array(matches, np.int64).reshape(-1, 4).T
        )
    )


def _remove_word_spans(batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    words = texts.words()
    spans = merge_spans(spans_from_arrow(batch["notes"], words.bounds))
    next_word_starts = np.append(words.starts, len(texts.data))[spans.ends]
    ends = np.minimum(
        next_word_starts, texts.bounds[bounds_to_group_ids(spans.bounds) + 1]
    )
    deduplicated = texts.without(Spans(words.starts[spans.starts], ends, spans.bounds))
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(counts_to_bounds(spans.ends - spans.starts)[spans.bounds]),
        "removed_spans": spans_to_arrow(spans, words.bounds),
        "kept_text": deduplicated.to_arrow(),
    }
