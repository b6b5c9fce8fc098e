"""Exact byte-level substring deduplication, using suffix arrays from prefix-free parsing.

A *window* is a substring of the minimum length. It is a duplicate if an adjacent suffix in sorted
order starts with it. A suffix array of the whole corpus is too large for one machine, so suffixes
are sorted in independent buckets:

1. The corpus is parsed into phrases, and their frequencies are counted. A window that contains a
   unique phrase cannot be a duplicate. The remaining windows are *candidates*.
2. Candidate windows are bucketed by minimizer, which identical windows share, and shuffled as
   overlapping text *segments*. Identical segments are merged during the shuffle.
3. In each bucket, windows are sorted using the suffix arrays of the dictionary and the parse, and
   adjacent windows are compared byte by byte. A bucket too large for one task is sorted in parts,
   whose distinct windows are then merged by 128-bit digest.
4. Candidate windows not found to be unique (``is_lone``) are removed from their documents.

Only unique phrases and windows are joined back to documents, so frequent strings cause no hot keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import frames
from closebook.llm.frames import KEY_COLUMNS, KEY_SCHEMA, SPANS_TYPE, take_keys
from closebook.llm.prefix_free import TRIGGER_BYTES, starts_new_prefix, sort_suffixes
from closebook.llm.texts import (
    Spans,
    Texts,
    counts_to_bounds,
    change_mask,
    spans_from_arrow,
    merge_spans,
    minimizer_runs,
    bounds_to_group_ids,
    spans_to_arrow,
    find_triggers,
    window_starts,
)
from closebook.operators.joins import join_group_summary
from closebook.runtime import frees_tables, materialize_as_table

BUCKET_BYTES = 1 << 20

_PHRASES_PER_WINDOW = 10
_MINIMIZER_BYTES = 32
_MAX_RUN_LENGTH = 1_024
_SPAN_COLUMNS = (*KEY_COLUMNS, "start", "end")
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_RESULT_SCHEMA = f"n_bytes long, removed_spans {SPANS_TYPE}, kept_bytes binary"


@frees_tables
def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``n_bytes``, ``removed_spans`` and ``kept_bytes`` to each row.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-long substring that also occurs at any
    other position, in the same text or another; all occurrences are removed. Substrings never cross
    text boundaries. Spans are maximal and may end mid-character, so ``kept_bytes`` is binary. Ids
    are ignored: a duplicate row counts as duplicate text. A null text is treated as empty.
    """
    segments = _find_candidate_segments(docs, min_bytes)
    unique_windows = _find_unique_windows(segments, min_bytes, bucket_bytes).withColumn(
        "is_lone", F.lit(True)
    )
    annotations = segments.select(
        *_SPAN_COLUMNS, F.lit(False).alias("is_lone")
    ).unionByName(unique_windows)

    def remove_spans(windows: Column) -> Column:
        remove_bytes = partial(_remove_byte_spans, min_bytes)
        return frames.compute_struct_column(
            remove_bytes, _RESULT_SCHEMA, text=frames.text_bytes(), notes=windows
        )

    return frames.apply_annotations(docs, annotations, remove_spans)


@frees_tables
def _find_candidate_segments(docs: DataFrame, width: int) -> DataFrame:
    """Return runs of candidate windows with their ``start``, ``end``, ``bucket`` and ``text``."""
    texts = frames.get_keyed_texts(docs)
    phrases = frames.map_batches(
        texts, partial(_extract_phrases, width), f"{_SPAN_SCHEMA}, digest long"
    )
    annotated = frames.get_annotated_texts(
        docs, _filter_unique_spans(phrases, F.count("*")), "left"
    )
    schema = f"{_SPAN_SCHEMA}, bucket long, text binary"
    return materialize_as_table(
        frames.map_batches(annotated, partial(_extract_segments, width), schema)
    )


@frees_tables
def _find_unique_windows(
    segments: DataFrame, width: int, bucket_bytes: int
) -> DataFrame:
    distinct_segments = materialize_as_table(
        segments.groupBy("bucket", "text").agg(
            F.count("*").alias("copies"), *_any_span_aggregates()
        )
    )
    total_bytes = F.sum(F.length("text"))
    bucket_stats = distinct_segments.groupBy("bucket").agg(
        F.ceil(total_bytes / bucket_bytes).alias("parts"),
        F.count("*").alias("segments"),
        F.min("copies").alias("fewest_copies"),
    )
    buckets_to_sort = materialize_as_table(
        bucket_stats.where(F.col("fewest_copies") == 1)
    )
    segment_struct = F.struct(*KEY_COLUMNS, "start", "copies", "parts", "text")
    work_items = (
        join_group_summary(
            distinct_segments, buckets_to_sort, "bucket", "segments", spread_by="text"
        )
        .groupBy("bucket", F.pmod(F.xxhash64("text"), "parts").alias("part"))
        .agg(
            F.collect_list(segment_struct).alias("segments"), total_bytes.alias("bytes")
        )
    )
    schema = f"{_SPAN_SCHEMA}, copies long, digest binary"
    find_windows = partial(_find_distinct_windows, width)
    windows = materialize_as_table(
        frames.map_batches(work_items, find_windows, schema, bucket_bytes // 4)
    )
    unique_across_parts = _filter_unique_spans(
        windows.where(F.col("digest").isNotNull()), F.sum("copies")
    )
    return (
        windows.where(F.col("digest").isNull())
        .select(*_SPAN_COLUMNS)
        .unionByName(unique_across_parts)
    )


def _filter_unique_spans(spans: DataFrame, count_expr: Column) -> DataFrame:
    digest_counts = spans.groupBy("digest").agg(
        count_expr.alias("copies"), *_any_span_aggregates()
    )
    return digest_counts.where(F.col("copies") == 1).select(*_SPAN_COLUMNS)


def _any_span_aggregates() -> list[Column]:
    """Return aggregates that select a group's span. Only meaningful for single-span groups."""
    return [F.min(name).alias(name) for name in _SPAN_COLUMNS]


def _trigger_spacing(width: int) -> int:
    return max(2, width // _PHRASES_PER_WINDOW)


def _extract_phrases(width: int, batch: pa.RecordBatch) -> dict:
    """Extract trigger-delimited phrases that fit in a window, skipping short (thus common) ones."""
    texts = Texts.of(batch["text"])
    triggers = find_triggers(texts, TRIGGER_BYTES, _trigger_spacing(width))
    starts = triggers[:-1]
    ends = triggers[1:] + TRIGGER_BYTES
    row_ids = np.searchsorted(texts.bounds, starts, "right") - 1
    lengths = ends - starts
    is_within_text = ends <= texts.bounds[row_ids + 1]
    is_eligible = (
        is_within_text & (lengths >= 0.8 * _trigger_spacing(width)) & (lengths <= width)
    )
    starts = starts[is_eligible]
    ends = ends[is_eligible]
    row_ids = row_ids[is_eligible]
    return take_keys(batch, row_ids) | {
        "start": starts - texts.bounds[row_ids],
        "end": ends - texts.bounds[row_ids],
        "digest": texts.hashes(starts, ends).view(np.int64),
    }


def _extract_segments(width: int, batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    unique_phrases = spans_from_arrow(batch["notes"], texts.bounds)
    starts = np.insert(
        unique_phrases.starts + 1, unique_phrases.bounds[:-1], texts.bounds[:-1]
    )
    ends = np.insert(
        unique_phrases.ends - 1, unique_phrases.bounds[1:], texts.bounds[1:]
    )
    is_candidate = ends - starts >= width
    starts = starts[is_candidate]
    ends = ends[is_candidate]

    regions = texts.excerpts(starts, ends)
    ngram_size = min(_MINIMIZER_BYTES, (width + 1) // 2)
    run_starts, num_windows, bucket = minimizer_runs(
        regions.data, regions.bounds, width, ngram_size, _MAX_RUN_LENGTH
    )
    region_ids = np.searchsorted(regions.bounds, run_starts, "right") - 1
    run_starts += starts[region_ids] - regions.bounds[region_ids]
    row_ids = np.searchsorted(texts.bounds, run_starts, "right") - 1
    return take_keys(batch, row_ids) | {
        "start": run_starts - texts.bounds[row_ids],
        "end": run_starts - texts.bounds[row_ids] + num_windows,
        "bucket": bucket,
        "text": texts.excerpts(
            run_starts, run_starts + num_windows + width - 1
        ).to_arrow(),
    }


def _find_distinct_windows(width: int, batch: pa.RecordBatch) -> dict:
    """Return runs of unique windows for unsplit buckets and all distinct windows for split ones."""
    segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
    texts = Texts.of(segments["text"])
    segment_ids = bounds_to_group_ids(texts.bounds)
    suffix_array = sort_suffixes(
        texts, window_starts(texts.bounds, width), _trigger_spacing(width)
    )
    group_starts = np.flatnonzero(starts_new_prefix(texts, suffix_array, width))
    counts = np.add.reduceat(
        segments["copies"].to_numpy()[segment_ids[suffix_array]], group_starts
    )
    windows = suffix_array[group_starts]
    is_split = segments["parts"].to_numpy()[segment_ids[windows]] > 1

    unique_windows = np.sort(windows[~is_split & (counts == 1)])
    is_run_start = change_mask(
        unique_windows - np.arange(len(unique_windows))
    ) | change_mask(segment_ids[unique_windows])
    starts = np.concatenate([unique_windows[is_run_start], windows[is_split]])
    ends = (
        np.concatenate([unique_windows[np.roll(is_run_start, -1)], windows[is_split]])
        + 1
    )
    digests = [
        xxhash.xxh3_128_digest(texts.data[pos : pos + width])
        for pos in windows[is_split]
    ]
    row_ids = segment_ids[starts]
    num_runs = int(is_run_start.sum())
    shift = segments["start"].to_numpy()[row_ids] - texts.bounds[row_ids]
    return take_keys(segments, row_ids) | {
        "start": starts + shift,
        "end": ends + shift,
        "copies": np.concatenate([np.ones(num_runs, np.int64), counts[is_split]]),
        "digest": [None] * num_runs + digests,
    }


def _remove_byte_spans(width: int, batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    runs = spans_from_arrow(batch["notes"], texts.bounds)
    is_unique = batch["notes"].flatten().field("is_lone").to_numpy(zero_copy_only=False)
    # Each unique run is nested in a candidate run: duplicates stop at its start, resume at its end.
    starts = np.sort(np.where(is_unique, runs.ends, runs.starts))
    ends = np.sort(np.where(is_unique, runs.starts, runs.ends))
    is_nonempty = starts < ends
    spans = merge_spans(
        Spans(
            starts[is_nonempty],
            ends[is_nonempty] + width - 1,
            counts_to_bounds(is_nonempty)[runs.bounds],
        )
    )
    return {
        "n_bytes": np.diff(texts.bounds),
        "removed_spans": spans_to_arrow(spans, texts.bounds),
        "kept_bytes": texts.without(spans).to_arrow(),
    }
