"""Vectorized operations on a batch of texts: word splitting, hashing and spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_SHORT_SPAN = 24
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def ascii_lower(self) -> "Texts":
        is_upper = between(self.data, "A", "Z").view(np.uint8)
        return Texts(self.data + (is_upper << 5), self.bounds)

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each range as a separate text. Ranges may overlap."""
        return Texts(
            self.data[expand_ranges(starts, ends)], counts_to_bounds(ends - starts)
        )

    def without(self, spans: Spans) -> "Texts":
        """Return the texts with ``spans`` removed. The spans must be sorted and disjoint."""
        edges = np.r_[
            0, np.column_stack([spans.starts, spans.ends]).ravel(), len(self.data)
        ]
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        return Texts(
            self.data[keep_mask],
            self.bounds - counts_to_bounds(spans.ends - spans.starts)[spans.bounds],
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each range. Short ranges use a vectorized 8-byte block hash."""
        lengths = ends - starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = lengths.astype(np.uint64) * np.uint64(_ODD_MULTIPLIER)
        short_ids = np.flatnonzero(lengths <= _SHORT_SPAN)
        for offset in range(0, _SHORT_SPAN, 8):
            remaining = lengths[short_ids] - offset
            block = (
                blocks[starts[short_ids] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[short_ids] = splitmix64_mix(hashes[short_ids] ^ block)
            short_ids = short_ids[remaining > 8]
        is_long = lengths > _SHORT_SPAN
        view = memoryview(padded)
        spans = zip(starts[is_long].tolist(), ends[is_long].tolist())
        hashes[is_long] = np.array(
            [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64
        )
        return hashes


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return between(data | 0x20, "a", "z")


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated positions of all the given ranges."""
    bounds = counts_to_bounds(ends - starts)
    positions = np.repeat(starts - bounds[:-1], ends - starts)
    positions += np.arange(bounds[-1])
    return positions


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of ``width`` elements that fits within one group."""
    return expand_ranges(bounds[:-1], np.maximum(bounds[1:] - width + 1, bounds[:-1]))


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, width: int, dtype: type = np.uint64
) -> np.ndarray:
    """Return the polynomial hash of each window of ``width`` values. High bits are best mixed."""
    if len(values) < width:
        return np.zeros(0, dtype)
    modulus = np.iinfo(dtype).max + 1
    element_hashes = (values.astype(dtype) + 1) * dtype(_ODD_MULTIPLIER % modulus)

    def combine(
        prefix: np.ndarray, prefix_width: int, suffix: np.ndarray, suffix_width: int
    ):
        hashes = prefix[:-suffix_width] * dtype(
            pow(_ODD_MULTIPLIER, suffix_width, modulus)
        )
        hashes += suffix[prefix_width:]
        return hashes, prefix_width + suffix_width

    hashes, current_width = element_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes, current_width = combine(hashes, current_width, hashes, current_width)
        if bit == "1":
            hashes, current_width = combine(hashes, current_width, element_hashes, 1)
    return hashes


def find_triggers(texts: Texts, width: int, spacing: int) -> np.ndarray:
    """Find content-defined boundaries, about ``spacing`` apart, from the next ``width`` bytes."""
    positions = np.flatnonzero(
        rolling_hashes(texts.data, width, np.uint32) < 2**32 // spacing
    )
    return positions[
        positions + width
        <= texts.bounds[np.searchsorted(texts.bounds, positions, "right")]
    ]


def minimizer_runs(
    values: np.ndarray,
    bounds: np.ndarray,
    width: int,
    ngram_size: int,
    max_run_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows of ``width`` values into runs that share a *minimizer*.

    A window's minimizer is its smallest n-gram hash. Identical windows have the same minimizer
    regardless of position, and adjacent windows usually do (Roberts et al., 2004).
    Returns each run's start position, window count (at most ``max_run_length``) and minimizer.
    """
    starts = window_starts(bounds, width)
    minimizers = splitmix64_mix(rolling_hashes(values, ngram_size))
    current_width = ngram_size
    while current_width < width:
        step = min(current_width - ngram_size + 1, width - current_width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        current_width = current_width + step
    minimizers = minimizers[starts]
    indices = np.arange(len(starts))
    is_run_start = change_mask(minimizers) | change_mask(
        np.searchsorted(bounds, starts, "right")
    )
    offset_in_run = indices - np.maximum.accumulate(indices * is_run_start)
    run_starts = np.flatnonzero(offset_in_run % max_run_length == 0)
    return (
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
        minimizers[run_starts].view(np.int64),
    )


def spans_from_arrow(span_lists: pa.Array, base_offsets: np.ndarray) -> Spans:
    """Read one ordered list of ``start``/``end`` structs per text, relative to its base offset."""
    spans = span_lists.flatten()
    bounds = counts_to_bounds(span_lists.value_lengths().fill_null(0).to_numpy())
    shift = base_offsets[bounds_to_group_ids(bounds)]
    starts, ends = (spans.field(name).to_numpy() + shift for name in ("start", "end"))
    return Spans(starts, ends, bounds)


def spans_to_arrow(spans: Spans, base_offsets: np.ndarray) -> pa.Array:
    """Convert spans to one Arrow list per text. Inverse of ``spans_from_arrow``."""
    shift = base_offsets[bounds_to_group_ids(spans.bounds)]
    pairs = pa.StructArray.from_arrays(
        [spans.starts - shift, spans.ends - shift], ["start", "end"]
    )
    return pa.LargeListArray.from_arrays(spans.bounds, pairs)


def merge_spans(spans: Spans) -> Spans:
    """Merge overlapping or adjacent spans within each text. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(spans.ends)
    is_start = change_mask(bounds_to_group_ids(spans.bounds))
    is_start[1:] |= spans.starts[1:] > max_ends[:-1]
    return Spans(
        spans.starts[is_start],
        max_ends[np.roll(is_start, -1)],
        counts_to_bounds(is_start)[spans.bounds],
    )
