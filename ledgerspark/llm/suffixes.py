"""Executor-side steps of substring deduplication: sampling suffixes and finding repeats in their subtrees.

Suffixes are sampled at minimizers (Grabowski and Raniszewski, 2015). Each window of words selects the n-gram
with the smallest hash, where n is a third of the window length. This minimizer is called the `head`, and the
suffix starting there represents the window. Identical windows select the same head at the same offset, so
sampling never misses a repeat.

A `leaf` is a sampled suffix truncated at the end of the last window that selected it, plus its `lead`: the
left context back to the start of the first such window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerspark.llm.batches import (
    Batches,
    concat_ranges,
    run_bounds,
    slice_by_text_size,
    rebatch_by_key,
)
from ledgerspark.llm.words import HashedWords, split_words

SUFFIX_SCHEMA = (
    "doc_id long, text_hash long, start int, lead int, size int, head long, leaf long"
)
REPEAT_SCHEMA = "head long, leaf long, repeat_start int, repeat_end int"

# A head's hash is composed of prefix hashes. Maps a prefix length in words to the number of leading bits it determines.
PREFIX_BITS = {1: 10, 2: 18, 4: 28, 8: 40}

_LOW_32_MASK = np.uint64(2**32 - 1)
_NO_WORD = -1


def prefix_word_count(window: int) -> int:
    return max(window // 3, 1)


def sample_suffixes(window: int, batches: Batches) -> Batches:
    """Yield sampled suffixes (`SUFFIX_SCHEMA`) with each leaf's word range, head hash and full-content hash."""
    head_length = prefix_word_count(window)
    for batch in slice_by_text_size(batches):
        words = HashedWords(batch["text"])
        window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
        if not window_counts.any():
            continue
        positions = np.arange(words.bounds[-1] - head_length + 1)
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        sort_keys = (
            words.between(positions, positions + head_length) & ~_LOW_32_MASK
        ) | positions.view(np.uint64)
        minimizers = (
            _sliding_minimum(sort_keys, window - head_length + 1)[window_starts]
            & _LOW_32_MASK
        ).view(np.int64)

        runs = run_bounds(minimizers)
        leaf_starts = window_starts[runs[:-1]]
        leaf_ends = window_starts[runs[1:] - 1] + window
        minimizers = minimizers[runs[:-1]]
        row_indices = np.searchsorted(words.bounds, leaf_starts, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "start": (leaf_starts - words.bounds[row_indices]).astype(np.int32),
                "lead": (minimizers - leaf_starts).astype(np.int32),
                "size": (leaf_ends - leaf_starts).astype(np.int32),
                "head": _prefix_hashes(words, minimizers, head_length).view(np.int64),
                "leaf": words.between(leaf_starts, leaf_ends).view(np.int64),
            }
        )


class SuffixTree:
    """A suffix tree over the rows of `paths`, stored as sorted leaves and a longest common prefix (LCP) array."""

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        sorted_paths = paths[self._leaves]
        self._parting = np.logical_and.accumulate(
            sorted_paths[1:] == sorted_paths[:-1], axis=1
        ).sum(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the ID of the shallowest node on each path that is at least `depth` words deep."""
        nodes = np.zeros(len(self._leaves), np.int64)
        nodes[self._leaves[1:]] = np.cumsum(self._parting < depth)
        return nodes


def maximal_repeats(window: int, batches: Batches) -> Batches:
    """Yield the span around each leaf's head that matches an earlier document (`REPEAT_SCHEMA`).

    Input must be sorted by `prefix`. Leaves under a node of depth d share d words starting at the head. They
    share a full window if the remaining words before the head also match, which is checked with a second
    tree built over the reversed left context.
    """
    max_lead = window - prefix_word_count(window)
    for leaves in rebatch_by_key(batches, "prefix"):
        words, bounds = split_words(leaves["words"])
        word_ids = words.indices.to_numpy()
        leads = leaves["lead"].to_numpy()
        first_ids = leaves["first_id"].to_numpy()
        head_starts = bounds[:-1] + leads
        depths = bounds[1:] - head_starts
        forward_tree = SuffixTree(
            _build_paths(word_ids, head_starts, depths, np.arange(window))
        )
        reverse_tree = SuffixTree(
            _build_paths(word_ids, head_starts - 1, leads, -np.arange(max_lead + 1))
        )

        starts, ends = np.zeros((2, len(leaves)), np.int32)
        for lead in range(max_lead + 1):
            candidates = np.flatnonzero((leads >= lead) & (depths >= window - lead))
            node_pair_keys = forward_tree.nodes_at(window - lead) * len(
                leaves
            ) + reverse_tree.nodes_at(lead)
            duplicates = candidates[
                _is_above_min_id(node_pair_keys[candidates], first_ids[candidates])
            ]
            starts[duplicates] = leads[duplicates] - lead
            ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
        columns = {
            "head": leaves["head"],
            "leaf": leaves["leaf"],
            "repeat_start": starts,
            "repeat_end": ends,
        }
        yield pa.record_batch(columns).filter(ends > 0)


def _prefix_hashes(
    words: HashedWords, starts: np.ndarray, head_length: int
) -> np.ndarray:
    hashes = words.between(starts, starts + head_length)
    for length, bits in reversed(PREFIX_BITS.items()):
        low_mask = np.uint64(2 ** (64 - bits) - 1)
        hashes = (
            words.between(starts, starts + min(length, head_length)) & ~low_mask
        ) | (hashes & low_mask)
    return hashes


def _build_paths(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    paths = word_ids.take(starts[:, None] + offsets, mode="clip")
    paths[np.arange(len(offsets)) >= lengths[:, None]] = _NO_WORD
    return paths


def _is_above_min_id(nodes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the document IDs that are greater than the minimum ID for their node."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    min_ids = np.full(len(unique_nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, node_indices, doc_ids)
    return doc_ids > min_ids[node_indices]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
