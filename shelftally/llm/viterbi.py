"""Batched Viterbi decoding with a constant penalty for label changes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from shelftally.llm import arrays


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximise each sequence's score minus ``penalty`` per label change.

    ``scores`` has shape (labels, items), and ``offsets`` splits the items into sequences. Each step
    is vectorized across sequences. Ties prefer the current label, then the lowest label.
    """
    lengths = np.diff(offsets)
    # Sort by descending length so each step's active sequences are a prefix of the previous step's.
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.sizes_to_offsets(n_active)
    sequence_indices = arrays.concat_ranges(np.zeros_like(n_active), n_active)
    item_indices = offsets[longest_first][sequence_indices] + arrays.row_indices(
        step_offsets
    )
    steps = list(pairwise(step_offsets.tolist()))

    # Score of the best path ending in each label, relative to the best path overall.
    relative_scores = scores.take(item_indices, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop in steps:
        current = relative_scores[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current

    best_labels = relative_scores.argmax(axis=0).astype(np.int16)
    same_label = np.arange(len(scores), dtype=np.int16)[:, None]
    backpointers = np.where(relative_scores >= -penalty, same_label, best_labels)
    columns = np.arange(len(item_indices))
    for (next_start, next_stop), (start, _) in pairwise(reversed(steps)):
        continuing = slice(start, start + next_stop - next_start)
        best_labels[continuing] = backpointers[
            best_labels[next_start:next_stop], columns[continuing]
        ]
    labels = np.empty(len(item_indices), np.intp)
    labels[item_indices] = best_labels
    return labels
