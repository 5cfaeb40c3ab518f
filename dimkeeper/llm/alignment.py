"""Winnowing and banded local alignment over sequences of hashes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, rightmost on ties (Schleimer et al., 2003)."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(query: np.ndarray, target: np.ndarray) -> tuple[int, list[tuple[int, int]]]:
    """Return the best local alignment's score and its matching ``(query, target)`` position pairs.

    Uses banded Smith-Waterman: ``target`` is longer than ``query`` by the band width, and query
    position ``i`` can align with target positions ``i`` through ``i`` plus that width. Ties are
    broken by choosing the alignment that ends closest to the center of the band.
    """
    match_scores = np.where(
        sliding_window_view(target, len(query)).T == query[:, None], MATCH, MISMATCH
    )
    # Zero-pad with a top row and a right column to represent cells outside the band.
    scores = np.zeros((match_scores.shape[0] + 1, match_scores.shape[1] + 1), np.int64)
    gap_penalties = GAP * np.arange(match_scores.shape[1])
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        row[:-1] = (
            np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        )

    center_distance = np.abs(np.arange(scores.shape[1]) - match_scores.shape[1] // 2)
    row_idx, band_idx = divmod(
        int((scores * scores.shape[1] - center_distance).argmax()), scores.shape[1]
    )
    best_score = int(scores[row_idx, band_idx])
    pairs = []
    while score := scores[row_idx, band_idx]:
        if score == scores[row_idx - 1, band_idx] + match_scores[row_idx - 1, band_idx]:
            row_idx -= 1
            if match_scores[row_idx, band_idx] == MATCH:
                pairs.append((row_idx, row_idx + band_idx))
        elif score == scores[row_idx - 1, band_idx + 1] + GAP:
            row_idx, band_idx = row_idx - 1, band_idx + 1
        else:
            band_idx -= 1
    return best_score, pairs[::-1]
