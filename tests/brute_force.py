"""Brute-force reference implementations of the statistical functions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


def group_rows(rows: Iterable[Sequence], num_key_cols: int) -> dict[tuple, list[tuple]]:
    """Group rows by their first `num_key_cols` columns, collecting the remaining columns under each key."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:num_key_cols])].append(tuple(row[num_key_cols:]))
    return groups


def median_and_mad(values: Sequence[float]) -> tuple[float, float]:
    median = float(np.nanmedian(values))
    return median, float(np.nanmedian(np.abs(np.asarray(values) - median)))


def is_outlier(values: Sequence[float]) -> np.ndarray:
    median, mad = median_and_mad(values)
    return (
        0.6745 * np.abs(np.asarray(values) - median) / mad > 3.5
        if mad
        else np.zeros(len(values), bool)
    )


def trimmed(values: Sequence[float]) -> tuple:
    """Iteratively remove outliers. Return the total, inlier and pass counts, final median and MAD, and outlier sum."""
    inliers = np.asarray(values)
    outlier_sum = 0.0
    passes = 0
    while (mask := is_outlier(inliers)).any():
        inliers, outlier_sum, passes = (
            inliers[~mask],
            outlier_sum + float(inliers[mask].sum()),
            passes + 1,
        )
    return len(values), len(inliers), passes, *median_and_mad(inliers), outlier_sum


def area_under_curve(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, with ties counting as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return float(np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
