"""Exact nearest neighbour search that prunes candidates using segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of n components. Given the segment means m and standard deviations s,

    |x - y|^2  >=  sum of n * ((m_x - m_y)^2 + (s_x - s_y)^2),

and the bound tightens as the segments get finer. Since x.y = (|x|^2 + |y|^2 - |x - y|^2) / 2, this also gives an
upper bound on the inner product.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

METRICS = ("inner_product", "euclidean")
TILE_ROWS = 512
_MIN_SEGMENT_LENGTH = 4
_ROUNDING_TOLERANCE = 1e-9
_INT64_MAX = 2**63 - 1


class Vectors(NamedTuple):
    """Integer vectors with their ids, squared norms, and segment statistics from coarse to fine."""

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        """Build vectors from the rows of a matrix, computing statistics over 1, 4, 16, ... segments."""
        segment_counts = [1]
        while 4 * segment_counts[-1] * _MIN_SEGMENT_LENGTH <= values.shape[1]:
            segment_counts.append(4 * segment_counts[-1])
        padded = np.pad(
            values.astype(float), ((0, 0), (0, -values.shape[1] % segment_counts[-1]))
        )
        segments = [padded.reshape(len(ids), count, -1) for count in segment_counts]
        levels = [
            np.hstack([part.mean(axis=2), part.std(axis=2)]) * np.sqrt(part.shape[2])
            for part in segments
        ]
        return cls(ids, values, np.square(padded).sum(axis=1), levels)

    def take(self, rows: slice) -> "Vectors":
        """Return the vectors in the given row slice."""
        return Vectors(
            self.ids[rows],
            self.values[rows],
            self.squares[rows],
            [level[rows] for level in self.levels],
        )


def find_top_k_matches(
    queries: Vectors, candidates: Vectors, k: int, metric: str, exclude_self: bool
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` matches, in arrays with three rows: query id, candidate id and score.

    Candidates must be sorted by id, so that one that only ties the current k-th best score can be discarded.
    """
    for batch_start in range(0, len(queries.ids), TILE_ROWS):
        batch = queries.take(slice(batch_start, batch_start + TILE_ROWS))
        top_k = np.empty((3, 0), np.int64)
        thresholds = np.full(len(batch.ids), -_INT64_MAX - 1)
        tile_start = 0
        while tile_start < len(candidates.ids):
            tile = candidates.take(
                slice(tile_start, tile_start + min(TILE_ROWS, max(tile_start, 2 * k)))
            )
            rows, columns, pair_mask = prune_candidates(
                batch,
                tile,
                np.where(thresholds < -_INT64_MAX, -np.inf, thresholds),
                metric,
            )
            scores = _exact_scores(batch.values[rows], tile.values[columns], metric)
            match_rows, match_columns = np.nonzero(
                pair_mask & (scores > thresholds[rows, None])
            )
            matches = np.stack(
                [
                    rows[match_rows],
                    tile.ids[columns[match_columns]],
                    scores[match_rows, match_columns],
                ]
            )
            matches = (
                matches[:, batch.ids[matches[0]] != matches[1]]
                if exclude_self
                else matches
            )
            top_k = _keep_top_k(np.hstack([top_k, matches]), k, thresholds)
            tile_start += len(tile.ids)
        yield np.stack([batch.ids[top_k[0]], top_k[1], top_k[2]])


def prune_candidates(
    queries: Vectors, tile: Vectors, thresholds: np.ndarray, metric: str
) -> tuple[np.ndarray, ...]:
    """Prune pairs whose score upper bound is below the query's threshold at any level.

    Return the remaining query indices, the remaining candidate indices, and a mask of the remaining pairs.
    """
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(tile.ids))
    thresholds = thresholds - _ROUNDING_TOLERANCE * (
        queries.squares + tile.squares.max()
    )
    for query_stats, tile_stats in zip(queries.levels, tile.levels):
        upper_bounds = query_stats[rows] @ tile_stats[columns].T
        if metric == "euclidean":
            upper_bounds = (
                2 * upper_bounds - queries.squares[rows, None] - tile.squares[columns]
            )
        pair_mask = upper_bounds >= thresholds[rows, None]
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
    return rows, columns, pair_mask[row_mask].compress(column_mask, axis=1)


def _exact_scores(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Compute pairwise scores in float64 when the norms are small enough to be exact, otherwise in Python integers."""
    as_floats = left.astype(float), right.astype(float)
    fits_float64 = (
        max(np.square(matrix).sum(axis=1).max(initial=0) for matrix in as_floats)
        < 2**50
    )
    left, right = (
        as_floats if fits_float64 else (left.astype(object), right.astype(object))
    )
    scores = left @ right.T
    if metric == "euclidean":
        scores = (
            2 * scores
            - (left * left).sum(axis=1)[:, None]
            - (right * right).sum(axis=1)
        )
    return (scores if fits_float64 else scores.clip(-_INT64_MAX, _INT64_MAX)).astype(
        np.int64
    )


def _keep_top_k(matches: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Return each query's top ``k`` matches, and update ``thresholds`` in place with its k-th best score."""
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    thresholds[matches[0, ranks == k - 1]] = matches[2, ranks == k - 1]
    return matches[:, ranks < k]
