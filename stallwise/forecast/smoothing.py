"""Simple exponential smoothing, vectorised over the series in one Arrow batch."""

import numpy as np
import pyarrow as pa

ALPHA_GRID = np.arange(1, 10) / 10
FIT_SCHEMA = "alpha double, level double"


def fit_batch(histories: pa.Array) -> pa.Array:
    """Return each series' best alpha and final level.

    The grid search minimises the sum of squared one-week-ahead errors. Near-ties resolve to the smallest alpha.
    """
    values = histories.flatten().to_numpy()
    lengths = histories.value_lengths().to_numpy()
    ends = lengths.cumsum()
    starts = ends - lengths
    levels = np.tile(values[starts, None], len(ALPHA_GRID))
    sse = np.zeros_like(levels)
    # Shorter series are left-padded with their first value, which does not affect the fit.
    for weeks_left in range(lengths.max(), 0, -1):
        errors = values[np.maximum(ends - weeks_left, starts), None] - levels
        sse += errors**2
        levels += ALPHA_GRID * errors
    best = (sse <= sse.min(1, keepdims=True) * (1 + 1e-9)).argmax(1)
    return pa.record_batch(
        {"alpha": ALPHA_GRID[best], "level": levels[np.arange(len(best)), best]}
    ).to_struct_array()
