"""ARIMA model fitting, vectorised over the series in one Arrow batch.

As in Hyndman and Khandakar (2008), a KPSS test selects the differencing order and AICc selects the
other orders and the drift. Every candidate is estimated by Hannan and Rissanen's (1982) regression,
and the best model is refined by Gauss-Newton steps on the conditional sum of squares.

Series are rows of a matrix, left-padded with zeros, which also serve as the sum's initial conditions.
"""

import numpy as np
import pyarrow as pa

MAX_ORDER = 5  # maximum combined AR and MA order (p + q)
MAX_DIFFERENCES = 2
KPSS_CRITICAL_VALUE = 0.463  # at the 5% significance level
POINTS_PER_PARAMETER = 6

MODEL_SCHEMA = """
    ar_order int, difference_order int, ma_order int, ar_coefficients array<double>, ma_coefficients array<double>,
    intercept double, error_variance double,
    level_weights array<double>, recent_values array<double>, recent_errors array<double>"""

# The candidate orders (p, q), each with a mask selecting which of the ten weights
# (five AR, five MA) it uses.
_LAG_NUMBERS = np.arange(1, MAX_ORDER + 1)
_CANDIDATE_ORDERS = np.array(
    [
        (p, total_order - p)
        for total_order in range(MAX_ORDER + 1)
        for p in range(total_order + 1)
    ]
)
_TERM_MASKS = np.hstack(
    [_LAG_NUMBERS <= _CANDIDATE_ORDERS[:, :1], _LAG_NUMBERS <= _CANDIDATE_ORDERS[:, 1:]]
)
# Series of similar length are fitted together, in blocks small enough to fit in the CPU cache.
_BLOCK_ROWS, _WIDTH_STEP = 256, 16


def fit_batch(histories: pa.Array) -> pa.Array:
    """Fit each non-empty series independently and return one ``MODEL_SCHEMA`` struct per series."""
    lengths = histories.value_lengths().to_numpy()
    padded_widths = -(-lengths // _WIDTH_STEP) * _WIDTH_STEP
    row_indices, models = [], []
    for width in np.unique(padded_widths):
        bucket = np.flatnonzero(padded_widths == width)
        for block in np.split(bucket, range(_BLOCK_ROWS, len(bucket), _BLOCK_ROWS)):
            observed = np.arange(width) >= width - lengths[block, None]
            levels = np.zeros(observed.shape)
            levels[observed] = histories.take(block).flatten().to_numpy()
            row_indices.append(block)
            models.append(_fit(levels, observed))
    return pa.concat_arrays(models).take(np.argsort(np.concatenate(row_indices)))


def _fit(levels: np.ndarray, observed: np.ndarray) -> pa.StructArray:
    values, observed, differences = _difference(levels, observed)
    n_obs = observed.sum(1)

    # Include a mean when d = 0 and omit it when d = 2. When d = 1, try both with and without drift.
    centred, mean = _centre(values, observed, levels)
    has_mean = differences < 2
    fit_values = np.where(has_mean[:, None], centred, values)
    aicc, order_idx, weights = _select_order(fit_values, n_obs, has_mean)
    first_diff_rows = np.flatnonzero(differences == 1)
    if first_diff_rows.size:
        no_drift_aicc, no_drift_order_idx, no_drift_weights = _select_order(
            values[first_diff_rows], n_obs[first_diff_rows], ~has_mean[first_diff_rows]
        )
        drop_drift = no_drift_aicc <= aicc[first_diff_rows]
        no_drift_rows = first_diff_rows[drop_drift]
        order_idx[no_drift_rows], weights[no_drift_rows] = (
            no_drift_order_idx[drop_drift],
            no_drift_weights[drop_drift],
        )
        has_mean[no_drift_rows], fit_values[no_drift_rows] = (
            False,
            values[no_drift_rows],
        )

    weights, residuals = _refine_coefficients(
        fit_values, weights, _TERM_MASKS[order_idx]
    )
    (p, q), (ar, ma) = _CANDIDATE_ORDERS[order_idx].T, np.hsplit(weights, 2)
    columns = {
        "ar_order": p.astype("int32"),
        "difference_order": differences.astype("int32"),
        "ma_order": q.astype("int32"),
        "ar_coefficients": _to_list_array(ar, p),
        "ma_coefficients": _to_list_array(ma, q),
        "intercept": np.where(has_mean, mean * (1 - ar.sum(1)), 0.0),
        "error_variance": (residuals**2).sum(1)
        / np.maximum(n_obs - p - q - has_mean, 1),
        "level_weights": _to_list_array(
            _integrate_ar_coefficients(ar, differences), p + differences
        ),
        "recent_values": _to_list_array(levels[:, ::-1], p + differences),
        "recent_errors": _to_list_array(residuals[:, ::-1], q),
    }
    return pa.record_batch(columns).to_struct_array()


def _difference(
    levels: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Difference each series until stationary. Return the values, observation mask and differencing order."""
    values = levels
    differences = np.zeros(len(levels), int)
    for _ in range(MAX_DIFFERENCES):
        is_nonstationary = _kpss_rejects_stationarity(
            _centre(values, observed, levels)[0], observed.sum(1)
        )[:, None]
        observed = np.where(is_nonstationary, _lag_matrix(observed, 1)[:, 0], observed)
        values = np.where(
            is_nonstationary, np.diff(values, prepend=0.0) * observed, values
        )
        differences += is_nonstationary[:, 0]
    return values, observed, differences


def _integrate_ar_coefficients(ar: np.ndarray, differences: np.ndarray) -> np.ndarray:
    """Return AR coefficients for the undifferenced series by multiplying the lag polynomial by (1 - L)^d."""
    polynomial = np.hstack(
        [np.ones((len(ar), 1)), -ar, np.zeros((len(ar), MAX_DIFFERENCES))]
    )
    for i in range(MAX_DIFFERENCES):
        polynomial = np.where(
            differences[:, None] > i, np.diff(polynomial, prepend=0.0), polynomial
        )
    return -polynomial[:, 1:]


def _centre(
    values: np.ndarray, observed: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred values and the mean. A series that is constant up to rounding error gets exact zeros."""
    last_value = values[:, -1:]
    mean = last_value + ((values - last_value) * observed).sum(
        1, keepdims=True
    ) / observed.sum(1, keepdims=True)
    centred = (values - mean) * observed
    has_variance = np.abs(centred).max(1, keepdims=True) > 1e-12 * np.abs(levels).max(
        1, keepdims=True
    )
    return centred * has_variance, mean[:, 0]


def _kpss_rejects_stationarity(centred: np.ndarray, n_obs: np.ndarray) -> np.ndarray:
    """Return whether the KPSS test rejects level stationarity for each series."""
    n_lags = np.floor(3 * np.sqrt(n_obs) / 13)
    scaled_long_run_variance = (centred**2).sum(1)
    for lag in range(1, int(n_lags.max()) + 1):
        scaled_long_run_variance += (
            2
            * np.maximum(1 - lag / (n_lags + 1), 0)
            * (centred[:, lag:] * centred[:, :-lag]).sum(1)
        )
    squared_partial_sums = (centred.cumsum(1) ** 2).sum(1)
    return (n_obs > POINTS_PER_PARAMETER) & (
        squared_partial_sums > KPSS_CRITICAL_VALUE * n_obs * scaled_long_run_variance
    )


def _select_order(
    values: np.ndarray, n_obs: np.ndarray, has_mean: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each series' minimum AICc, with the corresponding ``_CANDIDATE_ORDERS`` index and weights."""
    # Residuals of a long autoregression approximate the innovations, which makes every candidate a linear regression.
    lagged = _lag_matrix(values, 2 * MAX_ORDER)
    innovations = (
        values
        - (
            _solve_ridge(*_normal_equations(lagged, values), ridge=0.01)[:, None]
            @ lagged
        )[:, 0]
    )
    gram, moments = _normal_equations(
        np.hstack([lagged[:, :MAX_ORDER], _lag_matrix(innovations, MAX_ORDER)]), values
    )
    weights = np.zeros((len(values), *_TERM_MASKS.shape))
    for candidate, term_mask in enumerate(_TERM_MASKS[1:], start=1):
        weights[:, candidate, term_mask] = _solve_ridge(
            gram[:, term_mask][:, :, term_mask], moments[:, term_mask]
        )
    # Shrink unstable estimates to move their roots away from the unit circle, then check them again.
    stable = _is_stable(weights)
    weights[~stable] *= np.tile(0.8**_LAG_NUMBERS, 2)
    stable[~stable] = _is_stable(weights[~stable])
    weights[~stable] = 0.0

    n = n_obs[:, None]
    total_order = _CANDIDATE_ORDERS.sum(1)
    n_params = total_order + has_mean[:, None] + 1
    variance = np.maximum(
        (_compute_residuals(values, weights) ** 2).sum(-1) / n, np.finfo(float).tiny
    )
    aicc = n * np.log(variance) + 2 * n_params * n / np.maximum(n - n_params - 1, 1)
    aicc[
        ~stable | ((total_order > 0) & (n < POINTS_PER_PARAMETER * (total_order + 1)))
    ] = np.inf
    best_idx = aicc.argmin(1)
    return aicc.min(1), best_idx, weights[np.arange(len(best_idx)), best_idx]


def _refine_coefficients(
    values: np.ndarray, weights: np.ndarray, term_mask: np.ndarray, n_iter: int = 3
) -> tuple[np.ndarray, ...]:
    """Reduce each model's sum of squares with stability-preserving Gauss-Newton steps. Return weights and residuals."""
    series_idx = np.arange(len(values))
    residuals = _compute_residuals(values, weights[:, None])[:, 0]
    for _ in range(n_iter):
        filtered = _invert_ma(
            np.stack([values, residuals], 1), weights[:, None, MAX_ORDER:]
        )
        jacobian = np.hstack(
            [
                _lag_matrix(filtered[:, 0], MAX_ORDER),
                _lag_matrix(filtered[:, 1], MAX_ORDER),
            ]
        )
        step = _solve_ridge(
            *_normal_equations(jacobian * term_mask[:, :, None], residuals)
        )
        trial_weights = (
            weights[:, None] + np.array([[0.0], [0.3], [1.0]]) * step[:, None]
        )
        trial_weights = np.where(
            _is_stable(trial_weights)[:, :, None], trial_weights, weights[:, None]
        )
        trial_residuals = _compute_residuals(values, trial_weights)
        best_idx = (trial_residuals**2).sum(-1).argmin(1)
        weights = trial_weights[series_idx, best_idx]
        residuals = trial_residuals[series_idx, best_idx]
    return weights, residuals


def _compute_residuals(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute one-step-ahead residuals for each series and each set of candidate weights."""
    ar_residuals = values[:, None] - weights[:, :, :MAX_ORDER] @ _lag_matrix(
        values, MAX_ORDER
    )
    return _invert_ma(ar_residuals, weights[:, :, MAX_ORDER:])


def _invert_ma(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Invert the MA filter to recover the innovations. Time is moved to the first axis so each step is one vector sum."""
    result = np.concatenate(
        [np.zeros((MAX_ORDER, *values.shape[:-1])), np.moveaxis(values, -1, 0)]
    ).copy()
    reversed_ma = np.moveaxis(ma, -1, 0)[::-1].copy()
    for t in range(values.shape[-1]):
        result[t + MAX_ORDER] -= (reversed_ma * result[t : t + MAX_ORDER]).sum(0)
    return np.moveaxis(result[MAX_ORDER:], 0, -1).copy()


def _is_stable(weights: np.ndarray) -> np.ndarray:
    """Check that each model is stationary and invertible with a 1% margin, using the Schur-Cohn step-down test."""
    coefficients = (
        np.stack([weights[..., :MAX_ORDER], -weights[..., MAX_ORDER:]])
        * 1.01**_LAG_NUMBERS
    )
    stable = np.ones(coefficients.shape[:-1], bool)
    for _ in _LAG_NUMBERS:
        stable &= np.abs(coefficients[..., -1]) < 1
        reflection = (coefficients[..., -1] * stable)[..., None]
        remaining = coefficients[..., :-1]
        coefficients = (remaining + reflection * remaining[..., ::-1]) / (
            1 - reflection**2
        )
    return stable.all(0)


def _normal_equations(
    predictors: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scale = np.maximum((target**2).sum(1), 1e-100)[:, None, None]
    return (
        predictors @ predictors.swapaxes(1, 2) / scale,
        predictors @ target[:, :, None] / scale,
    )


def _solve_ridge(
    gram: np.ndarray, moments: np.ndarray, ridge: float = 1e-8
) -> np.ndarray:
    """Solve the normal equations with a ridge penalty, which avoids singular matrices for constant or short series."""
    return np.linalg.solve(gram + ridge * (1 + gram) * np.eye(gram.shape[-1]), moments)[
        :, :, 0
    ]


def _lag_matrix(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Return each series lagged by 1 to ``n_lags`` weeks, with shape (series, lag, time)."""
    lagged = np.zeros((len(values), n_lags, values.shape[1]), values.dtype)
    for lag in range(1, n_lags + 1):
        lagged[:, lag - 1, lag:] = values[:, :-lag]
    return lagged


def _to_list_array(matrix: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert the first ``lengths`` entries of each row to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.r_[0, lengths.cumsum()],
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]],
    )
