"""Tests for ARIMA fitting on simulated series with known parameters."""

import numpy as np
import pyarrow as pa
import pytest

from stallwise.forecast.arima import MAX_DIFFERENCES, MAX_ORDER, fit_batch


def simulate_arima(
    num_series, length, ar=(), ma=(), intercept=0.0, differences=0, seed=0
):
    """Simulate ``num_series`` ARIMA series with unit-variance errors."""
    errors = np.random.default_rng(seed).normal(size=(num_series, length + 50))
    values = np.zeros_like(errors)
    for t in range(MAX_ORDER, errors.shape[1]):
        values[:, t] = intercept + errors[:, t]
        values[:, t] += sum(
            coef * values[:, t - lag] for lag, coef in enumerate(ar, start=1)
        )
        values[:, t] += sum(
            coef * errors[:, t - lag] for lag, coef in enumerate(ma, start=1)
        )
    values = values[:, -length:]
    for _ in range(differences):
        values = values.cumsum(1)
    return values


def fit(series):
    return fit_batch(
        pa.array(list(map(list, series)), pa.list_(pa.float64()))
    ).to_pylist()


def typical(models, field):
    return np.median([model[field] for model in models], axis=0)


def make_edge_case_series():
    rng = np.random.default_rng(1)
    return [
        *(rng.normal(100, 30, length) for length in range(1, 40)),
        *(rng.poisson(0.1, 85) * 99.9 for _ in range(20)),
        [0.0] * 84 + [1e15],
        [1e15] + [0.0] * 84,
        [1e-9, -1e-9] * 40,
        1.5 ** np.arange(60),
        np.arange(85.0) ** 3,
        np.sin(np.arange(85) / 3),
    ]


@pytest.mark.parametrize(
    ("ar", "ma"), [([0.6], []), ([], [0.6]), ([0.5, -0.4], []), ([0.5], [0.5])]
)
def test_selects_true_order_most_often_and_recovers_parameters(ar, ma):
    models = fit(simulate_arima(100, 400, ar, ma, intercept=5.0))
    orders = [
        (model["ar_order"], model["difference_order"], model["ma_order"])
        for model in models
    ]
    assert max(orders, key=orders.count) == (len(ar), 0, len(ma))
    true_order_models = [
        model for model, order in zip(models, orders) if order == (len(ar), 0, len(ma))
    ]
    assert typical(true_order_models, "ar_coefficients") == pytest.approx(ar, abs=0.05)
    assert typical(true_order_models, "ma_coefficients") == pytest.approx(ma, abs=0.05)
    assert typical(true_order_models, "intercept") == pytest.approx(5.0, rel=0.1)
    assert typical(models, "error_variance") == pytest.approx(1.0, abs=0.05)


@pytest.mark.parametrize(("differences", "drift"), [(1, 0.0), (1, 2.0), (2, 0.0)])
def test_recovers_difference_order_and_drift_of_nonstationary_series(
    differences, drift
):
    models = fit(simulate_arima(100, 200, intercept=drift, differences=differences))
    assert typical(models, "difference_order") == differences
    assert typical(models, "intercept") == pytest.approx(drift, abs=0.2)


@pytest.mark.parametrize("series", [[7.5], [0.0] * 85, [0.1] * 30, [-3e9] * 2])
def test_constant_series_yields_intercept_only_model(series):
    (model,) = fit([series])
    assert (model["ar_order"], model["difference_order"], model["ma_order"]) == (
        0,
        0,
        0,
    )
    assert (model["intercept"], model["error_variance"]) == (series[0], 0.0)


def test_edge_case_series_yield_finite_stationary_models():
    for model in fit(make_edge_case_series()):
        assert (
            np.isfinite(np.hstack(list(model.values()))).all()
            and model["error_variance"] >= 0
        )
        assert (
            model["ar_order"] + model["ma_order"] <= MAX_ORDER
            and model["difference_order"] <= MAX_DIFFERENCES
        )
        assert (len(model["ar_coefficients"]), len(model["ma_coefficients"])) == (
            model["ar_order"],
            model["ma_order"],
        )
        assert (np.abs(np.roots([1, *np.negative(model["ar_coefficients"])])) < 1).all()


def test_fit_is_independent_of_other_series_in_batch():
    batch = make_edge_case_series()
    assert fit(batch[::-1])[::-1] == [fit([series])[0] for series in batch]
