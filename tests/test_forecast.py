"""Tests for forecasts against a reference ARIMA recursion, holdout weeks and series with injected effects."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from stallwise.analytics.jobs import dash_sales_outlook, merchant_report_card
from stallwise.forecast import adjustment, categories, jobs, markets, merchants
from stallwise.forecast.model import fit_models, forecast, forecast_total
from stallwise.functions.numbers import MONEY
from stallwise.models.catalog import WEEKLY_MART, open_tables
from stallwise.models.training import END_SETTING, START_SETTING
from stallwise.operators.frames import literal_frame
from stallwise.operators.series import aggregate_histories
from tests.compare import assert_rows, assert_same_rows, fetch_reference_rows
from tests.test_arima import simulate_arima

Z_90 = 1.6448536269514722
TRAINING_START = date(2017, 1, 2)
LAST_TRAINING_WEEK = date(2018, 8, 13)


def make_histories_df(spark, series):
    rows = [
        (series_id, LAST_TRAINING_WEEK, list(values))
        for series_id, values in enumerate(series)
    ]
    return literal_frame(spark, rows, "id int, last_week date, history array<double>")


def weekly(spark, **series):
    """Build a weekly mart from the given sales per category, starting at the first training week."""
    rows = [
        (TRAINING_START + timedelta(weeks=week), category, Decimal(f"{sales:.6f}"))
        for category, values in series.items()
        for week, sales in enumerate(values)
    ]
    return literal_frame(
        spark, rows, f"week_start date, product_category string, total_sales {MONEY}"
    )


def reference_forecast(model, history, surprise=0.0):
    """Forecast four weeks from the model's published parameters, with the first week's error set to ``surprise``."""
    values = list(np.diff(history, model.difference_order))
    errors = [0.0] * 5 + model.recent_errors[::-1]
    for error in (surprise, 0.0, 0.0, 0.0):
        ar_term = np.dot(model.ar_coefficients, values[::-1][: model.ar_order])
        values.append(
            model.intercept
            + ar_term
            + np.dot(model.ma_coefficients, errors[::-1][: model.ma_order])
            + error
        )
        errors.append(error)
    predictions = np.array(values[-4:])
    for order in reversed(range(model.difference_order)):
        predictions = np.diff(history, order)[-1] + predictions.cumsum()
    return predictions


def assert_valid_intervals(rows):
    """Assert that (key, week, value, lower, upper) rows have finite, ordered intervals that never narrow per key."""
    widths = {}
    for key, _, value, lower, upper in sorted(rows):
        assert np.isfinite([lower, upper]).all() and lower <= value <= upper
        assert upper - lower >= widths.get(key, 0) * (1 - 1e-12)
        widths[key] = upper - lower


def test_forecasts_match_reference_recursion(spark):
    series = [
        row
        for d in (0, 1, 2)
        for row in simulate_arima(
            15, 80, [0.5, -0.3], [0.6], 1.0, differences=d, seed=d
        )
    ]
    models_df = fit_models(make_histories_df(spark, [*series, [4.0], [2.0] * 9]))
    expected = []
    for model in models_df.collect():
        history = [*series, [4.0], [2.0] * 9][model.id]
        predictions = reference_forecast(model, history)
        impulse_response = (
            reference_forecast(model, history, surprise=1.0) - predictions
        )
        margins = Z_90 * np.sqrt(model.error_variance * (impulse_response**2).cumsum())
        for week, (value, margin) in enumerate(
            zip(predictions.tolist(), margins.tolist()), start=1
        ):
            week_start = LAST_TRAINING_WEEK + timedelta(weeks=week)
            expected.append(
                (model.id, week_start, value, value - margin, value + margin)
            )
    assert_rows(
        forecast(models_df),
        "id, week_start, forecast_value, lower_bound, upper_bound",
        expected,
    )


@pytest.mark.parametrize(
    "model", [{"ar": [0.6]}, {"ma": [-0.5], "differences": 1, "intercept": 0.3}]
)
def test_prediction_interval_coverage_is_about_90_percent(spark, model):
    series = simulate_arima(500, 89, **model)
    rows = (
        forecast(fit_models(make_histories_df(spark, series[:, :85])))
        .orderBy("id", "week_start")
        .collect()
    )
    actuals = series[:, 85:].ravel()
    covered = [
        row.lower_bound <= actual <= row.upper_bound
        for row, actual in zip(rows, actuals, strict=True)
    ]
    assert np.mean(covered) == pytest.approx(0.9, abs=0.05)


@pytest.mark.parametrize(
    "model", [{"ar": [0.6]}, {"ma": [-0.5], "differences": 1, "intercept": 0.3}]
)
def test_total_forecast_interval_accounts_for_correlated_errors(spark, model):
    series = simulate_arima(20, 85, **model)
    models_df = fit_models(make_histories_df(spark, series))
    expected = []
    for fitted in models_df.collect():
        predictions = reference_forecast(fitted, series[fitted.id])
        cumulative_response = (
            reference_forecast(fitted, series[fitted.id], surprise=1.0) - predictions
        ).cumsum()
        total = float(predictions.sum())
        margin = float(
            Z_90 * np.sqrt(fitted.error_variance * (cumulative_response**2).sum())
        )
        expected.append((fitted.id, total, total - margin, total + margin))
    assert_rows(
        forecast_total(models_df),
        "id, forecast_value, lower_bound, upper_bound",
        expected,
    )


def test_merchant_forecasts_are_evaluated_on_holdout_weeks(spark):
    series = [
        [5.0] * 60 + [9.0] * 4,
        [5.0] * 52 + [5.0] * 4,
        [2.0, 0.0, 0.0, 0.0, 1.0],
        [7.0] * 4,
    ]
    metrics_df = merchants.evaluate_forecasts(
        make_histories_df(spark, series).selectExpr(
            "history", "size(history) AS history_weeks"
        )
    )
    assert_same_rows(
        metrics_df.collect(),
        [(52, 2, 28.0, 8.0, 8.0, 8.0, -8.0, 0.5), (0, 1, 1.0, 7.0, 7.0, 1.0, 7.0, 0.0)],
    )


def test_backtest_does_not_leak_holdout_weeks(spark):
    sales = 100 + simulate_arima(1, 85, [0.5])[0]
    backtest_df = categories.backtest(
        weekly(spark, usual=sales, surge=[*sales[:81], 1e6, 1e6], stopped=sales[:30])
    )
    rows = {
        (row.product_category, row.week_start): row for row in backtest_df.collect()
    }
    assert len(rows) == 12
    for week in (date(2018, 7, 23) + timedelta(weeks=n) for n in range(4)):
        assert rows["usual", week][-4:] == rows["surge", week][-4:]
        assert rows["usual", week].naive_value == pytest.approx(sales[80])
        assert (
            rows["stopped", week].training_weeks,
            rows["stopped", week].actual_sales,
        ) == (30, None)


def test_training_window_is_read_from_session_config(own_session, sample_dir):
    own_session.conf.set(START_SETTING, "2018-01-01")
    own_session.conf.set(END_SETTING, "2018-06-03")
    actuals_df = jobs.sales_actuals_and_forecast(own_session, sample_dir).where(
        "series_type = 'actual'"
    )
    assert_rows(
        actuals_df,
        "min(week_start), max(week_start)",
        [(date(2018, 1, 1), date(2018, 5, 28))],
    )
    assert_rows(
        jobs.forecast_merchant_sales(own_session, sample_dir),
        "min(week_start)",
        [(date(2018, 6, 4),)],
    )

    own_session.conf.set(END_SETTING, "2018-06-02")
    with pytest.raises(ValueError, match="Sunday"):
        jobs.top_categories(own_session, sample_dir)


def test_forecast_outperforms_naive_baseline(spark, larger_dir):
    metrics = (
        jobs.forecast_accuracy(spark, larger_dir)
        .where("training_weeks >= 52")
        .toArrow()
        .to_pydict()
    )
    error, naive_error, coverage = (
        np.average(metrics[metric], weights=metrics["tested_weeks"])
        for metric in (
            "mean_absolute_error",
            "naive_absolute_error",
            "interval_coverage",
        )
    )
    assert (
        sum(metrics["tested_weeks"]) >= 100 and error < naive_error and coverage >= 0.6
    )


def test_top_category_models_are_trained_stored_and_published(
    own_session, warehouse, sample_dir
):
    outlook_df = jobs.sales_actuals_and_forecast(
        own_session, sample_dir, warehouse.root.path
    )

    columns = "product_category, min(week_start), max(week_start), count(*) FILTER (NOT is_filled)"
    training_windows = fetch_reference_rows(
        "forecast_training_series", sample_dir, columns, "GROUP BY ALL"
    )
    assert len(training_windows) == 10
    models_df = warehouse.read(categories.MODEL_TABLE)
    assert_rows(
        models_df,
        "product_category, first_week, last_week, observed_weeks",
        training_windows,
    )

    predictions = own_session.table(categories.FORECAST_VIEW).collect()
    weeks = [
        (category, last + timedelta(weeks=n))
        for category, _, last, _ in training_windows
        for n in (1, 2, 3, 4)
    ]
    assert_same_rows([row[:2] for row in predictions], weeks)
    assert_valid_intervals(predictions)

    actuals = fetch_reference_rows(
        WEEKLY_MART, sample_dir, "product_category, week_start, total_sales::DOUBLE"
    )
    expected = [(*row, None, None, "actual") for row in actuals] + [
        (*row, "forecast") for row in predictions
    ]
    assert_same_rows(outlook_df.collect(), expected)
    ((top_category,),) = fetch_reference_rows(
        "top_categories", sample_dir, "product_category", "WHERE sales_rank = 1"
    )
    dashboard_df = dash_sales_outlook(own_session, sample_dir)
    assert_same_rows(
        dashboard_df.collect(), [row for row in expected if row[0] == top_category]
    )


def test_training_returns_arima_orders_and_coefficients_for_top_categories(
    spark, sample_dir
):
    models_df = jobs.forecast_train(spark, sample_dir)
    assert_rows(
        models_df,
        "product_category",
        fetch_reference_rows("top_categories", sample_dir, "product_category"),
    )
    for model in models_df.collect():
        assert (len(model.ar_coefficients), len(model.ma_coefficients)) == (
            model.ar_order,
            model.ma_order,
        )
        assert model.difference_order in (0, 1, 2) and model.error_variance > 0


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_merchant_with_sales_has_four_week_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.forecast_merchant_sales(spark, data_dir).collect()
    history_stats = fetch_reference_rows(
        "merchant_weeks", data_dir, "merchant_id, count(*), sum(sales)", "GROUP BY ALL"
    )
    weeks = [date(2018, 8, 20) + timedelta(weeks=n) for n in range(4)]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (merchant_id, week, *stats)
            for merchant_id, *stats in history_stats
            for week in weeks
        ],
    )
    assert_valid_intervals(row[:2] + row[4:] for row in rows)


@pytest.fixture(scope="module")
def planted(spark):
    """Decompose three years of noise around 1,000: a control series and variants with one injected effect each."""
    noise = 1000 + 10 * simulate_arima(1, 156)[0]
    weeks = np.arange(156)
    thursdays = [TRAINING_START + timedelta(weeks=int(week), days=3) for week in weeks]
    mart_df = weekly(
        spark,
        plain=noise,
        growing=noise + 5 * weeks,
        spike=noise + 500 * (weeks == 40),
        shift=noise + 300 * (weeks >= 70),
        payday=noise + [40 * (day.day <= 7) for day in thursdays],
        big_payday=noise + [400 * (day.day <= 7) for day in thursdays],
        seasons=noise + 100 * np.sin(2 * np.pi * weeks / 52.18),
    )
    components_df = adjustment.decompose_series(
        categories.build_category_series(mart_df), "product_category", "total_sales"
    )
    return spark.createDataFrame(components_df.orderBy("week_start").toArrow())


def test_decomposition_detects_only_injected_effects(planted):
    components = planted.toPandas().sort_values("week_start")
    effects = ["spike_effect", "level_effect", "yearly_effect", "monthly_effect"]
    assert components[[*effects, "adjusted_sales"]].sum(
        axis=1
    ).tolist() == pytest.approx(components.total_sales.tolist())
    series = {
        name: rows.reset_index()
        for name, rows in components.groupby("product_category")
    }

    assert not series["plain"][effects].any(axis=None) and not series["growing"][
        effects
    ].any(axis=None)
    assert np.flatnonzero(series["spike"].spike_effect).tolist() == [40]
    assert series["spike"].spike_effect[40] == pytest.approx(500, abs=30)
    assert np.flatnonzero(series["shift"].is_level_shift).tolist() == [70]
    assert series["shift"].level_effect[[69, 70]].tolist() == pytest.approx(
        [-300, 0], abs=30
    )
    assert np.ptp(series["payday"].monthly_effect) == pytest.approx(40, abs=10)
    assert np.ptp(series["big_payday"].monthly_effect) == pytest.approx(400, abs=60)
    assert np.ptp(series["seasons"].yearly_effect) == pytest.approx(200, abs=40)
    assert not series["seasons"].is_level_shift.any()


def test_anomaly_false_positive_rate_is_low_on_white_noise(spark):
    mart_df = weekly(
        spark,
        **{
            str(n): 1000 + 10 * noise
            for n, noise in enumerate(simulate_arima(200, 85, seed=9))
        },
    )
    components_df = adjustment.decompose_series(
        categories.build_category_series(mart_df), "product_category", "total_sales"
    )
    flagged_df = (
        components_df.where("spike_effect != 0 OR is_level_shift")
        .select("product_category")
        .distinct()
    )
    assert flagged_df.count() <= 10


def test_spike_does_not_widen_adjusted_forecast_interval(planted):
    models_df = adjustment.fit_adjusted_models(planted, "product_category")
    rows = adjustment.forecast_adjusted(models_df, "product_category").collect()
    assert_valid_intervals(rows)
    last_forecasts = {row.product_category: row for row in sorted(rows)}
    assert last_forecasts["spike"][2:] == pytest.approx(
        last_forecasts["plain"][2:], abs=3
    )
    assert last_forecasts["shift"].forecast_value == pytest.approx(1300, abs=20)


def test_market_wide_spike_is_detected_in_most_top_categories(spark, larger_dir):
    components = jobs.forecast_series_adjustment(spark, larger_dir).toPandas()
    top = components[
        components.product_category.isin(
            components.groupby("product_category").total_sales.sum().nlargest(10).index
        )
    ]
    assert (top[top.week_start == date(2017, 11, 20)].spike_effect > 0).sum() >= 9
    assert (top.spike_effect != 0).mean() < 0.03
    assert (
        not components[components.is_filled].spike_effect.any()
        and not components[components.is_filled].is_level_shift.any()
    )
    assert (components[components.total_sales >= 0].adjusted_sales >= 0).all()
    assert components.yearly_effect.isna().all() and top.monthly_effect.notna().all()


def compute_holdout_metrics(forecast_df, actuals_df, join_keys):
    """Return the total absolute error and the prediction interval coverage."""
    joined_df = forecast_df.join(actuals_df, [*join_keys, "week_start"]).where(
        "NOT is_filled"
    )
    error_expr = "sum(abs(forecast_value - total_sales))"
    coverage_expr = "avg(int(total_sales BETWEEN lower_bound AND upper_bound))"
    return joined_df.selectExpr(error_expr, coverage_expr).first()


def test_adjusted_forecast_is_comparable_to_baseline_on_holdout_weeks(
    spark, warehouse, larger_dir
):
    mart_df = warehouse.replace(
        WEEKLY_MART, open_tables(spark, larger_dir)[WEEKLY_MART]
    )
    train_df = mart_df.where("week_start < '2018-07-23'")
    actuals_df = categories.build_category_series(mart_df)
    baseline_df = forecast(
        fit_models(
            aggregate_histories(
                categories.build_category_series(train_df),
                "product_category",
                "total_sales",
            )
        )
    )
    baseline_error, _ = compute_holdout_metrics(
        baseline_df, actuals_df, ["product_category"]
    )
    error, coverage = compute_holdout_metrics(
        categories.train_adjusted(train_df, warehouse), actuals_df, ["product_category"]
    )
    print("SCORES", error / baseline_error, coverage, _)
    assert error < 1.05 * baseline_error and coverage > 0.75
    assert (
        warehouse.read(categories.ADJUSTED_MODEL_TABLE).count() * 4
        == baseline_df.count()
    )


def test_holiday_and_seasonal_forecast_outperforms_baseline_before_holiday(
    spark, warehouse, sample_dir
):
    tables = open_tables(spark, sample_dir)
    train_df = tables["sales_history"].where("week_start < '2017-11-06'")
    actuals_df = markets.build_market_series(tables["sales_history"]).select(
        "series.*", "*"
    )
    join_keys = ["market_id", "product_category"]
    baseline_df = forecast(
        fit_models(
            aggregate_histories(
                markets.build_market_series(train_df), "series", "total_sales"
            )
        )
    )
    baseline_error, _ = compute_holdout_metrics(baseline_df, actuals_df, ["series"])
    error, coverage = compute_holdout_metrics(
        markets.train_and_forecast(train_df, tables["holidays"], warehouse),
        actuals_df,
        join_keys,
    )
    print("SCORES", error / baseline_error, coverage, _)
    assert error < 0.8 * baseline_error and coverage > 0.75
