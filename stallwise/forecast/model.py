"""Fit one ARIMA model per series and generate forecasts from the fitted models.

Each model is stored as a row, so a table can hold any number of them. Only fitting needs Python workers;
forecasting is plain Spark SQL over that table and can therefore be published as a view.
"""

from statistics import NormalDist

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.forecast import arima

HORIZON_WEEKS = 4
CONFIDENCE = 0.9
FORECAST_COLUMNS = ("forecast_value", "lower_bound", "upper_bound")

# Pickle the fitting code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(arima)


def fit_models(histories: DataFrame) -> DataFrame:
    """Replace each row's ``history``, a weekly series without gaps, with the columns of its fitted model.

    The differenced series equals ``intercept``, plus its lagged values weighted by ``ar_coefficients``,
    plus the lagged errors weighted by ``ma_coefficients``, plus an error with variance ``error_variance``.
    To allow forecasting without the history, ``level_weights`` holds the AR coefficients of the undifferenced
    series, and ``recent_values`` and ``recent_errors`` hold its tail. All arrays are ordered most recent week first.
    """
    fit_udf = F.arrow_udf(arima.fit_batch, arima.MODEL_SCHEMA)
    return (
        histories.withColumn("model", fit_udf("history"))
        .select("*", "model.*")
        .drop("history", "model")
    )


def forecast(
    models: DataFrame,
    weeks: int | Column = HORIZON_WEEKS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return one forecast row per model for each of the ``weeks`` after its ``last_week``.

    Adds ``week_start``, the point forecast ``forecast_value``, and the central prediction interval from
    ``lower_bound`` to ``upper_bound``.
    """
    query = forecast_sql("{models}", "weeks", confidence)
    return models.sparkSession.sql(
        query, models=models.withColumn("weeks", F.lit(weeks))
    ).drop("weeks")


def forecast_sql(
    models: str, weeks: int | str = HORIZON_WEEKS, confidence: float = CONFIDENCE
) -> str:
    """Build the :func:`forecast` query for a table or view of models. ``weeks`` may name one of its columns."""
    variance_factor = "aggregate(slice(error_echo, -step, step), 0D, (total, echo) -> total + echo * echo)"
    return f"""
        SELECT * EXCEPT (horizon, path, error_echo, step),
               date_add(last_week, 7 * step) AS week_start,
               {_prediction_interval_sql("path[horizon - step]", variance_factor, confidence)}
        FROM (SELECT *, explode(sequence(1, horizon)) AS step FROM ({_projection_sql(models, weeks)}))"""


def forecast_total(
    models: DataFrame, weeks: int = HORIZON_WEEKS, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add the ``FORECAST_COLUMNS`` for each model's total over the next ``weeks``.

    The bounds are not the sum of the weekly bounds: errors partly cancel and partly propagate to later weeks.
    """
    cumulative_response = "aggregate(slice(error_echo, -reach, reach), 0D, (effect, echo) -> effect + echo)"
    variance_factor = f"aggregate(sequence(1, horizon), 0D, (total, reach) -> total + pow({cumulative_response}, 2))"
    total = "aggregate(slice(path, 1, horizon), 0D, (total, week) -> total + week)"
    columns = f"* EXCEPT (horizon, path, error_echo), {_prediction_interval_sql(total, variance_factor, confidence)}"
    return models.sparkSession.sql(
        f"SELECT {columns} FROM ({_projection_sql('{models}', weeks)})", models=models
    )


def _projection_sql(models: str, weeks: int | str) -> str:
    """Build a query that adds ``horizon`` and two arrays, ordered farthest week first, to each model.

    ``path`` extends the series with all future errors set to 0. ``error_echo`` is the impulse response to
    a unit error, so its sum of squares is the forecast variance as a multiple of ``error_variance``.
    """
    ma_term = _dot_product_sql("recent_errors", "ma_coefficients", skip="ahead - 1")
    return f"""
        SELECT *,
               {_extend("recent_values", f"intercept + {ma_term}")} AS path,
               {_extend("array(1D)", "coalesce(get(ma_coefficients, ahead - 1), 0D)")} AS error_echo
        FROM (SELECT *, {weeks} AS horizon FROM {models})"""


def _prediction_interval_sql(
    value: str, variance_factor: str, confidence: float
) -> str:
    """Build SQL for the ``FORECAST_COLUMNS`` of a value with variance ``variance_factor * error_variance``."""
    margin = f"{NormalDist().inv_cdf((1 + confidence) / 2)}D * sqrt(error_variance * {variance_factor})"
    bounds = f"forecast_value - {margin} AS lower_bound, forecast_value + {margin} AS upper_bound"
    return f"{value} AS forecast_value, {bounds}"


def _extend(initial_values: str, impulse: str) -> str:
    """Build SQL that extends a series, ordered latest week first, by ``horizon`` weeks using the AR recursion."""
    next_value = f"{impulse} + {_dot_product_sql('level_weights', 'past')}"
    return f"aggregate(sequence(1, horizon), {initial_values}, (past, ahead) -> concat(array({next_value}), past))"


def _dot_product_sql(values: str, weights: str, skip: str = "0") -> str:
    """Build SQL for the dot product of two arrays, ignoring the first ``skip`` weights."""
    terms = f"transform({values}, (term, place) -> term * coalesce(get({weights}, place + {skip}), 0D))"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"
