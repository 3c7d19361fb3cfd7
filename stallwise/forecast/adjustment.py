"""Remove holiday effects, spikes, level shifts and seasonality from weekly sales before model fitting.

Most steps are window functions partitioned by series, so a partition has only one row per week. Holiday, level shift
and seasonal effects are multiplicative, so they scale with sales and never make them negative.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallwise.forecast.model import CONFIDENCE, FORECAST_COLUMNS, fit_models, forecast
from stallwise.functions.dates import week_start, weeks_between
from stallwise.functions.literals import nested_literal
from stallwise.operators.series import aggregate_histories
from stallwise.sources.scratch import materialise

# Detection threshold for spikes and level shifts, in standard errors.
THRESHOLD = 4.0
# Window half-widths, in weeks, for estimating the noise, the local baseline, and the levels around a shift.
NOISE_REACH, SPIKE_REACH, SHIFT_REACH = 13, 3, 6
# A holiday with fewer occurrences cannot be distinguished from a spike.
MIN_HOLIDAY_OCCURRENCES = 2
# Converts the median absolute week-over-week difference to a standard deviation, assuming Gaussian noise.
_MEDIAN_DIFF_TO_STDDEV = 1.0483
_Z_SCORE = NormalDist().inv_cdf((1 + CONFIDENCE) / 2)
_MIN_FACTOR = 0.1
_CALENDAR_COLUMNS = ("string(week_start) AS week_start", "holiday_name", "common")
_CALENDAR_TYPE = "array<struct<week_start: date, holiday_name: string, common: double>>"


class Season(NamedTuple):
    """Configuration for a seasonal component.

    ``place`` is a SQL expression for a week's position in the cycle, ``reach`` is half the period in weeks, and
    ``least_weeks`` is the minimum history required. A slowly varying component is smoothed over ``blur`` weeks on
    either side, since each position has only a few observations.
    """

    place: str
    reach: int
    least_weeks: int
    blur: int = 0


# A week belongs to the year and month of its Thursday.
SEASONS = {
    "monthly": Season("least((day(date_add(week_start, 3)) - 1) DIV 7, 3)", 2, 26),
    "yearly": Season("least(weekofyear(week_start), 52)", 26, 104, blur=2),
}
EFFECT_COLUMNS = (
    "holiday_effect",
    "spike_effect",
    "level_effect",
    "monthly_effect",
    "yearly_effect",
)


def estimate_holiday_factors(
    series: DataFrame, key: str, value_col: str, holidays: DataFrame
) -> DataFrame:
    """Estimate each series' ``holiday_factor`` for every past or future holiday week in the calendar.

    A holiday's factor is its median lift over nearby non-holiday weeks. Holidays in the same week split the lift.
    A series with too few occurrences of a holiday falls back to the median across series that have enough.
    """
    calendar = holidays.select(
        week_start("holiday_date").alias("week_start"), "holiday_name"
    ).distinct()
    calendar = materialise(
        calendar.withColumn(
            "sharing", F.count("*").over(Window.partitionBy("week_start"))
        )
    )
    flagged = series.join(
        calendar.select("week_start", "sharing").distinct(), "week_start", "left"
    )
    baseline = F.avg(F.when(F.isnull("sharing"), F.col(value_col))).over(
        _centred_window(key, SPIKE_REACH)
    )
    lifts = flagged.withColumn(
        "lift", F.log(F.try_divide(value_col, baseline)) / F.col("sharing")
    ).filter("NOT is_filled")
    grouped_lifts = lifts.join(calendar, "week_start").groupBy(key, "holiday_name")
    series_lifts = grouped_lifts.agg(
        F.median("lift").alias("lift"), F.count("lift").alias("times")
    ).filter(f"times >= {MIN_HOLIDAY_OCCURRENCES}")
    series_lifts = materialise(series_lifts)
    fallback_lifts = series_lifts.groupBy("holiday_name").agg(
        F.percentile_approx("lift", 0.5).alias("common")
    )
    # The calendar has only a few rows per year, so it is safe to collect and inline for every series.
    calendar_rows = [
        row.asDict()
        for row in calendar.join(fallback_lifts, "holiday_name")
        .selectExpr(*_CALENDAR_COLUMNS)
        .collect()
    ]
    series_calendar = (
        series.select(key)
        .distinct()
        .select(key, F.inline(nested_literal(calendar_rows, _CALENDAR_TYPE)))
    )
    factor = F.expr("exp(sum(coalesce(lift, common))) AS holiday_factor")
    return (
        series_calendar.join(series_lifts, [key, "holiday_name"], "left")
        .groupBy(key, "week_start")
        .agg(factor)
    )


def decompose_series(
    series: DataFrame,
    key: str,
    value_col: str,
    market_cols: Sequence[str] = (),
    holiday_factors: DataFrame | None = None,
) -> DataFrame:
    """Decompose each gap-free series so that ``value_col`` is the sum of ``EFFECT_COLUMNS`` and ``adjusted_sales``.

    - ``holiday_effect`` is derived from ``holiday_factors``, the output of :func:`estimate_holiday_factors`.
    - ``spike_effect`` is a single week's deviation from its neighbours, if it is an outlier within its series or
      across all series with the same ``market_cols`` values.
    - ``level_effect`` is a week's offset from the current level, caused by the level shifts that start in the weeks
      flagged ``is_level_shift``.
    - ``monthly_effect`` and ``yearly_effect`` are the seasonal deviations for the week's position in the month and
      year, or 0 if the series has no significant seasonality.

    An effect is null if it cannot be estimated because the history is too short or there is no holiday calendar.
    Interpolated weeks (``is_filled``) are never flagged as spikes or level shifts.
    """
    components = series.withColumn("adjusted_sales", F.col(value_col))
    components = _remove_multiplicative_effect(
        _with_holiday_factors(components, key, holiday_factors),
        "holiday",
        F.col("holiday_factor"),
    )
    # Remove effects from the shortest timescale to the longest, so that longer ones do not absorb shorter ones.
    components = _remove_spikes(_with_noise(components, key), key, market_cols)
    components = _remove_seasonality(components, key, "monthly")
    components = _remove_level_shifts(components, key)
    components = _remove_seasonality(components, key, "yearly")
    factor_cols = [f"{name}_factor" for name in ("shift", *SEASONS)]
    return components.select(
        *series.columns,
        "is_level_shift",
        *EFFECT_COLUMNS,
        *factor_cols,
        "adjusted_sales",
    )


def fit_adjusted_models(components: DataFrame, key: str) -> DataFrame:
    """Fit a model to each adjusted series from :func:`decompose_series`, with maps of seasonal factors by position."""
    seasonal_factors = (
        F.expr(
            f"map_from_entries(collect_set(({season.place}, {name}_factor))) AS {name}_factors"
        )
        for name, season in SEASONS.items()
    )
    shift_variance = F.avg(F.pow(F.log("shift_factor"), 2)).alias("shift_variance")
    return fit_models(
        aggregate_histories(
            components, key, "adjusted_sales", shift_variance, *seasonal_factors
        )
    )


def forecast_adjusted(
    models: DataFrame, key: str, holiday_factors: DataFrame | None = None
) -> DataFrame:
    """Forecast with the models from :func:`fit_adjusted_models`, then reapply the seasonal and holiday factors.

    Prediction intervals account for level shifts at their historical frequency. Each interval scales with its week's
    factors, but is never narrower than the previous week's.
    """
    factor_exprs = [
        "holiday_factor",
        *(f"{name}_factors[{season.place}]" for name, season in SEASONS.items()),
    ]
    factor = F.expr(" * ".join(f"coalesce({expr}, 1D)" for expr in factor_exprs))
    prediction = F.col("forecast_value") * factor
    shift_margin = (
        _Z_SCORE
        * prediction
        * F.sqrt(F.col("shift_variance") * weeks_between("last_week", "week_start"))
    )
    margin = F.max(
        F.hypot(F.expr("upper_bound - forecast_value") * factor, shift_margin)
    ).over(_series_window(key))
    forecasts = _with_holiday_factors(forecast(models), key, holiday_factors)
    columns = dict(
        zip(FORECAST_COLUMNS, (prediction, prediction - margin, prediction + margin))
    )
    return forecasts.withColumns(columns).select(key, "week_start", *FORECAST_COLUMNS)


def _with_holiday_factors(
    df: DataFrame, key: str, holiday_factors: DataFrame | None
) -> DataFrame:
    if holiday_factors is None:
        return df.withColumn("holiday_factor", F.lit(None).cast("double"))
    return df.join(holiday_factors, [key, "week_start"], "left").fillna(
        {"holiday_factor": 1.0}
    )


def _with_noise(df: DataFrame, key: str) -> DataFrame:
    """Add ``noise``, a robust estimate of the local standard deviation.

    It is floored at the series-wide estimate, because low-variance periods often occur by chance.
    """
    abs_diff = F.abs(
        F.col("adjusted_sales") - F.lag("adjusted_sales").over(_series_window(key))
    )
    median_diff = F.greatest(
        _rolling_median("change", key, NOISE_REACH),
        F.median("change").over(Window.partitionBy(key)),
    )
    rounding_tolerance = 1e-9 * F.abs("adjusted_sales")
    return df.withColumn("change", abs_diff).withColumn(
        "noise", median_diff * _MEDIAN_DIFF_TO_STDDEV + rounding_tolerance
    )


def _remove_spikes(df: DataFrame, key: str, market_cols: Sequence[str]) -> DataFrame:
    """Apply a Hampel filter, replacing outliers with the rolling median.

    Spikes masked by noise in individual series are detected from the market-wide median score. Deviations that
    recur at the same position every month are seasonal, and are left for the seasonality step.
    """
    monthly_season = SEASONS["monthly"]
    seasonal_excess = F.median("excess").over(
        Window.partitionBy(key, F.expr(monthly_season.place))
    )
    has_min_history = (
        F.count("*").over(Window.partitionBy(key)) >= monthly_season.least_weeks
    )
    df = df.withColumn(
        "excess",
        F.col("adjusted_sales") - _rolling_median("adjusted_sales", key, SPIKE_REACH),
    )
    df = df.withColumn(
        "excess",
        F.col("excess") - F.when(has_min_history, seasonal_excess).otherwise(0.0),
    )
    # Include the sampling error of the median: for n values, its variance is pi / 2n times that of a single value.
    std_error = f"noise * sqrt(1 + pi() / (4 * {SPIKE_REACH}))"
    df = materialise(
        df.withColumn(
            "evidence", F.expr(f"IF(is_filled, NULL, try_divide(excess, {std_error}))")
        )
    )
    pooled_scores = materialise(_pool_spike_scores(df, market_cols))
    is_spike = f"NOT is_filled AND (abs(excess) > {THRESHOLD} * {std_error} OR pooled * sign(excess) > {THRESHOLD})"
    spike_effect = F.expr(f"IF({is_spike}, least(excess, abs(adjusted_sales)), 0D)")
    df = df.join(pooled_scores, [*market_cols, "week_start"]).withColumn(
        "spike_effect", spike_effect
    )
    return df.withColumn("adjusted_sales", F.expr("adjusted_sales - spike_effect"))


def _pool_spike_scores(df: DataFrame, market_cols: Sequence[str]) -> DataFrame:
    """Standardise the median ``evidence`` per market and week. Correlated series reduce the effective sample size."""
    weekly_stats = df.groupBy(*market_cols, "week_start").agg(
        F.percentile_approx("evidence", 0.5).alias("typical"),
        F.avg(F.abs("evidence")).alias("spread"),
        F.sqrt(2 * F.count("evidence") / F.pi()).alias("gain"),
    )
    market_window = Window.partitionBy(*market_cols)
    empirical_gain = F.try_divide(
        F.avg("spread").over(market_window), F.avg(F.abs("typical")).over(market_window)
    )
    return weekly_stats.select(
        *market_cols,
        "week_start",
        (F.col("typical") * F.least("gain", empirical_gain)).alias("pooled"),
    )


def _remove_level_shifts(df: DataFrame, key: str) -> DataFrame:
    """Detect and remove level shifts: weeks where the leading and trailing means differ most, net of typical growth.

    At least half of the jump must remain after accounting for the slopes on both sides; a gradual
    change is trend or seasonality.
    """
    trailing_window = _series_window(key).rowsBetween(-SHIFT_REACH, -1)
    leading_window = _series_window(key).rowsBetween(0, SHIFT_REACH - 1)
    has_full_windows = (
        F.count("*").over(trailing_window) + F.count("*").over(leading_window)
        == 2 * SHIFT_REACH
    )
    level = F.avg("adjusted_sales").over(leading_window)
    level_change = F.when(
        has_full_windows & ~F.col("is_filled"),
        level - F.avg("adjusted_sales").over(trailing_window),
    )
    jump = F.col("rise") - F.median("rise").over(Window.partitionBy(key))
    max_jump_week = F.max(F.struct(F.abs("jump"), "week_start")).over(
        _centred_window(key, SHIFT_REACH)
    )["week_start"]
    is_significant = F.expr(
        f"abs(jump) > {THRESHOLD} * noise * sqrt(2 / {SHIFT_REACH}) AND level > greatest(jump, 0D)"
    )
    slope = F.expr("regr_slope(adjusted_sales, unix_date(week_start) / 7)")
    trend_change = (
        SHIFT_REACH * (slope.over(trailing_window) + slope.over(leading_window)) / 2
    )
    is_abrupt = F.try_divide(F.col("rise") - trend_change, "jump") >= 0.5
    is_shift = is_significant & is_abrupt & (max_jump_week == F.col("week_start"))
    df = df.withColumns({"level": level, "rise": level_change}).withColumn("jump", jump)
    df = df.withColumn("is_level_shift", is_shift.eqNullSafe(True))
    df = df.withColumn(
        "shift_factor", F.expr("IF(is_level_shift, level / (level - jump), 1D)")
    )
    later_weeks_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("week_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _remove_multiplicative_effect(
        df,
        "level",
        F.exp(-F.zeroifnull(F.sum(F.log("shift_factor")).over(later_weeks_window))),
    )


def _remove_seasonality(df: DataFrame, key: str, season_name: str) -> DataFrame:
    """Remove a seasonal component, estimated as the mean detrended value at each position in the cycle.

    Factors are shrunk towards 1 by the share that an analysis of variance attributes to noise.
    """
    season = SEASONS[season_name]
    series_window = Window.partitionBy(key)
    position_window = Window.partitionBy(key, "place")
    df = (
        _with_trend(df, key, season.reach)
        .withColumn("place", F.expr(season.place))
        .withColumn("excess", F.expr("IF(trend > 0, adjusted_sales / trend - 1, 0D)"))
        .withColumn("excess", F.col("excess") - F.avg("excess").over(series_window))
        .withColumn("blurred", F.avg("excess").over(_centred_window(key, season.blur)))
        .withColumns(
            {
                "usual": F.avg("blurred").over(position_window),
                "alike": F.count("*").over(position_window) * (2 * season.blur + 1),
            }
        )
        .withColumns(
            {
                "weeks": F.count("*").over(series_window),
                "places": F.expr("sum(1 / alike)").over(series_window),
                "explained": F.expr("sum(usual * usual)").over(series_window),
                "unexplained": F.expr("sum(pow(excess - usual, 2))").over(
                    series_window
                ),
            }
        )
    )
    inverse_f_stat = F.expr(
        "try_divide(unexplained * (places - 1), explained * (weeks - places))"
    )
    factor = F.when(
        inverse_f_stat < 1 / THRESHOLD, 1 + F.col("usual") * (1 - inverse_f_stat)
    ).otherwise(1.0)
    has_min_history = F.col("weeks") >= season.least_weeks
    return _remove_multiplicative_effect(
        df, season_name, F.when(has_min_history, F.greatest(factor, F.lit(_MIN_FACTOR)))
    )


def _with_trend(df: DataFrame, key: str, half_width: int) -> DataFrame:
    """Add ``trend``, a centred moving average over one period, extrapolated at both ends using the series' slope."""
    slope = F.expr("regr_slope(adjusted_sales, unix_date(week_start))").over(
        Window.partitionBy(key)
    )
    has_full_window = (
        F.count("*").over(_centred_window(key, half_width)) == 2 * half_width + 1
    )
    df = df.withColumn("line", slope * F.unix_date("week_start"))
    df = df.withColumn(
        "offset",
        F.when(
            has_full_window,
            F.expr("avg(adjusted_sales - line)").over(_centred_window(key, half_width)),
        ),
    )
    unbounded_window = _series_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearest_offset = F.coalesce(
        F.last("offset", True).over(_series_window(key)),
        F.first("offset", True).over(unbounded_window),
    )
    return df.withColumn("trend", F.col("line") + nearest_offset)


def _remove_multiplicative_effect(
    df: DataFrame, effect_name: str, factor: Column
) -> DataFrame:
    """Divide ``adjusted_sales`` by ``factor`` where it is not null, and record the difference as the effect."""
    adjusted = F.col("adjusted_sales") / F.col(f"{effect_name}_factor")
    return df.withColumn(f"{effect_name}_factor", factor).withColumns(
        {
            f"{effect_name}_effect": F.col("adjusted_sales") - adjusted,
            "adjusted_sales": F.coalesce(adjusted, "adjusted_sales"),
        }
    )


def _rolling_median(column: str, key: str, half_width: int) -> Column:
    # Spark's median does not support window frames. On so few values, percentile_approx gives the exact lower median.
    return F.percentile_approx(column, 0.5).over(_centred_window(key, half_width))


def _centred_window(key: str, half_width: int) -> WindowSpec:
    return _series_window(key).rowsBetween(-half_width, half_width)


def _series_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("week_start")
