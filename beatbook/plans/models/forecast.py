"""Forecast weekly crimes per area as a level with multiplicative annual seasonality.

The level is the mean of the last 52 weeks, which averages out seasonality. Seasonality is modelled
by the first two Fourier harmonics of the area's complete years of history, weighted towards recent
years. The terms are orthogonal over complete years, so each coefficient is a weighted mean and the
fit is a single aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.times import to_week_index, week_start
from beatbook.operators.grouping import aggregate
from beatbook.plans.events import read_crime_events
from beatbook.sources.scratch import materialize, create_scratch_folder
from beatbook.sources.tables import Table

HOLDOUT_START = date(2024, 7, 1)

_WEEKS_PER_YEAR = 365.2425 / 7
_ANNUAL_WEIGHT_DECAY = 0.85
_FOURIER_TERMS = [
    f"{trig_func}({harmonic} * 2 * pi() * week / {_WEEKS_PER_YEAR}D)"
    for harmonic in (1, 2)
    for trig_func in ("sin", "cos")
]


def forecast_weeks(
    crimes: DataFrame, start: date = HOLDOUT_START, horizon: int = 26
) -> DataFrame:
    """Forecast `horizon` weeks from `start`, a Monday, training only on earlier crime events.

    Each area seen before `start` gets one row per week. For comparison, each row includes the
    `actual` count and `year_before`, the count 52 weeks earlier.
    """
    if start.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {start} is not one")
    first_week = to_week_index(f"DATE '{start}'")
    counts = materialize(
        aggregate(
            crimes.filter("area_name IS NOT NULL AND event_date IS NOT NULL"),
            ["area_name", f"{to_week_index('event_date')} AS week"],
            "count(*) AS crimes",
        )
    )
    seasonality = " + ".join(
        f"amplitudes[{i}] * {term}" for i, term in enumerate(_FOURIER_TERMS)
    )
    join_keys = ["area_name", "week"]
    return (
        _fit_seasonal_model(counts.filter(f"week < {first_week}"), first_week)
        .selectExpr(
            "*",
            f"explode(sequence({first_week}, {first_week} + {horizon - 1})) AS week",
        )
        .join(counts.withColumnRenamed("crimes", "actual"), join_keys, "left")
        .join(
            counts.selectExpr("area_name", "week + 52 AS week", "crimes AS past"),
            join_keys,
            "left",
        )
        .selectExpr(
            "area_name",
            f"{week_start('week')} AS week_start",
            "coalesce(actual, 0) AS actual",
            "coalesce(past, 0) AS year_before",
            f"greatest(level * (1 + {seasonality}), 0D) AS forecast",
        )
    )


def _fit_seasonal_model(history: DataFrame, first_week: str) -> DataFrame:
    """Fit each area's `level` and `amplitudes`; under a year of history gives zero seasonality."""
    history_with_age = history.selectExpr(
        "*", f"{first_week} - week AS age"
    ).selectExpr("*", "max(age) OVER (PARTITION BY area_name) AS span")
    weight = (
        f"if(age <= span div 52 * 52, pow({_ANNUAL_WEIGHT_DECAY}, (age - 1) div 52), 0)"
    )
    # The constant in the denominator shrinks amplitudes towards zero for areas with few crimes.
    amplitudes = (
        f"2 * sum(weighted * {term}) / (sum(weighted) + 100)" for term in _FOURIER_TERMS
    )
    return aggregate(
        history_with_age.selectExpr("*", f"crimes * {weight} AS weighted"),
        ["area_name"],
        "sum(if(age <= 52, crimes, 0)) / least(max(span), 52) AS level",
        f"array({', '.join(amplitudes)}) AS amplitudes",
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of a seasonal naive baseline (the previous year)."""
    return forecasts.selectExpr(
        "sum(actual) AS crimes",
        "sqrt(avg(pow(forecast - actual, 2))) AS forecast_error",
        "sqrt(avg(pow(year_before - actual, 2))) AS year_before_error",
    )


def write_forecast(
    crimes: DataFrame, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Overwrite the `forecast` and `errors` tables in `folder` and return the forecast."""
    spark = crimes.sparkSession
    forecasts = Table(spark, f"{folder}/forecast").replace(
        forecast_weeks(crimes, start)
    )
    Table(spark, f"{folder}/errors").replace(evaluate_forecast(forecasts))
    return forecasts


def area_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's forecast and actual weekly crimes for the held-out second half of 2024."""
    return write_forecast(
        read_crime_events(spark, data_dir), create_scratch_folder(spark, "forecast")
    )
