"""Forecast visit volume per hospital for staff planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import start_of_next_day
from patientflow.functions.numbers import null_to_zero
from patientflow.operators.joins import filter_not_null, lookup, left_join_all
from patientflow.rules import DEFAULT_TODAY
from patientflow.sources.schemas import APPOINTMENTS
from patientflow.sources.tables import Source, read_table
from patientflow.visits.history import get_dated_visits
from patientflow.workspace import materialize

DAYS_PER_WEEK = 7
# Weekly exponential decay factors. A hospital's level changes faster than its weekday seasonality.
LEVEL_DECAY, PATTERN_DECAY = 0.8, 0.98
# Prior weight, in visits, for smoothing a hospital's weekday seasonality towards that of all hospitals.
PRIOR_VISITS = 200


def visit_volume_forecast(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY, weeks: int = 4
) -> DataFrame:
    """Forecast each hospital's daily visits for the ``weeks`` weeks ending ``today``, using only earlier visits.

    The forecast is the hospital's weekly level times the weekday's share. The result includes the actual count and
    a seasonal naive baseline that repeats the last known week. To forecast future dates, pass a future ``today``.
    """
    forecast_start = today - timedelta(days=weeks * DAYS_PER_WEEK - 1)
    daily_visits = materialize(
        filter_not_null(
            get_dated_visits(read_table(spark, source, APPOINTMENTS)), "hosp_name"
        )
        .filter(F.col("appointment_date") < start_of_next_day(today))
        .groupBy(
            "hosp_name", F.datediff("opd_date", F.lit(forecast_start)).alias("day_no")
        )
        .agg(F.count("*").alias("visits"))
    )
    day_offsets = F.sequence(
        "weekday", F.lit(weeks * DAYS_PER_WEEK - 1), F.lit(DAYS_PER_WEEK)
    )
    forecasts = _forecast_by_weekday(
        daily_visits.filter(F.col("day_no") < 0)
    ).withColumn("day_no", F.explode(day_offsets))
    return left_join_all(forecasts, daily_visits, on=["hosp_name", "day_no"]).select(
        "hosp_name",
        F.date_add(F.lit(forecast_start), F.col("day_no")).alias("visit_day"),
        null_to_zero("visits").alias("actual"),
        "baseline",
        "forecast",
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Return one forecast per hospital and weekday.

    A hospital's level is normalized over the days since its first visit, however short that history is.
    """
    weeks_ago = F.ceil(-F.col("day_no") / DAYS_PER_WEEK)
    visits = F.col("visits")
    weekday_totals = history.groupBy(
        "hosp_name", F.pmod("day_no", F.lit(DAYS_PER_WEEK)).alias("weekday")
    ).agg(
        F.sum(F.when(weeks_ago == 1, visits)).alias("baseline"),
        _decimal_sum(visits * LEVEL_DECAY ** (weeks_ago - 1)).alias("weighted"),
        _decimal_sum(visits * PATTERN_DECAY ** (weeks_ago - 1)).alias("own"),
    )
    pooled_totals = weekday_totals.groupBy("weekday").agg(F.sum("own").alias("pooled"))
    hospitals = history.groupBy("hosp_name").agg(F.min("day_no").alias("opened"))
    weekdays = hospitals.withColumn(
        "weekday", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
    )
    weekdays = left_join_all(weekdays, weekday_totals, on=["hosp_name", "weekday"])
    # Safe to broadcast: the pooled totals have at most seven rows, regardless of input size.
    weekdays = lookup(weekdays, F.broadcast(pooled_totals), "weekday").fillna(0)

    window = Window.partitionBy("hosp_name")
    pooled_share = (F.col("pooled") + 1.0) / (
        F.sum("pooled").over(window) + DAYS_PER_WEEK
    )
    share = (F.col("own") + PRIOR_VISITS * pooled_share) / (
        F.sum("own").over(window) + PRIOR_VISITS
    )
    weeks_open = F.floor((F.col("weekday") - F.col("opened")) / DAYS_PER_WEEK)
    exposure_weight = F.col("share") * (1 - LEVEL_DECAY**weeks_open) / (1 - LEVEL_DECAY)
    forecast = (
        F.col("share")
        * F.sum("weighted").over(window)
        / _decimal_sum(exposure_weight).over(window)
    )
    return weekdays.withColumn("share", share).select(
        "hosp_name", "weekday", "baseline", forecast.alias("forecast")
    )


def _decimal_sum(value: Column) -> Column:
    """Sum values as decimals so that the result doesn't depend on row order."""
    return F.sum(value.cast("decimal(28, 16)"))
