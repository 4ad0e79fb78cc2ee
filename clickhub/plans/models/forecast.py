"""Forecast hourly visit counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, pmod, try_divide, when, zeroifnull

from clickhub.functions.times import HOUR, format_hour, period, to_epoch_seconds
from clickhub.operators.visits import aggregate_visits
from clickhub.plans.models.training import TRAINING_END
from clickhub.plans.weblog.requests import read_timed_requests


def forecast_visits(
    visits: DataFrame,
    training_end: datetime = TRAINING_END,
    training_days: int = 14,
    forecast_days: int = 7,
) -> DataFrame:
    """Return actual and forecast visit counts by start hour over the forecast horizon.

    The forecast is the day-of-week mean multiplied by an hour-of-day seasonal factor. With only a
    few weeks of training data, this is much more stable than a separate mean per hour of the week.
    """
    hour = col("hour")
    cutoff_hour = to_epoch_seconds(training_end) // HOUR
    calendar = visits.sparkSession.range(
        cutoff_hour - 24 * training_days,
        cutoff_hour + 24 * forecast_days,
        numPartitions=1,
    )
    visits_by_hour = visits.groupBy(period(col("first_ts"), HOUR).alias("hour"))
    hourly_counts = calendar.toDF("hour").join(
        visits_by_hour.agg(count("*").alias("visits")), "hour", "left"
    )

    training_mean = avg(when(hour < cutoff_hour, col("visits")))
    weekday_mean = training_mean.over(Window.partitionBy(pmod(period(hour, 24), 7)))
    hourly_factor = try_divide(
        training_mean.over(Window.partitionBy(pmod(hour, 24))),
        training_mean.over(Window.partitionBy()),
    )
    return (
        hourly_counts.fillna(0)
        .coalesce(1)
        .withColumn("forecast", zeroifnull(weekday_mean * hourly_factor))
        .where(hour >= cutoff_hour)
        .select(format_hour(hour * HOUR).alias("log_hour"), "visits", "forecast")
    )


def hourly_visits_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast hourly visits for the week after ``training_end`` from the preceding two weeks."""
    return forecast_visits(
        aggregate_visits(read_timed_requests(spark, data_dir)), training_end
    )
