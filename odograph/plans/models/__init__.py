"""Models trained on the archive. Backtests evaluate a model on a holdout period."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from odograph.models import (
    common_routes,
    driver_styles,
    missing_status,
    next_delay,
    remaining_time,
    tracker_anomalies,
    volume_forecast,
)
from odograph.plans.inputs import (
    read_cleaned_events,
    read_raw_events,
    read_timed_events,
    timed_points,
)

# Train/test cutoff: models train on data known before this time and predict the period after it.
HOLDOUT = datetime(2025, 3, 17, tzinfo=UTC)


def remaining_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT
) -> DataFrame:
    """Return predicted and actual minutes until delivery."""
    return remaining_time.backtest(read_timed_events(spark, data_dir), cutoff)


def expected_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrival times of unconfirmed deliveries, training on all confirmed deliveries."""
    events = read_timed_events(spark, data_dir)
    model = remaining_time.train(remaining_time.examples(events))
    return remaining_time.predict_arrivals(model, events)


def next_delay_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT
) -> DataFrame:
    """Return the probability that a delivery's next event is delayed, and the actual outcome."""
    return next_delay.backtest(read_timed_events(spark, data_dir), cutoff)


def missing_status_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT
) -> DataFrame:
    """Return each event's reported status and the status predicted from its track."""
    return missing_status.backtest(read_timed_events(spark, data_dir), cutoff)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT
) -> DataFrame:
    """Return one week of predicted and actual event counts per zone and hour."""
    return volume_forecast.forecast_week(timed_points(spark, data_dir), cutoff)


def driver_style_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment drivers into three driving styles by speed, speeding and delays."""
    return driver_styles.segment_drivers(read_cleaned_events(spark, data_dir))


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per vehicle and day to detect tracker faults or tampering."""
    return tracker_anomalies.score_vehicle_days(read_raw_events(spark, data_dir))


def common_route_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deliveries into common routes and flag those that deviate."""
    return common_routes.discover_routes(timed_points(spark, data_dir))
