"""Predict the minutes remaining until delivery, using a model trained on past deliveries.

The fixed-distance estimate uses only the current speed. This model also uses a delivery's progress:
its status, how long it has been arriving, and how often its tracker reports. Every feature is
available at the time of the report.
"""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    expm1,
    log1p,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from odograph.analytics.deliveries import (
    confirmed_reports,
    order_by_delivery,
    is_delivered,
)
from odograph.functions import times
from odograph.functions.columns import alias_columns
from odograph.models.trees import SPEED_EDGES, bucketize, fit_regressor, encode_status
from odograph.operators.sequences import Sequences, count_of
from odograph.schema import ARRIVING, EVENT_ORDER
from odograph.storage import materialize

# Longer durations indicate lost confirmations or reused ids rather than real trips.
MAX_REMAINING_TIME = timedelta(minutes=120)


def _build_features() -> dict[str, Column]:
    interval = times.seconds_between("prev_event_time", "event_time")
    return {
        "status_bin": encode_status("status"),
        "speed_bin": bucketize("speed", SPEED_EDGES),
        "interval_bin": bucketize(interval, (1, 25, 35, 50, 70)),
        "reports_bin": bucketize("reports", (2, 4, 7, 12, 20)),
        "notices_bin": bucketize("notices", (1, 2, 3, 4, 6)),
        "confirmations_bin": bucketize("confirmations", (1, 3)),
    }


def _with_progress(timed_events: DataFrame) -> Sequences:
    return (
        order_by_delivery(timed_events)
        .neighbours(previous=["event_time"])
        .so_far(
            reports=count_of(),
            notices=count_of(col("status") == ARRIVING),
            confirmations=count_of(is_delivered()),
        )
    )


def examples(timed_events: DataFrame) -> DataFrame:
    """Return features and ``actual_minutes`` for open reports with a known confirmation."""
    return confirmed_reports(_with_progress(timed_events), MAX_REMAINING_TIME).select(
        "event_id",
        "event_time",
        "delivered_time",
        "actual_minutes",
        *alias_columns(_build_features())
    )


def train(training_examples: DataFrame) -> PipelineModel:
    # Remaining times are long-tailed. On a log scale the mean is close to the median, which
    # minimises absolute error.
    return fit_regressor(
        training_examples, list(_build_features()), log1p("actual_minutes")
    )


def predict(model: PipelineModel, reports: DataFrame) -> DataFrame:
    predicted_minutes = expm1("prediction").alias("predicted_minutes")
    return model.transform(reports).select(*reports.columns, predicted_minutes)


def predict_arrivals(model: PipelineModel, timed_events: DataFrame) -> DataFrame:
    """Predict the arrival time of each unconfirmed delivery from its latest report."""
    report = struct(
        *EVENT_ORDER, "vehicle_id", "status", *alias_columns(_build_features())
    )
    latest_reports = (
        _with_progress(timed_events)
        .rows.groupBy("delivery_id")
        .agg(F.max(report).alias("latest"), bool_and("is_open").alias("is_open"))
        .filter("is_open")
        .select("delivery_id", "latest.*")
    )
    remaining_seconds = F.round(col("predicted_minutes") * 60).cast("long")
    return predict(model, latest_reports).select(
        "delivery_id",
        col("event_time").alias("last_time"),
        "vehicle_id",
        "status",
        "predicted_minutes",
        timestamp_seconds(unix_seconds("event_time") + remaining_seconds).alias(
            "expected_time"
        ),
    )


def backtest(timed_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on deliveries completed before ``cutoff`` and predict for reports at or after it."""
    dataset = materialize(examples(timed_events), "wait-examples")
    model = train(
        dataset.filter(col("delivered_time") < times.timestamp_literal(cutoff))
    )
    held_out = dataset.filter(col("event_time") >= times.timestamp_literal(cutoff))
    return predict(model, held_out).select(
        "event_id", "actual_minutes", "predicted_minutes"
    )
