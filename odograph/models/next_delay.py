"""Predict the probability that a delivery's next report is flagged as delayed, from its history."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by

from odograph.functions import speeds, times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.models.trees import SPEED_EDGES, bucketize, fit_regressor, encode_status
from odograph.operators.sequences import Sequences
from odograph.storage import materialize

# Consecutive reports further apart than this are only weakly correlated.
MAX_REPORT_INTERVAL = timedelta(minutes=5)

_TRACK_KEYS = ("vehicle_id", "delivery_id")


def _build_features() -> dict[str, Column]:
    return {
        "speed_bin": bucketize("speed", SPEED_EDGES),
        "prev_speed_bin": bucketize("prev_speed", (speeds.DELAYED_SPEED_THRESHOLD, 40)),
        "status_bin": col("status_no"),
        "prev_status_bin": coalesce("prev_status_no", lit(-1)),
        "prev2_status_bin": coalesce("prev2_status_no", lit(-1)),
        "hour_bin": bucketize(times.utc_hour("event_time"), (6, 9, 15, 19)),
    }


def examples(timed_events: DataFrame) -> DataFrame:
    """Return features and ``next_delayed`` for reports followed within ``MAX_REPORT_INTERVAL``.

    Reports are deduplicated by track and timestamp, keeping the lowest ``event_id``, so a resend is
    never treated as the next report.
    """
    value_columns = {
        "event_id": col("event_id"),
        "speed": "speed",
        "status_no": encode_status("status"),
    }
    reports = (
        timed_events.filter(all_not_null(*_TRACK_KEYS))
        .groupBy(*_TRACK_KEYS, "event_time")
        .agg(
            *(
                min_by(value, "event_id").alias(name)
                for name, value in value_columns.items()
            )
        )
    )
    sequences = Sequences.of(reports, _TRACK_KEYS, ["event_time"]).neighbours(
        previous=["speed", "status_no"], following=["speed", "event_time"], reach=2
    )
    interval = times.micros_between("event_time", "next_event_time")
    return sequences.rows.filter(
        interval <= times.to_micros(MAX_REPORT_INTERVAL)
    ).select(
        "event_id",
        "event_time",
        "next_event_time",
        speeds.is_delayed("next_speed").alias("next_delayed"),
        *alias_columns(_build_features()),
    )


def train(training_examples: DataFrame) -> PipelineModel:
    return fit_regressor(
        training_examples, list(_build_features()), col("next_delayed").cast("double")
    )


def predict(model: PipelineModel, reports: DataFrame) -> DataFrame:
    probability = least("prediction", lit(1.0)).alias("delay_probability")
    return model.transform(reports).select(*reports.columns, probability)


def backtest(timed_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on outcomes known before ``cutoff`` and predict for reports at or after it."""
    dataset = materialize(examples(timed_events), "delay-examples")
    model = train(
        dataset.filter(col("next_event_time") < times.timestamp_literal(cutoff))
    )
    held_out = dataset.filter(col("event_time") >= times.timestamp_literal(cutoff))
    return predict(model, held_out).select(
        "event_id", "next_delayed", "delay_probability"
    )
