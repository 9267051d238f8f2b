"""Impute missing or invalid event statuses from the vehicle's track.

The features describe movement only: speeds around the report and its position relative to the
start and end of its delivery. No status is needed to make a prediction.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, struct, when

from odograph.functions import geo, speeds, times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.models.trees import SPEED_EDGES, bucketize, fit_classifier, encode_status
from odograph.operators.sequences import Sequences, max_of
from odograph.schema import EVENT_ORDER, STATUSES
from odograph.storage import materialize


def _build_features() -> dict[str, Column]:
    km_to_end = geo.great_circle_km(
        "latitude", "longitude", "end.latitude", "end.longitude"
    )
    return {
        "speed_bin": bucketize("speed", SPEED_EDGES),
        "distance_bin": bucketize(
            km_to_end, (0.001, 0.05, 0.25, 0.5, 0.75, 1, 1.25, 1.5, 2, 10)
        ),
        **{
            f"{neighbour}_bin": bucketize(
                f"{neighbour}_speed", [speeds.DELAYED_SPEED_THRESHOLD]
            )
            for neighbour in ("prev2", "prev", "next", "next2")
        },
    }


def examples(timed_events: DataFrame) -> DataFrame:
    """Return all events with their features and ``known_status`` (null if missing or invalid)."""
    tracks = (
        Sequences.of(timed_events, ["vehicle_id", "delivery_id"], EVENT_ORDER)
        .neighbours(previous=["speed"], following=["speed"], reach=2)
        .overall(end=max_of(struct(*EVENT_ORDER, "latitude", "longitude")))
    )
    known_status = when(col("status").isin(*STATUSES), col("status")).alias(
        "known_status"
    )
    return tracks.rows.select(
        "event_id", "event_time", known_status, *alias_columns(_build_features())
    )


def train(training_examples: DataFrame) -> PipelineModel:
    labelled = training_examples.filter(all_not_null("known_status"))
    return fit_classifier(
        labelled, list(_build_features()), encode_status("known_status")
    )


def predict(model: PipelineModel, reports: DataFrame) -> DataFrame:
    status = get(lit(list(STATUSES)), col("prediction").cast("int"))
    return model.transform(reports).select(
        *reports.columns, status.alias("predicted_status")
    )


def backtest(timed_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on statuses reported before ``cutoff`` and predict all statuses at or after it."""
    dataset = materialize(examples(timed_events), "status-examples")
    is_training = col("event_time") < times.timestamp_literal(cutoff)
    predictions = predict(
        train(dataset.filter(is_training)), dataset.filter(~is_training)
    )
    return predictions.select("event_id", "known_status", "predicted_status")
