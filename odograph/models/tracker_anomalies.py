"""Compute anomaly scores per vehicle-day to detect faulty or tampered trackers.

Every tracker has occasional faults. The model estimates a baseline rate for each fault type and
scores a day by how unlikely its excess faults are at those rates.

Events with an unparseable timestamp are grouped under a null date for their vehicle, and events
from an incorrect clock fall on dates of their own. Since the true date is unknown, both fault types
are measured against the vehicle's total event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    percentile,
    unix_date,
    when,
)

from odograph.analytics import tracks
from odograph.functions import geo, speeds, times
from odograph.functions.columns import (
    all_not_null,
    prevent_inlining,
    is_finite,
    alias_columns,
)
from odograph.schema import STATUSES
from odograph.storage import materialize

CLOCK_FAULT_TYPES = ("unreadable_times", "wrong_dates")
FAULT_TYPES = (
    "bad_positions",
    "bad_speeds",
    "unknown_statuses",
    "repeated_times",
    "jumps",
    "frozen_positions",
    "speed_mismatches",
    "driver_changes",
    *CLOCK_FAULT_TYPES,
)

# Scores are log-likelihood ratios. At most about one day in a million reaches this by chance.
ANOMALY_THRESHOLD = 17.0

_MISMATCH_KMH = 60
_MAX_COMPARISON_GAP_SECONDS = 300
_MIN_RATE = 1e-4
# A date is an outlier if it lies more than this many IQRs plus days outside the fleet's quartiles.
_DATE_FENCE_RANGES, _DATE_FENCE_DAYS = 3, 14


def count_daily_faults(raw_events: DataFrame) -> DataFrame:
    """Count events and faults of each type per vehicle and UTC date.

    Takes raw events because cleaning would remove the faults being counted.
    """
    has_valid_position = coalesce(geo.is_on_globe(), lit(False))
    has_valid_speed = is_finite("speed") & col("speed").between(
        0, speeds.MAX_PLAUSIBLE_SPEED
    )
    event_time = prevent_inlining(times.parse_event_time("timestamp"))
    masked_events = raw_events.withColumn("event_time", event_time).withColumns(
        {
            "latitude": when(has_valid_position, col("latitude")),
            "longitude": when(has_valid_position, col("longitude")),
            "speed": when(has_valid_speed, col("speed")),
        }
    )
    has_previous = all_not_null("gap_seconds")
    is_comparable = col("gap_seconds").between(1, _MAX_COMPARISON_GAP_SECONDS)
    reports_movement = col("speed") >= speeds.DELAYED_SPEED_THRESHOLD
    has_speed_mismatch = F.abs(tracks.implied_kmh() - col("speed")) > _MISMATCH_KMH
    fault_conditions = {
        "bad_positions": ~all_not_null("latitude"),
        "bad_speeds": ~all_not_null("speed"),
        "unknown_statuses": ~col("status").isin(*STATUSES).eqNullSafe(True),
        "repeated_times": col("gap_seconds") == 0,
        "jumps": has_previous & tracks.is_position_jump(),
        "frozen_positions": is_comparable
        & reports_movement
        & (col("distance_km") == 0),
        "speed_mismatches": is_comparable
        & has_speed_mismatch
        & ~tracks.is_position_jump(),
        "driver_changes": has_previous
        & (col("driver_name") != col("prev_driver_name")),
        "unreadable_times": ~all_not_null("event_time"),
    }
    vehicle_days = materialize(
        tracks.compute_legs(masked_events, also_previous=["driver_name"])
        .rows.groupBy("vehicle_id", times.utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("events"),
            *alias_columns(
                {x: count_if(fault_conditions[x]) for x in fault_conditions}
            ),
        )
        .withColumn(
            "vehicle_events", F.sum("events").over(Window.partitionBy("vehicle_id"))
        ),
        "symptoms",
    )
    wrong_dates = when(_is_date_outlier(vehicle_days), col("events")).otherwise(0)
    return vehicle_days.withColumn("wrong_dates", wrong_dates)


def _is_date_outlier(vehicle_days: DataFrame) -> Column:
    """Return whether ``event_date`` is an outlier among the fleet's dates, using IQR fences."""
    epoch_day = unix_date("event_date")
    q1, q3 = vehicle_days.agg(percentile(epoch_day, [0.25, 0.75])).first()[0] or (0, 0)
    margin_days = _DATE_FENCE_RANGES * (q3 - q1) + _DATE_FENCE_DAYS
    return ~epoch_day.between(q1 - margin_days, q3 + margin_days)


def _count_trials(fault_type: str) -> Column:
    """Return the event count used as the denominator of a day's rate for ``fault_type``."""
    return col("vehicle_events" if fault_type in CLOCK_FAULT_TYPES else "events")


def estimate_baseline_rates(vehicle_days: DataFrame) -> dict[str, float]:
    """Estimate the per-event rate of each fault type for a healthy tracker.

    The initial estimate weights all days equally, so that a tracker flooding the feed cannot
    dominate the baseline. The rates are then recomputed on the days that it scores as normal.
    """

    def weighted_sum(column: str, fault_type: str) -> Column:
        return F.sum(col(column) / _count_trials(fault_type))

    initial_rates = _compute_clipped_rates(
        vehicle_days,
        {x: weighted_sum(x, x) / weighted_sum("events", x) for x in FAULT_TYPES},
    )
    normal_days = score(vehicle_days, initial_rates).filter(~col("is_anomalous"))
    return _compute_clipped_rates(
        normal_days, {x: F.sum(x) / F.sum("events") for x in FAULT_TYPES}
    )


def _compute_clipped_rates(
    vehicle_days: DataFrame, rate_exprs: dict[str, Column]
) -> dict[str, float]:
    rates = vehicle_days.agg(*alias_columns(rate_exprs)).first().asDict()
    return {
        name: min(max(rate or 0, _MIN_RATE), 1 - _MIN_RATE)
        for name, rate in rates.items()
    }


def score(vehicle_days: DataFrame, baseline_rates: dict[str, float]) -> DataFrame:
    """Add ``anomaly_score``, its largest contributor (``main_symptom``) and ``is_anomalous``."""
    score_columns = [f"{name}_surprise" for name in FAULT_TYPES]
    total_score = sum(map(col, score_columns))
    max_score = greatest(*score_columns)
    main_fault = coalesce(
        *(
            when(col(column) == max_score, x)
            for column, x in zip(score_columns, FAULT_TYPES)
        )
    )
    fault_scores = {
        column: _compute_log_likelihood_ratio(x, baseline_rates[x])
        for column, x in zip(score_columns, FAULT_TYPES)
    }
    return vehicle_days.withColumns(fault_scores).select(
        *vehicle_days.columns,
        total_score.alias("anomaly_score"),
        when(total_score > 0, main_fault).alias("main_symptom"),
        (total_score >= ANOMALY_THRESHOLD).alias("is_anomalous"),
    )


def _compute_log_likelihood_ratio(fault_type: str, baseline_rate: float) -> Column:
    """Return the binomial log-likelihood ratio of a day's rate to the baseline; 0 if below it."""
    faults = col(fault_type)
    non_faults = _count_trials(fault_type) - col(fault_type)
    observed_rate = faults / _count_trials(fault_type)
    non_fault_term = when(
        non_faults > 0, non_faults * log((1 - observed_rate) / (1 - baseline_rate))
    ).otherwise(0.0)
    return when(
        observed_rate > baseline_rate,
        faults * log(observed_rate / baseline_rate) + non_fault_term,
    ).otherwise(0.0)


def score_vehicle_days(raw_events: DataFrame) -> DataFrame:
    """Estimate baseline fault rates from the events and score every vehicle-day."""
    vehicle_days = materialize(count_daily_faults(raw_events), "symptoms")
    return score(vehicle_days, estimate_baseline_rates(vehicle_days))
