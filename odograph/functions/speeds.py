"""Business rules based on an event's speed."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from odograph.functions.columns import ColumnOrName, as_column, round_half_up

# Speed thresholds in km/h. All comparisons use strict inequality.
SLOW_SPEED_THRESHOLD = 10
DELAYED_SPEED_THRESHOLD = 15
SPEEDING_THRESHOLD = 80
SEVERE_SPEEDING_THRESHOLD = 100
MAX_PLAUSIBLE_SPEED = 200

# Remaining distance assumed when computing an ETA.
DEFAULT_DISTANCE_KM = 25.0


def is_slow(speed: ColumnOrName = "speed") -> Column:
    return as_column(speed) < SLOW_SPEED_THRESHOLD


def is_delayed(speed: ColumnOrName = "speed") -> Column:
    """Return the delay flag. A null speed counts as on schedule, so the flag is never null."""
    return coalesce(as_column(speed) < DELAYED_SPEED_THRESHOLD, lit(False))


def is_speeding(speed: ColumnOrName = "speed") -> Column:
    return as_column(speed) > SPEEDING_THRESHOLD


def is_severely_speeding(speed: ColumnOrName = "speed") -> Column:
    return as_column(speed) > SEVERE_SPEEDING_THRESHOLD


def delay_label(delay_flag: ColumnOrName) -> Column:
    return when(as_column(delay_flag), "Delayed").otherwise("On Schedule")


def eta_minutes(
    speed: ColumnOrName = "speed", distance_km: float = DEFAULT_DISTANCE_KM
) -> Column:
    """Return the ETA in minutes, rounded to two decimals, or null if the speed is zero."""
    return round_half_up(try_divide(lit(float(distance_km)), speed) * 60, 2)
