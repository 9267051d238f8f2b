"""Vehicle, track and driver analytics plans over the event archive."""

from pyspark.sql import DataFrame, SparkSession

from odograph.analytics import drivers, encounters, tracks
from odograph.plans.inputs import read_cleaned_events, read_timed_events, timed_points


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips with their length and speed."""
    return tracks.trips(timed_points(spark, data_dir))


def vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving time, stationary time and distance per vehicle and day."""
    return tracks.utilisation(timed_points(spark, data_dir))


def speed_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of speeding or low-speed driving."""
    return tracks.speed_episodes(read_timed_events(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible changes in position."""
    return tracks.position_jumps(timed_points(spark, data_dir))


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's position at one-minute boundaries."""
    return tracks.resample(timed_points(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each delivery route to the points needed to plot it."""
    return tracks.simplified_routes(timed_points(spark, data_dir))


def vehicle_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's rolling seven-day delay rate alongside the fleet-wide rate."""
    return tracks.rolling_delay(read_timed_events(spark, data_dir))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that came within 50 metres and 30 seconds of each other."""
    return encounters.vehicle_encounters(timed_points(spark, data_dir))


def driver_safety_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by speeding rate for each week."""
    return drivers.safety_ranking(read_timed_events(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's shifts with working time and missed breaks."""
    return drivers.shifts(read_timed_events(spark, data_dir))


def driver_assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers reported on two vehicles at the same time."""
    return drivers.assignment_conflicts(read_timed_events(spark, data_dir))


def vehicle_driver_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles into pools (connected components) linked by shared drivers."""
    return drivers.vehicle_pools(read_cleaned_events(spark, data_dir))
