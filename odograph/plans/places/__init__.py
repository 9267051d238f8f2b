"""Geospatial analytics plans over the event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from odograph.analytics import dropoffs, places
from odograph.plans.inputs import read_points, timed_points
from odograph.sources.tables import SITES, read_table


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and delays by grid cell and hour of day."""
    return places.congestion_grid(timed_points(spark, data_dir))


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group low-speed grid cells into connected congestion zones."""
    return places.congestion_zones(read_points(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where trackers stop reporting during deliveries."""
    return places.coverage_gaps(timed_points(spark, data_dir))


def local_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speeds that are outliers for their location."""
    return places.speed_outliers(read_points(spark, data_dir))


def map_status_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 1,000 positions per status for plotting."""
    return places.sample_by_status(read_points(spark, data_dir))


def dropoff_hub_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the drop-off points and return the eight centres as hub sites."""
    return places.dropoff_hubs(read_points(spark, data_dir))


def dropoff_site_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match confirmed deliveries to the nearest customer site and flag those outside all geofences."""
    return dropoffs.match_sites(
        timed_points(spark, data_dir), read_table(spark, data_dir, SITES)
    )


def dropoff_tour_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and optimised drop-off order per vehicle, driver and day."""
    return dropoffs.plan_tours(timed_points(spark, data_dir))


def hub_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicle visits within 500 metres of any of the eight hub sites."""
    hubs = dropoff_hub_centers(spark, data_dir).withColumn("radius_m", lit(500.0))
    return places.site_visits(timed_points(spark, data_dir), hubs, "hub_no")


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicle visits inside the geofence of a depot or customer site."""
    sites = places.filter_valid_sites(read_table(spark, data_dir, SITES))
    return places.site_visits(timed_points(spark, data_dir), sites, "site_id")


def cell_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest grid cell to every other cell."""
    return places.travel_times(timed_points(spark, data_dir))
