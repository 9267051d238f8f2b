"""Spatial analytics. Every function takes cleaned events with valid coordinates."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    inline,
    least,
    lit,
    log,
    min_by,
    row_number,
    shiftrightunsigned,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from odograph.analytics.deliveries import is_delivered
from odograph.analytics.tracks import DELIVERY_TRACK_KEY, compute_legs, span_aggregates
from odograph.functions import geo, speeds, times
from odograph.functions.columns import (
    all_of,
    all_not_null,
    is_finite,
    alias_columns,
    null_safe_join_condition,
)
from odograph.operators.clustering import refine_centroids, with_nearest_centroid
from odograph.operators.components import with_components
from odograph.operators.cubes import CUBE_KEYS, CubeGrid
from odograph.operators.sequences import Sequences, max_of
from odograph.operators.shortest_paths import compute_grid_distances
from odograph.schema import EVENT_ORDER
from odograph.storage import materialize

_CELL_COLUMNS = ["cell_row", "cell_col"]
_POSITION_COLUMNS = ["latitude", "longitude"]


def _add_grid_cell(
    points: DataFrame, cells_per_degree: int = geo.CELLS_PER_DEGREE
) -> DataFrame:
    return points.withColumns(geo.grid_cell_columns("cell", cells_per_degree))


def congestion_grid(timed_points: DataFrame) -> DataFrame:
    """Aggregate traffic, speed, delay share and most frequent status per grid cell and UTC hour of day."""
    keys = [*_CELL_COLUMNS, "hour_of_day"]
    cell_events = _add_grid_cell(timed_points).withColumn(
        "hour_of_day", times.utc_hour("event_time")
    )
    # Grouping sets produce each cell's status counts and distinct vehicles in a single pass.
    partial_aggregates = cell_events.groupingSets(
        [[*keys, "status"], [*keys, "vehicle_id"]], *keys, "status", "vehicle_id"
    ).agg(
        (grouping("status") == 0).alias("by_status"),
        count("*").alias("events"),
        F.sum("speed").alias("speed_sum"),
        count_if(speeds.is_delayed()).alias("delays"),
    )
    event_count, speed_sum, delay_count = (
        F.sum(when(col("by_status"), col(name)))
        for name in ("events", "speed_sum", "delays")
    )
    most_frequent = F.min(
        when(all_not_null("status"), struct(-col("events"), "status"))
    )
    return partial_aggregates.groupBy(*keys).agg(
        event_count.alias("events"),
        count("vehicle_id").alias("vehicles"),
        (speed_sum / event_count).alias("avg_speed"),
        (delay_count / event_count).alias("delay_share"),
        most_frequent["status"].alias("top_status"),
    )


def coverage_gaps(
    timed_points: DataFrame,
    min_gap: timedelta = timedelta(minutes=3),
    max_gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find grid cells where trackers stop reporting during a delivery, suggesting poor coverage.

    An interval longer than ``min_gap`` between reports is a coverage gap, attributed to the cell of
    the earlier report. Intervals over ``max_gap`` indicate a reused ID or clock error and are ignored.
    """
    gap_seconds = col("gap_seconds")
    is_coverage_gap = gap_seconds > min_gap.total_seconds()
    prev_cell = (
        geo.grid_index(f"prev_{axis}", geo.CELLS_PER_DEGREE)
        for axis in _POSITION_COLUMNS
    )
    measures = {
        "reports": count("*"),
        "silences": count_if(is_coverage_gap),
        "silent_vehicles": count_distinct(when(is_coverage_gap, col("vehicle_id"))),
        "silence_share": count_if(is_coverage_gap) / count("*"),
        "avg_silence_seconds": avg(when(is_coverage_gap, gap_seconds)),
    }
    return (
        compute_legs(timed_points, track=DELIVERY_TRACK_KEY)
        .rows.filter((gap_seconds > 0) & (gap_seconds <= max_gap.total_seconds()))
        .groupBy(*alias_columns(dict(zip(_CELL_COLUMNS, prev_cell))))
        .agg(*alias_columns(measures))
        .filter(col("silences") > 0)
    )


def speed_outliers(points: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return events whose speed is more than ``threshold`` standard deviations from their cell's mean."""
    cell_events = _add_grid_cell(points)
    cell_stats = cell_events.groupBy(*_CELL_COLUMNS).agg(
        avg("speed").alias("cell_avg_speed"),
        stddev_samp("speed").alias("deviation"),
        (F.min("speed") < F.max("speed")).alias("varies"),
    )
    z_score = try_divide(col("speed") - col("cell_avg_speed"), "deviation")
    with_stats = cell_events.join(
        materialize(cell_stats.filter("varies"), "cell-speeds"), _CELL_COLUMNS
    )
    return with_stats.filter(F.abs(z_score) > threshold).select(
        "event_id",
        "vehicle_id",
        *_CELL_COLUMNS,
        "speed",
        "cell_avg_speed",
        z_score.alias("z_score"),
    )


def sample_by_status(points: DataFrame, samples_per_status: int = 1000) -> DataFrame:
    """Return a uniform sample stratified by status, with weights summing to each status's event count.

    Sampling is deterministic: the events with the lowest ID hashes are selected. Before ranking, a
    hash threshold prefilters each status to a few times the sample size. The probability that too
    few events remain is below one in 10 ** 40.
    """
    status_counts = points.groupBy("status").agg(count("*").alias("population"))
    with_counts = points.alias("event").join(
        materialize(status_counts, "status-sizes").alias("group"),
        null_safe_join_condition("event", "group", ["status"]),
    )
    id_hash = shiftrightunsigned(xxhash64("event_id"), 1)
    is_candidate = id_hash / math.ldexp(1, 63) <= (2 * samples_per_status + 200) / col(
        "population"
    )
    rank = row_number().over(
        Window.partitionBy("event.status").orderBy(id_hash, "event_id")
    )
    sampled = (
        with_counts.filter(is_candidate)
        .withColumn("rank", rank)
        .filter(col("rank") <= samples_per_status)
    )
    weight = col("population") / least("population", lit(samples_per_status))
    return sampled.select(
        "event_id",
        "vehicle_id",
        "event.status",
        *_POSITION_COLUMNS,
        "speed",
        weight.alias("weight"),
    )


def congestion_zones(points: DataFrame, min_events: int = 3) -> DataFrame:
    """Return congested spots (fine-grained grid cells), each labelled with its congestion zone.

    A spot is congested if it has at least ``min_events`` events and most are delayed. A zone is a
    connected component of adjacent congested spots, identified by the spot with the lowest ID.
    """
    spots = (
        _add_grid_cell(points, geo.SPOTS_PER_DEGREE)
        .groupBy(*_CELL_COLUMNS)
        .agg(count("*").alias("events"), count_if(speeds.is_delayed()).alias("delays"))
        .filter((col("events") >= min_events) & (2 * col("delays") > col("events")))
    )
    spots = materialize(
        spots.select(*_CELL_COLUMNS, "events", _spot_id(0, 0).alias("spot")), "spots"
    )

    # Edges are undirected, so only four of the eight neighbours need to be checked.
    neighbour_ids = array(
        _spot_id(0, 1), _spot_id(1, -1), _spot_id(1, 0), _spot_id(1, 1)
    )
    edges = spots.select(
        col("spot").alias("a"), explode(neighbour_ids).alias("b")
    ).join(spots.select(col("spot").alias("b")), "b")
    members = materialize(with_components(spots, "spot", edges), "zone-members")
    zones = members.groupBy("component").agg(
        min_by("cell_row", "spot").alias("zone_row"),
        min_by("cell_col", "spot").alias("zone_col"),
        count("*").alias("zone_cells"),
        F.sum("events").alias("zone_events"),
    )
    return members.join(materialize(zones, "zones"), "component").drop(
        "component", "spot"
    )


def _spot_id(row_offset: int, col_offset: int) -> Column:
    """Return the numeric ID of the spot at the given offset. IDs sort by row, then column."""
    return (
        (col("cell_row").cast("long") + row_offset) * 2**32
        + col("cell_col")
        + col_offset
    )


def dropoff_hubs(
    points: DataFrame, num_hubs: int = 8, iterations: int = 10
) -> DataFrame:
    """Cluster distinct drop-off points and return each hub's centroid and point count.

    Uses k-means, initialised from the grid zones with the most drop-off points.
    """
    dropoffs = materialize(
        points.filter(is_delivered()).select(*_POSITION_COLUMNS).distinct(), "dropoffs"
    )
    zone_columns = geo.grid_cell_columns("zone", geo.ZONES_PER_DEGREE)
    busiest_zones = (
        dropoffs.groupBy(*alias_columns(zone_columns))
        .agg(
            count("*").alias("points"),
            *(avg(axis).alias(axis) for axis in _POSITION_COLUMNS),
        )
        .orderBy(desc("points"), *zone_columns)
        .take(num_hubs)
    )
    spark = points.sparkSession
    schema = "hub_no int, latitude double, longitude double, points bigint"
    if not busiest_zones:
        return spark.createDataFrame([], schema)

    initial_centroids = [(row.latitude, row.longitude) for row in busiest_zones]
    centroids = refine_centroids(
        dropoffs, _POSITION_COLUMNS, initial_centroids, iterations
    )
    assigned = with_nearest_centroid(dropoffs, _POSITION_COLUMNS, centroids)
    hub_structs = [
        struct(lit(hub_no), *map(lit, centroid), count_if(col("centre_no") == hub_no))
        for hub_no, centroid in enumerate(centroids, start=1)
    ]
    hubs = assigned.agg(array(*hub_structs).alias("sites")).select(inline("sites"))
    return hubs.toDF("hub_no", *_POSITION_COLUMNS, "points")


def filter_valid_sites(sites: DataFrame) -> DataFrame:
    """Return sites with valid coordinates and a finite, positive radius."""
    return sites.filter(
        geo.is_on_globe() & is_finite("radius_m") & (col("radius_m") > 0)
    )


def site_visits(
    timed_points: DataFrame,
    sites: DataFrame,
    site_id_column: str,
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return one row per vehicle visit to a site's geofence, defined by ``radius_m``.

    ``sites`` can be any size and must also have coordinates and ``site_id_column``. A visit ends when
    the vehicle next reports from outside the geofence, or after a reporting gap over ``max_gap``.
    """

    def is_in_geofence(latitude: str, longitude: str) -> Column:
        distance_km = geo.great_circle_km(
            latitude, longitude, "fence.latitude", "fence.longitude"
        )
        return 1000 * distance_km <= col("fence.radius_m")

    # Use one grid per power of four of the radius, so one large site does not coarsen every bucket.
    radius = least(greatest("radius_m", lit(64)), lit(2000 * geo.EARTH_RADIUS_KM))
    sites_with_grid = sites.withColumn("grid_m", F.pow(4, ceil(log(4.0, radius))))
    grid_sizes = [
        size for (size,) in sites_with_grid.select("grid_m").distinct().collect()
    ]
    grid = CubeGrid(col("grid_m"))
    geofence = struct(*_POSITION_COLUMNS, "radius_m").alias("fence")
    geofences = grid.in_reached_cubes(sites_with_grid).select(
        site_id_column, "grid_m", *CUBE_KEYS, geofence
    )
    exploded_grid_size = explode(lit(grid_sizes).cast("array<double>"))
    is_within_gap = col("gap_seconds") <= max_gap.total_seconds()
    starts_visit = ~(
        is_within_gap & is_in_geofence("prev_latitude", "prev_longitude")
    ).eqNullSafe(True)
    matched_points = (
        grid.in_own_cube(
            compute_legs(timed_points).rows.withColumn("grid_m", exploded_grid_size)
        )
        .join(materialize(geofences, "fences"), ["grid_m", *CUBE_KEYS])
        .filter(is_in_geofence(*_POSITION_COLUMNS))
        .select(
            site_id_column, "vehicle_id", *EVENT_ORDER, starts_visit.alias("enters")
        )
    )
    ordered = Sequences.of(
        materialize(matched_points, "inside"),
        [site_id_column, "vehicle_id"],
        EVENT_ORDER,
    )
    visits = ordered.runs(col("enters"), **span_aggregates()).drop("run_no")
    return visits.withColumn(
        "dwell_seconds", times.seconds_between("start_time", "end_time")
    )


def travel_times(
    timed_points: DataFrame, max_transition_time: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the shortest travel time from the busiest grid cell to every reachable cell.

    The edge weight between adjacent cells is the mean time from entering the first cell to entering
    the second, within the same vehicle and delivery.
    """
    cell_events = _add_grid_cell(timed_points.filter(all_not_null(*DELIVERY_TRACK_KEY)))
    cell_events = cell_events.withColumn("cell", struct(*_CELL_COLUMNS))
    is_cell_entry = ~col("prev_cell").eqNullSafe(col("cell"))
    with_last_entry = (
        Sequences.of(cell_events, DELIVERY_TRACK_KEY, EVENT_ORDER)
        .neighbours(previous=["cell"])
        .before(last_entry=max_of(when(is_cell_entry, col("event_time"))))
        .rows
    )
    seconds = times.seconds_between("last_entry", "event_time")
    is_adjacent = all_of(
        F.abs(col("cell")[axis] - col("prev_cell")[axis]) <= 1 for axis in _CELL_COLUMNS
    )
    is_transition = (
        is_cell_entry
        & is_adjacent
        & seconds.between(1, max_transition_time.total_seconds())
    )

    # Keep non-transition events under a null source cell, so this pass also counts events per cell.
    edge_keys = {
        axis: when(is_transition, col("prev_cell")[axis]) for axis in _CELL_COLUMNS
    }
    edge_keys |= {"to_row": col("cell.cell_row"), "to_col": col("cell.cell_col")}
    measures = {"events": count("*"), "cost": avg(seconds)}
    traffic = materialize(
        with_last_entry.groupBy(*alias_columns(edge_keys)).agg(
            *alias_columns(measures)
        ),
        "cell-traffic",
    )
    busiest_cell = (
        traffic.groupBy(
            col("to_row").alias("cell_row"), col("to_col").alias("cell_col")
        )
        .agg(F.sum("events").alias("events"))
        .orderBy(desc("events"), *_CELL_COLUMNS)
        .limit(1)
    )
    edges = traffic.filter(all_not_null(*_CELL_COLUMNS)).drop("events")
    return compute_grid_distances(edges, busiest_cell).withColumnRenamed(
        "distance", "travel_seconds"
    )
