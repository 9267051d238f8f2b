"""Drop-off analytics. Every function takes cleaned events with an event time and coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, posexplode, sort_array, struct

from odograph.analytics.deliveries import is_delivered
from odograph.analytics.places import filter_valid_sites
from odograph.functions import times
from odograph.functions.columns import all_not_null
from odograph.operators.long_tours import plan_long_tours
from odograph.operators.nearest import with_nearest_site
from odograph.operators.sequences import Sequences, count_of
from odograph.operators.tours import MAX_EXACT_STOPS, tour_plan
from odograph.schema import EVENT_ORDER
from odograph.storage import materialize, workspace

CUSTOMER = "customer"

# Tours with more stops than this are split across tasks.
STOPS_PER_TASK_CONF_KEY = "spark.odograph.tourStopsPerTask"
DEFAULT_STOPS_PER_TASK = 1000

_TOUR_KEY = ("vehicle_id", "driver_name", "event_date")


def _get_first_confirmations(
    timed_points: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    first = F.min(struct(*EVENT_ORDER, "latitude", "longitude", *extra_columns)).alias(
        "first"
    )
    confirmations = timed_points.filter(is_delivered() & all_not_null(*keys))
    return confirmations.groupBy(*keys).agg(first).select(*keys, "first.*")


def match_sites(timed_points: DataFrame, sites: DataFrame) -> DataFrame:
    """Match each delivery's first confirmation to the nearest customer site, at any distance.

    ``off_site`` flags a confirmation outside every customer geofence. Sites without a valid
    position or radius are ignored; if none remain, the site and its distance are null.
    """
    customer_sites = filter_valid_sites(sites).filter(col("kind") == CUSTOMER)
    dropoffs = _get_first_confirmations(timed_points, ["delivery_id"], "vehicle_id")
    off_site = (~col("is_fenced")).alias("off_site")
    return with_nearest_site(dropoffs, "delivery_id", customer_sites).select(
        "delivery_id", "event_id", "vehicle_id", "site_id", "distance_m", off_site
    )


def plan_tours(timed_points: DataFrame) -> DataFrame:
    """Return each tour stop with its driven and planned sequence numbers and both route lengths.

    A tour has one stop per delivery confirmed for a given driver, vehicle and UTC date. The planned
    route starts at the same stop as the driven route and is never longer.
    """
    dated_points = timed_points.withColumn("event_date", times.utc_date("event_time"))
    stops = materialize(
        _get_first_confirmations(dated_points, [*_TOUR_KEY, "delivery_id"]), "stops"
    )
    conf_value = stops.sparkSession.conf.get(
        STOPS_PER_TASK_CONF_KEY, str(DEFAULT_STOPS_PER_TASK)
    )
    stops_per_task = max(int(conf_value), MAX_EXACT_STOPS)
    long_tours = stops.groupBy(*_TOUR_KEY).count().filter(col("count") > stops_per_task)
    if long_tours.isEmpty():
        return _plan_whole_tours(stops)
    long_tours = materialize(long_tours, "long-tours")
    chunked_plans = _plan_tours_in_chunks(
        stops.join(long_tours, list(_TOUR_KEY), "semi"), stops_per_task
    )
    return _plan_whole_tours(
        stops.join(long_tours, list(_TOUR_KEY), "anti")
    ).unionByName(chunked_plans)


def _plan_tours_in_chunks(stops: DataFrame, stops_per_task: int) -> DataFrame:
    with workspace(stops.sparkSession, "tours") as tables:
        numbered = (
            Sequences.of(stops, _TOUR_KEY, EVENT_ORDER)
            .so_far(driven_no=count_of())
            .rows
        )
        numbered = tables.store(
            numbered.withColumn("tour", struct(*_TOUR_KEY)), "stops"
        )
        plans = plan_long_tours(numbered, stops_per_task, tables)
        stop_details = numbered.select(
            "event_id", *_TOUR_KEY, "delivery_id", "tour", "driven_no"
        )
        return materialize(
            stop_details.join(plans, ["tour", "driven_no"]).drop("tour"), "tours"
        )


def _plan_whole_tours(stops: DataFrame) -> DataFrame:
    stop = struct(*EVENT_ORDER, "delivery_id", "latitude", "longitude")
    return (
        stops.groupBy(*_TOUR_KEY)
        .agg(sort_array(collect_list(stop)).alias("stops"))
        .withColumn("plan", tour_plan(col("stops.latitude"), col("stops.longitude")))
        .select(*_TOUR_KEY, "plan", posexplode("stops").alias("place", "stop"))
        .select(
            "stop.event_id",
            *_TOUR_KEY,
            "stop.delivery_id",
            (col("place") + 1).cast("long").alias("driven_no"),
            get("plan.planned_no", "place").alias("planned_no"),
            "plan.driven_km",
            "plan.planned_km",
        )
    )
