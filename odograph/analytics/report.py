"""The eight-section fleet metrics report, for a micro-batch or for the whole archive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    when,
)

from odograph.analytics import fleet
from odograph.functions import speeds
from odograph.functions.columns import all_not_null, alias_columns
from odograph.operators.sections import SECTION_COLUMN, Report

SECTIONS = (
    "summary",
    "status_breakdown",
    "delay_metrics",
    "vehicle_performance",
    "status_transitions",
    "spatial_metrics",
    "time_based_metrics",
    "safety_metrics",
)

# Grouping keys and measures for the sections that are simple group-by aggregations of events.
_GROUPED_SECTIONS = {
    "status_breakdown": (["status"], fleet.status_measures),
    "vehicle_performance": (["vehicle_id", "driver_name"], fleet.vehicle_measures),
    "time_based_metrics": (["hour_of_day"], fleet.hourly_measures),
}
_TRANSITION_COLUMNS = ["prev_status", "status", "transition_count"]


def metrics_report(
    events: DataFrame,
    tie_break: Sequence[str] = ("event_id",),
    **extra_summary_measures: Column
) -> Report:
    """Build all report sections using three scans of ``events`` plus one sampling scan.

    The report is a single table, so one Spark job computes its sections in parallel and commits
    them atomically. ``tie_break`` orders events with equal timestamps. Within each partition, and
    therefore each output file, groups are sorted by descending size and hourly rows by hour.
    """
    fleet_measures = {
        "summary": fleet.summary_measures() | extra_summary_measures,
        "spatial_metrics": fleet.spatial_measures(),
        "safety_metrics": fleet.safety_measures(),
    }
    group_measures = {
        name: build_measures()
        for name, (_, build_measures) in _GROUPED_SECTIONS.items()
    }
    groups = _aggregate_groups(
        events, _flatten_measures(group_measures), _flatten_measures(fleet_measures)
    ).unionByName(_aggregate_transitions(events, tie_break), allowMissingColumns=True)
    delays = fleet.delay_comparison(events)
    records = _add_fleet_totals(groups, list(fleet_measures)).unionByName(
        delays.withColumn(SECTION_COLUMN, lit("delay_metrics")),
        allowMissingColumns=True,
    )

    section_columns = {
        name: list(measures) for name, measures in fleet_measures.items()
    }
    section_columns |= {
        name: [*keys, *group_measures[name]]
        for name, (keys, _) in _GROUPED_SECTIONS.items()
    }
    section_columns |= {
        "delay_metrics": delays.columns,
        "status_transitions": _TRANSITION_COLUMNS,
    }
    group_size = when(
        col(SECTION_COLUMN) != "time_based_metrics",
        coalesce("count", "transition_count"),
    )
    return Report(
        records.sortWithinPartitions(SECTION_COLUMN, group_size.desc(), "hour_of_day"),
        section_columns,
    )


def _flatten_measures(
    sections: Mapping[str, Mapping[str, Column]],
) -> dict[str, Column]:
    return {
        name: measure
        for measures in sections.values()
        for name, measure in measures.items()
    }


def _distinct_counts() -> dict[str, Column]:
    """Return fleet-wide distinct counts, computed over grouped rows to avoid expanding every event."""
    severe_speeding_vehicle_id = when(col("sped_severely"), col("vehicle_id"))
    return {
        "unique_statuses": count(
            when(col(SECTION_COLUMN) == "status_breakdown", col("status"))
        ),
        "unique_vehicles": count_distinct("vehicle_id"),
        "unique_deliveries": coalesce(F.sum("deliveries"), lit(0)),
        "unique_drivers": count_distinct("driver_name"),
        "vehicles_exceeding_100kmh": count_distinct(severe_speeding_vehicle_id),
    }


def _aggregate_groups(
    events: DataFrame,
    group_measures: Mapping[str, Column],
    fleet_measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate the grouped sections, plus one grand total row with a null section and ``totals``."""
    grouping_sets = [keys for keys, _ in _GROUPED_SECTIONS.values()]
    labels = (
        when(grouping(keys[0]) == 0, name)
        for name, keys in zip(_GROUPED_SECTIONS, grouping_sets)
    )
    distinct_counts = _distinct_counts()
    totals = struct(
        *alias_columns(
            {
                name: measure
                for name, measure in fleet_measures.items()
                if name not in distinct_counts
            }
        )
    )
    section = coalesce(*labels)
    return (
        events.select("*", fleet.hour_of_day())
        .groupingSets(
            [*grouping_sets, []], *(key for keys in grouping_sets for key in keys)
        )
        .agg(
            section.alias(SECTION_COLUMN),
            *alias_columns(group_measures),
            bool_or(speeds.is_severely_speeding()).alias("sped_severely"),
            when(section.isNull(), totals).alias("totals"),
        )
    )


def _aggregate_transitions(events: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Count status transitions. Additional rows with a null section hold the ``deliveries`` counts."""
    ordered = fleet.order_by_raw_timestamp(events, tie_break)
    is_first_event = all_not_null("delivery_id") & ~all_not_null("prev_delivery_id")
    return (
        ordered.neighbours(previous=["status", "delivery_id"])
        .rows.groupBy("prev_status", "status")
        .agg(
            count("*").alias("transition_count"),
            count_if(is_first_event).alias("deliveries"),
        )
        .withColumn(
            SECTION_COLUMN, when(all_not_null("prev_status"), "status_transitions")
        )
    )


def _add_fleet_totals(groups: DataFrame, sections: list[str]) -> DataFrame:
    """Return the group rows plus one fleet-wide row for each of ``sections``.

    Each group is exploded into two rows: one keyed by its own values and one keyed by null for the
    fleet totals. A single aggregation then produces both results, which avoids recomputing ``groups``.
    """
    group_columns = [
        name
        for name in groups.columns
        if name not in ("totals", "sped_severely", "deliveries")
    ]
    # A placeholder row ensures that the fleet-wide row exists even when there are no events.
    placeholder_row = groups.sparkSession.range(1, numPartitions=1).select()
    distinct_counts = _distinct_counts()
    grouping_keys = array(
        when(all_not_null(SECTION_COLUMN), struct(*group_columns)), lit(None)
    )
    aggregated = (
        groups.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("own", explode(array_distinct(grouping_keys)))
        .groupBy("own")
        .agg(F.max("totals").alias("totals"), *alias_columns(distinct_counts))
    )
    values = {name: col("own")[name] for name in group_columns} | {
        name: col(name) for name in distinct_counts
    }
    values["total_events"] = lit(0)
    for name in groups.schema["totals"].dataType.names:
        values[name] = coalesce(col("totals")[name], values.get(name, lit(None)))
    labels = when(all_not_null("own"), array(values[SECTION_COLUMN])).otherwise(
        lit(sections)
    )
    return aggregated.select(*alias_columns(values | {SECTION_COLUMN: explode(labels)}))
