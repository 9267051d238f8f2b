"""Readers for the views of the stored tables that plans use as input."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import prepare
from odograph.sources.tables import ARCHIVE, read_table


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def read_cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clean(read_raw_events(spark, data_dir))


def read_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.enrich(read_cleaned_events(spark, data_dir))


def read_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.with_valid_event_time(read_cleaned_events(spark, data_dir))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.filter_valid_positions(read_cleaned_events(spark, data_dir))


def timed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.with_valid_event_time(read_points(spark, data_dir))
