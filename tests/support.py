"""Shared test data builders and assertion helpers."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odograph import schema
from odograph.operators import prepare
from odograph.plans import sql
from odograph.sources.tables import SCHEMAS, table_path

START = datetime(2025, 3, 3, 8, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(seconds: float = 0, **fields: object) -> dict:
    """Build a valid synthetic event timestamped ``seconds`` after ``START``."""
    return {
        "vehicle_id": "V1",
        "delivery_id": "D1",
        "driver_name": "Ann",
        "latitude": 6.5,
        "longitude": 3.3,
        "speed": 30.0,
        "status": "in_transit",
        "timestamp": at(seconds).replace(tzinfo=None).isoformat(),
    } | fields


def make_arrow_table(
    rows: Iterable[Mapping | tuple], spark_schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Iterable, spark_schema: StructType | str
) -> DataFrame:
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def archive(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of archived events with sequential IDs starting at 1."""
    rows = [
        {"event_id": event_id} | fields
        for event_id, fields in enumerate(events, start=1)
    ]
    return make_df(spark, rows, schema.ARCHIVED_EVENT_SCHEMA)


def make_timed_archive(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return prepare.with_valid_event_time(prepare.clean(archive(spark, events)))


def make_message_rows(
    values: Sequence, arrival_seconds: Sequence[float] | None = None
) -> list[dict]:
    """Build Kafka message rows from dicts, strings, bytes or None, one second apart by default."""

    def serialize(value: object) -> bytes | None:
        text = json.dumps(value) if isinstance(value, dict) else value
        return text.encode() if isinstance(text, str) else text

    return [
        {
            "kafka_offset": offset,
            "kafka_partition": 0,
            "topic": "test",
            "value": serialize(value),
            "kafka_time": at(arrival),
            "kafka_time_type": 0,
        }
        for offset, (value, arrival) in enumerate(
            zip(values, arrival_seconds or range(len(values)))
        )
    ]


def messages(
    spark: SparkSession,
    values: Sequence,
    arrival_seconds: Sequence[float] | None = None,
) -> DataFrame:
    return make_df(
        spark, make_message_rows(values, arrival_seconds), schema.MESSAGE_SCHEMA
    )


def write_capture(path: Path, message_rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(message_rows, schema.MESSAGE_SCHEMA), path)
    return str(path)


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Iterable, data_type: str
) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [
        row["y"] for row in records(input_df.select(function(input_df.x).alias("y")))
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, spark_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), spark_schema),
            table_path(str(folder), name),
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return records(run_sql(sql.with_shared_ctes(query), data_dir))


def read_report_section(report_dir: Path, section: str) -> list[dict]:
    """Read the records in one section of a JSON report without using Spark."""
    partition_dir = report_dir / f"section={section}"
    assert partition_dir.is_dir()
    lines = (
        line
        for file in partition_dir.glob("*.json")
        for line in file.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def group_rows(
    items: Iterable[dict], key: str | Callable[[dict], object]
) -> dict[object, list[dict]]:
    """Group rows by a column or key function, preserving input order within each group."""
    groups = defaultdict(list)
    for item in items:
        groups[item[key] if isinstance(key, str) else key(item)].append(item)
    return dict(groups)


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with all timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    projected = (tuple(row[name] for name in columns or row) for row in records(table))
    return sorted(projected, key=_sort_key)


def _sort_key(row: Sequence) -> list:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Per-column ``tolerances`` allow for rounding."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert get_dtypes(actual) == get_dtypes(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by non-double columns first so that floating-point error cannot reorder the rows.
    columns = [
        name
        for name, dtype in sorted(
            get_dtypes(actual), key=lambda pair: pair[1] == "double"
        )
    ]
    for actual_row, expected_row in zip(
        rows(actual, *columns), rows(expected, *columns)
    ):
        for name, a, b in zip(columns, actual_row, expected_row):
            tolerance = (tolerances or {}).get(name, 0) + 1e-9
            assert _is_close(
                a, b, tolerance
            ), f"{name} differs in {columns}:\n{actual_row}\n{expected_row}"


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
