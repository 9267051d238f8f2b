"""JDBC and Parquet sinks for the tracking table.

Writes must be idempotent: a replayed batch adds only the rows that the previous attempt did not
write. A table owned by the job stores each row's batch ID, partition and offset for this purpose. A
table created by other writers has only the ten tracking columns and is loaded via a staging area.
"""

from collections.abc import Mapping
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from odograph import storage
from odograph.operators.prepare import select_tracking_columns
from odograph.schema import (
    MESSAGE_SCHEMA,
    MESSAGE_ID_FIELDS,
    TRACKING_FIELDS,
    TRACKING_SCHEMA,
)
from odograph.sinks.base import Sink
from odograph.sinks.tables import BATCH_ID, AppendTable, batch_folder

_STORED_ROW_SCHEMA = StructType(
    [*TRACKING_SCHEMA, *(MESSAGE_SCHEMA[name] for name in MESSAGE_ID_FIELDS)]
)
_SQL_COLUMNS = ", ".join(f'"{name}"' for name in TRACKING_FIELDS)


class FolderTrackingSink(Sink):
    """Writes the tracking table as Parquet files, partitioned by batch."""

    name = "tracking_table"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = AppendTable(spark, folder, _STORED_ROW_SCHEMA)

    def open(self) -> None:
        storage.make_folder(self._table.spark, self._table.folder)

    def write(self, events: DataFrame, batch_id: int) -> None:
        self._table.append_missing(
            select_tracking_columns(events, *MESSAGE_ID_FIELDS),
            batch_id,
            MESSAGE_ID_FIELDS,
        )

    def read(self) -> DataFrame:
        """Read the table without its metadata columns."""
        return self._table.read().select(*TRACKING_FIELDS)


class ExistingFolderSink(Sink):
    """Appends to an existing Parquet table that has the ten tracking columns and no key.

    Each batch is first written under ``staging``, then its committed files are moved into the
    table. A replay moves any remaining files. Like a checkpoint, ``staging`` must not be shared
    between jobs. It must be on the same file system as the table.
    """

    name = "tracking_table"

    def __init__(self, spark: SparkSession, folder: str, staging: str) -> None:
        self.spark = spark
        self.folder = folder
        self.staging = staging

    def open(self) -> None:
        """Validate that the table exists and matches the tracking schema."""
        actual_schema = self.spark.read.parquet(self.folder).schema
        if {f.name: f.dataType for f in actual_schema} != {
            f.name: f.dataType for f in TRACKING_SCHEMA
        }:
            raise ValueError(
                f"{self.folder} is no tracking table: it holds {actual_schema.simpleString()}"
            )

    def write(self, events: DataFrame, batch_id: int) -> None:
        batch_dir = batch_folder(self.staging, batch_id)
        if storage.latest_version_path(self.spark, batch_dir) is None:
            storage.write_version(select_tracking_columns(events), batch_dir)
        staged_dir = storage.latest_version_path(self.spark, batch_dir)
        # Spark's file names are unique. A file may exist in both locations if a move is
        # implemented as a copy, as on S3.
        for name in storage.list_child_names(self.spark, staged_dir):
            if name.startswith("part-") and not storage.exists(
                self.spark, f"{self.folder}/{name}"
            ):
                storage.move_file(
                    self.spark, f"{staged_dir}/{name}", f"{self.folder}/{name}"
                )

    def read(self) -> DataFrame:
        return self.spark.read.schema(TRACKING_SCHEMA).parquet(self.folder)


class JdbcTrackingSink(Sink):
    """Writes to a database table, which needs only the ten tracking columns and no key.

    Executors insert each batch into a staging table using at most ``max_connections`` connections.
    A single transaction then copies the rows to the tracking table, marks them as copied, and
    purges earlier batches from staging. If Spark retries a task that has already committed, the
    staging table's unique index fails the batch, and the replay completes it. Each job needs its
    own staging table.

    ``options`` are passed to Spark's JDBC connector, e.g. ``user``, ``password`` and ``driver``.
    """

    name = "tracking_table"

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 16,
        staging_table: str | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.table = table
        self.staging_table = staging_table or f"{table}_odograph_staging"
        defaults = {
            "numPartitions": str(max_connections),
            "batchsize": "10000",
            "fetchsize": "10000",
        }
        self.options = {**defaults, **(options or {})}

    def open(self) -> None:
        """Create any missing tables; raise if the target is unreachable or is missing a column."""
        self._insert(self.spark.createDataFrame([], TRACKING_SCHEMA), self.table)
        try:
            self._select(self.staging_table)
        except (PySparkException, Py4JJavaError):
            self._create_staging_table()

    def write(self, events: DataFrame, batch_id: int) -> None:
        df = select_tracking_columns(events, *MESSAGE_ID_FIELDS)
        staged_df = self._select(self.staging_table).filter(col(BATCH_ID) == batch_id)
        if not staged_df.isEmpty():
            df = df.join(
                staged_df.select(*MESSAGE_ID_FIELDS),
                list(MESSAGE_ID_FIELDS),
                "left_anti",
            )
        metadata_columns = {
            BATCH_ID: lit(batch_id).cast("long"),
            "is_copied": lit(False),
        }
        self._insert(df.withColumns(metadata_columns), self.staging_table)

        pending_filter = f'"{BATCH_ID}" = {batch_id:d} AND NOT "is_copied"'
        self._transaction(
            f"INSERT INTO {self.table} ({_SQL_COLUMNS})"
            f" SELECT {_SQL_COLUMNS} FROM {self.staging_table} WHERE {pending_filter}",
            f'UPDATE {self.staging_table} SET "is_copied" = TRUE WHERE {pending_filter}',
            f'DELETE FROM {self.staging_table} WHERE "{BATCH_ID}" <> {batch_id:d} AND "is_copied"',
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioning on ``speed`` because there is no key."""
        partitioning = {"column": "speed", "lowerBound": 0, "upperBound": 100}
        df = self._select(
            self.table, numPartitions=self.options["numPartitions"], **partitioning
        )
        return df.select(*TRACKING_FIELDS)

    def _create_staging_table(self) -> None:
        key_types = {
            BATCH_ID: "BIGINT",
            "kafka_partition": "INTEGER",
            "kafka_offset": "BIGINT",
        }
        key_columns = ", ".join(
            f'CAST(0 AS {sql_type}) AS "{name}"' for name, sql_type in key_types.items()
        )
        key_names = ", ".join(f'"{name}"' for name in key_types)
        index_name = f"{self.staging_table.rpartition('.')[2]}_key"
        self._transaction(
            f"CREATE TABLE {self.staging_table} AS SELECT {_SQL_COLUMNS}, {key_columns},"
            f' FALSE AS "is_copied" FROM {self.table} WITH NO DATA',
            f"CREATE UNIQUE INDEX {index_name} ON {self.staging_table} ({key_names})",
        )

    def _select(self, relation: str, **partitioning: object) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, properties=self.options, **partitioning
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="append", properties=self.options)

    def _transaction(self, *statements: str) -> None:
        """Execute statements in a single database transaction. No rows pass through Spark."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
