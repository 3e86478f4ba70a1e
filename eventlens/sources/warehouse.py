"""Warehouse extracts and loads, through Spark's catalog or a connector."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens import files

SESSION_CATALOG = "spark_catalog"


class TableName(NamedTuple):
    database: str
    schema: str
    table: str


class Warehouse(Protocol):
    # Whether loading different rows under an existing load ID overwrites that load.
    replaces_loads: ClassVar[bool]

    def read_table(self, database: str, schema: str, table: str) -> DataFrame:
        """Read a full table, lowercasing its column names."""

    def read_query(self, query: str, table: str = "") -> DataFrame:
        """Run a SQL query with the options for `table`, lowercasing the result's column names."""

    def read_newest(
        self, name: TableName, key: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Read at least the latest row per key by `order_by`, with nulls ranked lowest."""

    def append_once(
        self, df: DataFrame, name: TableName, load_column: str, load_id: str
    ) -> None:
        """Idempotently append rows to a table, tagged with `load_id` in `load_column`."""


def lowercase_column_names(df: DataFrame) -> DataFrame:
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(set(df.columns)):
        raise ValueError(f"column names differ only in case: {df.columns}")
    return df.toDF(*names)


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse of the Spark session's tables. A database is a catalog, such as `spark_catalog`.

    If `location` is set, new tables are stored under it, so a later session can recover their data
    even without a persistent metastore.
    """

    spark: SparkSession
    location: str | None = None
    replaces_loads: ClassVar[bool] = True

    def read_table(self, database: str, schema: str, table: str) -> DataFrame:
        return lowercase_column_names(
            self.spark.read.table(_quote_identifier(database, schema, table))
        )

    def read_query(self, query: str, table: str = "") -> DataFrame:
        return lowercase_column_names(self.spark.sql(query))

    def read_newest(
        self, name: TableName, key: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Read all rows. Spark has to sort them itself, which is cheaper after filtering."""
        return self.read_table(*name)

    def append_once(
        self, df: DataFrame, name: TableName, load_column: str, load_id: str
    ) -> None:
        """Write the load to its own partition, so a rerun overwrites only that load's rows."""
        table = _quote_identifier(*name)
        partition_column = _quote_identifier(load_column)
        if not self.spark.catalog.tableExists(table):
            self._create_table(name, df.schema, partition_column)
        target_columns = self.spark.read.table(table).drop(load_column).columns
        self.spark.sql(
            f"INSERT OVERWRITE {table} PARTITION ({partition_column} = :load) SELECT * FROM {{rows}}",
            args={"load": load_id},
            rows=df.select(*target_columns),
        )

    def create_schema(self, database: str, schema: str) -> None:
        """Create a schema if it does not exist."""
        self._create(
            f"SCHEMA IF NOT EXISTS {_quote_identifier(database, schema)}", schema
        )

    def _create_table(
        self, name: TableName, table_schema: StructType, partition_column: str
    ) -> None:
        self.create_schema(name.database, name.schema)
        folder = f"{name.schema}/{name.table}"
        self._create(
            f"TABLE {_quote_identifier(*name)} ({table_schema.toNullable().toDDL()}, {partition_column} string)"
            f" USING parquet PARTITIONED BY ({partition_column})",
            folder,
        )
        if self.location and files.names(self.spark, f"{self.location}/{folder}"):
            self.spark.catalog.recoverPartitions(_quote_identifier(*name))

    def _create(self, definition: str, folder: str) -> None:
        if self.location:
            # Spark would resolve a relative path against its own warehouse directory.
            sql_args = {
                "location": files.make_folder(self.spark, f"{self.location}/{folder}")
            }
            self.spark.sql(f"CREATE {definition} LOCATION :location", args=sql_args)
        else:
            self.spark.sql(f"CREATE {definition}")


@dataclass(frozen=True)
class ConnectorWarehouse:
    """A warehouse accessed through a data source that takes `dbtable` and `query`, such as `jdbc`.

    `options` contain the connection settings. They are passed to the connector and never stored or
    displayed. An option named `TABLE:option` applies only to reads of that table, for example
    `dim_user:partitionColumn` to read `dim_user` in parallel over several connections.
    """

    spark: SparkSession
    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    replaces_loads: ClassVar[bool] = False

    def read_table(self, database: str, schema: str, table: str) -> DataFrame:
        return self._read(
            table, dbtable=_format_connector_identifier(database, schema, table)
        )

    def read_query(self, query: str, table: str = "") -> DataFrame:
        """Run `query` with the options for `table`."""
        # Connectors wrap the query in a subquery, where a trailing semicolon is a syntax error.
        query = query.strip().rstrip(";")
        if "partitioncolumn" in map(str.lower, self._options_for(table)):
            # JDBC supports partitioned reads only with `dbtable`.
            return self._read(table, dbtable=f"({query}) extracted")
        return self._read(table, query=query)

    def read_newest(
        self, name: TableName, key: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Read the latest row per key, pushing deduplication down to the warehouse."""
        return self.read_query(newest_query(name, key, order_by), name.table).drop(
            "version_place"
        )

    def append_once(
        self, df: DataFrame, name: TableName, load_column: str, load_id: str
    ) -> None:
        """Append only the rows still missing from the load, since connectors are append-only."""
        load_df = df.withColumn(load_column, F.lit(load_id))
        # An empty append creates the table if this is its first load.
        self._append(load_df.limit(0), name)
        existing_df = (
            self.read_table(*name)
            .filter(F.col(load_column) == load_id)
            .to(load_df.schema.toNullable())
        )
        if existing_df.isEmpty():
            self._append(load_df, name)
        elif existing_df.exceptAll(load_df).isEmpty():
            self._append(load_df.exceptAll(existing_df), name)
        else:
            raise ValueError(
                f"{_format_connector_identifier(*name)} already holds other rows for {load_column} {load_id}"
            )

    def _options_for(self, table: str) -> dict[str, str]:
        scoped_options = sorted(
            (*name.rpartition(":"), value) for name, value in self.options.items()
        )
        scopes = ("", table.lower())
        return {
            name: value
            for scope, _, name, value in scoped_options
            if scope.lower() in scopes
        }

    def _read(self, table: str, **source_options: str) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(
            **self._options_for(table)
        )
        return lowercase_column_names(reader.options(**source_options).load())

    def _append(self, df: DataFrame, name: TableName) -> None:
        writer = df.write.format(self.connector).options(**self._options_for(""))
        writer.option("dbtable", _format_connector_identifier(*name)).mode(
            "append"
        ).save()


def newest_query(name: TableName, key: str, order_by: Sequence[str]) -> str:
    """Build SQL for the latest row per key by `order_by` (nulls lowest), adding `version_place`."""
    # Not every dialect supports NULLS LAST.
    sort_exprs = [
        f"CASE WHEN {column} IS NULL THEN 1 ELSE 0 END, {column} DESC"
        for column in order_by
    ]
    row_number = (
        f"ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {', '.join(sort_exprs)})"
    )
    ranked_query = f"SELECT v.*, {row_number} AS version_place FROM {_format_connector_identifier(*name)} v"
    return f"SELECT * FROM ({ranked_query}) ranked WHERE version_place = 1"


def build_time_range_query(
    name: TableName,
    columns: Sequence[str],
    time_column: str,
    start: datetime,
    end: datetime,
) -> str:
    """Build SQL for the rows where `start < time_column <= end`, given naive datetime bounds."""
    # String literals are coerced to the column's type; a typed literal could introduce a time zone.
    predicate = f"{time_column} > '{start.isoformat(' ')}' AND {time_column} <= '{end.isoformat(' ')}'"
    return f"SELECT {', '.join(columns)} FROM {_format_connector_identifier(*name)} WHERE {predicate}"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _format_connector_identifier(*parts: str) -> str:
    """Build a qualified name for a connector from unquoted or double-quoted identifiers."""
    for part in parts:
        if not re.fullmatch(r'[\w$]+|"[^"]+"', part):
            raise ValueError(f"not an identifier: {part!r}")
    return ".".join(parts)
