"""Create, register and query tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablemill.functions.columns import quote_name
from tablemill.sources import storage
from tablemill.sources.files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    Schema,
    to_struct_type,
    csv_schema,
    create_local_dataframe,
    read_table,
)
from tablemill.workspace import Workspace, generate_unique_name


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement after registering the ``data_dir`` tables it mentions as temporary views."""
    for name in storage.list_names(spark, data_dir):
        table = name.removesuffix(".parquet")
        if table != name and table.lower() in statement.lower():
            read_table(spark, data_dir, table).createOrReplaceTempView(
                quote_name(table)
            )
    return spark.sql(statement)


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Overwrite ``path`` with files that ``Database.register`` can register as an external table."""
    options = CSV_WRITE_OPTIONS if file_format == "csv" else {}
    df.write.save(path, format=file_format, mode="overwrite", **options)


class Database:
    """A schema in the session catalog, created if it does not exist. Tables are stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        # Qualify the path because the catalog resolves relative paths against its warehouse directory.
        self.location = storage.qualify_path(spark, location)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(name)} LOCATION :folder",
            {"folder": self.location},
        )

    @classmethod
    def of_job(cls, workspace: Workspace, name: str | None = None) -> Database:
        """Return a database in the job's workspace, generating a unique name if none is given."""
        return cls(
            workspace.spark,
            name or generate_unique_name(workspace.job),
            workspace.path("warehouse"),
        )

    def qualified(self, table: str) -> str:
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def register(
        self,
        table: str,
        path: str,
        schema: Schema | None = None,
        file_format: str = "parquet",
        infer_types: bool = True,
        **options: Any,
    ) -> DataFrame:
        """Register existing files as an external table. Dropping or re-registering it does not affect the files.

        ``options`` are passed to Spark's reader. If ``schema`` is omitted, it is inferred from the files. A CSV
        column is inferred as numeric if all its values are numeric; ``infer_types=False`` keeps all as strings.
        """
        options = {
            name: str(value).lower() if isinstance(value, bool) else value
            for name, value in options.items()
        }
        if file_format == "csv":
            options = CSV_READ_OPTIONS | options
            schema = schema or csv_schema(self.spark, path, infer_types, **options)
        name = self._free_external_name(table)
        location = storage.qualify_path(self.spark, path)
        return self.spark.catalog.createTable(
            name, location, file_format, schema and to_struct_type(schema), **options
        )

    def register_folders(
        self, table: str, root: str, folders: Iterable[str], schema: StructType
    ) -> None:
        """Register the given Parquet directories under ``root`` as an external table partitioned by ``folder``."""
        name = self._free_external_name(table)
        root = storage.qualify_path(self.spark, root)
        table_ddl = (
            f"({schema.toDDL()}, folder string) USING parquet PARTITIONED BY (folder)"
        )
        self.spark.sql(
            f"CREATE TABLE {name} {table_ddl} LOCATION :root", {"root": root}
        )
        for folder in folders:
            sql_args = {"folder": folder, "path": storage.join(root, folder)}
            self.spark.sql(
                f"ALTER TABLE {name} ADD PARTITION (folder = :folder) LOCATION :path",
                sql_args,
            )

    def _free_external_name(self, table: str) -> str:
        name = self.qualified(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} already exists and is not an external table")
            self.spark.sql(f"DROP TABLE {name}")
        return name

    def describe(self, table: str) -> dict[str, str]:
        """Return a mapping of column names to their catalog data types."""
        return {
            column.name: column.dataType
            for column in self.spark.catalog.listColumns(self.qualified(table))
        }

    def create(self, table: str, schema: Schema) -> None:
        """Create an empty managed table. Fails if the table already exists."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({to_struct_type(schema).toDDL()}) USING parquet"
        )

    def create_as(self, table: str, query: DataFrame) -> None:
        """Create a managed table from a query (CTAS). Fails if the table already exists."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} USING parquet AS TABLE {{query}}",
            query=query,
        )

    def save(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write and register a table, overwriting its data and schema, then read it back.

        The table is external, so it can also be overwritten from a session in which it is not registered.
        """
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = output_df.write.partitionBy(*partition_by).option(
            "path", storage.join(self.location, table)
        )
        writer.option("partitionOverwriteMode", "static").saveAsTable(
            self.qualified(table), "parquet", "overwrite"
        )
        return self.read(table).select(*map(quote_name, df.columns))

    def insert(
        self,
        table: str,
        df: DataFrame,
        overwrite: bool = False,
        computed: Mapping[str, Column] | None = None,
    ) -> None:
        """Append to or overwrite a table, matching columns by name and evaluating ``computed`` columns on insert.

        Table columns missing from both ``df`` and ``computed`` are set to null.
        """
        df = df.withColumns(dict(computed or {}))
        insert_mode = "OVERWRITE" if overwrite else "INTO"
        columns = ", ".join(map(quote_name, df.columns))
        self.spark.sql(
            f"INSERT {insert_mode} {self.qualified(table)} ({columns}) TABLE {{rows}}",
            rows=df,
        )

    def analyze(self, table: str) -> DataFrame:
        """Compute optimizer statistics for all columns and return one row per column."""
        name = self.qualified(table)
        self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
        column_metadata = [
            dict(
                self.spark.sql(
                    f"DESCRIBE EXTENDED {name} {quote_name(column)}"
                ).collect()
            )
            for column in self.read(table).columns
        ]
        statistics = [
            (
                info["col_name"],
                info["data_type"],
                *(
                    None if info[stat] == "NULL" else info[stat]
                    for stat in ("min", "max")
                ),
                int(info["num_nulls"]),
                int(info["distinct_count"]),
            )
            for info in column_metadata
        ]
        return create_local_dataframe(
            self.spark,
            statistics,
            "column_name string, data_type string, minimum string, maximum string, "
            "null_count bigint, distinct_estimate bigint",
        )
