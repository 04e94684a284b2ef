"""Readers and writers for Parquet, CSV, JSON Lines and delimited text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemill.functions.columns import ColumnOrName, quote_name, to_column
from tablemill.functions.parsing import parse_as
from tablemill.sources import storage

Schema = StructType | str

# RFC 4180 with a header: quotes are doubled; backslashes, line breaks and surrounding whitespace are preserved.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}
# An unquoted empty field is always null. Using a Unicode noncharacter as nullValue keeps "" as an empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\uffff",
}
# Matches an integer, or a number with a decimal point and an optional exponent.
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+|(?:[0-9]+\.[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"


def to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory under ``data_dir``."""
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories with an explicit schema, preserving its column order even for partitioned data."""
    return (
        spark.read.schema(schema).parquet(*paths).select(*map(to_column, schema.names))
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting its data and schema, then read it back.

    Partitioned output is rebalanced first, so small partitions get one file and large ones are split across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path, "overwrite")
    return read_parquet(df.sparkSession, [path], df.schema)


def read_csv(
    spark: SparkSession, path: str, schema: Schema | None = None, **options: Any
) -> DataFrame:
    """Read CSV files with a header and quoted fields. An explicit schema must match the header's column names.

    Multiline parsing reads each file in a single task; pass ``multiLine=False`` for large files with no embedded
    line breaks. Omitting the schema requires an extra pass to infer it.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **options})
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False)


def read_csv_by_header(
    spark: SparkSession, path: str, types: Mapping[str, str], **options: Any
) -> DataFrame:
    """Read CSV files using the header's column names and order. Columns not listed in ``types`` are strings."""
    columns = spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(path).columns
    schema = ", ".join(
        f"{quote_name(name)} {types.get(name, 'string')}" for name in columns
    )
    return read_csv(spark, path, schema, **options)


def csv_type(text: ColumnOrName) -> Column:
    """Build an aggregate that infers the narrowest numeric type for a string column, falling back to "string"."""
    text = to_column(text)
    max_digits = F.max(
        F.octet_length(text) - (text.startswith("+") | text.startswith("-")).cast("int")
    )
    numeric_type = (
        F.when(F.bool_or(text.contains(".")) | (max_digits > 38), "double")
        .when(max_digits > 18, "decimal(38,0)")
        .otherwise("bigint")
    )
    return F.when(F.bool_and(text.rlike(_NUMBER_PATTERN)), numeric_type).otherwise(
        "string"
    )


def csv_number(text: ColumnOrName) -> Column:
    """Cast a string to double if ``csv_type`` would treat it as numeric; otherwise return null."""
    text = to_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def csv_schema(
    spark: SparkSession, path: str, infer_types: bool = True, **options: Any
) -> StructType:
    """Infer a CSV schema. A column is a string unless ``infer_types`` is set and all its values are numeric.

    Spark's built-in inference would also parse codes like "12E3" or "7D" as numbers, and some strings as timestamps.
    """
    raw_df = spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(path)
    if not infer_types or not raw_df.columns:
        return raw_df.schema
    types = raw_df.agg(*map(csv_type, raw_df.columns)).first()
    return to_struct_type(
        ", ".join(
            f"{quote_name(name)} {dtype}" for name, dtype in zip(raw_df.columns, types)
        )
    )


def write_csv(df: DataFrame, path: str, **options: Any) -> None:
    """Write CSV files that round-trip through ``read_csv``, overwriting existing output."""
    df.write.options(**{**CSV_WRITE_OPTIONS, **options}).csv(path, mode="overwrite")


def read_json_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines files. A malformed line fails the job instead of producing a row of nulls."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_delimited_lines(
    spark: SparkSession, path: str, schema: Schema, separator: str, header: str
) -> DataFrame:
    """Read unquoted delimited text that may contain repeated headers, such as concatenated exports.

    Lines are skipped if their first field equals ``header`` or their field count does not match ``schema``.
    Fields that are empty or cannot be parsed as their declared type become null.
    """
    fields = to_struct_type(schema).fields
    # Wrap the split in a generator so it is evaluated once per line, not once per predicate and field.
    parts = F.explode(F.array(F.split("value", rf"\Q{separator}\E"))).alias("parts")
    lines_df = spark.read.text(path).select(parts)
    records_df = lines_df.where(
        (F.size("parts") == len(fields)) & (F.get("parts", 0) != header)
    )
    return records_df.select(
        *(
            parse_as(
                F.nullif(F.get("parts", index), F.lit("")),
                field.dataType.simpleString(),
            ).alias(field.name)
            for index, field in enumerate(fields)
        )
    )


def export_report(df: DataFrame, path: str, order_by: Sequence[ColumnOrName]) -> None:
    """Write a CSV report sorted by ``order_by`` across files in filename order, with nested columns as JSON."""
    nested_cols = [
        field.name
        for field in df.schema
        if field.dataType.typeName() in ("array", "map", "struct")
    ]
    write_csv(
        df.withColumns(
            {name: F.to_json(to_column(name)) for name in nested_cols}
        ).orderBy(*order_by),
        path,
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts as a local relation, which needs no Python worker to read."""
    schema = to_struct_type(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
