"""Load invoice files into tables.

Multiline CSV files are not splittable, so each is read by one task. Disable ``multi_line`` to split large files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import (
    quote_name,
    to_column,
    total,
    current_utc_timestamp,
)
from tablemill.functions.parsing import extract_first_integer, parse_month_first_date
from tablemill.operators.cleaning import normalize_nulls
from tablemill.operators.reshaping import stack_aggregates, union_all
from tablemill.sources.catalog import Database, write_files
from tablemill.sources.files import (
    csv_number,
    csv_type,
    create_local_dataframe,
    read_csv,
    read_table,
)
from tablemill.workspace import Workspace, run_in_parallel, generate_unique_name

LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id bigint, country string"
)
LOADED_SCHEMA = (
    "load_no int, invoice_no string, stock_code string, quantity int, unit_price double, "
    "sale_date date, amount double, loaded_at timestamp_ntz"
)
DESCRIPTION_SCHEMA = "export_name string, column_no int, column_name string, column_kind string, value_count bigint, total double"
FILE_FORMATS = ("csv", "json", "parquet", "orc")


def invoice_line_amounts(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    extract_quantity: int = 6,
    multi_line: bool = True,
) -> DataFrame:
    """Read invoice CSV files and add a surrogate key, a numeric invoice number and an amount to each line.

    Lines whose quantity equals ``extract_quantity`` are also saved to the ``quantity_extract`` table. Keys are not
    stable across runs, and duplicate lines get distinct keys.
    """
    lines = normalize_nulls(
        read_csv(spark, csv_dir, LINE_SCHEMA, multiLine=multi_line), [""]
    )
    extract = lines.filter(F.col("quantity") == extract_quantity).select(
        "invoice_no", "quantity"
    )
    Database.of_job(Workspace(spark, "invoice_lines", output_dir), database).save(
        "quantity_extract", extract
    )
    return lines.select(
        F.monotonically_increasing_id().alias("line_key"),
        "invoice_no",
        extract_first_integer("invoice_no").alias("invoice_number"),
        "stock_code",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("amount"),
    )


def rehearse_table_load(
    spark: SparkSession,
    csv_dir: str,
    new_lines: DataFrame,
    output_dir: str | None = None,
    database: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Run invoice CSV files through each SQL load mode and return the control totals after every stage.

    The files are registered as the external table ``invoice_files`` and copied to a managed staging table. The copy
    has ``new_lines`` appended, is overwritten with them, is restored from the files and is then dropped with its data.
    """
    db = Database.of_job(Workspace(spark, "invoice_load", output_dir), database)
    staging_table = generate_unique_name("invoice_lines")

    def compute_control_totals(stage: str, table_name: str = staging_table) -> tuple:
        amount = F.col("quantity") * F.col("unit_price")
        return (
            stage,
            *db.read(table_name)
            .agg(F.count("*"), total("quantity"), total(amount))
            .first(),
        )

    source_lines = db.register(
        "invoice_files", csv_dir, LINE_SCHEMA, "csv", multiLine=multi_line
    )
    stage_totals = [compute_control_totals("external", "invoice_files")]
    db.create_as(staging_table, source_lines)
    try:
        stage_totals.append(compute_control_totals("copied"))
        db.insert(staging_table, new_lines)
        stage_totals.append(compute_control_totals("appended"))
        db.insert(staging_table, new_lines, overwrite=True)
        stage_totals.append(compute_control_totals("replaced"))
        db.insert(staging_table, source_lines, overwrite=True)
        stage_totals.append(compute_control_totals("restored"))
    finally:
        spark.sql(f"DROP TABLE {db.qualified(staging_table)}")
    return create_local_dataframe(
        spark,
        stage_totals,
        "stage string, row_count bigint, quantity bigint, amount double",
    )


def describe_delimited_export(
    spark: SparkSession,
    csv_dir: str,
    table_name: str,
    separator: str = ",",
    header: bool = True,
    quote: str = '"',
    multi_line: bool = True,
    infer_types: bool = True,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register delimited files with an unknown schema as the external table ``table_name`` and profile each column.

    Each column is classified as "integer", "decimal" or "text". Its total is the sum of its numeric values or string
    lengths. Empty fields are read as null. Schema inference and profiling share a single pass over the files.
    """
    db = Database.of_job(Workspace(spark, "delimited_export", output_dir), database)
    options = {
        "sep": separator,
        "header": header,
        "quote": quote,
        "escape": quote,
        "multiLine": multi_line,
    }
    raw_df = db.register(
        table_name, csv_dir, None, "csv", infer_types=False, nullValue="", **options
    )

    # A column's type is unknown until the scan completes, so compute both the numeric and string length totals.
    def build_aggregates(col_name: str) -> dict[str, Column]:
        column = to_column(col_name)
        return {
            "data_type": csv_type(column) if infer_types else F.lit("string"),
            "value_count": F.count(column),
            "lengths": total(F.length(column).cast("double")),
            "numbers": total(csv_number(column)) if infer_types else F.lit(0.0),
        }

    column_stats = stack_aggregates(
        raw_df, {col_name: build_aggregates(col_name) for col_name in raw_df.columns}
    ).collect()
    inferred_schema = ", ".join(
        f"{quote_name(stats.column_name)} {stats.data_type}" for stats in column_stats
    )
    db.register(table_name, csv_dir, inferred_schema, "csv", nullValue="", **options)

    def describe_column(index: int, col_name: str, data_type: str) -> tuple:
        stats = column_stats[index]
        kind = {"string": "text", "double": "decimal"}.get(data_type, "integer")
        return (
            table_name,
            index,
            col_name,
            kind,
            stats.value_count,
            stats.lengths if kind == "text" else stats.numbers,
        )

    descriptions = [
        describe_column(index, *field)
        for index, field in enumerate(db.describe(table_name).items())
    ]
    return create_local_dataframe(spark, descriptions, DESCRIPTION_SCHEMA)


def load_in_increments(
    spark: SparkSession,
    lines: DataFrame,
    manual_lines: DataFrame,
    cutoff: date = date(2024, 1, 1),
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the managed table ``loaded_lines`` and load it in three batches, adding amounts and load timestamps.

    Lines dated before ``cutoff`` are loaded first, then the remaining lines, and finally ``manual_lines``.
    """
    db = Database.of_job(Workspace(spark, "invoice_increments", output_dir), database)
    db.create("loaded_lines", LOADED_SCHEMA)
    sale_date = parse_month_first_date("invoice_date").alias("sale_date")
    dated_lines = lines.select(
        "invoice_no", "stock_code", "quantity", "unit_price", sale_date
    )
    is_before_cutoff = F.coalesce(F.col("sale_date") < cutoff, F.lit(False))
    computed_cols = {
        "amount": F.col("quantity") * F.col("unit_price"),
        "loaded_at": current_utc_timestamp(),
    }
    for load_no, batch in enumerate(
        [
            dated_lines.filter(is_before_cutoff),
            dated_lines.filter(~is_before_cutoff),
            manual_lines,
        ],
        1,
    ):
        db.insert(
            "loaded_lines", batch, computed={"load_no": F.lit(load_no), **computed_cols}
        )
    return db.read("loaded_lines")


def retail_external_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Publish the invoice lines as one external table per file format and return totals by format and country.

    Compare the totals across formats to check for data loss or corruption. Empty strings are stored as null.
    """
    workspace = Workspace(spark, "invoice_formats", output_dir)
    db = Database.of_job(workspace, database)
    lines = normalize_nulls(read_table(spark, data_dir, "retail_lines"), [""])

    def publish_table(file_format: str) -> DataFrame:
        write_files(lines, workspace.path(file_format), file_format)
        table = db.register(
            f"lines_{file_format}",
            workspace.path(file_format),
            lines.schema,
            file_format,
        )
        return table.withColumn("file_format", F.lit(file_format))

    return (
        union_all(run_in_parallel(spark, publish_table, formats))
        .groupBy("file_format", "country")
        .agg(
            F.count("*").alias("lines"),
            F.count("description").alias("described"),
            total(F.length("description")).alias("description_length"),
            total("quantity").alias("quantity"),
        )
    )
