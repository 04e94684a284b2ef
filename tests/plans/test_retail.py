from datetime import date
from pathlib import Path

import pytest

from tablemill.plans import retail
from tablemill.plans.retail import sql
from tablemill.plans.retail.loading import FILE_FORMATS, LINE_SCHEMA
from tablemill.plans.retail.sales import revenue_at_list_prices
from tablemill.sources.files import read_table, write_csv
from tablemill.sources.versioned import utc_now
from tablemill.workspace import get_partition_count, generate_unique_name
from tests.support import assert_includes_columns, assert_rows, plan, rows, settings

# Synthetic invoice lines covering text edge cases.
INVOICE_LINES = [
    ("C0012", "A", 'say "hi", \\ ', 6, "3/7/2024 9:05", 2.5, 1, "Perú"),
    ("C0012", "A", 'say "hi", \\ ', 6, "3/7/2024 9:05", 2.5, 1, "Perú"),
    ("none", "", "two\r\nlines\\", -2, "2/30/2024 9:05", 1.0, None, ""),
    ("9" * 20, "B", "", 3, "", None, 2, " Perú"),
    (None,) * 8,
]


@pytest.fixture
def csv_dir(frame, tmp_path):
    write_csv(frame(LINE_SCHEMA, INVOICE_LINES), str(tmp_path / "csv"))
    return str(tmp_path / "csv")


def test_line_amounts(spark, csv_dir, out):
    result = retail.invoice_line_amounts(spark, csv_dir, out, database="line_amounts")
    assert len(set(rows(result.select("line_key")))) == len(INVOICE_LINES)
    expected = [("C0012", 12, "A", 6, 2.5, 15.0)] * 2
    expected += [
        ("none", None, None, -2, 1.0, -2.0),
        ("9" * 20, None, "B", 3, None, None),
        (None,) * 6,
    ]
    assert_rows(result.drop("line_key"), expected)
    assert_rows(spark.table("line_amounts.quantity_extract"), [("C0012", 6)] * 2)


def test_table_load_drops_copy_and_preserves_source_files(spark, frame, csv_dir, out):
    new_lines = frame("unit_price double, quantity int", [(0.5, 10)])
    result = retail.rehearse_table_load(
        spark, csv_dir, new_lines, out, database="table_load"
    )
    source_totals = (5, 13, 28.0)
    assert rows(result) == [
        ("external", *source_totals),
        ("copied", *source_totals),
        ("appended", 6, 23, 33.0),
        ("replaced", 1, 10, 5.0),
        ("restored", *source_totals),
    ]
    assert not list(Path(out).rglob("*.parquet"))
    assert_rows(spark.table("table_load.invoice_files"), INVOICE_LINES)


def test_all_formats_preserve_special_characters(spark, tables, out):
    retail.retail_external_formats(
        spark,
        tables(retail_lines=(LINE_SCHEMA, INVOICE_LINES)),
        out,
        database="formats",
    )
    for file_format in FILE_FORMATS:
        table = f"formats.lines_{file_format}"
        assert_rows(
            spark.table(table),
            [
                tuple(None if value == "" else value for value in line)
                for line in INVOICE_LINES
            ],
        )
        spark.sql(f"DROP TABLE {table}")
        assert list(Path(out, file_format).glob("part-*"))


def test_revenue_matches_sql_when_prices_are_too_large_to_broadcast(
    spark, data_dir, duck, as_if_large
):
    result = retail.skewed_daily_revenue(spark, data_dir)
    assert "SortMergeJoin" in plan(result)
    assert_rows(result, duck(sql.SKEWED_DAILY_REVENUE))


def test_cheap_item_revenue_uses_predicate_pushdown_and_broadcast_join(spark, data_dir):
    physical_plan = plan(retail.cheap_item_revenue(spark, data_dir))
    assert (
        "BroadcastHashJoin" in physical_plan
        and "LessThan(list_price,10)" in physical_plan
    )
    assert (
        "ReadSchema: struct<stock_code:string,quantity:int,invoice_date:string>"
        in physical_plan
    )


def test_revenue_does_not_overflow_32_bits(frame):
    lines = frame(
        "stock_code string, quantity int, invoice_date string",
        [("A", 2**31 - 1, "1/2/2024 0:00")] * 2,
    )
    result = revenue_at_list_prices(
        lines, frame("stock_code string, list_price int", [("A", 999)])
    )
    assert rows(result) == [(date(2024, 1, 2), 2, 2 * 999 * (2**31 - 1))]


def test_top_products_month_filter_prunes_partitions(spark, data_dir):
    month_df = retail.monthly_top_products(spark, data_dir).filter(
        "invoice_month = 202303"
    )
    assert "PartitionFilters: [isnotnull(invoice_month" in plan(month_df)


def test_profile(spark, data_dir, duck):
    result = retail.retail_profile(spark, data_dir)
    assert_includes_columns(result, duck(sql.PROFILE_WITHOUT_TOP_VALUE))
    for name, value, count in rows(
        result.select("column_name", "top_value", "top_count")
    ):
        assert rows(
            duck(f"SELECT count(*) FROM retail_lines WHERE {name} = $${value}$$")
        ) == [(count,)]


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(
    spark, data_dir, out
):
    lines = read_table(spark, data_dir, "retail_lines").filter(
        "description NOT RLIKE '[\\r\\n]'"
    )
    write_csv(lines.coalesce(1), out)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        result = retail.invoice_line_amounts(spark, out, multi_line=False)
        assert get_partition_count(result) > 2 and result.count() == lines.count()


def test_load_timestamps_are_utc(spark, frame):
    invoice_dates = ["12/31/2023 9:05", "1/1/2024 0:00", None] * 2
    lines = frame(
        LINE_SCHEMA,
        [("1", "A", "", 2, invoice_date, 1.5, 1, "") for invoice_date in invoice_dates],
    )
    start = utc_now()
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        loaded_df = retail.load_in_increments(
            spark, lines, frame("quantity int, unit_price double", [(3, None)])
        )
    expected = [
        (1, date(2023, 12, 31), 3.0),
        (2, date(2024, 1, 1), 3.0),
        (2, None, 3.0),
    ] * 2 + [(3, None, None)]
    assert_rows(loaded_df.select("load_no", "sale_date", "amount"), expected)
    timestamps = [
        start,
        *(
            ts
            for _, ts in sorted(
                rows(loaded_df.select("load_no", "loaded_at").distinct())
            )
        ),
        utc_now(),
    ]
    assert len(timestamps) == 5 and timestamps == sorted(timestamps)


def test_export_is_scanned_once_for_type_inference_and_profiling(spark, tmp_path, out):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    export_dir = tmp_path / "export"
    export_dir.mkdir()
    file_size = (export_dir / "a.csv").write_text(
        "n,text\n" + f"2,{'x' * 100}\n" * 200_000
    )
    bytes_before = get_bytes_read()
    profile_df = retail.describe_delimited_export(
        spark, str(export_dir), "t", output_dir=out
    )
    assert_rows(
        profile_df,
        [
            ("t", 0, "n", "integer", 200_000, 4e5),
            ("t", 1, "text", "text", 200_000, 2e7),
        ],
    )
    assert file_size <= get_bytes_read() - bytes_before < 1.5 * file_size


def test_export_with_malformed_rows_is_profiled_and_registered_with_correct_schema(
    spark, tmp_path, out
):
    # Synthetic data: duplicate and empty rows, missing and extra fields, a mixed-type column and a header-only file.
    header = "n,a.b,long,code,none\n"
    duplicate_row = f"+1,2,{10**19},7,\n"
    export_dir = tmp_path / "export"
    database = generate_unique_name("db")
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        header + 2 * duplicate_row + ',,,,""\n-007\n0,-.5E1,-1,12E3,,more\n,,," 1\n",\n'
    )
    (export_dir / "b.csv").write_text(header)

    def describe_export(**options):
        result = retail.describe_delimited_export(
            spark, str(export_dir), "t", output_dir=out, database=database, **options
        )
        return rows(result.drop("export_name", "column_no")), [
            dtype for _, dtype in spark.table(f"{database}.t").dtypes
        ]

    text_stats = [("code", "text", 4, 9.0), ("none", "text", 0, 0.0)]
    numeric_stats = [
        ("n", "integer", 4, -5.0),
        ("a.b", "decimal", 3, -1.0),
        ("long", "integer", 3, 2e19),
    ]
    assert describe_export() == (
        numeric_stats + text_stats,
        ["bigint", "double", "decimal(38,0)", "string", "string"],
    )
    length_stats = [
        ("n", "text", 4, 9.0),
        ("a.b", "text", 3, 7.0),
        ("long", "text", 3, 42.0),
    ]
    assert describe_export(infer_types=False) == (
        length_stats + text_stats,
        ["string"] * 5,
    )
