import re
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablemill.ml.scoring import InferenceTable
from tablemill.sources import layout, storage
from tablemill.sources.catalog import Database
from tablemill.sources.files import csv_type, read_csv, read_csv_by_header, write_csv
from tablemill.sources.versioned import (
    SchemaChangeError,
    UnknownVersionError,
    VersionedTable,
)
from tablemill.workspace import collect_at_most, get_shared_root, generate_unique_name
from tests.support import assert_rows, plan, rows


def test_csv_round_trip_preserves_strings(spark, frame, out):
    # Synthetic strings covering CSV edge cases.
    values = [
        "a\r\nb",
        "a\rb",
        "\n",
        "",
        " x ",
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "#c",
        "\\N",
        ",",
        "null",
        "ñ👍",
    ]
    df = frame(
        "text string, time timestamp_ntz",
        [(value, datetime(2024, 3, 10, 2, 30, 0, 123456)) for value in values],
    )
    write_csv(df, out)
    assert_rows(read_csv(spark, out, df.schema), rows(df))
    assert_rows(read_csv_by_header(spark, out, {"time": "timestamp_ntz"}), rows(df))


def test_csv_schema_is_inferred_or_validated_against_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b\n1;x\n")
    assert read_csv(spark, str(tmp_path), sep=";").dtypes == [
        ("a", "int"),
        ("b", "string"),
    ]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "b string, a int", sep=";").collect()


def test_time_travel_by_version_and_timestamp(spark, frame, out):
    table = VersionedTable(spark, out)
    initial_rows = [("Año/Nuevo d'Or ", 1), ("007", 2), (None, 3)]
    initial_version = table.write(
        frame("area string, x int", initial_rows), partition_by=["area"]
    )
    appended_version = table.append(frame("x int, area string", [(4, "007")]))
    table.write(table.read().filter("x > 9"))
    assert_rows(table.read(0), initial_rows)
    assert_rows(
        table.read(as_of=appended_version.committed_at), [*initial_rows, ("007", 4)]
    )
    assert table.read().isEmpty() and table.read().columns == ["area", "x"]
    assert rows(table.history().select("operation", "row_count")) == [
        ("write", 3),
        ("append", 4),
        ("write", 0),
    ]
    for read_kwargs in (
        {"version": 3},
        {"as_of": initial_version.committed_at - timedelta(microseconds=1)},
    ):
        with pytest.raises(UnknownVersionError):
            table.read(**read_kwargs)


def test_schema_evolution_requires_opt_in(spark, frame, out):
    table = VersionedTable(spark, out)
    wider_df = frame("a int, b int", [(2, 3)])
    table.write(frame("a int", [(1,)]))
    with pytest.raises(SchemaChangeError, match=r"added: \['b'\]"):
        table.write(wider_df)
    with pytest.raises(SchemaChangeError, match=r"another type: \['a'\]"):
        table.append(frame("a string", [("x",)]), schema_change="merge")
    table.append(wider_df, schema_change="merge")
    assert_rows(table.read(), [(1, None), (2, 3)])
    table.drop_columns("b")
    assert_rows(table.read(), [(1,), (2,)])
    with pytest.raises(SchemaChangeError, match="dropped"):
        table.append(wider_df, schema_change="merge")
    table.write(frame("c string", [("x",)]), schema_change="replace")
    assert rows(table.history().select("columns")) == [
        (["a"],),
        (["a", "b"],),
        (["a"],),
        (["c"],),
    ]


def test_compaction_merges_only_small_segments(spark, out):
    table = VersionedTable(spark, out)
    for num_rows in (20, 2, 1, 1):
        table.append(spark.range(num_rows))
        table.merge_small_segments(max_segments=3)
    assert list(table.version().segments.values()) == [20, 4]
    assert_rows(table.read(), rows(table.read(3)))


def test_write_part_files_writes_requested_file_count_for_small_input(spark, out):
    assert (
        len(
            layout.write_part_files(
                spark.range(8, numPartitions=8), out, 8
            ).inputFiles()
        )
        == 8
    )


def test_saved_table_can_be_overwritten_from_another_database(spark, out):
    for num_rows in (3, 2):
        assert (
            Database(spark, generate_unique_name("test"), out)
            .save("t", spark.range(num_rows))
            .count()
            == num_rows
        )


def test_failed_write_does_not_commit_version(spark, out):
    table = VersionedTable(spark, out)
    table.write(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        table.write(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "halfway").isNull())
        )
    assert table.version().number == 0 and table.read().count() == 3


def test_write_json_atomic_does_not_overwrite_existing_file(spark, out):
    storage.write_json_atomic(spark, out, 1)
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, out, 2)
    assert storage.read_json(spark, out) == 1


def test_write_clustered_splits_duplicate_rows_across_files(spark, tmp_path, out):
    spark.range(4000).select(F.least("id", F.lit(1000)).alias("key")).write.parquet(
        str(tmp_path / "source")
    )
    clustered_df = layout.write_clustered(
        spark.read.parquet(str(tmp_path / "source")), out, ["key"], min_files=8
    )
    row_counts = [
        count
        for (count,) in rows(layout.summarize_files(clustered_df).select("file_rows"))
    ]
    assert len(row_counts) == 8 and sum(row_counts) == 4000 and max(row_counts) <= 1000


def test_catalog_computes_statistics_and_protects_managed_tables(spark, frame, out):
    database = Database(spark, generate_unique_name("test"), out)
    database.create_as("t", frame("n int, s string", [(1, None), (5, "x"), (5, "x")]))
    assert rows(database.analyze("t")) == [
        ("n", "int", "1", "5", 0, 2),
        ("s", "string", None, None, 1, 1),
    ]
    with pytest.raises(ValueError, match="not an external table"):
        database.register("t", out, "n int")
    assert list(Path(out, "t").glob("*.parquet"))


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
            )
        )
        == "hdfs:///x"
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert collect_at_most(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_external_table_applies_options_and_infers_schema(spark, tmp_path, out):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.csv").write_text(
        "n;x;code;none;day\n1;2;12E3;;2024-01-01\n-7;1.5E7;'4;\nD';;\n"
    )
    database = Database(spark, generate_unique_name("db"), out)
    options = {"sep": ";", "quote": "'", "nullValue": ""}
    df = database.register("t", str(tmp_path / "export"), file_format="csv", **options)
    assert_rows(
        df, [(1, 2.0, "12E3", None, "2024-01-01"), (-7, 1.5e7, "4;\nD", None, None)]
    )
    assert database.describe("t") == {
        "n": "bigint",
        "x": "double",
        "code": "string",
        "none": "string",
        "day": "string",
    }
    database.register(
        "t",
        str(tmp_path / "export"),
        None,
        "csv",
        infer_types=False,
        header=False,
        **options,
    )
    assert database.describe("t") == {f"_c{i}": "string" for i in range(5)}


def test_csv_type_infers_narrowest_type_with_single_regex(frame):
    # Synthetic boundary values for each type.
    cases = [
        ("bigint", ["+" + "9" * 18, "-" + "9" * 18, None]),
        ("decimal(38,0)", ["1", "0" * 19]),
        ("decimal(38,0)", ["-" + "9" * 38]),
        ("double", ["9" * 39]),
        ("double", ["1", "2."]),
        ("double", ["9" * 20, "-.5e-3"]),
        ("string", [None]),
        *(
            ("string", ["1", value])
            for value in ["12E3", ".", "-", "+-1", " 1", "1\n", "NaN", "١", ""]
        ),
    ]
    df = frame(
        "at int, text string",
        [(i, value) for i, (_, values) in enumerate(cases) for value in values],
    )
    types_df = df.groupBy("at").agg(csv_type("text").alias("kind"))
    assert len(set(re.findall(r"RLIKE\(text#\d+, (.*?)\\z", plan(types_df)))) == 1
    assert_rows(
        types_df, [(i, expected_type) for i, (expected_type, _) in enumerate(cases)]
    )


def test_optimize_does_not_rewrite_full_clustered_files(spark, out):
    table = InferenceTable(spark, f"{out}/table")
    database = Database(spark, generate_unique_name("db"), f"{out}/db")
    file_sets = []
    for start, end in [(0, 100), (100, 103), (103, 105)]:
        table.append(spark.range(start, end))
        stats_df = table.optimize(["id"], database, "scores", rows_per_file=50)
        file_sets.append(set(table.read().inputFiles()))
    assert (
        file_sets[0] < file_sets[2]
        and file_sets[1] != file_sets[2]
        and len(file_sets[2]) == 3
    )
    assert stats_df.first().maximum == "104" and database.read("scores").count() == 105
