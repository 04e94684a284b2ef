from datetime import datetime

from tablemill.cli import build_parser, find_jobs, main
from tests.support import assert_rows


def test_every_job_is_documented():
    assert all(job.__doc__ for job in find_jobs().values())
    assert "brand_pair_rules" in build_parser().format_help()


def test_cli_options_match_job_parameters():
    parse = build_parser().parse_args
    assert parse(
        ["comments_as_of_time", "data", "--time", "2024-05-02"]
    ).time == datetime(2024, 5, 2)
    assert parse(["business_unit_purchases", "data", "--units", "a", "b"]).units == [
        "a",
        "b",
    ]
    assert parse(["comment_version_retention", "data", "--force"]).force


def test_job_runs_and_saves_result(spark, data_dir, out):
    main(["log_price_histogram", data_dir, "--bins", "7", "--save", out])
    assert spark.read.parquet(out).count() == 7


def test_sql_command_resolves_tables_by_name(spark, data_dir, duck, out):
    statement = "SELECT country, count(*) AS lines FROM retail_lines JOIN stock_prices USING (stock_code) GROUP BY 1"
    main(["sql", data_dir, statement, "--save", out])
    assert_rows(spark.read.parquet(out), duck(statement))
