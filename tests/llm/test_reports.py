import re
from pathlib import Path

import pytest

from tablemill.cli import build_parser
from tablemill.llm import jobs, sql
from tests.support import assert_rows

SQL_BY_JOB = {
    jobs.embedding_neighbours: sql.EMBEDDING_NEIGHBOURS,
    jobs.near_duplicate_report: sql.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_bytes_report: sql.REPEATED_BYTES,
    jobs.repeated_words_report: sql.REPEATED_WORDS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_report_matches_sql(spark, data_dir, duck, job):
    assert_rows(job(spark, data_dir), duck(SQL_BY_JOB[job]))


def test_every_report_has_a_cli_command():
    parser = build_parser({name: getattr(jobs, name) for name in jobs.__all__})
    assert all(
        parser.parse_args([name, "data"]).job is getattr(jobs, name)
        for name in jobs.__all__
    )
    assert (
        parser.parse_args(
            ["near_duplicate_report", "data", "--threshold", "0.9"]
        ).threshold
        == 0.9
    )


def test_readme_example_runs(spark, data_dir, out):
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1],
        {"spark": spark, "data": data_dir, "work": out},
    )
