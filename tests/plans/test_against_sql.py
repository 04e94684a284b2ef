"""Compare each job's output with the reference SQL query of the same name, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tablemill.cli import find_jobs
from tests.support import assert_rows


def _find_jobs_with_sql():
    for name, job in find_jobs().items():
        module = f"{job.__module__.rpartition('.')[0]}.sql"
        if find_spec(module) and (
            statement := getattr(import_module(module), name.upper(), None)
        ):
            yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize(("job", "statement"), list(_find_jobs_with_sql()))
def test_job_matches_sql(spark, data_dir, duck, job, statement):
    assert_rows(job(spark, data_dir), duck(statement))
