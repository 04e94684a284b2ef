import re
from pathlib import Path

import pytest

from tablemill.cli import find_jobs

ROOT = Path(__file__).parents[1]
EXAMPLES = re.findall(
    r"```python\n(.*?)```", (ROOT / "README.md").read_text(encoding="utf-8"), re.DOTALL
)


@pytest.mark.parametrize("number", range(len(EXAMPLES)))
def test_readme_example_runs(spark, data_dir, out, number):
    exec(EXAMPLES[number], {"spark": spark, "data": data_dir, "work": out})


def test_job_list_is_complete():
    documented_jobs = re.findall(
        r"^\| `(\w+)`", (ROOT / "JOBS.md").read_text(encoding="utf-8"), re.MULTILINE
    )
    assert sorted(documented_jobs) == sorted(find_jobs())
