"""Run a corpus report from the command line: ``python -m tablemill.llm <report> <data folder> [options]``."""

from tablemill.cli import main
from tablemill.llm import jobs

main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
