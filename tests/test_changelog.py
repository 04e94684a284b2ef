import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablemill.operators.changelog import ChangeLog
from tablemill.sources.versioned import UnknownVersionError
from tests.support import assert_rows

# Commit day offset per version. Version 2 was committed last, so the retained versions are not consecutive.
DAY_OFFSET_BY_VERSION = {0: 0, 1: 1, 2: 20, 4: 3, 5: 12, 7: 13, 8: 5, 9: 6}
RETAINED_VERSIONS = {2, 7, 9}
CHANGE_TYPES = ["insert", "update", "delete"]
rng = random.Random(3)
CHANGES = [
    (
        key,
        version,
        datetime(2024, 5, 1) + timedelta(day),
        rng.choice(CHANGE_TYPES),
        rng.randrange(99),
    )
    for version, day in DAY_OFFSET_BY_VERSION.items()
    for key in rng.sample(range(12), 5)
]


def _expected_snapshot(version):
    latest_by_key = {change[0]: change for change in CHANGES if change[1] <= version}
    return [change for change in latest_by_key.values() if change[3] != "delete"]


@pytest.fixture
def changes(frame, as_if_large):
    schema = "key int, commit_version bigint, committed_at timestamp_ntz, change_type string, x int"
    return ChangeLog(frame(schema, CHANGES[::-1] + CHANGES[::3]), "key")


def test_snapshots_and_history_match_changelog_replay(changes):
    assert_rows(changes.snapshot(6), _expected_snapshot(6))
    assert_rows(
        changes.history().select("commit_version", "live_rows"),
        [(v, len(_expected_snapshot(v))) for v in DAY_OFFSET_BY_VERSION],
    )
    assert changes.version_at(datetime(2024, 5, 6)) == 8


def test_retention_keeps_only_rows_required_by_retained_versions(spark, changes, out):
    store = changes.retain(out)
    for version in RETAINED_VERSIONS:
        assert_rows(
            store.read(version).select(*changes.changes.columns),
            _expected_snapshot(version),
        )
    assert spark.read.parquet(store.rows_path).count() == len(
        {row for version in RETAINED_VERSIONS for row in _expected_snapshot(version)}
    )
    expected = [
        (
            v,
            (
                sum(row[4] for row in _expected_snapshot(v))
                if v in RETAINED_VERSIONS
                else None
            ),
        )
        for v in DAY_OFFSET_BY_VERSION
    ]
    assert_rows(
        store.totals({"amount": F.col("x")}).select("commit_version", "amount"),
        expected,
    )
    with pytest.raises(UnknownVersionError):
        store.read(8)


def test_short_retention_requires_force(changes, out):
    with pytest.raises(ValueError, match="force"):
        changes.retain(out, hours=0)
    versions = changes.retain(out, hours=0, force=True).versions()
    assert_rows(versions.filter("kept").select("commit_version"), [(2,), (9,)])
