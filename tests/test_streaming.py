import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablemill.ml.scoring import RuleModel
from tablemill.sources.versioned import VersionedTable
from tablemill.streaming.index import EmbeddingIndex
from tablemill.streaming.latest import LatestRecordTable
from tablemill.streaming.scoring import score_and_log_batch, score_and_log_stream
from tablemill.streaming.triggers import read_file_stream, for_each_batch
from tests.support import assert_rows

CHANGE_SCHEMA = "key int, time int, x int"


def test_merge_keeps_latest_records_across_batches_compaction_and_replays(
    spark, frame, out
):
    rng = random.Random(0)
    changes = [
        (rng.randrange(8), time, rng.choice([None, 1]))
        for time in rng.sample(range(99), 40)
    ]
    table = LatestRecordTable(spark, out, ["key"], ["time"], max_segments=2)
    for start in range(0, 40, 10):
        table.merge(
            frame(
                CHANGE_SCHEMA,
                [*changes[start : start + 10], (None, 999, 0), (1, None, 0)],
            )
        )
        assert_rows(
            table.read(),
            list({row[0]: row for row in sorted(changes[: start + 10])}.values()),
        )
    version_before_replay = table.versions.version()
    table.merge(frame(CHANGE_SCHEMA, changes))
    assert (
        table.versions.version() == version_before_replay
        and len(version_before_replay.segments) <= 2
    )


def test_small_batches_do_not_rewrite_large_table(spark, frame, out, as_if_large):
    table = LatestRecordTable(spark, out, ["key"], ["time"], max_segments=2)
    table.merge(frame(CHANGE_SCHEMA, [(key, 0, 0) for key in range(100)]))
    for time in (1, 3, 2, 4):
        table.merge(frame(CHANGE_SCHEMA, [(0, time, time)]))
    assert_rows(table.read(), [(0, 4, 4), *((key, 0, 0) for key in range(1, 100))])
    assert list(table.versions.version().segments.values()) == [100, 3]


def test_only_new_and_changed_texts_are_encoded(spark, frame, out):
    def merge_changes(expected_texts, changes):
        def encoder(texts):
            assert set(texts) <= expected_texts
            return [[1.0, 0.0] if text == "same" else [0.0, 1.0] for text in texts]

        index = EmbeddingIndex(spark, out, "key", "text", encoder)
        index.merge(
            frame(
                "key int, commit_version int, change_type string, text string", changes
            )
        )
        return index.entries().select("key", "commit_version", "embedding")

    merge_changes(
        {"same"},
        [*((key, 1, "insert", "same") for key in (1, 2, 3, 4)), (5, 9, "delete", None)],
    )
    changes = [
        (1, 2, "update", "same"),
        (2, 2, "update", "new"),
        (3, 2, "delete", "same"),
        (4, 2, "update", " "),
    ]
    assert_rows(
        merge_changes({"new"}, [*changes, (5, 1, "insert", "late")]),
        [(1, 2, [1.0, 0.0]), (2, 2, [0.0, 1.0])],
    )


def test_batch_retry_after_write_does_not_log_duplicates(spark, frame, tmp_path, out):
    input_dir = str(tmp_path / "arrivals")
    checkpoint_dir = str(tmp_path / "checkpoint")
    frame(CHANGE_SCHEMA, [(key, 0, key) for key in range(6)]).repartition(
        2
    ).write.parquet(input_dir)
    stream_df = read_file_stream(spark, input_dir, CHANGE_SCHEMA, 1)
    model = RuleModel("x * 2")
    log_table = VersionedTable(spark, out)

    def write_then_fail(batch_df):
        score_and_log_batch(batch_df, model, "key", log_table)
        raise RuntimeError("lost")

    with pytest.raises(StreamingQueryException):
        for_each_batch(stream_df, write_then_fail, checkpoint_dir)
    assert 0 < log_table.read().count() < 6
    score_and_log_stream(stream_df, model, "key", log_table, checkpoint_dir)
    assert_rows(log_table.read(), [(key, 0, key, 2 * key) for key in range(6)])


def test_sync_without_input_files_produces_empty_table(spark, tmp_path, out):
    Path(input_dir := tmp_path / "arrivals").mkdir()
    table = LatestRecordTable(spark, out, ["key"], ["time"])
    table.sync(
        read_file_stream(spark, str(input_dir), CHANGE_SCHEMA),
        str(tmp_path / "checkpoint"),
    )
    assert table.read().isEmpty()
