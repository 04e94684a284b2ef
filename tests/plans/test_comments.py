import random
from datetime import datetime

import numpy as np

from tablemill.plans import comments
from tablemill.plans.comments import sql
from tablemill.plans.comments.search import CHANGE_SCHEMA, QUESTION_SCHEMA
from tablemill.sources.files import read_table
from tablemill.vectors.embedding import DEFAULT_ENCODER, encode_texts
from tests.support import assert_includes_columns, assert_rows, rows

MAY = datetime(2024, 5, 1)
# Synthetic comment change events.
CHANGES = [
    (1, 0, MAY, "insert", "The delivery was late."),
    (2, 0, MAY, "insert", "Late delivery"),
    (2, 1, MAY, "delete", None),
    (3, 0, MAY, "insert", "late delivery"),
    (3, 1, MAY, "update", "Friendly staff"),
    (4, 0, MAY, "insert", "Staff answered late, though kindly and in detail"),
    (5, 1, MAY, "insert", "  "),
]


def test_incremental_index_matches_full_rebuild(spark, data_dir, duck, tmp_path, out):
    changes = read_table(spark, data_dir, "survey_changes")
    input_dir = str(tmp_path / "arrivals")
    for batch_df in (changes.where("commit_version BETWEEN 20 AND 40"), changes):
        batch_df.repartition(2).write.parquet(input_dir, "append")
        index = comments.sync_comment_index(spark, input_dir, out, files_per_batch=1)
    assert_includes_columns(index, duck(sql.indexed_comments_sql()))
    entries = index.toPandas()
    expected_vectors = encode_texts(list(entries.comment_text), DEFAULT_ENCODER)
    np.testing.assert_array_equal(np.vstack(entries.embedding), expected_vectors)
    hits = comments.search_synced_comments(
        spark, out, entries.comment_text[0]
    ).toPandas()
    np.testing.assert_allclose(
        sorted(hits.similarity),
        np.sort(expected_vectors @ expected_vectors[0])[-10:],
        atol=1e-6,
    )


def test_search_returns_only_current_comments(spark, tables, out):
    data_dir = tables(survey_changes=(CHANGE_SCHEMA, CHANGES))
    hits = comments.search_comments(
        spark, data_dir, "LATE delivery?", index_dir=out
    ).orderBy("place")
    assert rows(hits.select("place", "comment_id")) == [(1, 1), (2, 4), (3, 3)]
    index_only_hits = comments.search_comments(
        spark, "nowhere", "friendly", k=1, index_dir=out
    )
    assert rows(index_only_hits.select("question_text", "comment_id")) == [
        ("friendly", 3)
    ]


def test_search_matches_question_topic_with_large_vocabulary(spark, tables):
    rng = random.Random(0)

    def generate_text(topic, num_words):
        return " ".join(
            f"t{topic}w{int(3000 ** rng.random())}" for _ in range(num_words)
        )

    changes = [
        (i, 0, MAY, "insert", f"the {generate_text(i % 12, 25)} and so on")
        for i in range(2400)
    ]
    questions = [
        *((i, f"The {generate_text(i, 4)}?") for i in range(12)),
        (12, "nobody wrote this"),
        (13, None),
        (14, "?"),
    ]
    data_dir = tables(
        survey_changes=(CHANGE_SCHEMA, changes),
        survey_questions=(QUESTION_SCHEMA, questions),
    )
    hits = comments.search_comments(spark, data_dir).selectExpr(
        "question_id", "comment_id % 12"
    )
    assert_rows(hits, [(topic, topic) for topic in range(12)] * 10)


def test_snapshot_is_empty_before_first_commit(spark, tables):
    data_dir = tables(survey_changes=(CHANGE_SCHEMA, CHANGES))
    assert comments.comments_as_of_time(
        spark, data_dir, datetime(2024, 4, 30)
    ).isEmpty()
    assert comments.comments_as_of_time(spark, data_dir, MAY).count() == 4
