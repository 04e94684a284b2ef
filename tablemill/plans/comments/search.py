"""Build, sync and search an embedding index of customer comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import is_not_blank
from tablemill.ml.persistence import load_model, save_model
from tablemill.operators.changelog import VERSION_COL
from tablemill.operators.joins import broadcast_if_small
from tablemill.plans.comments.versions import KEY, TEXT_COL, read_comment_changelog
from tablemill.sources import storage
from tablemill.sources.files import create_local_dataframe, read_table
from tablemill.streaming.index import EmbeddingIndex
from tablemill.streaming.triggers import read_file_stream
from tablemill.vectors.embedding import DEFAULT_ENCODER, Encoder, embed
from tablemill.vectors.latent import LatentEncoder
from tablemill.vectors.search import find_nearest_neighbors
from tablemill.vectors.staleness import plan_index_actions
from tablemill.workspace import (
    Workspace,
    materialize,
    generate_folder_path,
    ensure_min_partitions,
)

CHANGE_SCHEMA = "comment_id bigint, commit_version bigint, committed_at timestamp_ntz, change_type string, comment_text string"
QUESTION_SCHEMA = "question_id bigint, question_text string"


def comment_index_actions(
    spark: SparkSession, data_dir: str, indexed_version: int = 40
) -> DataFrame:
    """Return the action per comment (add, reencode, drop or keep) to refresh an index built at ``indexed_version``."""
    changelog = read_comment_changelog(spark, data_dir)
    return plan_index_actions(
        changelog.snapshot(indexed_version), changelog.snapshot(), KEY, TEXT_COL
    )


def sync_comment_index(
    spark: SparkSession,
    changes_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Apply new change files to the index in ``output_dir`` and return its entries."""
    workspace = Workspace(spark, "comment_index", output_dir)
    index = EmbeddingIndex(spark, workspace.path("index"), KEY, TEXT_COL, encoder)
    index.sync(
        read_file_stream(spark, changes_dir, CHANGE_SCHEMA, files_per_batch),
        workspace.path("checkpoint"),
    )
    return index.entries().select(KEY, VERSION_COL, TEXT_COL, "embedding")


def build_search_index(spark: SparkSession, data_dir: str, index_dir: str) -> None:
    """Fit an encoder on the current non-blank comments and save it with their text and embeddings."""
    comments = materialize(
        read_comment_changelog(spark, data_dir)
        .snapshot()
        .filter(is_not_blank(TEXT_COL))
        .select(KEY, TEXT_COL)
    )
    encoder = LatentEncoder.fit(comments, TEXT_COL)
    entries = encoder.encode(ensure_min_partitions(comments), KEY, TEXT_COL).join(
        comments, KEY
    )
    save_model(spark, {"encoder": encoder, "entries": entries}, index_dir)


def _find_nearest_comments(entries: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    neighbors = find_nearest_neighbors(
        entries, queries.toDF(KEY, "embedding"), KEY, "embedding", k, from_outside=True
    )
    matches = entries.join(
        broadcast_if_small(materialize(neighbors)), F.col(KEY) == F.col("neighbor_id")
    )
    return matches.select(
        F.col("query_id").alias("question_id"), "place", KEY, TEXT_COL, "similarity"
    )


def search_comments(
    spark: SparkSession,
    data_dir: str,
    question: str | None = None,
    k: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the top ``k`` comments by semantic similarity to ``question``, or to each row of ``survey_questions``.

    All questions are matched in a single scan of the index in ``index_dir``, which is built if it does not exist.
    A question that shares no words with any comment returns no results.
    """
    index_dir = index_dir or generate_folder_path(spark, "comment_search")
    if not storage.exists(spark, index_dir):
        build_search_index(spark, data_dir, index_dir)
    index = load_model(spark, index_dir)
    if question is None:
        questions = read_table(spark, data_dir, "survey_questions")
    else:
        questions = create_local_dataframe(spark, [(0, question)], QUESTION_SCHEMA)
    queries = index["encoder"].encode(questions, "question_id", "question_text")
    return questions.join(
        _find_nearest_comments(index["entries"], queries, k), "question_id"
    )


def search_synced_comments(
    spark: SparkSession,
    output_dir: str,
    question: str,
    k: int = 10,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Search the index that ``sync_comment_index`` maintains in ``output_dir``.

    ``encoder`` must match the encoder used to sync the index.
    """
    entries = EmbeddingIndex(
        spark, storage.join(output_dir, "index"), KEY, TEXT_COL, encoder
    ).entries()
    query = create_local_dataframe(spark, [(0, question)], QUESTION_SCHEMA).select(
        "question_id", embed("question_text", encoder)
    )
    return _find_nearest_comments(entries, query, k).drop("question_id")
