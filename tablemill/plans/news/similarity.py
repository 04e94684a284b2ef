"""Text embeddings and similarity search for news articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import has_letter_or_digit
from tablemill.sources.files import read_table
from tablemill.vectors.approximate import find_approximate_neighbors
from tablemill.vectors.embedding import DEFAULT_ENCODER, Encoder, embed
from tablemill.vectors.search import is_nonzero_vector, find_nearest_neighbors
from tablemill.workspace import limit_partitions, ensure_min_partitions

KEY = "article_id"


def news_text_embeddings(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Embed each article's full body as a unit vector, or null if it has no alphanumeric characters."""
    articles = ensure_min_partitions(
        read_table(spark, data_dir, "news_articles").select(KEY, "body")
    )
    articles = articles.withColumn("has_text", has_letter_or_digit("body"))
    return articles.select(
        KEY,
        "has_text",
        embed(F.when(F.col("has_text"), F.col("body")), encoder).alias("vector"),
    )


def news_nearest_neighbors(
    spark: SparkSession, data_dir: str, num_latest: int = 100, k: int = 10
) -> DataFrame:
    """Find the exact k nearest neighbours of each of the latest articles across the full corpus."""
    articles = read_table(spark, data_dir, "news_articles").select(
        KEY, "published_at", "embedding"
    )
    valid_articles = limit_partitions(articles.filter(is_nonzero_vector("embedding")))
    queries = valid_articles.orderBy(F.desc_nulls_last("published_at"), KEY).limit(
        num_latest
    )
    return find_nearest_neighbors(articles, queries, KEY, "embedding", k)


def news_approx_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, recall: float = 0.93
) -> DataFrame:
    """Find the approximate k nearest neighbours of every article without an all-pairs comparison."""
    return find_approximate_neighbors(
        read_table(spark, data_dir, "news_articles"), KEY, "embedding", k, recall
    )
