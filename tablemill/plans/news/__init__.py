"""News article jobs: embeddings, similarity search and topic clustering."""

from tablemill.plans.news.similarity import (
    news_approx_neighbors,
    news_nearest_neighbors,
    news_text_embeddings,
)
from tablemill.plans.news.topics import news_elbow_curve, news_topic_clusters

__all__ = [
    "news_approx_neighbors",
    "news_elbow_curve",
    "news_nearest_neighbors",
    "news_text_embeddings",
    "news_topic_clusters",
]
