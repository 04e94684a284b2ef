"""Jobs for customer comments, stored as a change log and searched through an embedding index."""

from tablemill.plans.comments.search import (
    comment_index_actions,
    search_comments,
    search_synced_comments,
    sync_comment_index,
)
from tablemill.plans.comments.versions import (
    comment_version_history,
    comment_version_retention,
    comments_as_of_time,
)

__all__ = [
    "comment_index_actions",
    "comment_version_history",
    "comment_version_retention",
    "comments_as_of_time",
    "search_comments",
    "search_synced_comments",
    "sync_comment_index",
]
