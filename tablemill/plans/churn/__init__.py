"""Telecom churn jobs: data preparation, feature tables, model training and deployment."""

from tablemill.plans.churn.deployment import (
    churn_ab_scoring,
    churn_batch_inference,
    score_account_export,
    score_arriving_updates,
)
from tablemill.plans.churn.engineering import (
    churn_category_encoding,
    churn_feature_vectors,
    churn_libsvm_export,
    churn_robust_scale_mode_impute,
)
from tablemill.plans.churn.evaluation import (
    churn_baseline_metrics,
    churn_ranking_metrics,
)
from tablemill.plans.churn.feature_tables import (
    account_features_history,
    churn_feature_table,
    churn_feature_upsert,
    churn_on_demand_features,
    churn_point_in_time_lookup,
    feature_change_feed,
    feature_key_violations,
    sync_online_features,
    updates_clustered_layout,
)
from tablemill.plans.churn.models import (
    churn_auto_classification,
    churn_class_probabilities,
    churn_tree_classifier,
    churn_tree_search,
    churn_tree_segments,
)
from tablemill.plans.churn.preparation import (
    account_table_statistics,
    churn_missing_report,
    churn_split_shares,
    churn_stratified_split,
    prepare_account_export,
)

__all__ = [
    "account_features_history",
    "account_table_statistics",
    "churn_ab_scoring",
    "churn_auto_classification",
    "churn_baseline_metrics",
    "churn_batch_inference",
    "churn_category_encoding",
    "churn_class_probabilities",
    "churn_feature_table",
    "churn_feature_upsert",
    "churn_feature_vectors",
    "churn_libsvm_export",
    "churn_missing_report",
    "churn_on_demand_features",
    "churn_point_in_time_lookup",
    "churn_ranking_metrics",
    "churn_robust_scale_mode_impute",
    "churn_split_shares",
    "churn_stratified_split",
    "churn_tree_classifier",
    "churn_tree_search",
    "churn_tree_segments",
    "feature_change_feed",
    "feature_key_violations",
    "prepare_account_export",
    "score_account_export",
    "score_arriving_updates",
    "sync_online_features",
    "updates_clustered_layout",
]
