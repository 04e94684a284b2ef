"""Jobs for short-stay rental listings: cleaning, exploratory analysis and price models."""

from tablemill.plans.listings.exploration import (
    listing_category_counts,
    listing_correlations,
    listings_summary,
    log_price_histogram,
    neighbourhood_target_encoding,
    price_heat_grid,
    price_predictive_power,
    priciest_neighbourhoods,
    property_type_overview,
    review_scores_side_by_side,
)
from tablemill.plans.listings.linear_models import (
    price_baselines,
    price_formula_model,
    price_linear_coefficients,
    price_linear_one_hot,
    price_log_regression,
    price_retrain_on_new_version,
    price_ridge_regression,
    price_tracked_runs,
)
from tablemill.plans.listings.locations import (
    cluster_silhouette,
    listing_location_clusters,
    location_centre_trace,
)
from tablemill.plans.listings.preparation import (
    cleanse_listing_export,
    listings_numeric_extract,
)
from tablemill.plans.listings.scoring import (
    price_external_model_scoring,
    score_arriving_listings,
)
from tablemill.plans.listings.searches import (
    price_auto_leaderboard,
    price_auto_regression,
    price_class_forest_search,
    price_forest_budget_search,
    price_forest_grid_search,
    price_leak_free_tuning,
    price_parallel_trials,
    superhost_logistic_search,
)
from tablemill.plans.listings.tables import (
    listing_features_overwrite,
    listing_lookup_scoring,
    listings_versioned_table,
)
from tablemill.plans.listings.tree_models import (
    price_boosted_regression,
    price_feature_importance,
    price_tree_regression,
)

__all__ = [
    "cleanse_listing_export",
    "cluster_silhouette",
    "listing_category_counts",
    "listing_correlations",
    "listing_features_overwrite",
    "listing_location_clusters",
    "listing_lookup_scoring",
    "listings_numeric_extract",
    "listings_summary",
    "listings_versioned_table",
    "location_centre_trace",
    "log_price_histogram",
    "neighbourhood_target_encoding",
    "price_auto_leaderboard",
    "price_auto_regression",
    "price_baselines",
    "price_boosted_regression",
    "price_class_forest_search",
    "price_external_model_scoring",
    "price_feature_importance",
    "price_forest_budget_search",
    "price_forest_grid_search",
    "price_formula_model",
    "price_heat_grid",
    "price_leak_free_tuning",
    "price_linear_coefficients",
    "price_linear_one_hot",
    "price_log_regression",
    "price_parallel_trials",
    "price_predictive_power",
    "price_retrain_on_new_version",
    "price_ridge_regression",
    "price_tracked_runs",
    "price_tree_regression",
    "priciest_neighbourhoods",
    "property_type_overview",
    "review_scores_side_by_side",
    "score_arriving_listings",
    "superhost_logistic_search",
]
