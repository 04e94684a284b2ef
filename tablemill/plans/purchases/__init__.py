"""Vehicle dealer purchase jobs: market basket analysis, association rules, demand modelling and table maintenance."""

from tablemill.plans.purchases.baskets import (
    brand_pair_rules,
    customer_cross_sell,
    customer_visits,
    lifetime_basket_incidence,
    lifetime_rules_report,
    product_support_report,
    window_basket_rules,
    window_basket_visits,
    window_baskets,
    window_itemsets,
)
from tablemill.plans.purchases.demand import daily_feature_merge_scoring
from tablemill.plans.purchases.upkeep import (
    business_unit_purchases,
    compact_purchases,
    product_key_differences,
    purchases_sample,
)

__all__ = [
    "brand_pair_rules",
    "business_unit_purchases",
    "compact_purchases",
    "customer_cross_sell",
    "customer_visits",
    "daily_feature_merge_scoring",
    "lifetime_basket_incidence",
    "lifetime_rules_report",
    "product_key_differences",
    "product_support_report",
    "purchases_sample",
    "window_basket_rules",
    "window_basket_visits",
    "window_baskets",
    "window_itemsets",
]
