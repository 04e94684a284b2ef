"""Ingestion and sales reporting jobs for online retail invoice lines."""

from tablemill.plans.retail.loading import (
    describe_delimited_export,
    invoice_line_amounts,
    load_in_increments,
    rehearse_table_load,
    retail_external_formats,
)
from tablemill.plans.retail.sales import (
    cheap_item_revenue,
    country_month_pivot,
    country_revenue_shares,
    daily_quantity,
    lapsed_buyers,
    monthly_top_products,
    retail_profile,
    sales_calendar,
    skewed_daily_revenue,
)

__all__ = [
    "cheap_item_revenue",
    "country_month_pivot",
    "country_revenue_shares",
    "daily_quantity",
    "describe_delimited_export",
    "invoice_line_amounts",
    "lapsed_buyers",
    "load_in_increments",
    "monthly_top_products",
    "rehearse_table_load",
    "retail_external_formats",
    "retail_profile",
    "sales_calendar",
    "skewed_daily_revenue",
]
