"""Keyed feature tables, feature lookups, and transforms fitted on training data."""
