"""Relational building blocks shared by the jobs."""

from tallyrate.operators.networks import DEFAULT_NETWORKS, OTHER, network_of
from tallyrate.operators.stats import exact_median, exact_percentiles, rank_larger, rank_smaller, rate_summary

__all__ = [
    "DEFAULT_NETWORKS",
    "OTHER",
    "exact_median",
    "exact_percentiles",
    "network_of",
    "rank_larger",
    "rank_smaller",
    "rate_summary",
]
