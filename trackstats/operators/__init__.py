"""Reusable relational building blocks the reports compose."""

from trackstats.operators.ranking import sort_bounded, top_n_with_ties, top_one_per_group, top_ties_per_group

__all__ = ["sort_bounded", "top_n_with_ties", "top_one_per_group", "top_ties_per_group"]
