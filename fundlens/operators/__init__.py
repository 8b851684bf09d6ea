"""Relational operators: reshaping, ranking, joins, sketches and clustering."""

from fundlens.operators.joins import anti_join, join_null_safe, lookup_with_default, semi_join
from fundlens.operators.ranking import (
    Order,
    asc,
    desc,
    first_per_key,
    sort_columns,
    top1_per_group,
    top1_with_ties,
    top_k,
    top_k_per_group,
    winner_struct,
)
from fundlens.operators.reshape import (
    find_column,
    label_column,
    quote,
    resolve_columns,
    sanitize_headers,
    sanitize_name,
    sanitized_names,
    unpivot_dynamic,
    unpivot_positional,
    unpivot_static,
)

__all__ = [
    "Order",
    "anti_join",
    "asc",
    "desc",
    "find_column",
    "first_per_key",
    "join_null_safe",
    "label_column",
    "lookup_with_default",
    "quote",
    "resolve_columns",
    "sanitize_headers",
    "sanitize_name",
    "sanitized_names",
    "semi_join",
    "sort_columns",
    "top1_per_group",
    "top1_with_ties",
    "top_k",
    "top_k_per_group",
    "unpivot_dynamic",
    "unpivot_positional",
    "unpivot_static",
    "winner_struct",
]
