"""Shared column expressions and constants."""

from basketlens.functions.codes import EventCodes, DEFAULT_CODES, RetailRules, DEFAULT_RULES, WALK_IN
from basketlens.functions.exprs import (
    exact_percent,
    exact_round2,
    int_div,
    ordered_join,
    flag_any,
    count_where,
)

__all__ = [
    "EventCodes", "DEFAULT_CODES", "RetailRules", "DEFAULT_RULES", "WALK_IN",
    "exact_percent", "exact_round2", "int_div", "ordered_join", "flag_any",
    "count_where",
]
