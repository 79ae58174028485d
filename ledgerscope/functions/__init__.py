"""Column-level helpers shared by the operators; all are built-in Spark expressions."""

from ledgerscope.functions.columns import (
    contains_any,
    like_regex,
    parse_amount_text,
    round_half_away,
    safe_div,
)
from ledgerscope.functions.ranking import quintile_hi, quintile_lo, tile_scores

__all__ = [
    "contains_any",
    "like_regex",
    "parse_amount_text",
    "quintile_hi",
    "quintile_lo",
    "round_half_away",
    "safe_div",
    "tile_scores",
]
