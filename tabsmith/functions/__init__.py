"""Column expressions shared by the operators."""

from tabsmith.functions.casting import (
    is_decimal_literal,
    is_integer_literal,
    strict_bigint,
    strict_double,
)
from tabsmith.functions.hashing import keyed_fraction
from tabsmith.functions.numeric import round_half_away, safe_corr, safe_ratio

__all__ = [
    "is_decimal_literal",
    "is_integer_literal",
    "strict_bigint",
    "strict_double",
    "keyed_fraction",
    "round_half_away",
    "safe_corr",
    "safe_ratio",
]
