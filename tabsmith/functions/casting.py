"""Strict text-to-number casts.

Source systems deliver codes and amounts as text with stray white space and
junk (``' 2'``, ``'F'``, ``'n/a'``, ``''``).  A value is accepted only when,
after trimming spaces, it is a plain decimal literal; anything else becomes
NULL and never fails the job.  Spark's own ``try_cast`` is more lenient
(it accepts ``'NaN'``, ``'inf'``, ``'1d'`` and truncates ``'1.5'`` for some
integer paths), so the literal check runs first and keeps the rule exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of numeric text, anchored on both ends (nothing may follow; ``$`` would also match before a final line break).
INTEGER_LITERAL = r"^[+-]?[0-9]+(?![\s\S])"
DECIMAL_LITERAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)(?![\s\S])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_literal(c: Column | str) -> Column:
    """True when the text is an optionally signed run of digits (no trimming)."""
    return _col(c).rlike(INTEGER_LITERAL)


def is_decimal_literal(c: Column | str) -> Column:
    """True when the text is an optionally signed decimal number (no trimming)."""
    return _col(c).rlike(DECIMAL_LITERAL)


def strict_bigint(c: Column | str) -> Column:
    """Trim spaces; an integer literal becomes a bigint, anything else NULL.

    A literal with a fraction (``'1.5'``, ``'2.0'``) is NULL, as is a value
    that overflows 64 bits.  Numeric input columns are cast directly.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(INTEGER_LITERAL), t.try_cast("bigint"))


def strict_double(c: Column | str) -> Column:
    """Trim spaces; a decimal literal becomes a double, anything else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def to_type(c: Column | str, type_name: str) -> Column:
    """Null-on-failure cast of text to ``bigint`` or ``double``; others pass through a try_cast."""
    if type_name in ("bigint", "long"):
        return strict_bigint(c)
    if type_name == "double":
        return strict_double(c)
    return _col(c).try_cast(type_name)
