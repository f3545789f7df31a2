"""Small SQL fragments shared by the expected-result queries (DuckDB dialect)."""


def rnd(expr: str, digits: int) -> str:
    """Round half away from zero on the decimal value, as Spark's ``round`` does for doubles."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def to_bigint(expr: str) -> str:
    """Strict text-to-bigint: trimmed integer literal, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim(CAST({expr} AS VARCHAR)), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS BIGINT) END"
    )


def to_double(expr: str) -> str:
    """Strict text-to-double: trimmed decimal literal, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim(CAST({expr} AS VARCHAR)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS DOUBLE) END"
    )


def split_flag(key: str, seed: str = "42", fraction: float = 0.7) -> str:
    """The keyed 70/30 split: md5 of '<seed>:<key>', first 8 hex digits / 2^32 < fraction."""
    return (
        f"(CAST(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) AS DOUBLE)"
        f" / 4294967296.0 < {fraction})"
    )


def corr(y: str, x: str) -> str:
    """Guarded Pearson correlation: NULL for fewer than two pairs or a constant side."""
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
    )
