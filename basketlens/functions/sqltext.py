"""Text helpers for the DuckDB reference SQL kept beside each operator."""

# Two-place percentage 100 * n / d of non-negative integers, rounded half up,
# computed exactly with integer arithmetic; NULL when d is 0.
_PCT = "CASE WHEN {d} = 0 THEN NULL ELSE CAST((20000 * {n} + {d}) // (2 * {d}) AS DOUBLE) / 100 END"


def pct_sql(n: str, d: str) -> str:
    return _PCT.format(n=n, d=d)
