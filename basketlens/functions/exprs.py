"""Column helpers shared by the operators.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def _dec(col: Column) -> Column:
    return col.cast("decimal(20,0)")


def exact_round2(value: Column) -> Column:
    """Round a decimal to 2 places, half away from zero, then give a double."""
    return F.round(value, 2).cast("double")


def exact_percent(numerator: Column, denominator: Column) -> Column:
    """100 * n / d computed in decimal, rounded half away from zero to 2 places.

    NULL when the denominator is 0 or NULL. Doing the division in decimal
    avoids binary floating point ties (23/160 is 14.375 and must round up).
    """
    return exact_round2(F.try_divide(_dec(numerator) * F.lit(Decimal("100")), _dec(denominator)))


def exact_share(numerator: Column, denominator: Column) -> Column:
    """100 * n / d as an unrounded decimal; NULL when d is 0."""
    return F.try_divide(_dec(numerator) * F.lit(Decimal("100")), _dec(denominator))


def int_div(numerator: str, denominator: str) -> Column:
    """Integer division truncated toward zero; NULL when the denominator is 0.

    Both arguments are SQL expressions (usually column names); Spark's
    ``div`` operator is exact on longs, unlike a division through double.
    """
    return F.expr(f"CAST(({numerator}) AS BIGINT) div nullif(CAST(({denominator}) AS BIGINT), 0)")


def ordered_join(value: str, *order_by: str, sep: str = ",") -> Column:
    """String aggregate of ``value`` joined by ``sep`` in the given order.

    Uses ``listagg ... WITHIN GROUP`` so NULL values are skipped and an empty
    group gives NULL (not an empty string).
    """
    order = ", ".join(order_by) if order_by else value
    return F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {order})")


def flag_any(predicate: Column) -> Column:
    """1 if any row of the group satisfies ``predicate``, else 0."""
    return F.max(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("int")


def count_where(predicate: Column) -> Column:
    """Number of rows of the group where ``predicate`` holds (0 if none)."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("long")
