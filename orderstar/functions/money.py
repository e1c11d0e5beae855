"""Exact money arithmetic.

Money columns are doubles with at most four decimals (two-decimal prices times
two-decimal rates).  Summing doubles makes the last bit depend on partitioning,
and a sum that lands on half a cent then rounds either way.  Instead every value
is taken as an integer count of 1/10000 units, summed exactly as a decimal, and
rounded half to even with integer arithmetic.  The result does not depend on how
Spark splits or orders the rows, and the decimal sum cannot overflow at any
realistic table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type that holds one value in 1/10000 units; a sum widens it by 10 digits.
UNIT_TYPE = "decimal(20,0)"
UNITS_PER_CURRENCY = 10000


def units(x: Column) -> Column:
    """Value in 1/10000 units as an exact decimal; NULL for NULL, NaN or infinity."""
    return F.rint(x * F.lit(float(UNITS_PER_CURRENCY))).try_cast(UNIT_TYPE)


def sum_units(x: Column) -> Column:
    """Aggregate: exact sum of ``units(x)`` over non-null values (NULL when none)."""
    return F.sum(units(x))


def half_even_div(u: Column, d: Column) -> Column:
    """Integer ``u / d`` rounded half to even, for integral ``u`` and ``d > 0``.

    Uses the exact decimal remainder, so no floating-point step can move a tie.
    """
    a = F.abs(u)
    r = a % d
    q = ((a - r) / d).cast("decimal(38,0)")
    bump = F.when(r * 2 > d, F.lit(1)).when(r * 2 == d, q % 2).otherwise(F.lit(0))
    rounded = q + bump
    return F.when(u < 0, -rounded).otherwise(rounded)


def total_from_units(u: Column) -> Column:
    """Money total (double, 2 decimals, half to even) from a sum of units."""
    cents = half_even_div(u, F.lit(UNITS_PER_CURRENCY // 100))
    return cents.cast("double") / F.lit(100.0)


def mean_from_units(u: Column, n: Column) -> Column:
    """Money mean (double, 2 decimals, half to even) of ``n`` values summing to ``u``.

    NULL when ``n`` is 0.
    """
    d = (n * F.lit(UNITS_PER_CURRENCY // 100)).cast("decimal(30,0)")
    cents = half_even_div(u, d)
    return F.when(n > 0, cents.cast("double") / F.lit(100.0))


def money_sum(x: Column) -> Column:
    """Aggregate: exact sum of money ``x`` rounded half to even to 2 decimals; 0 when empty."""
    return total_from_units(F.coalesce(sum_units(x), F.lit(0).cast(UNIT_TYPE)))


def money_mean(x: Column) -> Column:
    """Aggregate: exact mean of non-null money ``x``, half to even to 2 decimals; NULL when none."""
    return mean_from_units(sum_units(x), F.count(units(x)))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even the way NumPy does: scale, ``rint``, unscale."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def exact_decimal_sum(x: Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of values that already carry ``scale`` decimals, as a double."""
    return F.sum(x.try_cast(f"decimal(22,{scale})")).cast("double")


def exact_decimal_mean(x: Column, scale: int = 2) -> Column:
    """Aggregate: mean of values that carry ``scale`` decimals, from their exact sum."""
    s = F.sum(x.try_cast(f"decimal(22,{scale})"))
    n = F.count(x.try_cast(f"decimal(22,{scale})"))
    return F.when(n > 0, s.cast("double") / n.cast("double"))


# DuckDB spellings of the same rules, used by the SQL statements that state
# what the marts return.
def sql_units(expr: str) -> str:
    return f"CAST(round_even(({expr}) * 10000.0, 0) AS HUGEINT)"


def sql_half_even_div(u: str, d: str) -> str:
    a = f"abs({u})"
    r = f"({a} % ({d}))"
    q = f"(({a} - {r}) // ({d}))"
    rounded = (
        f"({q} + CASE WHEN 2 * {r} > ({d}) THEN 1 WHEN 2 * {r} = ({d}) THEN {q} % 2 ELSE 0 END)"
    )
    return f"(CASE WHEN ({u}) < 0 THEN -{rounded} ELSE {rounded} END)"


def sql_money_sum(expr: str) -> str:
    u = f"coalesce(sum({sql_units(expr)}), 0)"
    return f"(CAST({sql_half_even_div(u, '100')} AS DOUBLE) / 100.0)"


def sql_money_mean(expr: str) -> str:
    u = f"sum({sql_units(expr)})"
    n = f"count({sql_units(expr)})"
    return (
        f"(CASE WHEN {n} > 0 THEN CAST({sql_half_even_div(u, f'100 * {n}')} AS DOUBLE) / 100.0 END)"
    )
