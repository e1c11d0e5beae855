"""Display labels for the dashboard tiles and tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.money import round_half_even

RUPEE = "₹"


def thousands(x: Column) -> Column:
    """Whole number with a comma every three digits, such as 1,234,568."""
    return F.format_number(round_half_even(x.cast("double"), 0), 0)


def rupees(x: Column) -> Column:
    """Rupee sign and the amount rounded half to even to a whole number: ``₹1,234``."""
    return F.when(x.isNotNull(), F.concat(F.lit(RUPEE), thousands(x)))


def rupees_millions(x: Column) -> Column:
    """Rupee sign, millions to one decimal (half to even) and M: ``₹1.2M``."""
    m = round_half_even(x / F.lit(1_000_000.0), 1)
    return F.when(x.isNotNull(), F.concat(F.lit(RUPEE), F.format_string("%.1f", m), F.lit("M")))


def percent(x: Column) -> Column:
    """Value rounded half to even to one decimal and a percent sign: ``25.0%``."""
    return F.when(x.isNotNull(), F.format_string("%.1f%%", round_half_even(x, 1)))


def count_label(x: Column) -> Column:
    """Count with a comma every three digits."""
    return F.format_number(x.cast("long"), 0)
