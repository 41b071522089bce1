"""Number formatting and rounding that match the chart's conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to 2 places, half to even on the exact binary value.

    ``round``/``bround`` on doubles round the decimal text of the value, so
    2.675 (stored as 2.67499...) would become 2.68; ``format_number`` works
    from the exact binary value.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def half_step(x: Column) -> Column:
    """Nearest half unit, exact halves to the even neighbour (2.25 -> 2.0)."""
    return F.bround(x * 2, 0) / 2


def float_text(x: Column) -> Column:
    """Text of a number with at most two places, as ``20.0`` or ``12.55``, never in powers of ten."""
    return F.regexp_replace(F.format_string("%.2f", x), r"0\z", "")
