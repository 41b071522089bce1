"""Comparison keys for text columns the database compares loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guid_key(col: Column | str) -> Column:
    """Case-insensitive, trailing-space-insensitive key for user guids."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def epoch_ms_to_ts(ms: Column | int) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    c = F.lit(ms) if isinstance(ms, int) else ms
    return F.timestamp_millis(c.cast("long"))
