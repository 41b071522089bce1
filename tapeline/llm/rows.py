"""Helpers for tables whose own columns may have any name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``table`` has."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
