"""Comma-separated id lists of device loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_id_list(col: Column) -> Column:
    """Split at every comma, in order, no trimming or de-duplication: NULL gives [], '' gives ['']."""
    return F.coalesce(F.split(col.cast("string"), ",", -1), F.array().cast("array<string>"))


def tokens(col: Column) -> Column:
    """Distinct non-empty elements of a split list, as exact text."""
    return F.array_distinct(F.filter(col, lambda x: x != F.lit("")))
