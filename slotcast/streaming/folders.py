"""Numbered folders that a stream writes: which of them readers need.

Folders are listed once, and only the newest base and the batches after it are looked into, so reading does not
slow down as a stream grows older.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from slotcast.sources.fs import exists, list_names


def _numbers(spark: SparkSession, folder: str, kind: str) -> list[int]:
    found = (n.partition("=") for n in list_names(spark, folder))
    return sorted(int(number) for name, _, number in found if name == kind and number.isdigit())


def _complete(spark: SparkSession, folder: str, kind: str, number: int) -> bool:
    return exists(spark, f"{folder}/{kind}={number:012d}/_SUCCESS")


def newest_complete(spark: SparkSession, folder: str, kind: str, below: int | None) -> int | None:
    """The largest number of a completely written folder ``kind=<number>``, smaller than ``below`` if given."""
    numbers = (n for n in reversed(_numbers(spark, folder, kind)) if below is None or n < below)
    return next((n for n in numbers if _complete(spark, folder, kind, n)), None)


def complete_after(spark: SparkSession, folder: str, kind: str, base: int | None, upto: int | None) -> list[int]:
    """Numbers of the completely written folders after ``base``, up to ``upto`` if given."""
    return [n for n in _numbers(spark, folder, kind)
            if (base is None or n > base) and (upto is None or n <= upto) and _complete(spark, folder, kind, n)]
