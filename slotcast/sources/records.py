"""Numbered records: which written data readers find.

Data is written to new folders first and never changed. A record then names what counts from now on, so
any number of folders becomes readable in one step. Records are numbered from 1 without gaps, and only
one run can create a number: of two runs at once, the slower one takes the next number and builds its
record on the other's. No clock takes part.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from slotcast.sources.fs import create_once, list_names, read_text


def record_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n[:-5]) for n in list_names(spark, folder) if n.endswith(".json") and n[:-5].isdigit())


def read_record(spark: SparkSession, folder: str, number: int) -> dict:
    return json.loads(read_text(spark, f"{folder}/{number:010d}.json"))


def last_record(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """The newest record and its number; 0 and an empty one before the first."""
    numbers = record_numbers(spark, folder)
    return (numbers[-1], read_record(spark, folder, numbers[-1])) if numbers else (0, {})


def add_record(spark: SparkSession, folder: str, change: Callable[[dict], dict]) -> int:
    """Adds the record that ``change`` makes from the newest one, and returns its number."""
    while True:
        number, newest = last_record(spark, folder)
        if create_once(spark, f"{folder}/{number + 1:010d}.json", json.dumps(change(newest))):
            return number + 1
