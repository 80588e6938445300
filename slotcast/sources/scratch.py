"""Intermediate results that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotcast.session import work_dir


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes a frame once into the session's shared work folder and returns the written table."""
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
