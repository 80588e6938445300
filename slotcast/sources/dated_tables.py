"""Dated tables: several tables kept by day, whose days are replaced together.

A job writes the new rows of each table as a copy of its own, partitioned by day. `commit_days` then makes
the copies readable for the days it is given, in all tables at once. Readers find the old days until then,
also when a run stops half-way. A day without rows in the new copy ends empty; other days stay as they
are. Repeating a run replaces the same days by the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slotcast.sources.fs import list_names
from slotcast.sources.records import add_record, last_record


def _records(root: str) -> str:
    return f"{root.rstrip('/')}/_days"


def write_copy(spark: SparkSession, rows: DataFrame, root: str, table: str, day_column: str) -> str:
    """Writes rows of any number of days, not yet readable, and returns the copy's name."""
    copy = uuid.uuid4().hex[:12]
    rows.write.partitionBy(day_column).parquet(f"{root.rstrip('/')}/{table}/copy={copy}")
    return copy


def commit_days(spark: SparkSession, root: str, copies: Mapping[str, str], days: Iterable[str], day_column: str) -> int:
    """Lets readers find the given days of each table in its new copy (table name -> copy), in one step."""
    days = list(days)
    found = {table: set(list_names(spark, f"{root.rstrip('/')}/{table}/copy={copy}")) for table, copy in copies.items()}

    def change(known: dict) -> dict:
        out = {table: dict(by_day) for table, by_day in known.items()}
        for table, copy in copies.items():
            own = out.setdefault(table, {})
            for day in days:
                own.pop(day, None)
                if f"{day_column}={day}" in found[table]:
                    own[day] = copy
        return out

    return add_record(spark, _records(root), change)


def read_days(spark: SparkSession, root: str, table: str, schema: T.StructType, day_column: str,
              days: Iterable[str] | None = None) -> DataFrame:
    """Rows of a table, of all days or of some, in the columns of ``schema`` (which include the day)."""
    by_day = last_record(spark, _records(root))[1].get(table, {})
    base = f"{root.rstrip('/')}/{table}"
    paths = [f"{base}/copy={by_day[d]}/{day_column}={d}" for d in (by_day if days is None else days) if d in by_day]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())
