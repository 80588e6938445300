"""Reading a source table from a relational database in parallel key ranges.

The device table is the largest source. Instead of paging through it with offsets on one
connection, it is read as ``num_partitions`` range queries on a numeric column (``load_seq`` for
device loads), each fetched by its own task with a bounded fetch size. The bounds come from one
``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_ranges(spark: SparkSession, url: str, table: str, schema: T.StructType, column: str,
                num_partitions: int, properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The whole table, read as ``num_partitions`` parallel ranges of ``column``; rows outside the
    sampled bounds still land in the first or last range, so nothing is skipped."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    bounds = column_bounds(spark, url, table, column, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props).select(*schema.fieldNames())
    lo, hi = bounds
    df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, num_partitions), properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
