"""Random order and running totals of very large groups, without sorting a group in one task.

Rows get a hash-random position in [0, 1). A group is cut into ranges of positions that hold about
`ROWS_PER_RANGE` rows each; the ranges' totals are summed in order, and rows are sorted only within
their range. A source with a third of all rows is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 4096


def random_position(seed: int, *columns: Column) -> Column:
    """A position in [0, 1) that depends on the seed and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def group_ids(rows: DataFrame, by: str, *totals: Column) -> DataFrame:
    """One row per value of `by` (null is a value, the last one): `group` 0, 1, ... in code point
    order, `group_rows` and the totals."""
    order = Window.orderBy(F.col(by).asc_nulls_last())
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("group_rows"), *totals).withColumn(
        "group", F.row_number().over(order) - 1)


def running_total(rows: DataFrame, group: str, group_rows: Column, position: str, ties: list[str],
                  value: Column, name: str) -> DataFrame:
    """Adds column `name`: the sum of `value` over the rows of the same group that come earlier by
    position, then by `ties`. Rows equal in all of these take their places in any order."""
    ranges = F.greatest(F.lit(1), F.ceil(group_rows / ROWS_PER_RANGE))
    cut = rows.withColumn("_range", F.floor(F.col(position) * ranges)).withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_range").agg(F.sum("_value").alias("_sum")).select(
        group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_range").orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(starts, [group, "_range"]).withColumn(
        name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    ).drop("_range", "_value", "_start")
