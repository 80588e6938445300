"""Intermediate tables in the shared work folder, and reading the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import work_dir


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes a frame once under the cluster's shared folder and returns the written table.

    Later steps that read it several times don't repeat the work, and a lost executor costs none of it.
    """
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _plain_read(frame: DataFrame) -> bool:
    """Whether the frame reads files without joining, repeating or changing rows."""
    plan = frame._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation" or plan.nodeName().startswith("Relation")


def with_row_key(frame: DataFrame, name: str) -> DataFrame:
    """Adds a column that tells all rows apart and is the same whenever the frame is read.

    For rows as they stand in files that is their place there. Other frames are written once and numbered.
    """
    if _plain_read(frame):
        return frame.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(name))
    return saved(frame.withColumn(name, F.monotonically_increasing_id()), "keyed")


def unused_name(frame: DataFrame, name: str) -> str:
    """`name`, with as many underscores after it as it takes to differ from all columns of the frame."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name
