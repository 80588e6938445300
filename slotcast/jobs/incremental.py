"""Published documents that are updated during the day by their differences.

A set of documents consists of parts written one after another, and of rows taken out of them. An update
compares the stored documents with a new build by what they say, not by the run's own stamps, and writes only
the documents to add and the keys of those to remove. One record then lists the parts and removals that
count, so readers find the old set or the new one. Nothing stored is changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.context import RunContext
from slotcast.plans.documents import document_column
from slotcast.plans.policy import policy_wide
from slotcast.sources.catalog import Catalog
from slotcast.sources.records import add_record, last_record

FIELDS = ["slot_id", "seg_id", "stb_model", "doc", "content"]


class ChangedMeanwhile(RuntimeError):
    """Another run updated the documents while this one worked; run it again."""


def comparable_documents(cat: Catalog, ctx: RunContext) -> DataFrame:
    """Policy documents with ``content``, a digest of all they say apart from the stamps that every run sets anew."""
    built = policy_wide(cat, ctx).withColumn("doc", document_column(F.lit(ctx.iso_timestamp)))
    return built.withColumn("nudge_date", F.lit("")).select(
        "slot_id", "seg_id", "stb_model", "doc", F.sha2(document_column(F.lit("")), 256).alias("content"))


def _records(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_updates/{name}"


def _folder(root: str, name: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{name}/{kind}-{uuid.uuid4().hex[:12]}"


def _stored(spark: SparkSession, record: dict) -> DataFrame:
    """Rows that count, with their part and their number there."""
    schema = "slot_id bigint, seg_id bigint, stb_model string, doc string, content string, row bigint"
    out = spark.createDataFrame([], schema + ", part string")
    for path in record.get("parts", []):
        out = out.unionByName(spark.read.schema(schema).parquet(path).withColumn("part", F.lit(path)))
    if record.get("removed"):
        gone = spark.read.schema("part string, row bigint").parquet(*record["removed"])
        out = out.join(gone, ["part", "row"], "left_anti")
    return out


def read_documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _stored(spark, last_record(spark, _records(root, name))[1]).select(*FIELDS)


def _surplus(rows: DataFrame, counts: DataFrame, more: str, less: str, order: list[str]) -> DataFrame:
    """Of each content that one side has more often, as many rows as the other side lacks."""
    wanted = counts.filter(F.col(more) > F.col(less)).select("content", (F.col(more) - F.col(less)).alias("surplus"))
    place = F.row_number().over(Window.partitionBy("content").orderBy(*order))
    return rows.join(wanted, "content").withColumn("place", place).filter("place <= surplus").drop("place", "surplus")


def update_documents(spark: SparkSession, build: DataFrame, root: str, name: str) -> DataFrame:
    """Makes the stored documents say what ``build`` (see ``comparable_documents``) says, repeats included.

    Returns the documents removed and added, as they were stored or built. The first update stores everything.
    Updating with the same build again changes nothing.
    """
    number, record = last_record(spark, _records(root, name))
    new = _folder(root, name, "build")
    build.select(*FIELDS).write.parquet(new)
    built, stored = spark.read.parquet(new), _stored(spark, record)
    both = stored.select("content", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        built.select("content", F.lit(0).alias("old"), F.lit(1).alias("new")))
    counts = both.groupBy("content").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).filter("old <> new")
    part, removed = _folder(root, name, "part"), _folder(root, name, "removed")
    _surplus(built, counts, "new", "old", ["doc"]).select(
        *FIELDS, F.monotonically_increasing_id().alias("row")).write.parquet(part)
    _surplus(stored, counts, "old", "new", ["part", "row"]).select("part", "row", *FIELDS).write.parquet(removed)
    added, gone = spark.read.parquet(part), spark.read.parquet(removed)
    if not (added.isEmpty() and gone.isEmpty()):
        def change(newest: dict) -> dict:
            if newest != record:
                raise ChangedMeanwhile(f"{name} was updated after record {number}")
            return {"parts": [*record.get("parts", []), part], "removed": [*record.get("removed", []), removed]}
        add_record(spark, _records(root, name), change)
    shown = ["slot_id", "seg_id", "stb_model", "doc"]
    return gone.select(F.lit("remove").alias("change"), *shown).unionByName(added.select(F.lit("add").alias("change"), *shown))
