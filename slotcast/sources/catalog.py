"""Source tables: declared-schema Parquet reads, schema checks and row counts.

A ``Catalog`` maps table names to DataFrames. Tables are read lazily with their declared schema
and only the declared columns, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.schemas import SOURCE_SCHEMAS
from slotcast.session import configure


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str, layout: str = "{root}/{name}.parquet") -> str:
    return layout.format(root=root.rstrip("/"), name=name)


def check_schema(spark: SparkSession, name: str, path: str) -> None:
    """Compare the stored Parquet schema (footer metadata only) with the declared one."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in SOURCE_SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"table {name}: declared column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


class Catalog(Mapping):
    """Lazy, cached view of the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet",
                 validate: bool = False, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = configure(spark)
        self.root = root
        self.layout = layout
        self.validate = validate
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return table_path(self.root, name, self.layout)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SOURCE_SCHEMAS:
                raise KeyError(name)
            path = self.path(name)
            if self.validate:
                check_schema(self.spark, name, path)
            schema = SOURCE_SCHEMAS[name]
            self._frames[name] = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """The same catalog with one table replaced, for example by a streaming or filtered frame."""
        frames = {**self._frames, name: df}
        return Catalog(self.spark, self.root, self.layout, self.validate, frames)


def source_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Reads all twelve source tables with declared schemas (failing on a missing column or a type
    mismatch, naming both) and returns one row per table with its full row count.

    The counts are one plan: a union of per-table global counts, each answered from Parquet
    metadata or a parallel scan of the table's splits.
    """
    cat = Catalog(spark, root, validate=True)
    parts = [
        cat[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), F.col("rows").cast("bigint"))
        for name in SOURCE_SCHEMAS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB): the row count of every source table.
SOURCE_CATALOG_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS \"rows\" FROM {name}" for name in SOURCE_SCHEMAS)
