"""Versioned snapshots behind a stable name.

Each run writes its documents as a new version folder ``<root>/<name>-<stamp>`` (Parquet by default,
any Spark format allowed). Spark marks a completely written folder with ``_SUCCESS``; a version
without it is incomplete and is never published. Every attempt has a folder of its own.

The stable name resolves through numbered records in ``<root>/_aliases/<name>/``: publishing adds one
that names the version, and readers take the record with the highest number, whatever the clocks of the
machines say. Publishing is therefore a single atomic step, older versions stay readable, and an
empty version is never published, so the name keeps its previous version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.sources.fs import exists
from slotcast.sources.records import add_record, last_record, read_record, record_numbers


@dataclass(frozen=True)
class Version:
    name: str
    version: str
    path: str
    rows: int


class SnapshotError(RuntimeError):
    pass


def version_name(name: str, stamp: str) -> str:
    return f"{name}-{stamp}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{version}"


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def write_version(spark: SparkSession, df: DataFrame, root: str, name: str, stamp: str,
                  fmt: str = "parquet", options: dict | None = None) -> Version:
    """Writes ``df`` completely as version ``name-stamp`` (duplicates kept, no key) and counts what was
    written, from the written files (Parquet answers from its footers).

    Every attempt gets a folder of its own below the version, so a run repeated with the same clock
    never reuses, mixes with or replaces what an earlier attempt wrote."""
    version = version_name(name, stamp)
    path = f"{version_path(root, version)}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.options(**(options or {})).format(fmt).save(path)
    return Version(name, version, path, read_version(spark, path, fmt).count())


def write_keyed_version(spark: SparkSession, df: DataFrame, key: str, order_by: str, root: str, name: str,
                        stamp: str, fmt: str = "parquet") -> Version:
    """Writes one record per ``key``: of rows sharing a key, the one with the largest ``order_by`` wins
    (other columns break ties), as an id-keyed bulk load does. When ``df`` is already partitioned by
    ``key`` the aggregation adds no shuffle."""
    others = [c for c in df.columns if c not in (key, order_by)]
    latest = df.groupBy(key).agg(F.max(F.struct(order_by, *others)).alias("_w")).select(
        key, *[F.col(f"_w.{c}").alias(c) for c in [order_by, *others]])
    return write_version(spark, latest.select(*df.columns), root, name, stamp, fmt)


def read_version(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def _alias_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_aliases/{name}"


def publish(spark: SparkSession, root: str, version: Version) -> int | None:
    """Points the stable name at ``version`` and returns the publication's number (1, 2, ...).

    An incomplete or empty version is not published and gives None.
    """
    if version.rows <= 0 or not is_complete(spark, version.path):
        return None
    record = {"version": version.version, "path": version.path, "rows": version.rows}
    return add_record(spark, _alias_dir(root, version.name), lambda _: record)


def publications(spark: SparkSession, root: str, name: str) -> dict[int, dict]:
    """Every publication under the name by its number: version, path and rows."""
    folder = _alias_dir(root, name)
    return {number: read_record(spark, folder, number) for number in record_numbers(spark, folder)}


def _current_record(spark: SparkSession, root: str, name: str) -> dict | None:
    return last_record(spark, _alias_dir(root, name))[1] or None


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    record = _current_record(spark, root, name)
    return record and record["version"]


def read_alias(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The documents the stable name currently points at."""
    record = _current_record(spark, root, name)
    if record is None:
        raise SnapshotError(f"{name} has never been published under {root}")
    return read_version(spark, record["path"], fmt)
