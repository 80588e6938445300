"""A Merkle manifest of a dataset: one root hash, and for every row the proof that it belongs to it.

Every row is a leaf. The leaves of a group stand in the order of their id and are hashed in pairs, level by
level, to the group's hash; the groups' hashes give the root in the same way. A row is verified by folding
its leaf with the hashes beside its path; no other row is needed.

Trees are cut into superblocks of `2 ** LEVELS` neighbouring nodes. Each is reduced to one hash in one task,
and these hashes are the nodes of a much smaller tree, which is proved first. Then the leaves of a superblock
meet the hashes outside of it that their proofs need, and one task finishes reduction, proofs and folding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.tables import saved

#: Levels of a superblock.
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(fields: list[str]) -> Column:
    """SHA-256 of the fields, each written as its byte count, a colon and the value, or as - when null."""
    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)), 256)


def reduce_block(nodes: list[str], count: int, levels: int) -> tuple[list[list[str]], str]:
    """Levels of hashes above neighbouring nodes of a tree of `count` nodes, and the hash on top of them.

    A node without a partner is hashed alone, unless it is the only one on its level of the whole tree.
    """
    out = []
    while count > 1 and levels:
        out.append(nodes)
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        count, levels = -(-count // 2), levels - 1
    return out, nodes[0]


def beside_path(levels: list[list[str]], place: int) -> list[str]:
    """What stands beside the path up from a node, level by level: L or R and the hash, or nothing."""
    out = []
    for nodes in levels:
        other = place ^ 1
        out.append(("L" if other < place else "R") + nodes[other] if other < len(nodes) else "")
        place //= 2
    return out


def fold(leaf: str, path: list[str]) -> str:
    """The hash on top of the path that starts at `leaf`."""
    for beside in path:
        leaf = digest(beside[1:] + leaf if beside[:1] == "L" else leaf + beside[1:])
    return leaf


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The hash of every superblock, as a node of the next tree."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        group, place, count = (int(rows[c].iloc[0]) for c in ("group", "place", "count"))
        top = reduce_block(rows["hash"].tolist(), count, levels)[1]
        return pd.DataFrame({"group": [group], "place": [place >> levels], "count": [-(-count // 2 ** levels)], "hash": [top]})

    return nodes.select("group", "place", "count", "hash").groupBy("group", F.shiftright("place", levels)).applyInPandas(
        reduce, "group long, place long, count long, hash string")


def _exchange(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Brings the nodes of every superblock together with the path above it, and folds what was `received`."""
    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        inner = reduce_block(rows["hash"].tolist(), int(rows["count"].iloc[0]), levels)[0]
        beyond, tops = list(above["path"].iloc[0]), above["tops"].iloc[0]
        paths = [beside_path(inner, i) + beyond for i in range(len(rows))]
        return pd.DataFrame({
            "id": rows["id"].to_numpy(), "group": rows["group"].to_numpy(), "place": rows["place"].to_numpy(),
            "hash": rows["hash"].to_numpy(), "path": paths, "tops": [tops] * len(rows),
            "folded": [leaf and fold(leaf, path) for leaf, path in zip(rows["received"], paths, strict=True)]})

    block = F.shiftright("place", levels)
    return nodes.select("id", "group", "place", "count", "hash", "received").groupBy("group", block).cogroup(
        outer.select("group", "place", "path", "tops").groupBy("group", "place")).applyInPandas(finish, (
            "id string, group long, place long, hash string, path array<string>, tops array<string>, folded string"))


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """Path from every node to the top of its group's tree. Each recursion has `2 ** levels` times fewer nodes."""
    tops = saved(_tops(nodes, levels), "manifest")
    if tops.filter("count > 1").isEmpty():
        outer = tops.withColumn("path", F.array().cast("array<string>")).withColumn("tops", F.array("hash"))
    else:
        outer = _paths(tops, levels)
    empty = F.lit(None).cast("string")
    return saved(_exchange(nodes.withColumn("id", empty).withColumn("received", empty), outer, levels), "manifest")


def _placed(leaves: DataFrame, by: str, key: str) -> DataFrame:
    """Number of every leaf's group, its place there and the group's size, without sorting a group in one task."""
    order = [by, key, "hash", "copy"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    rows = saved(ordered.withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33)
    earlier = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(by, part.alias("part")).agg(F.min("at").alias("low"), F.count(F.lit(1)).alias("n")).select(
        F.col(by).alias("_by"), "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("low")).alias("shift"))
    groups = rows.groupBy(by).agg(F.count(F.lit(1)).alias("count")).select(
        F.col(by).alias("_of"), "count", (F.row_number().over(Window.orderBy(by)) - 1).cast("long").alias("group"))
    starts = parts.join(groups, F.col("_by").eqNullSafe(F.col("_of")))
    return rows.join(starts, F.col(by).eqNullSafe(F.col("_by")) & (part == F.col("part"))).select(
        F.col(key).cast("string").alias("id"), "group", (F.col("at") + F.col("shift")).alias("place"), "count", "hash", "received")


def dataset_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, by: str = "lang", key: str = "doc_id",
                     received: Mapping[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per row of `docs`: its `key`, `leaf` hash, `subroot` of its group, `root`, and proof `path`.

    `path` lists what stands beside the way from leaf to root: L or R for its side and the hash, or an empty
    string where a node has no partner. `received` names, for some fields, the columns that hold the value
    as it arrived; the leaf of these values is folded to `folded_root`, and `verified` says whether that is
    the root. Without it every row is its own copy. Nulls are values: null groups and ids come first.
    Repeated rows are leaves side by side. Texts are hashed whole; columns that are no field are ignored.
    An empty table gives no rows.
    """
    arrived = [(received or {}).get(f, f) for f in fields]
    leaves = docs.select(
        F.col(by), F.col(key), leaf_hash(list(fields)).alias("hash"), leaf_hash(arrived).alias("received"),
        F.monotonically_increasing_id().alias("copy"))
    nodes = _placed(leaves, by, key)
    tops = saved(_tops(nodes, levels), "manifest")
    inner = _paths(tops, levels)
    groups = inner.filter("place = 0").select("group", F.col("tops")[0].alias("hash"))
    total = F.lit(groups.count()).cast("long")
    above = _paths(groups.select(F.lit(0).cast("long").alias("group"), F.col("group").alias("place"),
                                 total.alias("count"), "hash"), levels)
    roots = above.select(F.col("place").alias("group"), F.col("path").alias("_path"), F.col("tops").alias("_tops"))
    outer = inner.join(roots, "group").select(
        "group", "place", F.concat("path", "_path").alias("path"), F.concat("tops", "_tops").alias("tops"))
    return _exchange(nodes, outer, levels).select(
        F.col("id").cast(docs.schema[key].dataType).alias(key), F.col("hash").alias("leaf"), F.col("tops")[0].alias("subroot"),
        F.col("tops")[1].alias("root"), "path", F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("tops")[1]).alias("verified"))


def path_digest(path: Column) -> Column:
    """SHA-256 of the hashes of a proof, without their sides."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.substring(beside, 2, 64)), ""), 256)
