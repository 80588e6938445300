"""Small file-system helpers over Hadoop's FileSystem API, so paths work on any cluster store."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Creates ``path`` with ``text`` in one step, unless it exists; returns whether this call made it.

    The text is written under a hidden name first. A hard link (shared file systems) or a rename (HDFS)
    then gives it its name; neither replaces a file that another run created in the meantime.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    own = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    local = fs.getUri().getScheme() == "file"
    if local:
        source, goal = own.toUri().getPath(), target.toUri().getPath()
        os.makedirs(os.path.dirname(goal), exist_ok=True)
        with open(source, "w", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(source, goal)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(source)
    out = fs.create(own, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(target) and fs.rename(own, target):
        return True
    fs.delete(own, False)
    return False


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
