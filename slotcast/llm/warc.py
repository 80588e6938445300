"""Content-addressed web archive: every payload is stored once, exact record headers stand apart.

An archive is a folder with two tables. `records` holds one row per captured page: the exact bytes of
the WARC header and HTTP head, and the SHA-256 address of its payload. `payloads` holds each distinct
payload once under that address. Joining both gives back every original record byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table
from slotcast.session import work_dir

CAPTURED_AT = "2024-02-15T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 characters, the form WARC digests take.

    Twenty bits, five hexadecimal digits, make four base32 digits.
    """
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def record_header(captured_at: str) -> Column:
    """WARC header and HTTP head of a record from `page_id`, `url`, `bytes`, `digest`, `original`."""
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    _line("Content-Length", F.col("bytes").cast("string")), F.lit(END))
    content = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("original")))),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", content.cast("string")), F.lit(END), http)


def write_archive(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT) -> None:
    """Archives `pages` (page_id, url, html) under `path`.

    Of pages with equal payloads, the one with the largest page_id is the response and the others
    revisit it. A null html is an empty payload, a null url leaves its header line out. Repeated rows
    give repeated records of the same type; a page without an id revisits any page that has one.
    Equal addresses with different lengths or checksums stop the job. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    described = rows.select("page_id", "url", "address", F.octet_length("payload").alias("bytes"),
                            F.crc32("payload").alias("check"), base32_sha1(F.col("payload")).alias("digest"))
    proof = F.struct("bytes", "check")
    originals = described.groupBy("address").agg(
        F.max("page_id").alias("latest"), (F.min(proof) == F.max(proof)).alias("equal"))
    original = F.when(~F.col("equal"), F.raise_error(F.concat(F.lit("different payloads at "), F.col("address")))
                      .cast("long")).when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    described.join(originals, "address").withColumn("original", original).select(
        record_header(captured_at).alias("header"), "address").write.parquet(f"{path}/records")
    rows.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")


def header_field(name: str, value: str) -> Column:
    """What a header says on the line of its own that `name` has; urls can't hold a line."""
    found = F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive as its exact bytes: header, HTTP head, payload of a response, end."""
    records, payloads = spark.read.parquet(f"{path}/records"), spark.read.parquet(f"{path}/payloads")
    body = F.when(header_field("WARC-Type", r"(\w+)") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.join(payloads, "address").select(
        F.concat(F.encode("header", "UTF-8"), body, F.encode(F.lit(END + END), "UTF-8")).alias("record"),
        "header", "payload")


def read_page_records(spark: SparkSession, path: str) -> DataFrame:
    """What the archive says of every page, with length and digest measured on the stored payloads.

    A payload whose digest differs from the one in a record's header stops the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    checked = F.when(F.col("payload_digest") == header_field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)"),
                     F.col("payload_digest")).otherwise(F.raise_error(F.lit("stored payload differs from its digest")))
    return spark.read.parquet(f"{path}/records").join(payloads, "address").select(
        header_field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"), "payload_bytes",
        checked.alias("payload_digest"), header_field("WARC-Type", r"(\w+)").alias("record_type"),
        header_field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"))


def run_page_archive(spark: SparkSession, source: str) -> DataFrame:
    """Archives all pages in the session's work folder and reads the archive back."""
    path = work_dir(spark, "archive")
    write_archive(read_table(spark, source, "pages"), path)
    return read_page_records(spark, path)
