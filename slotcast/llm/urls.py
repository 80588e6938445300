"""Allows or blocks web addresses: by rules where one fits, else by boosted trees on lexical features.

The addresses that rules decide are the labelled ones. The trees learn from them how length, depth,
digits, entropy, parameters and the record of a host suffix or first folder go with being blocked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table, saved

#: Host and path start of each rule; a rule fits its host and all subdomains.
BLOCK = ("net/", "example.com/de/")
ALLOW = ("example.net/en/", "org/fr/")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "depth", "digit_share", "entropy", "parameters", "labels", "hyphens",
            "suffix_blocked", "folder_blocked")
#: A suffix or folder counts as if it had been seen so often more at the average rate.
PRIOR_ROWS = 10.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without `://`."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def match_rules(host: Column, path: Column, block: tuple[str, ...], allow: tuple[str, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    rules = [(rule, "block") for rule in block] + [(rule, "allow") for rule in allow]
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.char_length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c == "", 0.0).otherwise(
        (length - F.char_length(F.replace(text, c, F.lit("")))) / length))
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.char_length(url)
    return {
        "length": length.cast("double"),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, _entropy(url)).otherwise(0.0),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "labels": F.regexp_count(host, F.lit("[^.]+")).cast("double"),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "suffix": F.regexp_extract(host, r"([^.]+\.)?[^.]+$", 0),
        "folder": F.regexp_extract(path, r"^/[^/]*/", 0),
    }


def _with_record(rows: DataFrame, key: str, name: str, average: float) -> DataFrame:
    """Adds the smoothed share of blocked addresses among the labelled rows with the same key.

    Rows fall into two halves and take the share from the other half, so no row's label is in its own
    feature.
    """
    seen = rows.filter("label is not null").groupBy(key, (1 - F.col("half")).alias("half")).agg(
        F.sum("label").alias("_blocked"), F.count(F.lit(1)).alias("_seen"))
    share = ((F.coalesce("_blocked", F.lit(0.0)) + average * PRIOR_ROWS) / (F.coalesce("_seen", F.lit(0)) + PRIOR_ROWS))
    return rows.join(seen, [key, "half"], "left").withColumn(name, share).drop("_blocked", "_seen")


def train_url_trees(labelled: DataFrame, max_rows: int, trees: int, depth: int, seed: int) -> Callable[[DataFrame], DataFrame]:
    """Fits boosted trees on at most about `max_rows` rows, chosen by hash; returns the scoring step."""
    rows = labelled.count()
    part = labelled.filter(F.pmod(F.xxhash64(F.lit(seed), "page_id"), F.lit(1_000_000)) < int(
        1_000_000 * min(1.0, max_rows / max(rows, 1))))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, cacheNodeIds=False).fit(
        assembler.transform(part).select("features", "label").coalesce(2))
    return lambda frame: model.transform(assembler.transform(frame)).withColumn(
        "block_score", vector_to_array("probability")[1])


def judge_urls(pages: DataFrame, block: tuple[str, ...] = BLOCK, allow: tuple[str, ...] = ALLOW,
               max_rows: int = 20_000, trees: int = 10, depth: int = 4, seed: int = 0) -> DataFrame:
    """`page_id`, `host`, `path`, the `rule` that fits, `verdict` and the trees' `block_score` of every page.

    The longest rule that fits decides. All other addresses are blocked if the trees, trained on at
    most about `max_rows` labelled ones, give them a score of 0.5 or more. A null address, or one
    without `://`, has an empty host and path and no rule. If the rules don't both block and allow
    some page, there is nothing to learn: the other pages are allowed with a null score. Repeated rows
    are judged alike; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    matched = split.withColumn("match", match_rules(F.col("host"), F.col("path"), block, allow))
    features = saved(matched.select(
        "page_id", "host", "path", F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(2)).cast("int").alias("half"),
        F.col("match.rule").alias("rule"), F.col("match.verdict").alias("by_rule"),
        F.when(F.col("match").isNotNull(), (F.col("match.verdict") == "block").cast("double")).alias("label"),
        *[c.alias(n) for n, c in lexical_features(F.col("url"), F.col("host"), F.col("path")).items()]), "urls")
    blocked, allowed = features.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not blocked or not allowed:
        return features.select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.lit("allow")).alias("verdict"),
                               F.lit(None).cast("double").alias("block_score"))
    average = blocked / (blocked + allowed)
    for key in ("suffix", "folder"):
        features = _with_record(features, key, f"{key}_blocked", average)
    features = saved(features, "url-features")
    score = train_url_trees(features.filter("label is not null"), max_rows, trees, depth, seed)
    return score(features).select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(
            F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score")


def run_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    return judge_urls(read_table(spark, source, "pages"))
