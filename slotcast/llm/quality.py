"""Line-first cleaning: drops bad lines, then rejects documents that lose too much of their text.

Every line is judged by itself. It is removed if it is mostly symbols or shouting (punctuation), a row
of menu entries (navigation), or a stock notice (boilerplate). A document is kept if enough of its text
remains and its word counts pass the basic limits. All rules are built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table

#: Java tests classes of single Latin-1 characters by table look-up, which is several times faster than ranges.
SPACES = r"[ \t\n\x0B\f\r]+"
NOT_SPACES = r"[^ \t\n\x0B\f\r]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
#: Characters that prose hardly uses; a line with more than one in twenty of them fails.
MARKS = "#*$%&|<>{}[]=~^\\_@"
#: These stand between the entries of a menu or breadcrumb line.
SEPARATORS = "|»·"
#: Everything but the characters above and exclamation marks.
PLAIN = r"[^#*$%&|<>{}\[\]=~^\\_@»·!]+"
#: Stock notices, looked for in the whole line in lower case.
BOILERPLATE = (
    "all rights reserved", "copyright (c)", "licensed under", "released under", "terms of service",
    "privacy policy", "cookie policy", "enable javascript", "click here", "lorem ipsum")
#: With up to so many different repeated runs, their places are looked up one by one.
FEW_RUNS = 16


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def left_after(text: Column, pattern: str) -> Column:
    """Number of characters outside the matches of a pattern."""
    return F.char_length(F.regexp_replace(text, pattern, ""))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Number of words inside runs of `size` words that occur twice or more in the array `words`.

    Runs are compared by a 64-bit hash. Sorting (hash, place) pairs puts equal runs side by side.
    """
    def windows(w: Column) -> Column:
        hashed = F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.slice(hashed, F.lit(1), F.size(w) - (size - 1))

    def repeated(runs: Column) -> Column:
        ordered = F.sort_array(runs)
        return bind(ordered, lambda s: F.array_distinct(F.filter(
            s, lambda h, i: (i > 0) & (h == F.get(s, F.greatest(i - 1, F.lit(0)))))))

    def places(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        sorted_places = bind(ordered, lambda s: F.transform(F.filter(
            s, lambda x, i: F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))
            | F.coalesce((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]), F.lit(False))),
            lambda x: x["i"]))
        return bind(repeated(runs), lambda few: F.when(F.size(few) <= FEW_RUNS, F.filter(
            F.transform(runs, lambda h, i: F.when(F.array_contains(few, h), i)), lambda i: i.isNotNull())
        ).otherwise(sorted_places))

    def covered(runs: Column) -> Column:
        inside = F.transform(places(runs), lambda i: F.array(*[i + k for k in range(size)]))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
            F.size(F.array_distinct(F.flatten(inside))))

    return F.when(F.size(words) < size, F.lit(0)).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), lambda w: bind(windows(w), covered)))


def bad_line(line: Column) -> Column:
    """Whether a line fails the punctuation, navigation or boilerplate rule."""
    length, lowered = F.char_length(line), F.lower(line)

    def count(signs: Column, characters: str) -> Column:
        return F.char_length(signs) - F.char_length(F.translate(signs, characters, ""))

    return bind(F.regexp_replace(line, PLAIN, ""), lambda signs: F.when(signs == "", False).otherwise(
        (count(signs, MARKS) * 20 > length)
        | ((count(signs, SEPARATORS) >= 2) & (count(signs, SEPARATORS) * 40 > length))
        | ((count(signs, "!") >= 6) & (count(signs, "!") * 20 > length)))
    ) | bind(lowered, lambda low: reduce(or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE]))


def clean_lines(docs: DataFrame, min_words: int = 50, min_left: float = 0.5) -> DataFrame:
    """Adds word measures, `clean_text` (the lines left) and the verdict `kept` to every document.

    `n_words`, `word_chars` (characters in words), `n_symbols` (of # * $ % & | < >), `n_dup_lines`
    (lines with a word that equal an earlier one), `n_repeat_words` (words in three-word runs found
    twice or more) and `base_failed` (under `min_words`, or over half of the words repeated) describe
    the whole text. `kept` is false if `base_failed`, or if the remaining lines hold less than
    `min_left` of the text's characters. A null or empty text has zero counts and is not kept.
    Repeated rows are judged one by one. Input columns with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.split(text, "\n")
    with_words = F.filter(lines, lambda line: line.rlike(NOT_SPACES))
    counted = docs.withColumns({
        "_counts": bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"))),
        "n_symbols": left_after(text, NOT_SYMBOLS).cast("long"),
        "n_dup_lines": bind(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.array_join(F.filter(lines, lambda line: ~bad_line(line)), "\n"),
    }).withColumns({name: F.col(f"_counts.{name}") for name in ("n_words", "word_chars", "n_repeat_words")})
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.drop("_counts").withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.char_length("clean_text") >= min_left * F.char_length(text)))


def run_line_quality(spark: SparkSession, source: str) -> DataFrame:
    return clean_lines(read_table(spark, source, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
