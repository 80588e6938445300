"""Finds short license notices in texts, also when they are misspelt or slightly reworded.

A notice may differ from its wording by a few edited letters. Cut into one piece more than that, at least one
piece of every match stands in the text unchanged. One search for all pieces therefore yields every place
worth a look, and only there a bounded-error match of the whole notice decides and gives the span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table

#: Phrases that name a license by themselves.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Wordings of common notices, in lower case and without punctuation, and the license each stands for.
NOTICES = PHRASES + (
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("bsd 3 clause license", "bsd"),
    ("bsd 2 clause license", "bsd"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons attribution", "cc"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("released into the public domain", "public-domain"),
)
#: One edit is allowed for this many letters of a notice, one at least.
LETTERS_PER_EDIT = 12

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SPACES = re.compile(rb"  +")


def allowed_edits(notice: str) -> int:
    return max(1, len(notice) // LETTERS_PER_EDIT)


@lru_cache(maxsize=8)
def _searcher(notices: tuple[tuple[str, str], ...]) -> tuple[ahocorasick.Automaton, list]:
    """All pieces of all notices, with their places there, and the bounded-error pattern of each notice."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    patterns = []
    for number, (notice, _) in enumerate(notices):
        edits = allowed_edits(notice)
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:end], []).append((number, start))
        patterns.append(regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}(?= )"))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def plain_words(text: str) -> str:
    """The words of a text between single spaces, one character for each of their UTF-8 bytes."""
    return _SPACES.sub(b" ", b" " + text.encode().translate(_PLAIN) + b" ").decode("latin-1")


def find_notices(plain: str, notices: tuple[tuple[str, str], ...] = NOTICES) -> list[tuple[int, int, int, int]]:
    """Start, end, number of the notice and edits of every match in `plain_words`, in order.

    Every piece found gives a window around the notice it may belong to. Of matches of one notice that
    overlap, the closest one counts.
    """
    automaton, patterns = _searcher(notices)
    starts = {(number, last - size + 1 - offset) for last, (size, places) in automaton.iter(plain) for number, offset in places}
    found: list[tuple[int, int, int, int]] = []
    for number, start in sorted(starts):
        length, edits = len(notices[number][0]), allowed_edits(notices[number][0])
        match = patterns[number].search(plain, max(start - edits - 1, 0), start + length + edits + 1)
        if match is None:
            continue
        own = (match.start(), match.end(), number, sum(match.fuzzy_counts))
        if not found or found[-1][2] != number or found[-1][1] <= own[0]:
            found.append(own)
        elif own[3] < found[-1][3]:
            found[-1] = own
    return sorted(found)


MATCHES = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()),
                              ("first_word", pa.int64()), ("last_word", pa.int64())]))


def _scan(notices: tuple[tuple[str, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1):
                plain = plain_words(text.as_py() or "")
                own, word, at = [], 0, 0
                for start, end, number, edits in find_notices(plain, notices):
                    word += plain.count(" ", at, start - 1)
                    at = start - 1
                    notice, label = notices[number]
                    own.append({"label": label, "notice": notice, "edits": edits, "first_word": word,
                                "last_word": word + plain.count(" ", start, end)})
                counts.append(max(plain.count(" ") - 1, 0))
                matches.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, MATCHES)],
                                             ["row", "n_words", "matches"])
    return run


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns `keep` of every document with `n_words` and the `matches` of its whole text.

    A match has the license's `label`, the `notice` and the letters edited, and its first and last word,
    counted from 0. Matches start and end at words and stand in the order of their place. Null and empty
    texts have no words. Repeated rows are searched each by itself. An input column named like a result column is
    replaced. An empty table gives no rows.
    """
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    found = rows.mapInArrow(_scan(notices), (
        f"row {rows.schema['row'].dataType.simpleString()}, n_words long, "
        "matches array<struct<label:string,notice:string,edits:int,first_word:long,last_word:long>>"))
    return found.select(*[F.col("row")[c].alias(c) for c in keep if c not in ("n_words", "matches")], "n_words", "matches")


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def run_license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Licenses that each document names, word for word (`base_labels`) or by any notice close enough.

    `score` is the best match's share of unchanged letters, 0 without one.
    """
    phrases = [notice for notice, _ in PHRASES]
    exact = F.filter("matches", lambda m: (m["edits"] == 0) & m["notice"].isin(phrases))
    starts = F.transform("exact", lambda m: m["first_word"])
    share = F.transform("matches", lambda m: 1 - m["edits"] / F.char_length(m["notice"]))
    return license_notices(read_table(spark, source, "documents")).withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(F.col("exact")).alias("base_labels"),
        _labels(F.col("matches")).alias("labels"), F.coalesce(F.array_max(share), F.lit(0.0)).alias("score"))
