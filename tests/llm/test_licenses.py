"""License notices in small texts, all made up for the tests."""

import random
import re

import pytest

from slotcast.llm.licenses import NOTICES, PHRASES, allowed_edits, find_notices, license_notices, plain_words, run_license_scan


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def spans_near(plain: str, notice: str) -> list[tuple[int, int]]:
    """Every span between spaces that is close enough to the notice."""
    edits = allowed_edits(notice)
    spaces = [i for i, c in enumerate(plain) if c == " "]
    return [(a + 1, b) for a in spaces for b in spaces if abs(b - a - 1 - len(notice)) <= edits
            and distance(plain[a + 1:b], notice) <= edits]


@pytest.mark.parametrize("seed", range(4))
def test_edited_notices_are_found_where_brute_force_finds_them(seed):
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz "
    parts = []
    for notice, _ in NOTICES:
        own = list(notice)
        for _ in range(rng.randrange(allowed_edits(notice) + 3)):
            at = rng.randrange(len(own))
            own[at:at + rng.randrange(2)] = rng.choice(letters) * rng.randrange(2)
        parts += ["".join(own), " ".join(rng.choices(["of", "mit", "license", "limit", "the gnu"], k=4))]
    plain = plain_words(" ".join(parts))
    found = find_notices(plain)
    for number, (notice, _) in enumerate(NOTICES):
        near = spans_near(plain, notice)
        own = [f for f in found if f[2] == number]
        assert all((a, b) in near and distance(plain[a:b], notice) <= e for a, b, _, e in own)
        assert all(any(a < high and low < b for a, b, _, _ in own) for low, high in near)


def test_phrases_and_words_by_hand(spark, scratch):
    texts = ["The MIT-License, mit license!", "permit license", None, "", "é Apache\nLicense é", "GNU General Public Licence",
             "x " * 200_000 + "mit license", "mit license", "mit license"]
    docs = spark.createDataFrame([(i // 2 if i > 6 else i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = sorted((tuple(r) for r in run_license_scan(spark, scratch).collect()), key=str)
    assert [r[:7] for r in got] == [
        (0, 5, 2, 1, 3, "mit", "mit"), (1, 2, 0, None, None, "", ""), (2, 0, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""),
        (3, 2, 1, 0, 0, "mit", "mit"), (4, 2, 1, 0, 0, "mit", "mit"), (4, 4, 1, 1, 1, "apache", "apache"),
        (5, 4, 0, None, None, "", "gpl"), (6, 200_002, 1, 200_000, 200_000, "mit", "mit")]
    assert all((r[7] == 1) == (r[2] > 0) and 0 <= r[7] <= 1 for r in got)
    assert license_notices(docs.limit(0), keep=("doc_id", "n_words")).columns == ["doc_id", "n_words", "matches"]
    assert license_notices(docs.limit(0)).count() == 0


def test_exact_phrases_equal_a_word_search():
    rng = random.Random(9)
    text = " ".join(rng.choices(["mit", "license", "Apache", "general", "public", ",", "license\n", "é"], k=3000))
    words = re.findall(r"[a-zé]+", text.lower())
    plain = plain_words(text)
    found = [(n, plain.count(" ", 0, a) - 1) for a, _, n, edits in find_notices(plain) if edits == 0 and n < len(PHRASES)]
    want = [(n, i) for n, (p, _) in enumerate(PHRASES) for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    assert sorted(found) == want
