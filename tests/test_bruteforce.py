"""Queries without reference SQL against plain-Python statements of their rules, over the odd-rows
copy of the tables (nulls, repeated rows, malformed text)."""

import json
import re
from datetime import datetime

import duckdb

from slotcast.plans import quality, slots


def _table(source, name):
    con = duckdb.connect()
    res = con.execute(f"SELECT * FROM read_parquet('{source}/{name}.parquet')")
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def _valid14(s):
    if s is None or not re.fullmatch(r"[0-9]{14}", s):
        return False
    try:
        datetime.strptime(s, "%Y%m%d%H%M%S")
        return True
    except ValueError:
        return False


ESCAPES = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
SPACE = " \t\n\r\x0b\x0c"


def parse_string_list(text):
    """A bracketed list of single- or double-quoted strings with JSON escapes, else None."""
    if text is None:
        return None
    i, n = 0, len(text)

    def skip(i):
        while i < n and text[i] in SPACE:
            i += 1
        return i

    i = skip(i)
    if i >= n or text[i] != "[":
        return None
    i = skip(i + 1)
    items = []
    if i < n and text[i] == "]":
        return items if skip(i + 1) == n else None
    while True:
        if i >= n or text[i] not in "\"'":
            return None
        quote, i, buf = text[i], i + 1, []
        while True:
            if i >= n:
                return None
            c = text[i]
            if c == quote:
                i += 1
                break
            if ord(c) < 0x20:
                return None
            if c == "\\":
                if i + 1 >= n:
                    return None
                e = text[i + 1]
                if e in ESCAPES:
                    buf.append(ESCAPES[e])
                    i += 2
                elif e == "'" and quote == "'":
                    buf.append("'")
                    i += 2
                elif e == "u" and re.fullmatch(r"[0-9A-Fa-f]{4}", text[i + 2:i + 6] or ""):
                    buf.append(chr(int(text[i + 2:i + 6], 16)))
                    i += 6
                else:
                    return None
                continue
            buf.append(c)
            i += 1
        items.append("".join(buf))
        i = skip(i)
        if i < n and text[i] == ",":
            i = skip(i + 1)
            continue
        if i < n and text[i] == "]":
            return items if skip(i + 1) == n else None
        return None


def strict_json(text):
    def no_constants(_):
        raise ValueError("not JSON")
    try:
        return True, json.loads(text, parse_constant=no_constants)
    except ValueError:
        return False, None


def expected_issues(source):
    texts = {r["text_id"]: r for r in _table(source, "nudge_text")}
    codes = {t: {r[k] for r in _table(source, t)} for t, k in
             [("exposure", "exposure_id"), ("nudge", "nudge_id"), ("suggest", "suggest_id")]}
    out = {}
    for s in _table(source, "slot"):
        found = set()
        sv, ev = _valid14(s["start_dt"]), _valid14(s["end_dt"])
        if not sv:
            found.add("start_invalid")
        if s["end_dt"] is not None and not ev:
            found.add("end_invalid")
        if sv and ev and s["end_dt"] < s["start_dt"]:
            found.add("end_before_start")
        if s["text_id"] is not None:
            t = texts.get(s["text_id"])
            if t is None:
                found.add("template_missing")
            elif t["front_text"] is None or t["back_text"] is None:
                found.add("template_incomplete")
        elif s["manual_text"] is None:
            found.add("text_missing")
        elif parse_string_list(s["manual_text"]) is None:
            found.add("manual_text_invalid")
        if s["ext_info"] is not None and not strict_json(s["ext_info"])[0]:
            found.add("ext_info_invalid")
        for table, col, name in [("exposure", "exposure_id", "exposure_unknown"), ("nudge", "nudge_id", "nudge_unknown"),
                                 ("suggest", "suggest_id", "suggest_unknown")]:
            if s[col] is not None and s[col] not in codes[table]:
                found.add(name)
        out[s["slot_id"]] = found
    return out


def test_validation_report(spark, odd_dir):
    want = {(k, i) for k, v in expected_issues(odd_dir).items() for i in v}
    got = {(r.slot_id, r.issue) for r in quality.run_slot_validation_report(spark, odd_dir).collect()}
    assert got == want and want


def test_quarantine(spark, odd_dir, scratch):
    want = expected_issues(odd_dir)
    got = {r.slot_id: (r.quarantined, list(r.issues)) for r in quality.run_slot_quarantine(spark, odd_dir, scratch).collect()}
    assert got == {k: (bool(v), sorted(v)) for k, v in want.items()}
    clean = spark.read.parquet(f"{scratch}/slot_clean")
    assert {r.slot_id for r in clean.collect()} == {k for k, v in want.items() if not v}


def test_text_render(spark, odd_dir):
    settings = {}
    for r in _table(odd_dir, "system_setting"):
        settings.setdefault(r["name"], []).append(r["value"])
    base, acc = settings.get("base_color", [None])[0], settings.get("acc_color", [None])[0]
    texts = {r["text_id"]: r for r in _table(odd_dir, "nudge_text")}

    def cat(*parts):
        return None if any(p is None for p in parts) else "".join(parts)

    got = {r.slot_id: (r.txt, r.items) for r in slots.run_slot_text_render(spark, odd_dir).collect()}
    for s in _table(odd_dir, "slot"):
        txt, items = got[s["slot_id"]]
        if s["text_id"] is not None:
            t = texts.get(s["text_id"], {"front_text": None, "back_text": None})
            want = [cat('<span style="color:', base, '">', t["front_text"], '</span><span style="color:', acc, '"><b>'),
                    cat('</b></span><span style="color:', base, '">', t["back_text"], "</span>")]
            assert json.loads(txt) == want
            assert items == (None if None in want else want)
        else:
            m = s["manual_text"]
            want = None if m is None or acc is None or base is None else \
                m.replace("ㅴacc_colorㅴ", acc).replace("ㅴbase_colorㅴ", base)
            assert txt == want
            assert items == parse_string_list(want)


def test_ext_info_parse(spark, odd_dir):
    got = {r.slot_id: (r.valid, r.value) for r in slots.run_slot_ext_info_parse(spark, odd_dir).collect()}
    for s in _table(odd_dir, "slot"):
        text = s["ext_info"] if s["ext_info"] is not None else "[]"
        ok, value = strict_json(text)
        valid, parsed = got[s["slot_id"]]
        assert valid == ok, (s["slot_id"], text[:80])
        if ok:
            assert json.loads(parsed) == value
        else:
            assert parsed is None
