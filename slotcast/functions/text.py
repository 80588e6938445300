"""On-screen text: template rendering, colour placeholders and decoding of text lists.

A template renders to two HTML fragments, the client shows a highlighted word between them.
Nothing is escaped. A manual text is a list literal whose colour placeholders are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour placeholders inside manual texts; the delimiter is U+3174.
ACC_PLACEHOLDER = "ㅴacc_colorㅴ"
BASE_PLACEHOLDER = "ㅴbase_colorㅴ"
PLACEHOLDER_MARK = "ㅴ"

# A bracketed list of single- or double-quoted strings with JSON escapes (\' also in single
# quotes), white space allowed around items; no trailing comma, no other item kinds.
_DQ = r'"(?:[^"\\\x00-\x1F]|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
_SQ = r"'(?:[^'\\\x00-\x1F]|\\(?:['\"\\/bfnrt]|u[0-9A-Fa-f]{4}))*+'"
_ITEM = f"(?:{_DQ}|{_SQ})"
STRING_LIST_PATTERN = rf"\A\s*+\[\s*+(?:{_ITEM}\s*+(?:,\s*+{_ITEM}\s*+)*+)?\]\s*+\z"


def segment_label(seg_id: Column, seg_name: Column) -> Column:
    """``seg_<id>_<name>``; NULL when a part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(F.lit("seg_"), seg_id.cast("string"), F.lit("_"), seg_name)


def image_url(file_saved_name: Column) -> Column:
    return F.concat(F.lit("/nudge/"), file_saved_name)


def template_fragments(front: Column, back: Column, base: Column, acc: Column) -> Column:
    """The two coloured fragments as an array; a NULL part makes its element NULL."""
    first = F.concat(F.lit('<span style="color:'), base, F.lit('">'), front,
                     F.lit('</span><span style="color:'), acc, F.lit('"><b>'))
    second = F.concat(F.lit('</b></span><span style="color:'), base, F.lit('">'), back, F.lit("</span>"))
    return F.array(first, second)


def render_manual_text(manual_text: Column, base: Column, acc: Column) -> Column:
    """Replaces every accent placeholder, then every base placeholder; literal and case-sensitive."""
    return F.replace(F.replace(manual_text, F.lit(ACC_PLACEHOLDER), acc), F.lit(BASE_PLACEHOLDER), base)


def render_text(text_id: Column, front: Column, back: Column, manual_text: Column,
                base: Column, acc: Column) -> Column:
    """``txt``: the template as JSON array text when ``text_id`` is set, else the manual text.

    A ``text_id`` without a template does not fall back to the manual text.
    """
    return F.when(text_id.isNotNull(), F.to_json(template_fragments(front, back, base, acc))).otherwise(
        render_manual_text(manual_text, base, acc)
    )


def is_string_list(txt: Column) -> Column:
    return F.coalesce(txt.rlike(STRING_LIST_PATTERN), F.lit(False))


def decode_string_list(txt: Column) -> Column:
    """``txt`` read as a list of strings; NULL when it is NULL or not such a list (nulls included)."""
    return F.when(is_string_list(txt), F.from_json(txt, "array<string>", {"allowSingleQuotes": "true"}))
