"""Free-form JSON (``ext_info``) as Spark variants, with a strict validity test.

``try_parse_json`` stops after the first value and ignores what follows, so ``{} x`` would pass.
To demand exactly one value, the text is parsed inside a two-element array whose second element
is the text's own MD5 digest: a cut-off value, an extra value or trailing text cannot leave that
exact digest as the array's second and last element, because the text cannot contain its own digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_LIST_JSON = "[]"


def _wrapped(text: Column) -> tuple[Column, Column]:
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return wrapped, digest


def json_validity(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value with optional surrounding white space."""
    wrapped, digest = _wrapped(text)
    ok = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == digest)
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.coalesce(ok, F.lit(False))


def parse_json_strict(text: Column) -> Column:
    """The parsed variant of ``text``, NULL unless ``json_validity`` holds; JSON null stays a variant null."""
    wrapped, _ = _wrapped(text)
    return F.when(json_validity(text), F.try_variant_get(wrapped, "$[0]", "variant"))


def ext_info_text(ext_info: Column) -> Column:
    """A missing ``ext_info`` means an empty list."""
    return F.coalesce(ext_info, F.lit(EMPTY_LIST_JSON))
