"""Text expressions for comma lists and numbers written with units."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_items(raw: Column, max_items: int | None = None, trim: bool = True) -> Column:
    """A comma list as an array of its items, in list order.

    ``max_items`` keeps only the first items of each list; ``None`` keeps all.
    Items are trimmed of spaces unless ``trim`` is false; empty items stay ''.
    """
    items = F.split(raw, ",")
    if max_items is not None:
        items = F.slice(items, 1, max_items)
    if trim:
        items = F.transform(items, lambda item: F.trim(item))
    return items


def leading_int(raw: Column, what: str = "number") -> Column:
    """The whole number at the start of the text ('25 mins' -> 25); fails on text without one."""
    digits = F.regexp_extract(raw, r"^\s*(\d+)", 1)
    message = F.concat(F.lit(f"no leading {what} in: '"), raw, F.lit("'"))
    return F.when(raw.isNull(), F.lit(None).cast("int")).when(digits == "", F.raise_error(message)).otherwise(
        digits.cast("int")
    )


def strict_number(text: Column, dtype: str, raw: Column, what: str) -> Column:
    """Cast cleaned text to a number, failing on text that is not one."""
    parsed = text.try_cast(dtype)
    message = F.concat(F.lit(f"cannot read {what}: '"), raw, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


@cache
def accented_letters() -> tuple[str, str]:
    """All characters that are another one with accents, and those others."""
    found = {}
    for c in map(chr, range(0xC0, sys.maxunicode + 1)):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and all(unicodedata.category(m) == "Mn" for m in marks):
            found[c] = base
    return "".join(found), "".join(found.values())


def folded(text: Column) -> Column:
    """Text in which case, accents and outer spaces make no difference: in upper case, without the others.

    Unlike a collated column, it is compared byte by byte, so that Spark groups and joins it by hash.
    Text with one byte for each character has no accents to look for.
    """
    trimmed = F.trim(text)
    bare = F.translate(F.regexp_replace(trimmed, r"\p{Mn}+", ""), *accented_letters())
    return F.upper(F.when(F.octet_length(text) == F.length(text), trimmed).otherwise(bare))
