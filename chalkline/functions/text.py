"""Text and list column functions: identifiers, match keys, comma lists and
string-or-list fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draft_base_id(identifier) -> Column:
    """Identifier without a trailing ``.img`` (the draft-copy suffix)."""
    return F.regexp_replace(_col(identifier), r"\.img$", "")


def is_draft_copy(identifier) -> Column:
    return F.coalesce(_col(identifier).endswith(".img"), F.lit(False))


def match_key(text) -> Column:
    """Trimmed, lower-cased text for matching (null stays null)."""
    return F.lower(F.trim(_col(text)))


def last_part_title(text) -> Column:
    """Last dotted part in title case: ``x.y.app`` -> ``App``."""
    return F.initcap(F.substring_index(_col(text), ".", -1))


def dedupe_list(text, sep: str = ",") -> Column:
    """Split on ``sep``, trim elements, drop empty ones and repeats (first seen order kept); null -> []."""
    parts = F.transform(F.split(_col(text), sep, -1), lambda e: F.trim(e))
    kept = F.array_distinct(F.filter(parts, lambda e: e != ""))
    return F.coalesce(kept, F.array().cast("array<string>"))


def list_or_text(raw) -> Column:
    """A JSON field that holds a string or a list of strings, as comma-joined text; null -> ''.

    The field arrives as raw text: a list is parsed and joined, a plain
    string is kept as it is.
    """
    r = _col(raw)
    as_list = F.from_json(r, "array<string>")
    joined = F.when(F.ltrim(r).startswith("["), F.array_join(as_list, ",")).otherwise(r)
    return F.coalesce(joined, F.lit(""))


def first_grade_number(grade_text) -> Column:
    """Number in the first comma element's second space-separated word ("Class 10" -> 10); null if absent."""
    first = F.try_element_at(F.split(_col(grade_text), ",", -1), F.lit(1))
    second = F.try_element_at(F.split(first, " ", -1), F.lit(2))
    return second.try_cast("int")


def pick_tagged(array_col, tag: str, id_field: str = "id", type_field: str = "type") -> Column:
    """Id of the first element whose type equals ``tag`` ignoring case; else ''."""
    hits = F.filter(_col(array_col), lambda e: F.lower(e[type_field]) == tag.lower())
    return F.coalesce(F.try_element_at(hits, F.lit(1))[id_field], F.lit(""))
