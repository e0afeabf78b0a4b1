"""Selector expressions over the element rows of flattened pages.

These turn CSS-like selectors into native column predicates: ``div.score``
inside ``div.scorebox`` becomes ``is_tag("div") & has_class("score") &
inside("div", cls="scorebox")``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import empty_to_null, strip_ws


def _class_tokens(cls: Column) -> Column:
    return F.split(F.coalesce(cls, F.lit("")), r"\s+")


def is_tag(tag: str) -> Column:
    return F.col("tag") == tag


def has_class(token: str, cls: Column | None = None) -> Column:
    """The element's class attribute has ``token`` as one of its words."""
    return F.array_contains(_class_tokens(cls if cls is not None else F.col("cls")), token)


def has_attr(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("attrs"), name), F.lit(False))


def inside(tag: str, id: str | None = None, cls: str | None = None, tab: str | None = None) -> Column:
    """Some enclosing container matches ``tag#id.cls[data-ui-tab=tab]``."""
    def match(a):
        cond = a["tag"] == tag
        if id is not None:
            cond = cond & (a["id"] == id)
        if cls is not None:
            cond = cond & F.array_contains(_class_tokens(a["cls"]), cls)
        if tab is not None:
            cond = cond & (a["tab"] == tab)
        return F.coalesce(cond, F.lit(False))

    return F.exists(F.col("ancestors"), match)


def nearest_table() -> Column:
    """The innermost enclosing table as a struct (tag, id, cls, tab)."""
    tables = F.filter(F.col("ancestors"), lambda a: a["tag"] == "table")
    return F.try_element_at(tables, F.lit(-1))


def cell(stat: str, field: str = "text") -> Column:
    """A field of the row's first cell whose data-stat is ``stat``."""
    return F.get(F.filter(F.col("cells"), lambda c: c["stat"] == stat), 0)[field]


def clean(text: Column) -> Column:
    """Decoded text stripped of Unicode white space; empty becomes null."""
    return empty_to_null(strip_ws(text))


def header_text() -> Column:
    """Stripped text of the row's first ``th`` cell, else null."""
    return strip_ws(F.get(F.filter(F.col("cells"), lambda c: c["tag"] == "th"), 0)["text"])


def first_link_text() -> Column:
    return strip_ws(F.get(F.col("links"), 0)["text"])
