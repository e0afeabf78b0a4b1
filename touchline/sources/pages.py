"""The page store: kinds of stored pages, their ids, and the latest fetch of each url.

Pages are told apart by their url.  Choosing the latest fetch works on the
small ``(page_id, url, fetched_at)`` projection, so the HTML column is only
read for pages that are actually parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT = "/matches/"
SCHEDULE = "/comps/schedule/"
LISTING = "/tables?"


def is_report(url: Column) -> Column:
    return url.contains(REPORT)


def is_schedule(url: Column) -> Column:
    return url.contains(SCHEDULE)


def is_listing(url: Column) -> Column:
    return url.contains(LISTING)


def match_id_of(url_or_href: Column) -> Column:
    """The integer after ``/matches/``; null when there is none."""
    return F.regexp_extract(url_or_href, r"/matches/(\d+)", 1).try_cast("bigint")


def site_root(url: Column) -> Column:
    """Scheme and host of an absolute url, e.g. ``https://example.org``."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)


def latest_per(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``pages`` that are the latest fetch per ``keys``.

    Latest means greatest ``fetched_at``, then greatest ``page_id``.  The row
    limit is applied partially before the shuffle.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def page_index(page_store: DataFrame) -> DataFrame:
    """``(page_id, url, fetched_at)`` of every stored page, without the HTML."""
    return page_store.select("page_id", "url", "fetched_at")


def with_html(index: DataFrame, page_store: DataFrame) -> DataFrame:
    """Attach the HTML of the chosen pages (a semi-join on ``page_id``)."""
    return page_store.select("page_id", "html").join(index.select("page_id"), "page_id", "left_semi")
