"""Jobs that read stored web pages: schedules, match reports, the league listing and stadiums.

Every job follows one pattern:

1. choose pages from the page store by url, on the ``(page_id, url,
   fetched_at)`` projection only -- the HTML column is read just for the
   pages that will be parsed;
2. flatten them into element rows (:mod:`touchline.operators.html`), once;
3. apply the page's selectors and cleaning rules as native expressions.

Report pages can be fetched several times.  A fetch missing required markup
is listed by :func:`page_errors` and never used; of the rest, the latest
fetch of each url counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import strip_ws
from touchline.functions.elements import (
    cell,
    clean,
    first_link_text,
    has_attr,
    has_class,
    header_text,
    inside,
    is_tag,
    nearest_table,
)
from touchline.operators.aggregate import not_broadcast
from touchline.operators.html import page_elements
from touchline.schema import STAT_FAMILY_ORDER
from touchline.session import scratch_path
from touchline.sources.pages import (
    is_listing,
    is_report,
    is_schedule,
    latest_per,
    match_id_of,
    page_index,
    site_root,
    with_html,
)
from touchline.sources.tables import LeagueData

# Reasons page_errors reports, in the order the checks are made.
ERROR_REASONS = ["stats_table", "score", "possession", "lineup", "summary", "shots"]

# Containers of a report's table rows.  The check for missing markup reads those of the team statistics.
TEAM_STATS, LINEUPS, SHOTS = "#team_stats", ".lineup", "#all_shots"


# ---------------------------------------------------------------- parsing and page errors

def parse(index: DataFrame, page_store: DataFrame, rows_in: set[str] | None = None, heads: bool = False) -> DataFrame:
    """Element rows of the pages listed in ``index``, with the table rows of the containers ``rows_in`` or all.

    With ``heads``, table rows elsewhere come with their first header cell alone.

    The index carries no HTML, so counting it first is cheap; the count sets
    how many tasks share the parsing.
    """
    return page_elements(with_html(index, page_store), n_pages=index.count(), rows_in=rows_in and frozenset(rows_in), heads=heads)


def _problems(elements: DataFrame, index: DataFrame) -> DataFrame:
    """First missing required item of each schedule or report page in ``index``, or null."""
    features = elements.groupBy("page_id").agg(
        F.count_if(is_tag("table") & has_class("stats_table")).alias("stats_tables"),
        F.count_if(is_tag("div") & has_class("score") & inside("div", cls="scorebox")).alias("scores"),
        F.count_if(is_tag("tr") & inside("div", id="team_stats") & F.col("text").contains("Possession")).alias("possession"),
        F.count_if(is_tag("div") & has_class("lineup") & (F.col("elem_id") == "a")).alias("lineup_a"),
        F.count_if(is_tag("div") & has_class("lineup") & (F.col("elem_id") == "b")).alias("lineup_b"),
        F.count_if(is_tag("table") & has_class("stats_table") & F.col("elem_id").contains("summary")).alias("summaries"),
        F.count_if(is_tag("div") & (F.col("elem_id") == "all_shots")).alias("shots"),
    )
    pages = index.join(features, "page_id", "left").fillna(0, subset=[
        "stats_tables", "scores", "possession", "lineup_a", "lineup_b", "summaries", "shots",
    ])
    url = F.col("url")
    reason = (
        F.when(is_schedule(url) & (F.col("stats_tables") == 0), "stats_table")
        .when(is_report(url) & (F.col("scores") < 2), "score")
        .when(is_report(url) & (F.col("possession") == 0), "possession")
        .when(is_report(url) & ((F.col("lineup_a") == 0) | (F.col("lineup_b") == 0)), "lineup")
        .when(is_report(url) & (F.col("summaries") < 2), "summary")
        .when(is_report(url) & (F.col("shots") == 0), "shots")
    )
    return pages.select("page_id", "url", "fetched_at", reason.alias("reason"))


def page_errors(data: LeagueData) -> DataFrame:
    """Schedule and report pages (every fetch) whose required markup is missing."""
    index = page_index(data.page_store).where(is_schedule(F.col("url")) | is_report(F.col("url")))
    problems = _problems(parse(index, data.page_store, {TEAM_STATS}), index)
    return problems.where(F.col("reason").isNotNull()).select("page_id", "url", "reason")


class Reports:
    """Parsed report pages: the latest complete fetch of each url.

    ``skip_loaded`` lists tables whose ``match_id`` values are already loaded,
    ``skip_pages`` one whose ``page_id`` values were read before; those reports are
    dropped before parsing.  ``fixture`` keeps only matches present in it.
    ``complete_before`` lists complete pages of earlier runs: a report is used only
    if it is later than those of the same match.  ``rows_in`` names the containers whose
    table rows will be read beside the team statistics; without it all are parsed.  With
    ``heads``, of the other rows only the first header cell is read, which names a player.  The
    choice of pages, their parsed elements and the lineups are each written once to
    the session's checkpoint folder, so every extraction reuses them.
    """

    def __init__(self, data: LeagueData, skip_loaded: list[DataFrame] | None = None,
                 fixture: DataFrame | None = None, skip_pages: DataFrame | None = None,
                 complete_before: DataFrame | None = None, rows_in: set[str] | None = None, heads: bool = False):
        index = page_index(data.page_store).where(is_report(F.col("url")))
        index = index.withColumn("match_id", match_id_of(F.col("url")))
        if skip_pages is not None:
            index = index.join(not_broadcast(skip_pages.select("page_id")), "page_id", "left_anti")
        if fixture is not None:
            index = index.join(not_broadcast(fixture.select("match_id").distinct()), "match_id", "left_semi")
        for loaded in skip_loaded or []:
            index = index.join(not_broadcast(loaded.select("match_id").distinct()), "match_id", "left_anti")
        self._spark = data.spark
        self._folder = scratch_path(data.spark, f"reports-{uuid.uuid4().hex}")
        self._stored: dict[str, DataFrame] = {}
        index = self.once("index", lambda: index)
        elements = self.once("elements", lambda: parse(index, data.page_store, None if rows_in is None else {TEAM_STATS, *rows_in}, heads))
        self.checked = self.once("checked", lambda: _problems(elements, index).join(not_broadcast(index.select("page_id", "match_id")), "page_id"))
        self.rejected = self.checked.where(F.col("reason").isNotNull()).select("page_id", "url", "reason")
        complete = self.checked.where(F.col("reason").isNull() & F.col("match_id").isNotNull()).drop("reason").withColumn("_new", F.lit(True))
        if complete_before is not None:
            complete = complete.unionByName(complete_before.select("page_id", "url", "fetched_at", "match_id", F.lit(False).alias("_new")))
        self.pages = self.once("pages", lambda: latest_per(latest_per(complete, ["url"]), ["match_id"]).where("_new").drop("_new"))
        self.read = self.checked.select("page_id", "match_id")
        self.elements = elements.join(not_broadcast(self.pages.select("page_id", "match_id")), "page_id")

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table about these reports, computed and stored when it is first asked for."""
        if name not in self._stored:
            build().write.parquet(f"{self._folder}/{name}")
            self._stored[name] = self._spark.read.parquet(f"{self._folder}/{name}")
        return self._stored[name]


# ---------------------------------------------------------------- report extractions

def lineups(reports: Reports) -> DataFrame:
    """Raw lineup rows of every chosen report, home (side 0) and away (side 1), numbered through all tables of a lineup."""
    return reports.once("lineups", lambda: _lineups(reports.elements))


def _lineups(e: DataFrame) -> DataFrame:
    side = F.when(inside("div", id="a", cls="lineup"), 0).when(inside("div", id="b", cls="lineup"), 1)
    rows = e.where(is_tag("tr")).withColumn("side", side).where(F.col("side").isNotNull())
    has_th = F.exists(F.col("cells"), lambda c: c["tag"] == "th")
    order = Window.partitionBy("match_id", "side").orderBy("idx")
    return rows.select(
        "match_id", F.col("side").cast("int").alias("side"), (F.row_number().over(order) - 1).cast("int").alias("row_no"),
        F.when(has_th, header_text()).alias("header"),
        F.when(F.size("links") > 0, first_link_text()).alias("player_name"),
        F.array_contains(F.col("inner_classes"), "substitute_in").alias("sub_icon"),
    )


def extract_lineups(data: LeagueData) -> DataFrame:
    return lineups(Reports(data, rows_in={LINEUPS}))


def _family_of(table_id: Column) -> Column:
    family = F.lit(None).cast("string")
    for name in reversed(STAT_FAMILY_ORDER):
        family = F.when(table_id.contains(name), F.lit(name)).otherwise(family)
    return family


def _data_rows(e: DataFrame, with_class: bool) -> DataFrame:
    rows = e.where(is_tag("tr") & (F.col("section") == "tbody") & has_attr("data-row"))
    if not with_class:
        rows = rows.where(~has_attr("class"))
    return rows


def _with_side(rows: DataFrame, tables: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the side of their table: the first of a page's ``tables`` per key is home, empty or not."""
    first = F.min("table_ord").over(Window.partitionBy(*keys))
    sides = tables.select("page_id", "table_ord", F.when(F.col("table_ord") == first, 0).otherwise(1).alias("side"))
    return rows.join(not_broadcast(sides), ["page_id", "table_ord"])


def stat_rows(reports: Reports) -> DataFrame:
    """One row per player row of the five stat-table families, with its cells."""
    e = reports.elements
    table = nearest_table()
    rows = _data_rows(e, with_class=False).withColumn("_table", table).where(
        has_class("stats_table", F.col("_table.cls"))
    ).withColumn("family", _family_of(F.col("_table.id"))).where(F.col("family").isNotNull())
    tables = e.where(is_tag("table") & has_class("stats_table")).withColumn("family", _family_of(F.col("elem_id")))
    rows = _with_side(rows, tables.where(F.col("family").isNotNull()), ["page_id", "family"])
    order = Window.partitionBy("page_id", "table_ord").orderBy("idx")
    return rows.select(
        "match_id", "side", "family",
        (F.row_number().over(order) - 1).cast("int").alias("row_no"),
        header_text().alias("player_name"), "cells",
    )


def stat_cells(reports: Reports) -> DataFrame:
    """Long form: one row per (player row, statistic) with the cleaned value."""
    rows = stat_rows(reports)
    tds = F.filter(F.col("cells"), lambda c: (c["tag"] == "td") & c["stat"].isNotNull())
    return rows.select("match_id", "side", "family", "row_no", "player_name", F.explode(tds).alias("c")).select(
        "match_id", "side", "family", "row_no", "player_name",
        F.col("c.stat").alias("stat"), clean(F.col("c.text")).alias("value"),
    )


def extract_stat_cells(data: LeagueData) -> DataFrame:
    return stat_cells(Reports(data))


def shots(reports: Reports) -> DataFrame:
    """Every shot row of the per-side shot tables, scored or not."""
    return reports.once("shots", lambda: _shots(reports.elements))


def _shots(e: DataFrame) -> DataFrame:
    rows = _data_rows(e, with_class=True).withColumn("_table", nearest_table()).where(
        inside("div", id="all_shots") & has_class("stats_table", F.col("_table.cls"))
        & F.col("_table.id").contains("shots") & ~F.col("_table.id").contains("all")
    )
    tables = e.where(is_tag("table") & inside("div", id="all_shots") & has_class("stats_table")
                     & F.col("elem_id").contains("shots") & ~F.col("elem_id").contains("all"))
    rows = _with_side(rows, tables, ["page_id"])
    order = Window.partitionBy("page_id", "table_ord").orderBy("idx")
    return rows.select(
        "match_id", "side", (F.row_number().over(order) - 1).cast("int").alias("row_no"),
        clean(header_text()).alias("minute"),
        clean(cell("player")).alias("player"),
        clean(cell("xg_shot")).try_cast("decimal(4,2)").alias("xg"),
        clean(cell("psxg_shot")).try_cast("decimal(4,2)").alias("psxg"),
        clean(cell("outcome")).alias("outcome"),
        clean(cell("distance")).try_cast("int").alias("yards_out"),
        clean(cell("body_part")).alias("body_part"),
        clean(cell("notes")).alias("notes"),
        clean(cell("sca_1_player")).alias("sca_1_player"),
        clean(cell("sca_1_type")).alias("sca_1_type"),
    )


def report_shots(data: LeagueData) -> DataFrame:
    return shots(Reports(data, rows_in={SHOTS}))


# ---------------------------------------------------------------- name resolution

def side_clubs(fixture: DataFrame) -> DataFrame:
    """``(match_id, side, club)``: side 0 is the home club, side 1 the away club."""
    return not_broadcast(fixture.select(
        "match_id",
        F.inline(F.array(
            F.struct(F.lit(0).alias("side"), F.col("home_club").alias("club")),
            F.struct(F.lit(1).alias("side"), F.col("away_club").alias("club")),
        )),
    ))


def member_lookup(club_member: DataFrame) -> DataFrame:
    """``(name, club) -> lowest member_id``: what exact name matching picks among namesakes."""
    return club_member.where(F.col("name").isNotNull() & F.col("club").isNotNull()).groupBy("name", "club").agg(
        F.min("member_id").alias("member_id")
    )


def resolved_lineups(reports: Reports, data: LeagueData) -> DataFrame:
    """Lineup rows with ``started``, icons and the resolved ``member_id`` (null when unresolved)."""
    raw = lineups(reports)
    bench = raw.where(F.col("header") == "Bench").groupBy("match_id", "side").agg(F.min("row_no").alias("bench_row"))
    players = raw.where(F.col("header").isNull()).join(not_broadcast(bench), ["match_id", "side"], "left")
    players = players.withColumn(
        "started", F.col("bench_row").isNull() | (F.col("row_no") < F.col("bench_row"))
    )
    players = players.join(side_clubs(data.fixture), ["match_id", "side"])
    lookup = not_broadcast(member_lookup(data.club_member).withColumnsRenamed({"name": "player_name"}))
    return players.join(lookup, ["player_name", "club"], "left").select(
        "match_id", "side", "row_no", "player_name", "club", "member_id", "started", "sub_icon",
        (F.col("sub_icon") & ~F.col("started")).alias("subbed_in"),
        (F.col("sub_icon") & F.col("started")).alias("subbed_off"),
        (F.col("started") | F.col("sub_icon")).alias("played"),
    )


def scorer_name(player: Column) -> Column:
    """Shot player text up to the first `` (`` (drops suffixes such as ``(pen)``)."""
    return F.when(F.instr(player, " (") > 0, F.substring_index(player, " (", 1)).otherwise(player)


def unmatched_players(data: LeagueData) -> DataFrame:
    """Names on stored reports that cannot be tied to a member who played for that side."""
    return unresolved_names(Reports(data, fixture=data.fixture, rows_in={LINEUPS, SHOTS}, heads=True), data)


def unresolved_names(reports: Reports, data: LeagueData) -> DataFrame:
    """``(match_id, side, source, name)`` for lineup, stat and shot names of ``reports`` that do not resolve."""
    lineup = resolved_lineups(reports, data)
    lost_lineup = lineup.where(F.col("member_id").isNull() & F.col("player_name").isNotNull()).select(
        "match_id", "side", F.lit("lineup").alias("source"), F.col("player_name").alias("name")
    )
    played = lineup.where(F.col("member_id").isNotNull() & F.col("played")).select(
        "match_id", "side", F.col("player_name").alias("name")
    ).distinct()
    stat_names = stat_rows(reports).select("match_id", "side", F.col("player_name").alias("name"))
    stat_names = stat_names.where(F.col("name").isNotNull()).withColumn("source", F.lit("stats"))
    goals = shots(reports).where(F.col("outcome") == "Goal")
    shot_names = goals.select("match_id", "side", scorer_name(F.col("player")).alias("name")).unionByName(
        goals.where(F.col("sca_1_type").contains("Pass")).select("match_id", "side", F.col("sca_1_player").alias("name"))
    ).where(F.col("name").isNotNull()).withColumn("source", F.lit("shots"))
    named = stat_names.unionByName(shot_names).join(
        not_broadcast(played), ["match_id", "side", "name"], "left_anti"
    ).select("match_id", "side", "source", "name")
    return lost_lineup.unionByName(named).distinct()


# ---------------------------------------------------------------- schedules, listing, stadiums

def _latest_pages(data: LeagueData, kind) -> DataFrame:
    index = page_index(data.page_store).where(kind(F.col("url")))
    return latest_per(index, ["url"])


def _first_stats_table_rows(elements: DataFrame) -> DataFrame:
    first = elements.where(is_tag("table") & has_class("stats_table")).groupBy("page_id").agg(
        F.min("table_ord").alias("first_table")
    )
    return elements.where(is_tag("tr")).join(first, "page_id").where(F.col("table_ord") == F.col("first_table"))


def extract_report_links(data: LeagueData) -> DataFrame:
    """Match report links on the latest fetch of every schedule page, with their match ids."""
    pages = _latest_pages(data, is_schedule)
    rows = _first_stats_table_rows(parse(pages, data.page_store)).join(pages.select("page_id", "url"), "page_id")
    links = rows.select(F.col("url").alias("page_url"), F.explode("links").alias("a")).where(
        F.col("a.text") == "Match Report"
    )
    return links.select(
        match_id_of(F.col("a.href")).alias("match_id"),
        F.concat(site_root(F.col("page_url")), F.col("a.href")).alias("url"),
    ).distinct()


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the checkpoint folder, so that their pages are parsed once."""
    path = scratch_path(rows.sparkSession, f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def schedule_rows(data: LeagueData) -> DataFrame:
    """Data rows of the schedule pages, with the match id of their report link (null if none)."""
    pages = _latest_pages(data, is_schedule)
    rows = _first_stats_table_rows(parse(pages, data.page_store)).where(has_attr("data-row") & ~has_attr("class"))
    rows = rows.join(pages.select("page_id", "fetched_at"), "page_id")
    return rows.select(
        "page_id", "fetched_at", "row_in_table",
        match_id_of(cell("match_report", "href")).alias("match_id"),
        F.try_to_date(clean(cell("date"))).alias("date"),
        strip_ws(cell("home_team")).alias("home_club"),
        strip_ws(cell("away_team")).alias("away_club"),
    )


def refresh_fixtures(data: LeagueData, out_path: str | None = None) -> DataFrame:
    """The fixture table after merging in every schedule row that has a report link.

    A match on a stored schedule takes the page's date and clubs (the latest
    page wins when several list it); other fixtures stay as they are.  Given
    ``out_path``, the merged table is also written there, and the schedule
    rows skipped for lacking a report link go to ``<out_path>_rows_without_link``.
    """
    listed = _kept(schedule_rows(data), "schedule-rows")
    rows = listed.where(F.col("match_id").isNotNull())
    order = Window.partitionBy("match_id").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("row_in_table").asc()
    )
    fresh = rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).select(
        "match_id", "date", "home_club", "away_club"
    )
    kept = data.fixture.select("match_id", "date", "home_club", "away_club").join(
        fresh.select("match_id"), "match_id", "left_anti"
    )
    merged = kept.unionByName(fresh)
    if out_path is not None:
        merged.write.mode("overwrite").parquet(out_path)
        _rows_without_link(listed).write.mode("overwrite").parquet(f"{out_path}_rows_without_link")
        merged = data.spark.read.parquet(out_path)
    return merged


def schedule_rows_without_link(data: LeagueData) -> DataFrame:
    """Schedule rows with no report link, which a refresh skips: the page, the row and what it shows."""
    return _rows_without_link(schedule_rows(data))


def _rows_without_link(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("match_id").isNull()).select(
        "page_id", F.col("row_in_table").alias("row_no"), "date", "home_club", "away_club"
    )


def stadium_links(data: LeagueData) -> DataFrame:
    """Stadium page urls named by the league listing."""
    listing = _latest_pages(data, is_listing)
    cells = parse(listing, data.page_store).where(
        is_tag("tr") & inside("tbody", cls="league-table__tbody")
    ).join(listing.select("page_id", F.col("url").alias("listing_url")), "page_id")
    teams = cells.select("listing_url", F.explode("cells").alias("c")).where(
        has_class("team", F.col("c.cls")) & (F.col("c.scope") == "row") & F.col("c.href").isNotNull()
    )
    return teams.select(
        F.concat(site_root(F.col("listing_url")), F.replace(F.col("c.href"), F.lit("overview"), F.lit("stadium"))).alias("url")
    ).distinct()


YEAR_LABELS = ["Built:", "Year Opened", "Year Opened:"]


def stadiums(data: LeagueData, links: DataFrame | None = None) -> DataFrame:
    """Name, city, capacity and opening year from each listed stadium page."""
    links = stadium_links(data) if links is None else links
    pages = _latest_pages(data, lambda url: url.isNotNull()).join(links, "url", "left_semi")
    e = parse(pages, data.page_store)
    header = e.where(is_tag("span") & has_class("club-header__club-stadium")).groupBy("page_id").agg(
        F.min_by("text", "idx").alias("header")
    )
    facts = e.where(is_tag("p") & inside("article", tab="Stadium Information") & (F.size("strongs") > 0))
    label = strip_ws(F.col("strongs")[0])
    rest = F.substring(F.col("text"), F.instr(F.col("text"), F.col("strongs")[0]) + F.length(F.col("strongs")[0]), 1 << 30)
    value = F.translate(strip_ws(rest), '",', "").try_cast("int")
    facts = facts.select("page_id", "idx", label.alias("label"), value.alias("value"))
    per_page = facts.groupBy("page_id").agg(
        F.max_by("value", F.when(F.col("label") == "Capacity:", F.col("idx"))).alias("capacity"),
        F.max_by("value", F.when(F.col("label").isin(YEAR_LABELS), F.col("idx"))).alias("year_opened"),
    )
    parts = F.split(F.col("header"), ",")
    return (
        pages.select("page_id").join(header, "page_id", "left").join(per_page, "page_id", "left")
        .select(
            strip_ws(F.get(parts, 0)).alias("name"), strip_ws(F.get(parts, 1)).alias("city"),
            F.col("capacity").cast("int").alias("capacity"), F.col("year_opened").cast("int").alias("year_opened"),
        )
    )


def refresh_venues(data: LeagueData, out_path: str | None = None) -> DataFrame:
    """Stadium rows extracted from the stored pages.

    Given ``out_path``, the venue table upserted by name (one row for a stadium
    that several clubs share, the fullest) is written there and
    listing links without a stored page go to ``<out_path>_links_without_page``.
    """
    links = _kept(stadium_links(data), "stadium-links")
    extracted = _kept(stadiums(data, links), "stadiums")
    if out_path is not None:
        fresh = extracted.where(F.col("name").isNotNull())
        best = Window.partitionBy("name").orderBy(F.desc_nulls_last("capacity"), F.desc_nulls_last("year_opened"), "city")
        fresh = fresh.withColumn("_n", F.row_number().over(best)).where("_n = 1").drop("_n")
        kept = data.venue.join(fresh.select("name"), "name", "left_anti")
        kept.unionByName(fresh).write.mode("overwrite").parquet(out_path)
        _links_without_page(links, data).write.mode("overwrite").parquet(f"{out_path}_links_without_page")
    return extracted


def listing_links_without_page(data: LeagueData) -> DataFrame:
    """Stadium urls from the listing that have no stored page."""
    return _links_without_page(stadium_links(data), data)


def _links_without_page(links: DataFrame, data: LeagueData) -> DataFrame:
    return links.join(page_index(data.page_store).select("url"), "url", "left_anti")


def run_page_errors(spark: SparkSession, path: str) -> DataFrame:
    return page_errors(LeagueData.load(spark, path))


def run_extract_lineups(spark: SparkSession, path: str) -> DataFrame:
    return extract_lineups(LeagueData.load(spark, path))


def run_extract_stat_cells(spark: SparkSession, path: str) -> DataFrame:
    return extract_stat_cells(LeagueData.load(spark, path))


def run_report_shots(spark: SparkSession, path: str) -> DataFrame:
    return report_shots(LeagueData.load(spark, path))


def run_unmatched_players(spark: SparkSession, path: str) -> DataFrame:
    return unmatched_players(LeagueData.load(spark, path))


def run_extract_report_links(spark: SparkSession, path: str) -> DataFrame:
    return extract_report_links(LeagueData.load(spark, path))


def run_refresh_fixtures(spark: SparkSession, path: str) -> DataFrame:
    """Refresh into a fresh folder under the session's checkpoint location."""
    return refresh_fixtures(LeagueData.load(spark, path), scratch_path(spark, f"fixture-{uuid.uuid4().hex}"))


def run_refresh_venues(spark: SparkSession, path: str) -> DataFrame:
    """Refresh into a fresh folder under the session's checkpoint location."""
    return refresh_venues(LeagueData.load(spark, path), scratch_path(spark, f"venue-{uuid.uuid4().hex}"))


def run_schedule_rows_without_link(spark: SparkSession, path: str) -> DataFrame:
    return schedule_rows_without_link(LeagueData.load(spark, path))


def run_listing_links_without_page(spark: SparkSession, path: str) -> DataFrame:
    return listing_links_without_page(LeagueData.load(spark, path))
