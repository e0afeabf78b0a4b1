"""Page extraction and report ingestion on small hand-written pages.

All pages, names and clubs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import frame
from touchline.operators.html import flatten_page
from touchline.plans import extraction as X
from touchline.sources.tables import LeagueData

HOST = "https://stats.example.test"

SCHEDULE = """<html><body><table class="stats_table" id="sched"><thead><tr><th>Date</th></tr></thead><tbody>
<tr data-row="0"><td data-stat="date"> 2023-08-12 </td><td data-stat="home_team"><a href="/s/a">Alpha &amp; Co</a></td>
<td data-stat="away_team">Beta&nbsp;</td><td data-stat="match_report"><a href="/matches/10/Alpha-Beta">Match Report</a></td></tr>
<tr class="spacer"><td></td></tr>
<tr data-row="1"><td data-stat="date">2023-08-19</td><td data-stat="home_team">Beta</td>
<td data-stat="away_team">Alpha &amp; Co</td><td data-stat="match_report"></td></tr>
<tr data-row="2"><td data-stat="date"></td><td data-stat="home_team">Beta</td>
<td data-stat="away_team">Gamma</td><td data-stat="match_report"><a href="/matches/12/Beta-Gamma">Head-to-Head</a></td></tr>
</tbody></table><table class="stats_table"><tr data-row="0"><td><a href="/matches/99/x">Match Report</a></td></tr></table></body></html>"""


def lineup(side_id, club, starters, bench):
    rows = [f'<tr><th colspan="2">{club} (4-4-2)</th></tr>']
    for name, icon in starters:
        rows.append(f'<tr><td>1</td><td><a href="/p">{name}</a>{"<div class=substitute_in></div>" if icon else ""}</td></tr>')
    rows.append('<tr><th colspan="2">Bench</th></tr>')
    for name, icon in bench:
        rows.append(f'<tr><td>2</td><td><a href="/p">{name}</a>{"<div class=substitute_in></div>" if icon else ""}</td></tr>')
    return f'<div class="lineup" id="{side_id}"><table>{"".join(rows)}</table></div>'


def stat_table(table_id, rows):
    body = "".join(
        f'<tr data-row="{i}"{cls}><th data-stat="player"><a href="/p">{name}</a></th>'
        + "".join(f'<td data-stat="{k}">{v}</td>' for k, v in cells.items()) + "</tr>"
        for i, (name, cells, cls) in enumerate(rows)
    )
    return f'<table class="stats_table sortable" id="{table_id}"><tbody>{body}</tbody><tfoot><tr><th>n</th></tr></tfoot></table>'


def shot_table(table_id, rows):
    body = "".join(
        f'<tr data-row="{i}" class="x"><th data-stat="minute">{m}</th><td data-stat="player">{p}</td>'
        f'<td data-stat="xg_shot">{xg}</td><td data-stat="psxg_shot"></td><td data-stat="outcome">{o}</td>'
        f'<td data-stat="distance">12</td><td data-stat="body_part">Head</td><td data-stat="notes">{n}</td>'
        f'<td data-stat="sca_1_player">{a}</td><td data-stat="sca_1_type">{t}</td></tr>'
        for i, (m, p, xg, o, n, a, t) in enumerate(rows)
    )
    return f'<table class="stats_table" id="{table_id}"><tbody>{body}</tbody></table>'


def report(home_poss="55%", away_poss="45%", with_shots=True, truncate=False):
    html = (
        '<html><body><div class="scorebox"><div><div class="score"> 2 </div></div><div><div class="score">1</div></div></div>'
        f'<div id="team_stats"><table><tr><th colspan="2">Possession</th></tr><tr><td><strong>{home_poss}</strong></td>'
        f'<td><strong>{away_poss}</strong></td></tr></table></div>'
        + lineup("a", "Alpha", [("Ann One", False), ("Bo Two", True)], [("Cy Three", True), ("Unused Sub", False)])
        + lineup("b", "Beta", [("Dee Four", False), ("Nobody Known", False)], [])
        + stat_table("stats_1_summary", [("Ann One", {"minutes": "90", "goals": "1", "xg": "0.50"}, ""),
                                          ("Bo Two", {"minutes": "60", "goals": "1", "xg": ""}, ""),
                                          ("Bo Two", {"minutes": "61", "goals": "1", "xg": "0.20"}, ""),
                                          ("Cy Three", {"minutes": "30", "goals": "0"}, ' class="hidden"')])
        + stat_table("stats_2_summary", [("Dee Four", {"minutes": "90", "goals": "1"}, "")])
        + stat_table("stats_1_keeper", [("Ann One", {"gk_saves": "3", "gk_psxg": "0.8"}, "")])
        + ('<div id="all_shots"><table class="stats_table" id="shots_all"><tbody><tr data-row="0"><td>x</td></tr></tbody></table>'
           + shot_table("shots_1", [("10", "Ann One", "0.50", "Goal", "", "Bo Two", "Pass (Live)"),
                                    ("45+2", "Bo Two (pen)", "0.79", "Goal", "", "", ""),
                                    ("50", "Cy Three", "0.10", "Saved", "", "", "")])
           + shot_table("shots_2", [("80", "Dee Four", "0.30", "Goal", "Free Kick", "Ghost", "Pass (Dead)")])
           + "</div>" if with_shots else "")
        + "<p>Data<br>line</p></body></html>"
    )
    return html[: html.index('<div class="lineup" id="b">')] if truncate else html


def pages(spark):
    rows = [
        (1, f"{HOST}/comps/schedule/2023", dt.datetime(2023, 9, 1), SCHEDULE),
        (2, f"{HOST}/matches/10/Alpha-Beta", dt.datetime(2023, 8, 13), report()),
        (3, f"{HOST}/matches/10/Alpha-Beta", dt.datetime(2023, 8, 20), report("60%", "40%")),
        (4, f"{HOST}/matches/10/Alpha-Beta", dt.datetime(2023, 9, 20), report(with_shots=False)),
        (5, f"{HOST}/matches/11/Beta-Alpha", dt.datetime(2023, 8, 20), report(truncate=True)),
        (6, f"{HOST}/about", dt.datetime(2023, 8, 20), "<html><p>About &amp; us<br></html>"),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")


@pytest.fixture(scope="module")
def data(spark):
    return LeagueData.of(
        spark,
        page_store=pages(spark),
        fixture=frame(spark, "fixture", [(10, dt.date(2023, 8, 12), "Alpha", "Beta"),
                                         (11, dt.date(2023, 8, 19), "Beta", "Alpha")]),
        club_member=frame(spark, "club_member", [
            (5, "Ann One", None, None, "Alpha"), (6, "Bo Two", None, None, "Alpha"), (7, "Cy Three", None, None, "Alpha"),
            (8, "Unused Sub", None, None, "Alpha"), (9, "Dee Four", None, None, "Beta"), (4, "Ann One", None, None, "Beta"),
        ]),
        club_stat=frame(spark, "club_stat", [(7, 1, "Alpha", 0)]),
        player_stat=frame(spark, "player_stat", [(40, 1, 5)]),
        goal=frame(spark, "goal", [(3, "1", None, None, None, None, None, "Open Play", 1, 5, None, "Alpha")]),
    )


def test_flattener_decodes_and_survives_broken_markup():
    rows = flatten_page(1, "<div class='a b'>x &amp; y<br><span>z&#39;s</span><p>one<p>two</div><table><tr><td>1<td>2")
    div = [r for r in rows if r["tag"] == "div"][0]
    assert div["cls"] == "a b" and div["text"] is None  # its text lives in the span and paragraphs
    assert [r["text"] for r in rows if r["tag"] == "span"] == ["z's"]
    leaf = flatten_page(2, "<div class='score'> 3 &amp; 4</div>")[0]
    assert leaf["text"] == " 3 & 4"
    assert [r["text"] for r in rows if r["tag"] == "p"] == ["one", "two"]
    tr = [r for r in rows if r["tag"] == "tr"][0]
    assert [c["text"] for c in tr["cells"]] == ["1", "2"]


def test_plain_rows_read_as_any_other_row():
    table = """<table id="t"><tr class="r" data-row="0"> <th data-stat="player"><a class="k" href="/p&amp;1">Ann &lt; Bo</a> x</th>
        <td class="a b" data-stat="goals">1&nbsp;</td><td></td> end </tr></table><div>after</div>"""
    plain = flatten_page(1, table)
    assert plain == flatten_page(1, table.replace("</tr>", "<!-- read tag by tag --></tr>"))
    row = next(r for r in plain if r["tag"] == "tr")
    assert [c["text"] for c in row["cells"]] == ["Ann < Bo x", "1\xa0", ""] and row["inner_classes"] == ["k", "a", "b"]
    assert row["links"] == [{"href": "/p&1", "text": "Ann < Bo"}]


def test_only_asked_for_table_rows_are_read():
    cells = "<th data-stat='player'>Ann</th>".replace("'", '"')
    table = f'<table class="stats_table"><thead><tr>{cells}</tr></thead><tbody><tr>{cells}</tr><tr class="x">{cells}<td><div class="score">2</div></td></tr><tr>{cells}</tr></tbody></table>'
    page = f'<div id="all"><div>{table}</div></div><div class="lineup b">{table}</div><p>{table}</p><table><tr><td>{table}</td></tr></table>'

    def read(rows_in=None):
        rows = flatten_page(1, page, rows_in)
        rows.sort(key=lambda r: r["idx"])
        return [{**r, "idx": None, "text": None if r["tag"] == "table" else r["text"]} for r in rows]

    for name in ("#all", ".lineup", ".stats_table", "#none"):
        def inside(row):
            return any(name in (f"#{a['id']}", *(f".{c}" for c in (a["cls"] or "").split())) for a in row["ancestors"])

        assert read(frozenset([name])) == [r for r in read() if r["tag"] != "tr" or inside(r)]


def test_other_rows_can_come_with_their_first_header_cell_alone():
    cells = '<td>0</td><th class="k" data-stat="player"><a href="/p/1">A &amp; B</a> C</th><td class="x">1</td><th>2</th>'
    rows = f'<tr data-row="0">{cells}</tr><tr data-row="1"><td><b>3</b></td>{cells}</tr><tr><td>4</td></tr>'
    page = f'<div id="all"><table>{rows}</table></div><table><tbody>{rows}</tbody></table><p><table>{rows}</table></p>'

    def read(*choice):
        found = sorted(flatten_page(1, page, *choice), key=lambda r: r["idx"])
        return [{**r, "idx": None, "text": None if r["tag"] == "table" else r["text"]} for r in found]

    def bare(row):
        heads = [c for c in row["cells"] if c["tag"] == "th"][:1]
        return {**row, "text": None, "cells": heads, "links": [], "strongs": [], "inner_classes": []}

    want = [bare(r) if r["tag"] == "tr" and "all" not in [a["id"] for a in r["ancestors"]] else r for r in read()]
    assert read(frozenset(["#all"]), True) == want


def test_unresolved_names_do_not_need_the_statistics(data):
    few = X.Reports(data, fixture=data.fixture, rows_in={X.LINEUPS, X.SHOTS}, heads=True)
    whole = X.Reports(data, fixture=data.fixture)
    cells = [r.elements.selectExpr("sum(size(cells))").first()[0] for r in (few, whole)]
    assert cells[0] < cells[1]
    found = [sorted(map(str, X.unresolved_names(r, data).collect())) for r in (few, whole)]
    assert found[0] == found[1] == sorted(map(str, X.unmatched_players(data).collect())) != []


def test_shot_and_lineup_jobs_parse_only_their_rows(data):
    few = X.Reports(data, rows_in={X.SHOTS})
    assert few.elements.where("tag = 'tr'").count() < X.Reports(data).elements.where("tag = 'tr'").count()
    assert sorted(map(str, X.shots(few).collect())) == sorted(map(str, X.shots(X.Reports(data)).collect()))


def test_shots_are_derived_once(data):
    reports = X.Reports(data)
    first = X.shots(reports)
    assert first.inputFiles() == X.shots(reports).inputFiles() and "/shots/" in first.inputFiles()[0]


def test_page_errors(data):
    got = {(r["page_id"], r["reason"]) for r in X.page_errors(data).collect()}
    assert got == {(4, "shots"), (5, "lineup")}


def test_report_links_and_fixture_refresh(data):
    links = sorted(tuple(r) for r in X.extract_report_links(data).collect())
    assert links == [(10, f"{HOST}/matches/10/Alpha-Beta")]
    fixtures = {r["match_id"]: r for r in X.refresh_fixtures(data).collect()}
    assert (fixtures[10]["home_club"], fixtures[10]["away_club"], fixtures[10]["date"]) == ("Alpha & Co", "Beta", dt.date(2023, 8, 12))
    assert fixtures[12]["date"] is None and fixtures[12]["away_club"] == "Gamma"
    assert fixtures[11]["home_club"] == "Beta"
    assert X.schedule_rows_without_link(data).count() == 1


def test_page_lists_are_not_broadcast(data):
    elements = X.Reports(data).elements
    assert elements.count() > 0
    assert "Broadcast" not in elements._jdf.queryExecution().executedPlan().toString()


def test_unmatched_players(data):
    got = {(r["side"], r["source"], r["name"]) for r in X.unmatched_players(data).collect()}
    assert (1, "lineup", "Nobody Known") in got
    assert (1, "shots", "Ghost") in got
    assert not any(name in ("Ann One", "Bo Two") for _, _, name in got)


LISTING = """<html><table><tbody class="league-table__tbody">
<tr><td class="pos">1</td><td class="team" scope="row"><a href="/clubs/1/alpha/overview">Alpha</a></td></tr>
<tr><td class="pos">2</td><td class="team" scope="row"><a href="/clubs/2/beta/overview">Beta</a></td></tr>
<tr><td class="pos">3</td><td class="team" scope="row"><a href="/clubs/3/gamma/overview">Gamma</a></td></tr>
</tbody></table></html>"""


def stadium(header, facts):
    ps = "".join(f"<p><strong>{label}</strong> {value}</p>" for label, value in facts)
    return (f'<html><span class="club-header__club-stadium"> {header} </span>'
            f'<article data-ui-tab="Stadium Information">{ps}<p>No label here</p></article></html>')


def test_venue_refresh_from_listing_and_stadium_pages(spark, tmp_path):
    site = "https://clubs.example.test"
    rows = [
        (1, f"{site}/tables?season=2023", dt.datetime(2023, 8, 1), LISTING),
        (2, f"{site}/clubs/1/alpha/stadium", dt.datetime(2023, 8, 1),
         stadium("Alpha Park, Alphaton", [("Capacity:", '"12,345"'), ("Year Opened", "1901"), ("Capacity:", "13,000")])),
        (3, f"{site}/clubs/2/beta/stadium", dt.datetime(2023, 8, 1), stadium("Beta Road,  Betaby &amp; Co", [("Capacity:", "n/a")])),
        (4, f"{site}/clubs/9/other/stadium", dt.datetime(2023, 8, 1), stadium("Unlisted Ground, Nowhere", [])),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")
    venue = frame(spark, "venue", [("Alpha Park", "Old", 1, 1800), ("Kept Ground", "Town", 5, 1950)])
    data = LeagueData.of(spark, page_store=pages, venue=venue)
    got = {r["name"]: tuple(r) for r in X.refresh_venues(data, str(tmp_path / "venue")).collect()}
    assert got == {
        "Alpha Park": ("Alpha Park", "Alphaton", 13000, 1901),
        "Beta Road": ("Beta Road", "Betaby & Co", None, None),
    }
    upserted = {r["name"]: r["city"] for r in spark.read.parquet(str(tmp_path / "venue")).collect()}
    assert upserted == {"Alpha Park": "Alphaton", "Beta Road": "Betaby & Co", "Kept Ground": "Town"}
    missing = [r["url"] for r in X.listing_links_without_page(data).collect()]
    assert missing == [f"{site}/clubs/3/gamma/stadium"]
