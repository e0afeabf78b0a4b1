"""Match results and the tables built on them."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import duckdb_rows, frame, same_rows
from touchline.operators.running import running_totals
from touchline.plans import results as M
from touchline.sources.tables import LeagueData

CASES = [
    (M.match_results, M.MATCH_RESULTS_SQL),
    (M.season_league_table, M.SEASON_LEAGUE_TABLE_SQL),
    (M.home_away_table, M.HOME_AWAY_TABLE_SQL),
    (M.head_to_head, M.HEAD_TO_HEAD_SQL),
    (M.running_points, M.RUNNING_POINTS_SQL),
    (M.biggest_wins, M.BIGGEST_WINS_SQL),
    (M.clean_sheets, M.CLEAN_SHEETS_SQL),
    (M.manager_club_record, M.MANAGER_CLUB_RECORD_SQL),
    (M.capacity_vs_points, M.CAPACITY_VS_POINTS_SQL),
    (M.fixture_coverage, M.FIXTURE_COVERAGE_SQL),
    (M.club_form, M.CLUB_FORM_SQL),
    (M.unbeaten_runs, M.UNBEATEN_RUNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    got = fn(LeagueData.load(spark, path)).collect()
    want = duckdb_rows(path, sql)
    assert len(got) == len(want)
    assert same_rows(got, want)


def _brute_club_rows(data):
    """All (club, date, match_id, points) rows of played matches, in plain Python."""
    out = []
    for r in M.match_results(data).collect():
        if r["result"] is None or r["date"] is None:
            continue
        hp = {"H": 3, "D": 1, "A": 0}[r["result"]]
        ap = {"H": 0, "D": 1, "A": 3}[r["result"]]
        out.append((r["home_club"], r["date"], r["match_id"], hp))
        out.append((r["away_club"], r["date"], r["match_id"], ap))
    by_club = {}
    for club, d, m, p in sorted(out, key=lambda t: (t[0], t[1], t[2])):
        by_club.setdefault(club, []).append((d, m, p))
    return by_club


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_form_and_unbeaten_runs_match_brute_force(spark, request, folder):
    data = LeagueData.load(spark, request.getfixturevalue(folder))
    by_club = _brute_club_rows(data)
    form = {r["club"]: r for r in M.club_form(data).collect()}
    runs = {r["club"]: r for r in M.unbeaten_runs(data).collect()}
    assert set(form) == set(by_club)
    for club, games in by_club.items():
        last5 = list(reversed(games))[:5]
        letters = "".join({3: "W", 1: "D", 0: "L"}[p] for _, _, p in last5)
        assert form[club]["form"] == letters
        assert form[club]["points_last5"] == sum(p for _, _, p in last5)
        assert form[club]["last_match_date"] == last5[0][0]
        best, cur = None, []
        for g in games:
            if g[2] > 0:
                cur.append(g)
                if best is None or len(cur) > len(best):
                    best = list(cur)
            else:
                cur = []
        if best is None:
            assert club not in runs
        else:
            assert (runs[club]["longest_run"], runs[club]["run_start"], runs[club]["run_end"]) == (
                len(best), best[0][0], best[-1][0])


def test_running_totals_equal_one_window(spark):
    rows = [("A" if i % 3 else "B", dt.date(2020, 1, 1) + dt.timedelta(days=(i * 37) % 400), i, i % 4)
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, d date, m int, v int")
    got = running_totals(df, ["k"], ["d", "m"], {"v": "cum"}).select("k", "m", "cum").collect()
    want = {}
    for k in ("A", "B"):
        acc = 0
        for _, d, m, v in sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2])):
            acc += v
            want[(k, m)] = acc
    assert {(r["k"], r["m"]): r["cum"] for r in got} == want


def test_match_results_takes_first_row_and_needs_both(spark):
    fx = frame(spark, "fixture", [(1, dt.date(2023, 8, 1), "A", "B"), (2, dt.date(2024, 1, 1), "A", "B"),
                                  (3, None, "A", "B")])
    cs = frame(spark, "club_stat", [
        (10, 1, "A", 2), (11, 1, "B", 1), (12, 1, "A", 5),   # repeated row: smallest id counts
        (13, 2, "A", 1), (14, 2, "b", 1),                    # away name differs: no result row
        (15, 3, "A", None), (16, 3, "B", 0),
    ])
    got = {r["match_id"]: r for r in M.match_results(LeagueData.of(spark, fixture=fx, club_stat=cs)).collect()}
    assert set(got) == {1, 3}
    assert (got[1]["home_goals"], got[1]["result"], got[1]["season"]) == (2, "H", 2023)
    assert got[3]["result"] is None and got[3]["season"] is None


def test_head_to_head_symmetry(spark):
    fx = frame(spark, "fixture", [(1, dt.date(2023, 8, 1), "A", "B"), (2, dt.date(2023, 9, 1), "B", "A")])
    cs = frame(spark, "club_stat", [(1, 1, "A", 2), (2, 1, "B", 0), (3, 2, "B", 0), (4, 2, "A", 2)])
    row = M.head_to_head(LeagueData.of(spark, fixture=fx, club_stat=cs)).collect()[0]
    assert (row["club_a"], row["club_b"], row["meetings"], row["club_a_wins"], row["club_a_goals"]) == ("A", "B", 2, 2, 4)
    assert row["meetings"] == row["club_a_wins"] + row["club_b_wins"] + row["draws"]


def test_club_form_limit_is_applied_before_the_shuffle(spark, sf001, capsys):
    M.club_form(LeagueData.load(spark, sf001)).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out
