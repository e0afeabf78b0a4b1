"""Player statistics, goal breakdowns, squads and wages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, frame, same_rows
from touchline.plans import players as P
from touchline.plans import squads as S
from touchline.sources.tables import LeagueData

CASES = [
    (P.player_per90, P.PLAYER_PER90_SQL),
    (P.player_season_totals, P.PLAYER_SEASON_TOTALS_SQL),
    (P.top_scorers_by_season, P.TOP_SCORERS_BY_SEASON_SQL),
    (P.goals_by_minute_band, P.GOALS_BY_MINUTE_BAND_SQL),
    (P.goal_method_breakdown, P.GOAL_METHOD_BREAKDOWN_SQL),
    (P.assist_pairs, P.ASSIST_PAIRS_SQL),
    (P.keeper_save_percentage, P.KEEPER_SAVE_PERCENTAGE_SQL),
    (P.disciplinary_table, P.DISCIPLINARY_TABLE_SQL),
    (P.penalty_conversion, P.PENALTY_CONVERSION_SQL),
    (P.pass_completion_leaders, P.PASS_COMPLETION_LEADERS_SQL),
    (P.goal_share, P.GOAL_SHARE_SQL),
    (P.xg_calibration, P.XG_CALIBRATION_SQL),
    (S.wage_bill_by_club, S.WAGE_BILL_BY_CLUB_SQL),
    (S.contract_expiry, S.CONTRACT_EXPIRY_SQL),
    (S.squad_age_profile, S.SQUAD_AGE_PROFILE_SQL),
    (S.nationality_mix, S.NATIONALITY_MIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    got = fn(LeagueData.load(spark, path)).collect()
    want = duckdb_rows(path, sql)
    assert len(got) == len(want)
    assert same_rows(got, want)


def test_minute_bands(spark):
    goal = frame(spark, "goal", [(i, m) for i, m in enumerate(
        ["1", "15", "16", " 45 ", "45+2", "46", "90", "90+4", "91", "30+1", "105+1", "x", None, "0"])])
    got = {r["band"]: r["goals"] for r in P.goals_by_minute_band(LeagueData.of(spark, goal=goal)).collect()}
    assert got == {"1-15": 2, "16-30": 1, "31-45": 2, "45+": 1, "46-60": 1, "76-90": 1, "90+": 3, None: 3}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_scorers_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    data = LeagueData.load(spark, path)
    exact = {r["club"]: r["n"] for r in data.goal.groupBy("club").agg(F.count_distinct("scorer_id").alias("n")).collect()}
    for r in P.approx_distinct_scorers(data).collect():
        n = exact[r["club"]]
        if n < 100:
            assert r["distinct_scorers"] == n
        else:
            assert abs(r["distinct_scorers"] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_xg_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    data = LeagueData.load(spark, path)
    rows = (data.player_stat.where("xg is not null").select("member_id", "xg")
            .join(data.player.select("member_id", "position"), "member_id").collect())
    groups = {}
    for r in rows:
        groups.setdefault(r["position"], []).append(r["xg"])
    for r in P.approx_xg_quantiles(data).collect():
        values = sorted(groups[r["position"]])
        n = len(values)
        assert r["appearances"] == n
        for q, got in ((0.5, r["median_xg"]), (0.9, r["p90_xg"])):
            assert got in values
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_wage_bill_counts_running_contracts(spark):
    cm = frame(spark, "club_member", [(1, "P", None, None, "X"), (2, "M", None, None, "X"), (3, "Q", None, None, "X")])
    p = frame(spark, "player", [(1,), (3,)])
    m = frame(spark, "manager", [(2,)])
    c = frame(spark, "contract", [
        (1, dt.date(2020, 1, 1), Decimal("10.00"), dt.date(2023, 8, 11)),
        (2, dt.date(2023, 8, 11), Decimal("5.00"), dt.date(2025, 1, 1)),
        (3, dt.date(2024, 1, 1), Decimal("7.00"), dt.date(2025, 1, 1)),
    ])
    row = S.wage_bill_by_club(LeagueData.of(spark, club_member=cm, player=p, manager=m, contract=c)).collect()[0]
    assert (row["players"], row["managers"], row["total_wages"]) == (1, 1, Decimal("15.00"))


def test_wage_per_point_joins_both(spark, sf001):
    from touchline.plans.results import season_league_table

    data = LeagueData.load(spark, sf001)
    points = {r["club"]: r["points"] for r in season_league_table(data).where("season = 2023").collect()}
    wages = {r["club"]: r["total_wages"] for r in S.wage_bill_by_club(data, as_of="2023-09-01").collect()}
    got = {r["club"]: r for r in S.wage_per_point(data).collect()}
    assert set(got) == set(points) & set(wages)
    for club, r in got.items():
        assert r["points"] == points[club] and r["total_wages"] == wages[club]
        if r["points"]:
            assert abs(r["wages_per_point"] - float(r["total_wages"]) / r["points"]) < 1e-6
        else:
            assert r["wages_per_point"] is None
