"""Match forecasts, club periods and adjusted impact against dense and plain versions.

All clubs, members and matches here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from helpers import frame
from touchline.plans import forecasts as Fo
from touchline.sources.tables import LeagueData

CLUBS = ["Alpha", "Beta", "Gamma", "Delta", "Epsilon"]


def league(spark, results, fixtures=()):
    """``results``: (home, away, home goals, away goals); ``fixtures``: unplayed pairs."""
    day = dt.date(2023, 8, 1)
    rows = [(i, day + dt.timedelta(i), h, a) for i, (h, a, *_) in enumerate([*results, *fixtures])]
    stats = [(2 * i + k, i, club, goals) for i, (h, a, x, y) in enumerate(results) for k, (club, goals) in enumerate(((h, x), (a, y)))]
    return LeagueData.of(spark, fixture=frame(spark, "fixture", rows, ["match_id", "date", "home_club", "away_club"]),
                         club_stat=frame(spark, "club_stat", stats, ["club_stat_id", "match_id", "club", "goals_scored"]))


def test_strengths_are_where_the_penalised_likelihood_is_flat(spark):
    rng = np.random.default_rng(1)
    n = len(CLUBS)
    home, away = (g.ravel() for g in np.meshgrid(np.arange(n), np.arange(n)))
    home, away = home[home != away], away[home != away]
    matches = rng.integers(1, 9, len(home))
    goals = rng.poisson(1.4 * matches), rng.poisson(matches)
    level, advantage, attack, defence = Fo.fit_strengths(home, away, matches, *goals, n)

    def objective(x):
        m, g, a, d = x[0], x[1], x[2:2 + n], x[2 + n:]
        up, down = m + g + a[home] - d[away], m + a[away] - d[home]
        return float(goals[0] @ up + goals[1] @ down - matches @ (np.exp(up) + np.exp(down)) - 0.5 * (x[1:] ** 2).sum())

    x = np.concatenate(([level, advantage], attack, defence))
    for i in range(len(x)):
        step = np.zeros(len(x))
        step[i] = 1e-4
        assert abs(objective(x + step) - objective(x - step)) / 2e-4 < 1e-5
        assert objective(x) > max(objective(x + step), objective(x - step))


def test_forecasts_follow_strength_and_add_up(spark):
    results = [("Alpha", "Beta", 4, 0), ("Beta", "Alpha", 0, 3), ("Alpha", "Gamma", 2, 1), ("Gamma", "Beta", 1, 1), ("Beta", "Gamma", None, 1)]
    data = league(spark, results, [("Alpha", "Beta"), ("Beta", "Alpha"), ("New", "Newer"), (None, "Alpha")])
    rows = {(r["home_club"], r["away_club"]): r for r in Fo.forecast_matches(data).collect()}
    assert set(rows) == {("Alpha", "Beta"), ("Beta", "Alpha"), ("New", "Newer")}
    for r in rows.values():
        assert r["home_win"] + r["draw"] + r["away_win"] == pytest.approx(1, abs=1e-9)
        tie = sum(math.exp(-r["home_goals"] - r["away_goals"]) * (r["home_goals"] * r["away_goals"]) ** k / math.factorial(k) ** 2 for k in range(40))
        assert r["draw"] == pytest.approx(tie, abs=1e-9)
    assert rows["Alpha", "Beta"]["home_win"] > 0.6 > 0.3 > rows["Beta", "Alpha"]["home_win"]
    assert Fo.forecast_matches(league(spark, [("Alpha", "Beta", 0, 0)], [("Alpha", "Beta")])).collect() == []


def transferred(spark):
    """Member 1 moves from Alpha to Beta after 12 matches; member 2 stays at Alpha; member 3 has no club."""
    rng, day, fixtures, stats = random.Random(2), dt.date(2022, 8, 1), [], []
    for i in range(24):
        for k, (club, members) in enumerate((("Alpha", [2, 3] + [1] * (i < 12)), ("Beta", [3] + [1] * (i >= 12)))):
            match, other = 10 * i + k, rng.choice(CLUBS[2:])
            fixtures.append((match, day + dt.timedelta(14 * i + k), *((club.upper() + " ", other) if rng.random() < 0.5 else (other, club))))
            stats += [(100 * match + m, match, m, Decimal("0.50")) for m in members]
    return LeagueData.of(
        spark, fixture=frame(spark, "fixture", fixtures, ["match_id", "date", "home_club", "away_club"]),
        player_stat=frame(spark, "player_stat", stats, ["stat_id", "match_id", "member_id", "xg"]),
        club=frame(spark, "club", [(c,) for c in CLUBS]),
        club_member=frame(spark, "club_member", [(1, "Beta"), (2, "Alpha"), (3, None)], ["member_id", "club"]))
