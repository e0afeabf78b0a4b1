"""Forecasts of unplayed matches from every club's strength in attack and defence.

Goals are Poisson counts.  The logarithm of a side's mean is a common level plus
its attack minus the opponent's defence, plus a home advantage for the home side.
The fit needs no single match: sums per pair of clubs say as much, so the matches
are reduced to those where they lie and only the sums (one row for each pair that
has met) are fitted, by Newton steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import season_of
from touchline.operators.aggregate import small_dimension, totals_by
from touchline.plans.models import poisson_outcomes
from touchline.plans.results import match_results, season_league_table
from touchline.session import scratch_path
from touchline.sources.tables import LeagueData

_NEWTON_STEPS = 100
#: Seasons are played out in this many independent blocks, each this many times.
_BLOCKS, _PLAYS = 20, 500
_MATCHES_AT_ONCE = 2000


def fit_strengths(home: np.ndarray, away: np.ndarray, matches: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray,
                  clubs: int) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Level, home advantage, attack and defence of each club from sums per pair (clubs are numbers).

    Maximises the log-likelihood minus half the sum of squares of all values but
    the level.  There must be a goal.
    """
    size = 2 + 2 * clubs
    one = np.ones(len(home), np.int64)
    # The four places of each row's mean in the vector of unknowns, and their signs; away rows have no home advantage.
    places = np.concatenate((np.stack((0 * one, one, 2 + home, 2 + clubs + away)), np.stack((0 * one, one, 2 + away, 2 + clubs + home))), axis=1)
    signs = np.repeat(np.array([[1, 1], [1, 0], [1, 1], [-1, -1]], float), len(home), axis=1)
    weight, goals = np.concatenate((matches, matches)).astype(float), np.concatenate((home_goals, away_goals)).astype(float)
    penalty = np.ones(size)
    penalty[0] = 0

    def value(x: np.ndarray) -> tuple[float, np.ndarray]:
        level = (x[places] * signs).sum(0)
        mean = weight * np.exp(np.minimum(level, 50))
        return float(goals @ level - mean.sum() - 0.5 * penalty @ x**2), mean

    x = np.zeros(size)
    x[0] = np.log(goals.sum() / weight.sum())
    best, mean = value(x)
    for _ in range(_NEWTON_STEPS):
        slope = np.bincount(places.ravel(), (signs * (goals - mean)).ravel(), size) - penalty * x
        curve = np.diag(penalty)
        for p, s in zip(places, signs):
            for q, t in zip(places, signs):
                curve += np.bincount(p * size + q, s * t * mean, size * size).reshape(size, size)
        step = np.linalg.solve(curve, slope)
        while (tried := value(x + step))[0] < best and np.abs(step).max() > 1e-12:
            step /= 2
        x, (best, mean) = x + step, tried
        if np.abs(step).max() < 1e-11:
            break
    return float(x[0]), float(x[1]), x[2:2 + clubs], x[2 + clubs:]


def _with_outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        home, draw = poisson_outcomes(b["home_goals"].to_numpy(float), b["away_goals"].to_numpy(float))
        yield b.assign(home_win=home, draw=draw, away_win=np.clip(1 - home - draw, 0, 1))


def forecast_matches(data: LeagueData) -> DataFrame:
    """Mean goals and outcome probabilities of every fixture that has no club rows yet.

    A club without results has average strength.  Fixtures without both clubs are
    left out; so is everything while no goal was ever scored.
    """
    played = match_results(data).where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    pairs = totals_by(played, ["home_club", "away_club"], matches=F.count(F.lit(1)), home_goals=F.sum("home_goals"),
                      away_goals=F.sum("away_goals")).orderBy("home_club", "away_club").toPandas()
    kind = "match_id long, home_club string, away_club string, home_goals double, away_goals double, home_win double, draw double, away_win double"
    if not pairs[["home_goals", "away_goals"]].to_numpy().sum():
        return data.spark.createDataFrame([], kind)
    names, number = np.unique(pd.concat((pairs["home_club"], pairs["away_club"])).to_numpy(str), return_inverse=True)
    level, advantage, attack, defence = fit_strengths(
        number[:len(pairs)], number[len(pairs):], *(pairs[c].to_numpy() for c in ("matches", "home_goals", "away_goals")), len(names))
    strengths = small_dimension(data.spark.createDataFrame(
        list(zip(names.tolist(), attack.tolist(), defence.tolist())), "club string, attack double, defence double"))

    def side(prefix: str) -> DataFrame:
        return strengths.toDF(f"{prefix}_club", f"{prefix}_attack", f"{prefix}_defence")

    open_matches = data.fixture.select("match_id", "home_club", "away_club").dropna(subset=["home_club", "away_club"]).join(
        data.club_stat.select("match_id").distinct(), "match_id", "left_anti")
    rated = open_matches.join(side("home"), "home_club", "left").join(side("away"), "away_club", "left").fillna(0.0)
    means = rated.select(
        "match_id", "home_club", "away_club",
        F.exp(F.lit(level + advantage) + F.col("home_attack") - F.col("away_defence")).alias("home_goals"),
        F.exp(F.lit(level) + F.col("away_attack") - F.col("home_defence")).alias("away_goals"))
    return means.mapInPandas(_with_outcomes, kind)


def season_outlook(data: LeagueData) -> DataFrame:
    """Each season's expected final points per club, and its chance of finishing first.

    Results so far come from the season's standings, matches left from
    :func:`forecast_matches`.  Expected points are exact; ``first_probability``
    comes from playing the matches left 10,000 times (standard error at most 0.005).
    """
    folder = scratch_path(data.spark, f"outlook-{uuid.uuid4().hex}")
    seasons = data.fixture.select("match_id", season_of("date").alias("season")).where(F.col("season").isNotNull())
    forecast_matches(data).join(seasons, "match_id").write.parquet(f"{folder}/left")
    left = data.spark.read.parquet(f"{folder}/left")

    def side(club: str, win: str) -> DataFrame:
        return left.select("season", F.col(club).alias("club"), (3 * F.col(win) + F.col("draw")).alias("gain"))

    gains = side("home_club", "home_win").unionByName(side("away_club", "away_win"))
    gains = totals_by(gains, ["season", "club"], remaining=F.count(F.lit(1)), gain=F.sum("gain"))
    season_league_table(data).join(gains, ["season", "club"], "full").fillna(0).select(
        "season", "club", "played", "points", (F.col("goals_for") - F.col("goals_against")).alias("difference"), "goals_for",
        "remaining", (F.col("points") + F.col("gain")).alias("expected_points")).write.parquet(f"{folder}/clubs")
    clubs = data.spark.read.parquet(f"{folder}/clubs")

    # Matches of the same two clubs have the same means, so a season has at most one row for each pair.
    pairs = totals_by(left, ["season", "home_club", "away_club"], matches=F.count(F.lit(1)),
                      home_goals=F.min("home_goals"), away_goals=F.min("away_goals"))
    block = F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS - 1))).alias("block")
    wins = clubs.select("season", "club", "points", "difference", "goals_for", block).groupBy("season", "block").cogroup(
        pairs.select("*", block).groupBy("season", "block")).applyInPandas(_first_places, "season int, club string, firsts long")
    firsts = totals_by(wins, ["season", "club"], firsts=F.sum("firsts"))
    return clubs.join(firsts, ["season", "club"]).select(
        "season", "club", "played", "points", "remaining", "expected_points",
        (F.col("firsts") / (_BLOCKS * _PLAYS)).alias("first_probability"))


def _first_places(key: tuple, clubs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """How often each club of a season ends first when the matches left are played."""
    clubs = clubs.sort_values("club", ignore_index=True)
    pairs = pairs.sort_values(["home_club", "away_club"])
    pairs = pairs.loc[pairs.index.repeat(pairs["matches"])]
    names = pd.Index(clubs["club"])
    home, away = names.get_indexer(pairs["home_club"]), names.get_indexer(pairs["away_club"])
    means = pairs[["home_goals", "away_goals"]].to_numpy(float)
    points, difference, scored = (np.repeat(clubs[[c]].to_numpy(np.int64), _PLAYS, axis=1) for c in ("points", "difference", "goals_for"))
    random = np.random.default_rng([int(key[0]), int(key[1])])
    for start in range(0, len(pairs), _MATCHES_AT_ONCE):
        part = slice(start, start + _MATCHES_AT_ONCE)
        goals = random.poisson(means[part].T[:, :, None], (2, len(home[part]), _PLAYS))
        for club, own, other in ((home[part], *goals), (away[part], *goals[::-1])):
            np.add.at(points, club, 3 * (own > other) + (own == other))
            np.add.at(difference, club, own - other)
            np.add.at(scored, club, own)
    first = np.ones(points.shape, bool)
    for value in (points, difference, scored):
        first &= value == np.where(first, value, np.iinfo(np.int64).min).max(axis=0)
    return pd.DataFrame({"season": int(key[0]), "club": clubs["club"], "firsts": np.bincount(first.argmax(axis=0), minlength=len(clubs))})


def run_season_outlook(spark: SparkSession, path: str) -> DataFrame:
    return season_outlook(LeagueData.load(spark, path))


def run_forecast_matches(spark: SparkSession, path: str) -> DataFrame:
    return forecast_matches(LeagueData.load(spark, path))
