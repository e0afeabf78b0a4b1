"""What members contribute in single matches: ratings, and goals while on the pitch."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import season_of
from touchline.operators.aggregate import small_dimension, totals_by
from touchline.plans.loading import BACKFILL_GOAL_MINUTES_SQL, normalised_minutes
from touchline.plans.rankings import DEFENSIVE_ACTIONS
from touchline.sources.tables import LeagueData

# What a rating compares with the position's season average, each per 90 minutes.
RATED_MEASURES = {
    "contributions": ["goals", "assists"],
    "chances": ["shot_creating_actions"],
    "defending": DEFENSIVE_ACTIONS,
}


def player_match_ratings(data: LeagueData) -> DataFrame:
    """One rating per appearance row: 1 is the average of the position in that season.

    Short appearances weigh less.  Rows without minutes, season or position
    have no rating, nor have rows whose measures are all null or lack an
    average above 0.  Of repeated fixture or player keys the smallest date or
    position counts.
    """
    seasons = data.fixture.groupBy("match_id").agg(season_of(F.min("date")).alias("season"))
    positions = data.player.groupBy("member_id").agg(F.min("position").alias("position"))
    measures = [reduce(add, [F.col(c) for c in parts]).cast("double").alias(m) for m, parts in RATED_MEASURES.items()]
    rows = (
        data.player_stat.select("stat_id", "match_id", "member_id", "minutes", *measures)
        .join(small_dimension(seasons), "match_id", "left").join(small_dimension(positions), "member_id", "left")
    )
    rated = (F.col("minutes") > 0) & F.col("season").isNotNull() & F.col("position").isNotNull()
    averages = totals_by(rows.where(rated), ["season", "position"], **{
        f"mean_{m}": F.try_divide(90 * F.sum(m), F.sum(F.when(F.col(m).isNotNull(), F.col("minutes")))) for m in RATED_MEASURES
    })
    scored = rows.join(small_dimension(averages), ["season", "position"], "left")
    scores = F.array_compact(F.array(*[_score(F.col(m), F.col(f"mean_{m}")) for m in RATED_MEASURES]))
    rating = F.try_divide(F.aggregate(scores, F.lit(0.0), lambda total, s: total + s), F.size(scores))
    return scored.select("stat_id", "match_id", "member_id", "season", "position", F.when(rated, rating).alias("rating"))


PLAYER_MATCH_RATINGS_SQL = """
WITH a AS (
  SELECT s.stat_id, s.match_id, s.member_id, s.minutes, p.position,
         CAST(year(f.date) - CASE WHEN month(f.date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
         [s.goals + s.assists, s.shot_creating_actions,
          s.tackles + s.interceptions + s.blocks + s.clearances + s.shots_blocked + s.passes_blocked
          + s.aeriel_duels_won] AS measures
  FROM player_stat s LEFT JOIN fixture f USING (match_id) LEFT JOIN player p USING (member_id)
),
m AS (SELECT * EXCLUDE (measures), unnest([1, 2, 3]) AS k, unnest(measures) AS v FROM a
      WHERE minutes > 0 AND season IS NOT NULL AND position IS NOT NULL),
means AS (SELECT season, position, k, 90 * SUM(v) / SUM(minutes) AS mean FROM m WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT stat_id, AVG(1 + minutes / 90 * (90 * v / minutes / mean - 1)) AS rating
      FROM m JOIN means USING (season, position, k) WHERE mean > 0 GROUP BY stat_id)
SELECT stat_id, match_id, member_id, season, position, rating FROM a LEFT JOIN r USING (stat_id)
"""


def _score(measure: Column, mean: Column) -> Column:
    minutes = F.col("minutes")
    return F.when(mean > 0, 1 + minutes / 90 * (F.try_divide(90 * measure, minutes) / mean - 1))


def on_pitch_goal_difference(data: LeagueData) -> DataFrame:
    """Goals a member's club scored and conceded while the member was on the pitch.

    Of repeated appearances the one with the smallest id counts, of repeated
    goals one.  Stoppage time counts as the last minute of its half.  Members
    without a club have no appearance here.
    """
    clubs = data.club_member.where(F.col("club").isNotNull()).select("member_id", "club").distinct()
    appearances = (
        data.player_stat.groupBy("match_id", "member_id")
        .agg(F.min_by(F.struct("minutes", "started"), "stat_id").alias("a")).where(F.col("a.minutes") > 0)
        .join(small_dimension(clubs), "member_id")
    )
    goals = normalised_minutes(data.goal).select("match_id", "club", "scorer_id", "minute", "half").dropna(
        subset=["minute", "half"]).distinct()
    clock = F.least(F.col("minute"), 45 * F.col("half")).alias("clock")
    # One entry per club and minute: a match's list stays short however often it was loaded.
    per_match = (
        goals.groupBy("match_id", "club", clock).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("match_id").agg(F.collect_list(F.struct("club", "clock", "n")).alias("goals"))
    )
    sides = data.fixture.select("match_id", "home_club", "away_club").distinct().join(per_match, "match_id", "left")
    rows = appearances.join(sides, "match_id").where(
        F.col("club").eqNullSafe(F.col("home_club")) | F.col("club").eqNullSafe(F.col("away_club")))
    other = F.when(F.col("club").eqNullSafe(F.col("home_club")), F.col("away_club")).otherwise(F.col("home_club"))
    rows = rows.select(
        "member_id", "a.minutes", _on_pitch_goals(F.col("club")).alias("goals_for"), _on_pitch_goals(other).alias("goals_against"))
    out = totals_by(rows, ["member_id"], appearances=F.count(F.lit(1)), minutes=F.sum("minutes"),
                    goals_for=F.sum("goals_for"), goals_against=F.sum("goals_against"))
    return out.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))


ON_PITCH_GOAL_DIFFERENCE_SQL = f"""
WITH minutes AS ({BACKFILL_GOAL_MINUTES_SQL}),
g AS (SELECT DISTINCT o.match_id, o.club, o.scorer_id, m.minute, m.half
      FROM goal o JOIN minutes m USING (goal_id) WHERE m.minute IS NOT NULL AND m.half IS NOT NULL),
a AS (SELECT s.match_id, s.member_id, s.minutes, s.started, c.club,
             CASE WHEN c.club = f.home_club THEN f.away_club ELSE f.home_club END AS other
      FROM (SELECT * FROM player_stat QUALIFY row_number() OVER (PARTITION BY match_id, member_id ORDER BY stat_id) = 1) s
      JOIN club_member c USING (member_id) JOIN fixture f USING (match_id)
      WHERE s.minutes > 0 AND (c.club = f.home_club OR c.club = f.away_club)),
n AS (SELECT a.match_id, a.member_id, a.minutes,
             COUNT(*) FILTER (g.club = a.club) AS scored, COUNT(*) FILTER (g.club = a.other) AS conceded
      FROM a LEFT JOIN g ON g.match_id = a.match_id AND CASE WHEN a.started THEN least(g.minute, 45 * g.half) <= a.minutes
                                                          ELSE least(g.minute, 45 * g.half) > 90 - a.minutes END
      GROUP BY ALL)
SELECT member_id, COUNT(*), CAST(SUM(minutes) AS BIGINT), CAST(SUM(scored) AS BIGINT), CAST(SUM(conceded) AS BIGINT),
       CAST(SUM(scored) - SUM(conceded) AS BIGINT)
FROM n GROUP BY member_id
"""


def _on_pitch_goals(club: Column) -> Column:
    """Goals of ``club`` while the row's member was on the pitch: from the start, or until the end."""
    minutes, started = F.col("a.minutes"), F.coalesce(F.col("a.started"), F.lit(False))

    def counted(total: Column, g: Column) -> Column:
        present = F.when(started, g["clock"] <= minutes).otherwise(g["clock"] > 90 - minutes)
        return total + F.when((g["club"] == club) & present, g["n"]).otherwise(0)

    return F.coalesce(F.aggregate("goals", F.lit(0).cast("bigint"), counted), F.lit(0))


def run_player_match_ratings(spark: SparkSession, path: str) -> DataFrame:
    return player_match_ratings(LeagueData.load(spark, path))


def run_on_pitch_goal_difference(spark: SparkSession, path: str) -> DataFrame:
    return on_pitch_goal_difference(LeagueData.load(spark, path))
