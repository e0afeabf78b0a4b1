"""Player and goal statistics: per-90 output, season totals, goal breakdowns.

Appearance and goal rows are aggregated by member (or by a small key such as
club, band or method) before any join, so the catch-all member and other hot
keys are combined map-side.  Dimension joins come last, on the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import minute_parts, safe_ratio, season_of
from touchline.operators.aggregate import small_dimension, totals_by
from touchline.sources.tables import LeagueData


def _per90(total: str, minutes: str = "minutes"):
    return F.when(F.col(minutes) != 0, F.col(total).cast("double") * 90 / F.col(minutes).cast("double"))


def player_per90(data: LeagueData, min_minutes: int = 900) -> DataFrame:
    """Per-90-minute goals, assists, xG, xA and shot-creating actions."""
    per_member = totals_by(
        data.player_stat, ["member_id"],
        minutes=F.sum("minutes").cast("bigint"), goals=F.sum("goals").cast("bigint"),
        assists=F.sum("assists").cast("bigint"), xg=F.sum("xg").cast("decimal(38,2)"),
        xa=F.sum("xa"), sca=F.sum("shot_creating_actions"),
    )
    kept = per_member.join(data.player.select("member_id"), "member_id").where(F.col("minutes") >= min_minutes)
    return kept.select(
        "member_id", "minutes", "goals", "assists", "xg",
        _per90("goals").alias("goals_per90"), _per90("assists").alias("assists_per90"),
        _per90("xg").alias("xg_per90"), _per90("xa").alias("xa_per90"), _per90("sca").alias("sca_per90"),
    )


PLAYER_PER90_SQL = """
WITH t AS (
  SELECT member_id, SUM(minutes) AS minutes, SUM(goals) AS goals, SUM(assists) AS assists,
         SUM(xg) AS xg, SUM(xa) AS xa, SUM(shot_creating_actions) AS sca
  FROM player_stat GROUP BY member_id
)
SELECT t.member_id, CAST(minutes AS BIGINT) AS minutes, CAST(goals AS BIGINT) AS goals,
       CAST(assists AS BIGINT) AS assists, CAST(xg AS DECIMAL(38,2)) AS xg,
       goals * 90.0 / minutes AS goals_per90, assists * 90.0 / minutes AS assists_per90,
       CAST(xg AS DOUBLE) * 90 / minutes AS xg_per90, CAST(xa AS DOUBLE) * 90 / minutes AS xa_per90,
       sca * 90.0 / minutes AS sca_per90
FROM t JOIN player p ON p.member_id = t.member_id
WHERE minutes >= 900
"""


def _season_appearances(data: LeagueData) -> DataFrame:
    fixtures = data.fixture.where(F.col("date").isNotNull()).select("match_id", season_of("date").alias("season"))
    return data.player_stat.join(fixtures, "match_id")


def player_season_totals(data: LeagueData) -> DataFrame:
    """Appearances, starts, minutes, goals, assists and xG per member and season."""
    return totals_by(
        _season_appearances(data), ["member_id", "season"],
        appearances=F.count(F.lit(1)),
        starts=F.count_if(F.col("started")),
        minutes=F.sum("minutes").cast("bigint"),
        goals=F.sum("goals").cast("bigint"),
        assists=F.sum("assists").cast("bigint"),
        xg=F.sum("xg").cast("decimal(38,2)"),
    )


_SEASON_SQL = "CAST(CASE WHEN month(f.date) >= 7 THEN year(f.date) ELSE year(f.date) - 1 END AS INTEGER)"

PLAYER_SEASON_TOTALS_SQL = f"""
SELECT ps.member_id, {_SEASON_SQL} AS season,
       CAST(COUNT(*) AS BIGINT) AS appearances,
       CAST(SUM(CASE WHEN ps.started THEN 1 ELSE 0 END) AS BIGINT) AS starts,
       CAST(SUM(ps.minutes) AS BIGINT) AS minutes, CAST(SUM(ps.goals) AS BIGINT) AS goals,
       CAST(SUM(ps.assists) AS BIGINT) AS assists, CAST(SUM(ps.xg) AS DECIMAL(38,2)) AS xg
FROM player_stat ps JOIN fixture f ON f.match_id = ps.match_id
WHERE f.date IS NOT NULL
GROUP BY ps.member_id, season
"""


def top_scorers_by_season(data: LeagueData, k: int = 10) -> DataFrame:
    """Each season's leading scorers; rank counts members with more goals, so ties share a rank."""
    goals = totals_by(_season_appearances(data), ["member_id", "season"], goals=F.sum("goals").cast("bigint"))
    goals = goals.where(F.col("goals") > 0)
    ranked = goals.withColumn(
        "rank", F.rank().over(Window.partitionBy("season").orderBy(F.col("goals").desc())).cast("int")
    ).where(F.col("rank") <= k)
    names = data.club_member.select("member_id", "name")
    return ranked.join(names, "member_id", "left").select("season", "member_id", "name", "goals", "rank")


TOP_SCORERS_BY_SEASON_SQL = f"""
WITH g AS (
  SELECT ps.member_id, {_SEASON_SQL} AS season, SUM(ps.goals) AS goals
  FROM player_stat ps JOIN fixture f ON f.match_id = ps.match_id
  WHERE f.date IS NOT NULL GROUP BY ps.member_id, season
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY goals DESC) AS INTEGER) AS rank
  FROM g WHERE goals > 0
)
SELECT r.season, r.member_id, cm.name, CAST(r.goals AS BIGINT) AS goals, r.rank
FROM r LEFT JOIN club_member cm ON cm.member_id = r.member_id
WHERE r.rank <= 10
"""

# Regular-time bands of fifteen minutes, as (label, first minute, last minute).
MINUTE_BANDS = [("1-15", 1, 15), ("16-30", 16, 30), ("31-45", 31, 45),
                ("46-60", 46, 60), ("61-75", 61, 75), ("76-90", 76, 90)]


def minute_band(raw) -> "F.Column":
    """Band of a raw goal minute; stoppage time after 45 and 90 has its own band."""
    base, extra, total = minute_parts(raw)
    regular = F.when(total > 90, "90+")
    for label, lo, hi in MINUTE_BANDS:
        regular = regular.when((total >= lo) & (total <= hi), label)
    return (
        F.when(extra.isNotNull() & (base == 45), "45+")
        .when(extra.isNotNull() & (base == 90), "90+")
        .otherwise(regular)
    )


def goals_by_minute_band(data: LeagueData) -> DataFrame:
    """Goals per fifteen-minute band; unparsable minutes fall in a null band."""
    return totals_by(data.goal.select(minute_band("minute").alias("band")), ["band"], goals=F.count(F.lit(1)))


GOALS_BY_MINUTE_BAND_SQL = """
WITH t AS (SELECT regexp_replace(minute, '^\\s+|\\s+$', '', 'g') AS m FROM goal),
p AS (
  SELECT CASE WHEN regexp_matches(m, '^[0-9]+\\+[0-9]+$') THEN TRY_CAST(split_part(m, '+', 1) AS INTEGER)
              WHEN regexp_matches(m, '^[0-9]+$') THEN TRY_CAST(m AS INTEGER) END AS base,
         CASE WHEN regexp_matches(m, '^[0-9]+\\+[0-9]+$') THEN TRY_CAST(split_part(m, '+', 2) AS INTEGER) END AS extra
  FROM t
), b AS (
  SELECT CASE WHEN extra IS NOT NULL AND base = 45 THEN '45+'
              WHEN extra IS NOT NULL AND base = 90 THEN '90+'
              WHEN base + coalesce(extra, 0) > 90 THEN '90+'
              WHEN base + coalesce(extra, 0) BETWEEN 1 AND 15 THEN '1-15'
              WHEN base + coalesce(extra, 0) BETWEEN 16 AND 30 THEN '16-30'
              WHEN base + coalesce(extra, 0) BETWEEN 31 AND 45 THEN '31-45'
              WHEN base + coalesce(extra, 0) BETWEEN 46 AND 60 THEN '46-60'
              WHEN base + coalesce(extra, 0) BETWEEN 61 AND 75 THEN '61-75'
              WHEN base + coalesce(extra, 0) BETWEEN 76 AND 90 THEN '76-90' END AS band
  FROM p
)
SELECT band, CAST(COUNT(*) AS BIGINT) AS goals FROM b GROUP BY band
"""


def goal_method_breakdown(data: LeagueData) -> DataFrame:
    """Goals and mean xG per (club, method, body part)."""
    return totals_by(
        data.goal, ["club", "method", "body_part"],
        goals=F.count(F.lit(1)), avg_xg=F.avg(F.col("xg").cast("double")),
    )


GOAL_METHOD_BREAKDOWN_SQL = """
SELECT club, method, body_part, CAST(COUNT(*) AS BIGINT) AS goals, AVG(CAST(xg AS DOUBLE)) AS avg_xg
FROM goal GROUP BY club, method, body_part
"""


def assist_pairs(data: LeagueData) -> DataFrame:
    """How often each assister set up each scorer, with both names."""
    pairs = totals_by(data.goal.where(F.col("assist_id").isNotNull()), ["assist_id", "scorer_id"], goals=F.count(F.lit(1)))
    names = data.club_member.select("member_id", "name")
    return (
        pairs.join(names.withColumnsRenamed({"member_id": "assist_id", "name": "assister_name"}), "assist_id", "left")
        .join(names.withColumnsRenamed({"member_id": "scorer_id", "name": "scorer_name"}), "scorer_id", "left")
        .select("assist_id", "scorer_id", "assister_name", "scorer_name", "goals")
    )


ASSIST_PAIRS_SQL = """
WITH p AS (SELECT assist_id, scorer_id, COUNT(*) AS goals FROM goal WHERE assist_id IS NOT NULL GROUP BY 1, 2)
SELECT p.assist_id, p.scorer_id, a.name AS assister_name, s.name AS scorer_name, CAST(p.goals AS BIGINT) AS goals
FROM p LEFT JOIN club_member a ON a.member_id = p.assist_id
LEFT JOIN club_member s ON s.member_id = p.scorer_id
"""


def _goalkeepers(data: LeagueData) -> DataFrame:
    return data.player.where(F.col("position") == "Goalkeeper").select("member_id")


def keeper_save_percentage(data: LeagueData, min_sot: int = 30) -> DataFrame:
    """Save percentage and goals prevented for goalkeepers facing enough shots on target."""
    per_member = totals_by(
        data.player_stat, ["member_id"],
        sot_against=F.sum("sot_against").cast("bigint"), saves=F.sum("saves").cast("bigint"),
        goals_against=F.sum("goals_against").cast("bigint"), psxg=F.sum("psxg_against"),
    )
    kept = per_member.join(_goalkeepers(data), "member_id").where(F.col("sot_against") >= min_sot)
    return kept.select(
        "member_id", "sot_against", "saves", "goals_against",
        safe_ratio(F.col("saves"), F.col("sot_against")).alias("save_pct"),
        (F.col("psxg") - F.col("goals_against")).cast("decimal(38,2)").alias("goals_prevented"),
    )


KEEPER_SAVE_PERCENTAGE_SQL = """
WITH t AS (
  SELECT member_id, SUM(sot_against) AS sot, SUM(saves) AS saves, SUM(goals_against) AS ga,
         SUM(psxg_against) AS psxg
  FROM player_stat GROUP BY member_id
)
SELECT t.member_id, CAST(sot AS BIGINT) AS sot_against, CAST(saves AS BIGINT) AS saves,
       CAST(ga AS BIGINT) AS goals_against, saves / sot AS save_pct,
       CAST(psxg - ga AS DECIMAL(38,2)) AS goals_prevented
FROM t JOIN player p ON p.member_id = t.member_id AND p.position = 'Goalkeeper'
WHERE sot >= 30
"""


def disciplinary_table(data: LeagueData) -> DataFrame:
    """Cards and fouls per club, credited through each member's listed club."""
    per_member = totals_by(
        data.player_stat, ["member_id"],
        y=F.sum("yellow_cards"), r=F.sum("red_cards"), f=F.sum("fouls_committed"),
    )
    per_club = totals_by(
        per_member.join(data.club_member.select("member_id", "club"), "member_id"), ["club"],
        yellow_cards=F.sum("y").cast("bigint"), red_cards=F.sum("r").cast("bigint"),
        fouls_committed=F.sum("f").cast("bigint"),
    )
    return per_club.withColumn("card_points", (F.col("yellow_cards") + F.col("red_cards") * 3).cast("bigint"))


DISCIPLINARY_TABLE_SQL = """
SELECT cm.club, CAST(SUM(ps.yellow_cards) AS BIGINT) AS yellow_cards,
       CAST(SUM(ps.red_cards) AS BIGINT) AS red_cards,
       CAST(SUM(ps.fouls_committed) AS BIGINT) AS fouls_committed,
       CAST(SUM(ps.yellow_cards) + 3 * SUM(ps.red_cards) AS BIGINT) AS card_points
FROM player_stat ps JOIN club_member cm ON cm.member_id = ps.member_id
GROUP BY cm.club
"""


def penalty_conversion(data: LeagueData) -> DataFrame:
    """Penalties taken and scored per member, with the conversion rate."""
    per_member = totals_by(
        data.player_stat, ["member_id"],
        pens_attempted=F.sum("pens_attempted").cast("bigint"), pens_made=F.sum("pens_made").cast("bigint"),
    ).where(F.col("pens_attempted") >= 1)
    return per_member.join(data.club_member.select("member_id", "name"), "member_id", "left").select(
        "member_id", "name", "pens_attempted", "pens_made",
        safe_ratio(F.col("pens_made"), F.col("pens_attempted")).alias("conversion"),
    )


PENALTY_CONVERSION_SQL = """
WITH t AS (SELECT member_id, SUM(pens_attempted) AS a, SUM(pens_made) AS m FROM player_stat GROUP BY member_id)
SELECT t.member_id, cm.name, CAST(a AS BIGINT) AS pens_attempted, CAST(m AS BIGINT) AS pens_made,
       m / a AS conversion
FROM t LEFT JOIN club_member cm ON cm.member_id = t.member_id
WHERE a >= 1
"""


def pass_completion_leaders(data: LeagueData, min_attempts: int = 1000, k: int = 20) -> DataFrame:
    """The ``k`` best pass completion rates among players with enough attempts."""
    both = F.col("passes_attempted").isNotNull() & F.col("passes_completed").isNotNull()
    per_member = totals_by(
        data.player_stat.where(both), ["member_id"],
        passes_attempted=F.sum("passes_attempted").cast("bigint"),
        passes_completed=F.sum("passes_completed").cast("bigint"),
    )
    kept = per_member.join(data.player.select("member_id"), "member_id").where(F.col("passes_attempted") >= min_attempts)
    return (
        kept.withColumn("completion", safe_ratio(F.col("passes_completed"), F.col("passes_attempted")))
        .orderBy(F.col("completion").desc(), F.col("member_id").asc())
        .limit(k)
    )


PASS_COMPLETION_LEADERS_SQL = """
WITH t AS (
  SELECT member_id, SUM(passes_attempted) AS a, SUM(passes_completed) AS c FROM player_stat
  WHERE passes_attempted IS NOT NULL AND passes_completed IS NOT NULL GROUP BY member_id
)
SELECT t.member_id, CAST(a AS BIGINT) AS passes_attempted, CAST(c AS BIGINT) AS passes_completed,
       c / a AS completion
FROM t JOIN player p ON p.member_id = t.member_id
WHERE a >= 1000
ORDER BY completion DESC, member_id ASC
LIMIT 20
"""


def goal_share(data: LeagueData) -> DataFrame:
    """Each scorer's share of the goals recorded for their club."""
    per_scorer = totals_by(data.goal, ["club", "scorer_id"], goals=F.count(F.lit(1)))
    per_club = totals_by(data.goal, ["club"], club_goals=F.count(F.lit(1))).withColumnRenamed("club", "_club")
    # One row per club: joined, not windowed, so that no club's scorers meet in one task.
    joined = per_scorer.join(small_dimension(per_club), F.col("club").eqNullSafe(F.col("_club")))
    return joined.select("club", "scorer_id", "goals", "club_goals", safe_ratio(F.col("goals"), F.col("club_goals")).alias("share"))


GOAL_SHARE_SQL = """
WITH t AS (SELECT club, scorer_id, COUNT(*) AS goals FROM goal GROUP BY club, scorer_id)
SELECT club, scorer_id, CAST(goals AS BIGINT) AS goals,
       CAST(SUM(goals) OVER (PARTITION BY club) AS BIGINT) AS club_goals,
       goals / SUM(goals) OVER (PARTITION BY club) AS share
FROM t
"""


def xg_calibration(data: LeagueData) -> DataFrame:
    """Expected against actual goals across bands of per-appearance xG."""
    rows = data.player_stat.where(F.col("xg").isNotNull() & F.col("goals").isNotNull())
    band = F.least(F.floor(F.col("xg") * 10) / 10, F.lit(1.0)).cast("decimal(3,1)")
    out = totals_by(
        rows.withColumn("band", band), ["band"],
        appearances=F.count(F.lit(1)), total_xg=F.sum("xg").cast("decimal(38,2)"),
        total_goals=F.sum("goals").cast("bigint"),
    )
    return out.withColumn("ratio", safe_ratio(F.col("total_goals"), F.col("total_xg")))


XG_CALIBRATION_SQL = """
WITH t AS (
  SELECT CAST(least(floor(xg * 10) / 10, 1.0) AS DECIMAL(3,1)) AS band, xg, goals
  FROM player_stat WHERE xg IS NOT NULL AND goals IS NOT NULL
)
SELECT band, CAST(COUNT(*) AS BIGINT) AS appearances, CAST(SUM(xg) AS DECIMAL(38,2)) AS total_xg,
       CAST(SUM(goals) AS BIGINT) AS total_goals,
       CASE WHEN SUM(xg) <> 0 THEN SUM(goals) / CAST(SUM(xg) AS DOUBLE) END AS ratio
FROM t GROUP BY band
"""


def approx_distinct_scorers(data: LeagueData) -> DataFrame:
    """Exact goal count and a sketch estimate of distinct scorers per club.

    The HLL sketch keeps a list of hashed values while it is small, so low
    counts are exact; larger ones carry about 0.8% relative error.  Sketches
    are merged across tasks, so no club's scorers ever meet in one place.
    """
    return data.goal.groupBy("club").agg(
        F.count(F.lit(1)).alias("goals"),
        F.hll_sketch_estimate(F.hll_sketch_agg("scorer_id", 14)).alias("distinct_scorers"),
    )


def approx_xg_quantiles(data: LeagueData, quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of appearance xG by position.

    xG is a two-place decimal, so it takes at most a few thousand distinct
    values.  Appearances are first counted per (member, xG) -- which
    collapses even a member with a third of all rows to a few thousand rows
    -- then per (position, xG), and each quantile is read from cumulative
    counts: the smallest value whose cumulative count reaches ``q * n``.
    The result is an actual xG value of the group with no rank error, at the
    cost of sorting a few thousand rows per position.
    """
    per_member = data.player_stat.where(F.col("xg").isNotNull()).groupBy("member_id", "xg").agg(
        F.count(F.lit(1)).alias("n")
    )
    positions = small_dimension(data.player.select("member_id", "position"))
    per_value = per_member.join(positions, "member_id").groupBy("position", "xg").agg(F.sum("n").alias("n"))
    ordered = Window.partitionBy("position").orderBy("xg").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumn("cum", F.sum("n").over(ordered)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("position"))
    )
    lo, hi = quantiles
    return ranked.groupBy("position").agg(
        F.first("total").cast("bigint").alias("appearances"),
        F.min(F.when(F.col("cum") >= F.col("total") * lo, F.col("xg"))).cast("decimal(4,2)").alias("median_xg"),
        F.min(F.when(F.col("cum") >= F.col("total") * hi, F.col("xg"))).cast("decimal(4,2)").alias("p90_xg"),
    )


def run_player_per90(spark: SparkSession, path: str) -> DataFrame:
    return player_per90(LeagueData.load(spark, path))


def run_player_season_totals(spark: SparkSession, path: str) -> DataFrame:
    return player_season_totals(LeagueData.load(spark, path))


def run_top_scorers_by_season(spark: SparkSession, path: str) -> DataFrame:
    return top_scorers_by_season(LeagueData.load(spark, path))


def run_goals_by_minute_band(spark: SparkSession, path: str) -> DataFrame:
    return goals_by_minute_band(LeagueData.load(spark, path))


def run_goal_method_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return goal_method_breakdown(LeagueData.load(spark, path))


def run_assist_pairs(spark: SparkSession, path: str) -> DataFrame:
    return assist_pairs(LeagueData.load(spark, path))


def run_keeper_save_percentage(spark: SparkSession, path: str) -> DataFrame:
    return keeper_save_percentage(LeagueData.load(spark, path))


def run_disciplinary_table(spark: SparkSession, path: str) -> DataFrame:
    return disciplinary_table(LeagueData.load(spark, path))


def run_penalty_conversion(spark: SparkSession, path: str) -> DataFrame:
    return penalty_conversion(LeagueData.load(spark, path))


def run_pass_completion_leaders(spark: SparkSession, path: str) -> DataFrame:
    return pass_completion_leaders(LeagueData.load(spark, path))


def run_goal_share(spark: SparkSession, path: str) -> DataFrame:
    return goal_share(LeagueData.load(spark, path))


def run_xg_calibration(spark: SparkSession, path: str) -> DataFrame:
    return xg_calibration(LeagueData.load(spark, path))


def run_approx_distinct_scorers(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_scorers(LeagueData.load(spark, path))


def run_approx_xg_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_xg_quantiles(LeagueData.load(spark, path))
