"""Match results and everything derived from them.

:func:`match_results` turns fixtures and club rows into one result per
played match.  It joins ``fixture`` and ``club_stat`` on ``match_id`` and
aggregates by ``match_id`` on the join's own partitioning, so the whole step
costs one shuffle of each table and no per-club hot spot.

The derived tables (standings, form, runs, head-to-head) work on the
``club_results`` view: two rows per match, one from each club's side.  There
are only a few dozen clubs, so anything keyed by club alone is either a
partially aggregated ``groupBy`` (map-side combine) or a window with a row
limit, which Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import match_points, safe_ratio, season_of
from touchline.operators.aggregate import not_broadcast, totals_by
from touchline.operators.running import running_totals
from touchline.sources.tables import LeagueData


def match_results(data: LeagueData) -> DataFrame:
    """One row per fixture with both clubs' rows: goals, result and season.

    Each side's goals come from the ``club_stat`` row of that match whose
    club equals the fixture's club exactly; among repeated rows the one with
    the smallest ``club_stat_id`` counts.
    """
    fx = data.fixture.select("match_id", "date", "home_club", "away_club")
    cs = data.club_stat.select("match_id", "club", "club_stat_id", "goals_scored")
    joined = not_broadcast(fx).join(cs, "match_id").where(
        (F.col("club") == F.col("home_club")) | (F.col("club") == F.col("away_club"))
    )
    is_home = F.col("club") == F.col("home_club")
    is_away = F.col("club") == F.col("away_club")
    per_match = joined.groupBy("match_id", "date", "home_club", "away_club").agg(
        F.min_by("goals_scored", F.when(is_home, F.col("club_stat_id"))).alias("home_goals"),
        F.min_by("goals_scored", F.when(is_away, F.col("club_stat_id"))).alias("away_goals"),
        F.count_if(is_home).alias("n_home"),
        F.count_if(is_away).alias("n_away"),
    )
    h, a = F.col("home_goals"), F.col("away_goals")
    return per_match.where((F.col("n_home") > 0) & (F.col("n_away") > 0)).select(
        "match_id", "date", season_of("date").alias("season"), "home_club", "away_club",
        h.cast("int").alias("home_goals"), a.cast("int").alias("away_goals"),
        F.when(h > a, "H").when(h == a, "D").when(h < a, "A").alias("result"),
    )


MATCH_RESULTS_SQL = """
WITH firsts AS (
  SELECT match_id, club, arg_min_null(goals_scored, club_stat_id) AS goals
  FROM club_stat GROUP BY match_id, club
)
SELECT f.match_id, f.date,
       CAST(CASE WHEN month(f.date) >= 7 THEN year(f.date) ELSE year(f.date) - 1 END AS INTEGER) AS season,
       f.home_club, f.away_club, h.goals AS home_goals, a.goals AS away_goals,
       CASE WHEN h.goals > a.goals THEN 'H' WHEN h.goals = a.goals THEN 'D'
            WHEN h.goals < a.goals THEN 'A' END AS result
FROM fixture f
JOIN firsts h ON h.match_id = f.match_id AND h.club = f.home_club
JOIN firsts a ON a.match_id = f.match_id AND a.club = f.away_club
"""


def club_results(results: DataFrame) -> DataFrame:
    """Two rows per match, one per club: goals for and against, points."""
    sides = F.array(
        F.struct(F.col("home_club").alias("club"), F.col("away_club").alias("opponent"),
                 F.lit(True).alias("is_home"),
                 F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against")),
        F.struct(F.col("away_club").alias("club"), F.col("home_club").alias("opponent"),
                 F.lit(False).alias("is_home"),
                 F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against")),
    )
    return results.select("match_id", "date", "season", "result", F.inline(sides)).withColumn(
        "points", match_points(F.col("goals_for"), F.col("goals_against"))
    )


def _played(data: LeagueData) -> DataFrame:
    return match_results(data).where(F.col("result").isNotNull())


def season_league_table(data: LeagueData) -> DataFrame:
    """Standings of every season with league position 1, 2, 3, ..."""
    rows = club_results(_played(data).where(F.col("season").isNotNull()))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = totals_by(
        rows, ["season", "club"],
        played=F.count(F.lit(1)),
        wins=F.count_if(gf > ga), draws=F.count_if(gf == ga), losses=F.count_if(gf < ga),
        goals_for=F.sum(gf).cast("bigint"), goals_against=F.sum(ga).cast("bigint"),
    ).withColumn("points", (F.col("wins") * 3 + F.col("draws")).cast("bigint"))
    order = Window.partitionBy("season").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(),
        F.col("goals_for").desc(), F.col("club").asc(),
    )
    return table.withColumn("position", F.row_number().over(order).cast("int")).select(
        "season", "club", "played", "wins", "draws", "losses",
        "goals_for", "goals_against", "points", "position",
    )


SEASON_LEAGUE_TABLE_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
s AS (
  SELECT season, home_club AS club, home_goals AS gf, away_goals AS ga FROM r
  WHERE result IS NOT NULL AND season IS NOT NULL
  UNION ALL
  SELECT season, away_club, away_goals, home_goals FROM r
  WHERE result IS NOT NULL AND season IS NOT NULL
), t AS (
  SELECT season, club, COUNT(*) AS played,
         SUM(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS wins,
         SUM(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS draws,
         SUM(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS losses,
         SUM(gf) AS goals_for, SUM(ga) AS goals_against
  FROM s GROUP BY season, club
)
SELECT season, club, CAST(played AS BIGINT) AS played, CAST(wins AS BIGINT) AS wins,
       CAST(draws AS BIGINT) AS draws, CAST(losses AS BIGINT) AS losses,
       CAST(goals_for AS BIGINT) AS goals_for, CAST(goals_against AS BIGINT) AS goals_against,
       CAST(3 * wins + draws AS BIGINT) AS points,
       CAST(row_number() OVER (PARTITION BY season ORDER BY 3 * wins + draws DESC,
            goals_for - goals_against DESC, goals_for DESC, club ASC) AS INTEGER) AS position
FROM t
"""


def home_away_table(data: LeagueData) -> DataFrame:
    """Each club's record split into home and away matches."""
    rows = club_results(_played(data))
    home, gd = F.col("is_home"), F.col("goals_for") - F.col("goals_against")
    return totals_by(
        rows, ["club"],
        home_played=F.count_if(home),
        home_points=F.sum(F.when(home, F.col("points")).otherwise(0)).cast("bigint"),
        home_goal_difference=F.sum(F.when(home, gd).otherwise(0)).cast("bigint"),
        away_played=F.count_if(~home),
        away_points=F.sum(F.when(~home, F.col("points")).otherwise(0)).cast("bigint"),
        away_goal_difference=F.sum(F.when(~home, gd).otherwise(0)).cast("bigint"),
    )


HOME_AWAY_TABLE_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
s AS (
  SELECT home_club AS club, TRUE AS is_home, home_goals AS gf, away_goals AS ga FROM r WHERE result IS NOT NULL
  UNION ALL
  SELECT away_club, FALSE, away_goals, home_goals FROM r WHERE result IS NOT NULL
)
SELECT club,
  CAST(SUM(CASE WHEN is_home THEN 1 ELSE 0 END) AS BIGINT) AS home_played,
  CAST(SUM(CASE WHEN is_home THEN (CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) ELSE 0 END) AS BIGINT) AS home_points,
  CAST(SUM(CASE WHEN is_home THEN gf - ga ELSE 0 END) AS BIGINT) AS home_goal_difference,
  CAST(SUM(CASE WHEN NOT is_home THEN 1 ELSE 0 END) AS BIGINT) AS away_played,
  CAST(SUM(CASE WHEN NOT is_home THEN (CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) ELSE 0 END) AS BIGINT) AS away_points,
  CAST(SUM(CASE WHEN NOT is_home THEN gf - ga ELSE 0 END) AS BIGINT) AS away_goal_difference
FROM s GROUP BY club
"""


def head_to_head(data: LeagueData) -> DataFrame:
    """Meetings, wins each way, draws and goals for every pair of clubs that met."""
    r = _played(data)
    a = F.least("home_club", "away_club")
    b = F.greatest("home_club", "away_club")
    a_is_home = F.col("home_club") == a
    a_goals = F.when(a_is_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(a_is_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    pairs = r.select(a.alias("club_a"), b.alias("club_b"), a_goals.alias("ag"), b_goals.alias("bg"))
    return totals_by(
        pairs, ["club_a", "club_b"],
        meetings=F.count(F.lit(1)),
        club_a_wins=F.count_if(F.col("ag") > F.col("bg")),
        club_b_wins=F.count_if(F.col("ag") < F.col("bg")),
        draws=F.count_if(F.col("ag") == F.col("bg")),
        club_a_goals=F.sum("ag").cast("bigint"),
        club_b_goals=F.sum("bg").cast("bigint"),
    )


HEAD_TO_HEAD_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
p AS (
  SELECT least(home_club, away_club) AS club_a, greatest(home_club, away_club) AS club_b,
         CASE WHEN home_club = least(home_club, away_club) THEN home_goals ELSE away_goals END AS ag,
         CASE WHEN home_club = least(home_club, away_club) THEN away_goals ELSE home_goals END AS bg
  FROM r WHERE result IS NOT NULL
)
SELECT club_a, club_b, CAST(COUNT(*) AS BIGINT) AS meetings,
       CAST(SUM(CASE WHEN ag > bg THEN 1 ELSE 0 END) AS BIGINT) AS club_a_wins,
       CAST(SUM(CASE WHEN ag < bg THEN 1 ELSE 0 END) AS BIGINT) AS club_b_wins,
       CAST(SUM(CASE WHEN ag = bg THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(SUM(ag) AS BIGINT) AS club_a_goals, CAST(SUM(bg) AS BIGINT) AS club_b_goals
FROM p GROUP BY club_a, club_b
"""


def club_form(data: LeagueData, last: int = 5) -> DataFrame:
    """Each club's last five results as a W/D/L string, most recent first.

    The row-number limit is applied partially on each map task before the
    shuffle, so only ``last`` rows per club and task cross the network.
    """
    rows = club_results(_played(data).where(F.col("date").isNotNull()))
    recent = Window.partitionBy("club").orderBy(F.col("date").desc(), F.col("match_id").desc())
    letter = F.when(F.col("points") == 3, "W").when(F.col("points") == 1, "D").otherwise("L")
    top = rows.withColumn("rn", F.row_number().over(recent)).where(F.col("rn") <= last)
    per_club = top.groupBy("club").agg(
        F.sort_array(F.collect_list(F.struct("rn", letter.alias("letter"), "points", "date"))).alias("games")
    )
    return per_club.select(
        "club",
        F.array_join(F.transform("games", lambda g: g["letter"]), "").alias("form"),
        F.aggregate("games", F.lit(0), lambda acc, g: acc + g["points"]).cast("int").alias("points_last5"),
        F.col("games")[0]["date"].alias("last_match_date"),
    )


_CLUB_ROWS_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
s AS (
  SELECT home_club AS club, match_id, date, home_goals AS gf, away_goals AS ga FROM r
  WHERE result IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT away_club, match_id, date, away_goals, home_goals FROM r
  WHERE result IS NOT NULL AND date IS NOT NULL
)
SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM s
"""

CLUB_FORM_SQL = f"""
WITH c AS ({_CLUB_ROWS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY club ORDER BY date DESC, match_id DESC) AS rn FROM c)
SELECT club,
       string_agg(CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END, '' ORDER BY rn) AS form,
       CAST(SUM(points) AS INTEGER) AS points_last5,
       MAX(date) AS last_match_date
FROM k WHERE rn <= 5 GROUP BY club
"""


def running_points(data: LeagueData) -> DataFrame:
    """Cumulative points and goal difference after every match, per club and season."""
    rows = club_results(_played(data).where(F.col("date").isNotNull() & F.col("season").isNotNull()))
    rows = rows.withColumn("gd", F.col("goals_for") - F.col("goals_against"))
    ran = running_totals(
        rows, partition_cols=["club", "season"], order_cols=["date", "match_id"],
        value_cols={"points": "cumulative_points", "gd": "cumulative_goal_difference"},
    )
    return ran.select(
        "club", "match_id", "season", "date", F.col("points").cast("int").alias("points"),
        F.col("cumulative_points").cast("bigint").alias("cumulative_points"),
        F.col("cumulative_goal_difference").cast("bigint").alias("cumulative_goal_difference"),
    )


RUNNING_POINTS_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
s AS (
  SELECT home_club AS club, match_id, season, date, home_goals AS gf, away_goals AS ga FROM r
  WHERE result IS NOT NULL AND date IS NOT NULL AND season IS NOT NULL
  UNION ALL
  SELECT away_club, match_id, season, date, away_goals, home_goals FROM r
  WHERE result IS NOT NULL AND date IS NOT NULL AND season IS NOT NULL
), p AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM s
)
SELECT club, match_id, season, date, CAST(points AS INTEGER) AS points,
  CAST(SUM(points) OVER (PARTITION BY club, season ORDER BY date, match_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_points,
  CAST(SUM(gf - ga) OVER (PARTITION BY club, season ORDER BY date, match_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_goal_difference
FROM p
"""


def unbeaten_runs(data: LeagueData) -> DataFrame:
    """Each club's longest run of matches without defeat, with its first and last date.

    Runs are found with the gaps-and-islands method: the number of defeats so
    far labels each run, computed as a chunked running total so that no club
    needs all its matches in one task.
    """
    rows = club_results(_played(data).where(F.col("date").isNotNull()))
    rows = rows.withColumn("lost", F.when(F.col("points") == 0, 1).otherwise(0))
    labelled = running_totals(
        rows, partition_cols=["club"], order_cols=["date", "match_id"],
        value_cols={"lost": "defeats_so_far"},
    )
    runs = totals_by(
        labelled.where(F.col("lost") == 0), ["club", "defeats_so_far"],
        length=F.count(F.lit(1)),
        run_start=F.min(F.struct("date", "match_id"))["date"],
        run_end=F.max(F.struct("date", "match_id"))["date"],
        first_key=F.min(F.struct("date", "match_id")),
    )
    best = runs.groupBy("club").agg(
        F.max_by(
            F.struct("length", "run_start", "run_end"),
            F.struct(F.col("length"), F.struct(-F.datediff("first_key.date", F.lit("1970-01-01")),
                                               -F.col("first_key.match_id"))),
        ).alias("best")
    )
    return best.select(
        "club", F.col("best.length").cast("int").alias("longest_run"),
        F.col("best.run_start").alias("run_start"), F.col("best.run_end").alias("run_end"),
    )


UNBEATEN_RUNS_SQL = f"""
WITH c AS ({_CLUB_ROWS_SQL}),
g AS (
  SELECT *, SUM(CASE WHEN points = 0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY club ORDER BY date, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM c
), runs AS (
  SELECT club, grp, COUNT(*) AS n, MIN(date) AS run_start, MAX(date) AS run_end,
         MIN(date) AS first_date, arg_min(match_id, (date, match_id)) AS first_match
  FROM g WHERE points > 0 GROUP BY club, grp
), best AS (
  SELECT *, row_number() OVER (PARTITION BY club ORDER BY n DESC, first_date ASC, first_match ASC) AS rk FROM runs
)
SELECT club, CAST(n AS INTEGER) AS longest_run, run_start, run_end FROM best WHERE rk = 1
"""


def biggest_wins(data: LeagueData, k: int = 10) -> DataFrame:
    """The ``k`` matches won by the widest margins."""
    r = match_results(data).where(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull() & (F.col("result") != "D")
    )
    home_won = F.col("result") == "H"
    return r.select(
        "match_id", "date",
        F.when(home_won, F.col("home_club")).otherwise(F.col("away_club")).alias("winner"),
        F.when(home_won, F.col("away_club")).otherwise(F.col("home_club")).alias("loser"),
        F.greatest("home_goals", "away_goals").alias("winner_goals"),
        F.least("home_goals", "away_goals").alias("loser_goals"),
        F.abs(F.col("home_goals") - F.col("away_goals")).cast("int").alias("margin"),
        (F.col("home_goals") + F.col("away_goals")).alias("total"),
    ).orderBy(F.col("margin").desc(), F.col("total").desc(), F.col("match_id").asc()).limit(k).drop("total")


BIGGEST_WINS_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL})
SELECT match_id, date,
       CASE WHEN result = 'H' THEN home_club ELSE away_club END AS winner,
       CASE WHEN result = 'H' THEN away_club ELSE home_club END AS loser,
       greatest(home_goals, away_goals) AS winner_goals,
       least(home_goals, away_goals) AS loser_goals,
       CAST(abs(home_goals - away_goals) AS INTEGER) AS margin
FROM r WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND result <> 'D'
ORDER BY margin DESC, home_goals + away_goals DESC, match_id ASC
LIMIT 10
"""


def clean_sheets(data: LeagueData) -> DataFrame:
    """Matches per club in which the opponent scored no goal."""
    r = match_results(data).where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    rows = club_results(r)
    out = totals_by(rows, ["club"], matches=F.count(F.lit(1)), clean_sheets=F.count_if(F.col("goals_against") == 0))
    return out.withColumn("clean_sheet_rate", safe_ratio(F.col("clean_sheets"), F.col("matches")))


CLEAN_SHEETS_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
s AS (
  SELECT home_club AS club, away_goals AS ga FROM r WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
  UNION ALL
  SELECT away_club, home_goals FROM r WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
)
SELECT club, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(SUM(CASE WHEN ga = 0 THEN 1 ELSE 0 END) AS BIGINT) AS clean_sheets,
       SUM(CASE WHEN ga = 0 THEN 1 ELSE 0 END) / COUNT(*) AS clean_sheet_rate
FROM s GROUP BY club
"""


def _club_record(data: LeagueData) -> DataFrame:
    rows = club_results(_played(data))
    return totals_by(rows, ["club"], played=F.count(F.lit(1)), points=F.sum("points").cast("bigint"))


def manager_club_record(data: LeagueData) -> DataFrame:
    """Each manager beside their club's all-time record."""
    managers = data.manager.select("member_id", "titles", "years_of_service").join(
        data.club_member.select("member_id", "name", "club"), "member_id"
    )
    out = managers.join(_club_record(data), "club", "left").select(
        "member_id", "name", "club", "titles", "years_of_service",
        F.coalesce("played", F.lit(0)).cast("bigint").alias("played"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
    )
    return out.withColumn("points_per_game", safe_ratio(F.col("points"), F.col("played")))


MANAGER_CLUB_RECORD_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
s AS (
  SELECT home_club AS club, CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS pts FROM r WHERE result IS NOT NULL
  UNION ALL
  SELECT away_club, CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM r WHERE result IS NOT NULL
), rec AS (SELECT club, COUNT(*) AS played, SUM(pts) AS points FROM s GROUP BY club)
SELECT m.member_id, cm.name, cm.club, m.titles, m.years_of_service,
       CAST(COALESCE(rec.played, 0) AS BIGINT) AS played,
       CAST(COALESCE(rec.points, 0) AS BIGINT) AS points,
       CASE WHEN COALESCE(rec.played, 0) <> 0 THEN rec.points / rec.played END AS points_per_game
FROM manager m JOIN club_member cm ON m.member_id = cm.member_id
LEFT JOIN rec ON rec.club = cm.club
"""


def capacity_vs_points(data: LeagueData) -> DataFrame:
    """Each club's stadium capacity beside its all-time points per game."""
    venues = data.venue.select(F.col("name").alias("stadium"), "capacity")
    clubs = data.club.select(F.col("name").alias("club"), "stadium")
    out = (
        clubs.join(venues, "stadium", "left")
        .join(_club_record(data), "club", "left")
        .select(
            "club", "stadium", "capacity",
            F.coalesce("played", F.lit(0)).cast("bigint").alias("played"),
            F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        )
    )
    return out.withColumn("points_per_game", safe_ratio(F.col("points"), F.col("played")))


CAPACITY_VS_POINTS_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
s AS (
  SELECT home_club AS club, CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS pts FROM r WHERE result IS NOT NULL
  UNION ALL
  SELECT away_club, CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM r WHERE result IS NOT NULL
), rec AS (SELECT club, COUNT(*) AS played, SUM(pts) AS points FROM s GROUP BY club)
SELECT c.name AS club, c.stadium, v.capacity,
       CAST(COALESCE(rec.played, 0) AS BIGINT) AS played,
       CAST(COALESCE(rec.points, 0) AS BIGINT) AS points,
       CASE WHEN COALESCE(rec.played, 0) <> 0 THEN rec.points / rec.played END AS points_per_game
FROM club c LEFT JOIN venue v ON v.name = c.stadium
LEFT JOIN rec ON rec.club = c.name
"""


def fixture_coverage(data: LeagueData) -> DataFrame:
    """Per season: fixtures, and how many have club rows, player rows, goals and stored reports."""
    from touchline.sources.pages import is_report

    def flag(ids: DataFrame, name: str) -> DataFrame:
        return ids.where(F.col("match_id").isNotNull()).distinct().withColumn(name, F.lit(True))

    reports = data.page_store.where(is_report(F.col("url"))).select(
        F.regexp_extract("url", r"/matches/(\d+)/", 1).try_cast("bigint").alias("match_id")
    )
    fx = data.fixture.select("match_id", season_of("date").alias("season"))
    for name, ids in (
        ("cs", data.club_stat.select("match_id")), ("ps", data.player_stat.select("match_id")),
        ("g", data.goal.select("match_id")), ("rep", reports),
    ):
        fx = fx.join(flag(ids, name), "match_id", "left")
    has = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("cs", "ps", "g", "rep")}
    return totals_by(
        fx, ["season"],
        fixtures=F.count(F.lit(1)),
        with_club_stats=F.count_if(has["cs"]), with_player_stats=F.count_if(has["ps"]),
        with_goals=F.count_if(has["g"]), with_report=F.count_if(has["rep"]),
        report_only=F.count_if(has["rep"] & ~has["cs"]),
    )


FIXTURE_COVERAGE_SQL = """
WITH rep AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(url, '/matches/([0-9]+)/', 1) AS BIGINT) AS match_id
  FROM page_store WHERE url LIKE '%/matches/%'
), f AS (
  SELECT f.match_id,
         CAST(CASE WHEN month(f.date) >= 7 THEN year(f.date) ELSE year(f.date) - 1 END AS INTEGER) AS season,
         f.match_id IN (SELECT match_id FROM club_stat WHERE match_id IS NOT NULL) AS cs,
         f.match_id IN (SELECT match_id FROM player_stat WHERE match_id IS NOT NULL) AS ps,
         f.match_id IN (SELECT match_id FROM goal WHERE match_id IS NOT NULL) AS g,
         f.match_id IN (SELECT match_id FROM rep WHERE match_id IS NOT NULL) AS r
  FROM fixture f
)
SELECT season, CAST(COUNT(*) AS BIGINT) AS fixtures,
       CAST(SUM(CASE WHEN cs THEN 1 ELSE 0 END) AS BIGINT) AS with_club_stats,
       CAST(SUM(CASE WHEN ps THEN 1 ELSE 0 END) AS BIGINT) AS with_player_stats,
       CAST(SUM(CASE WHEN g THEN 1 ELSE 0 END) AS BIGINT) AS with_goals,
       CAST(SUM(CASE WHEN r THEN 1 ELSE 0 END) AS BIGINT) AS with_report,
       CAST(SUM(CASE WHEN r AND NOT cs THEN 1 ELSE 0 END) AS BIGINT) AS report_only
FROM f GROUP BY season
"""


def run_fixture_coverage(spark: SparkSession, path: str) -> DataFrame:
    return fixture_coverage(LeagueData.load(spark, path))


def run_match_results(spark: SparkSession, path: str) -> DataFrame:
    return match_results(LeagueData.load(spark, path))


def run_season_league_table(spark: SparkSession, path: str) -> DataFrame:
    return season_league_table(LeagueData.load(spark, path))


def run_home_away_table(spark: SparkSession, path: str) -> DataFrame:
    return home_away_table(LeagueData.load(spark, path))


def run_head_to_head(spark: SparkSession, path: str) -> DataFrame:
    return head_to_head(LeagueData.load(spark, path))


def run_club_form(spark: SparkSession, path: str) -> DataFrame:
    return club_form(LeagueData.load(spark, path))


def run_running_points(spark: SparkSession, path: str) -> DataFrame:
    return running_points(LeagueData.load(spark, path))


def run_unbeaten_runs(spark: SparkSession, path: str) -> DataFrame:
    return unbeaten_runs(LeagueData.load(spark, path))


def run_biggest_wins(spark: SparkSession, path: str) -> DataFrame:
    return biggest_wins(LeagueData.load(spark, path))


def run_clean_sheets(spark: SparkSession, path: str) -> DataFrame:
    return clean_sheets(LeagueData.load(spark, path))


def run_manager_club_record(spark: SparkSession, path: str) -> DataFrame:
    return manager_club_record(LeagueData.load(spark, path))


def run_capacity_vs_points(spark: SparkSession, path: str) -> DataFrame:
    return capacity_vs_points(LeagueData.load(spark, path))
