"""Squads, contracts and wages: who is at each club and what they cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import completed_years, safe_ratio
from touchline.operators.aggregate import totals_by
from touchline.plans.results import season_league_table
from touchline.sources.tables import LeagueData


def _running_on(as_of: str):
    day = F.lit(as_of).cast("date")
    return (F.col("start_date") <= day) & (day <= F.col("end_date"))


def wage_bill_by_club(data: LeagueData, as_of: str = "2023-08-11") -> DataFrame:
    """Weekly wages of contracts running on ``as_of``, per club, players and managers apart."""
    players = data.player.select("member_id").distinct().withColumn("is_player", F.lit(True))
    managers = data.manager.select("member_id").distinct().withColumn("is_manager", F.lit(True))
    running = (
        data.contract.where(_running_on(as_of)).select("member_id", "weekly_wage_pounds")
        .join(data.club_member.select("member_id", "club"), "member_id")
        .join(players, "member_id", "left")
        .join(managers, "member_id", "left")
    )
    is_p, is_m = F.coalesce("is_player", F.lit(False)), F.coalesce("is_manager", F.lit(False))
    wage = F.col("weekly_wage_pounds")
    bill = totals_by(
        running, ["club"],
        players=F.count_if(is_p), managers=F.count_if(is_m),
        player_wages=F.sum(F.when(is_p, wage)).cast("decimal(38,2)"),
        manager_wages=F.sum(F.when(is_m, wage)).cast("decimal(38,2)"),
    )
    return bill.withColumn(
        "total_wages",
        (F.coalesce("player_wages", F.lit(0)) + F.coalesce("manager_wages", F.lit(0))).cast("decimal(38,2)"),
    )


WAGE_BILL_BY_CLUB_SQL = """
WITH r AS (
  SELECT c.member_id, c.weekly_wage_pounds AS wage, cm.club,
         c.member_id IN (SELECT member_id FROM player) AS is_p,
         c.member_id IN (SELECT member_id FROM manager) AS is_m
  FROM contract c JOIN club_member cm ON cm.member_id = c.member_id
  WHERE c.start_date <= DATE '2023-08-11' AND DATE '2023-08-11' <= c.end_date
)
SELECT club,
       CAST(SUM(CASE WHEN is_p THEN 1 ELSE 0 END) AS BIGINT) AS players,
       CAST(SUM(CASE WHEN is_m THEN 1 ELSE 0 END) AS BIGINT) AS managers,
       CAST(SUM(CASE WHEN is_p THEN wage END) AS DECIMAL(38,2)) AS player_wages,
       CAST(SUM(CASE WHEN is_m THEN wage END) AS DECIMAL(38,2)) AS manager_wages,
       CAST(COALESCE(SUM(CASE WHEN is_p THEN wage END), 0) + COALESCE(SUM(CASE WHEN is_m THEN wage END), 0)
            AS DECIMAL(38,2)) AS total_wages
FROM r GROUP BY club
"""


def wage_per_point(data: LeagueData, season: int = 2023) -> DataFrame:
    """Each club's wage bill on 1 September of ``season`` against its points that season."""
    points = season_league_table(data).where(F.col("season") == season).select("club", "points")
    wages = wage_bill_by_club(data, as_of=dt.date(season, 9, 1).isoformat()).select("club", "total_wages")
    return points.join(wages, "club").select(
        "club", "points", "total_wages",
        safe_ratio(F.col("total_wages"), F.col("points")).alias("wages_per_point"),
    )


def contract_expiry(data: LeagueData, as_of: str = "2023-08-11", days: int = 365) -> DataFrame:
    """Contracts ending in the ``days`` after ``as_of``, with member, club and wage."""
    day = F.lit(as_of).cast("date")
    ending = data.contract.where((F.col("end_date") >= day) & (F.col("end_date") < F.date_add(day, days)))
    return ending.join(data.club_member.select("member_id", "name", "club"), "member_id", "left").select(
        "member_id", "name", "club", "end_date", "weekly_wage_pounds",
        F.datediff("end_date", day).cast("int").alias("days_left"),
    )


CONTRACT_EXPIRY_SQL = """
SELECT c.member_id, cm.name, cm.club, c.end_date, c.weekly_wage_pounds,
       CAST(c.end_date - DATE '2023-08-11' AS INTEGER) AS days_left
FROM contract c LEFT JOIN club_member cm ON cm.member_id = c.member_id
WHERE c.end_date >= DATE '2023-08-11' AND c.end_date < DATE '2023-08-11' + INTERVAL 365 DAY
"""


def squad_age_profile(data: LeagueData, as_of: str = "2023-08-11") -> DataFrame:
    """Player ages per club on ``as_of``: count, under 21, over 30, mean, min and max."""
    ages = (
        data.club_member.where(F.col("date_of_birth").isNotNull())
        .select("member_id", "club", completed_years("date_of_birth", F.lit(as_of).cast("date")).alias("age"))
        .join(data.player.select("member_id"), "member_id")
    )
    return totals_by(
        ages, ["club"],
        players=F.count(F.lit(1)), under_21=F.count_if(F.col("age") < 21), over_30=F.count_if(F.col("age") > 30),
        mean_age=F.avg(F.col("age").cast("double")), min_age=F.min("age"), max_age=F.max("age"),
    )


def _age_sql(born: str, on: str) -> str:
    return (
        f"CAST(year({on}) - year({born}) - CASE WHEN month({on}) * 100 + day({on}) "
        f"< month({born}) * 100 + day({born}) THEN 1 ELSE 0 END AS INTEGER)"
    )


SQUAD_AGE_PROFILE_SQL = f"""
WITH a AS (
  SELECT cm.club, {_age_sql('cm.date_of_birth', "DATE '2023-08-11'")} AS age
  FROM club_member cm JOIN player p ON p.member_id = cm.member_id
  WHERE cm.date_of_birth IS NOT NULL
)
SELECT club, CAST(COUNT(*) AS BIGINT) AS players,
       CAST(SUM(CASE WHEN age < 21 THEN 1 ELSE 0 END) AS BIGINT) AS under_21,
       CAST(SUM(CASE WHEN age > 30 THEN 1 ELSE 0 END) AS BIGINT) AS over_30,
       AVG(CAST(age AS DOUBLE)) AS mean_age, MIN(age) AS min_age, MAX(age) AS max_age
FROM a GROUP BY club
"""


def nationality_mix(data: LeagueData) -> DataFrame:
    """Members per (club, nationality) and their share of the club's members."""
    counts = totals_by(data.club_member, ["club", "nationality"], members=F.count(F.lit(1)))
    return counts.withColumn(
        "share", safe_ratio(F.col("members"), F.sum("members").over(Window.partitionBy("club")))
    )


NATIONALITY_MIX_SQL = """
WITH t AS (SELECT club, nationality, COUNT(*) AS members FROM club_member GROUP BY club, nationality)
SELECT club, nationality, CAST(members AS BIGINT) AS members,
       members / SUM(members) OVER (PARTITION BY club) AS share
FROM t
"""


def run_wage_bill_by_club(spark: SparkSession, path: str) -> DataFrame:
    return wage_bill_by_club(LeagueData.load(spark, path))


def run_wage_per_point(spark: SparkSession, path: str) -> DataFrame:
    return wage_per_point(LeagueData.load(spark, path))


def run_contract_expiry(spark: SparkSession, path: str) -> DataFrame:
    return contract_expiry(LeagueData.load(spark, path))


def run_squad_age_profile(spark: SparkSession, path: str) -> DataFrame:
    return squad_age_profile(LeagueData.load(spark, path))


def run_nationality_mix(spark: SparkSession, path: str) -> DataFrame:
    return nationality_mix(LeagueData.load(spark, path))
