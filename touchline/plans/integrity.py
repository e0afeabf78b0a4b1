"""Integrity reports over the league tables, and removal of reloaded matches.

The constraint reports (keys, references, enumerations, types) return one row
per offending value.  The consistency reports look for the data's known
failure modes: matches loaded twice, scores that disagree with goal rows,
possession that does not add up, members in both or neither subtype, and
namesakes that name-based matching cannot tell apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators.aggregate import totals_by
from touchline.operators.validation import (
    enum_violations,
    key_violations,
    reference_violations,
    type_violations,
    union_all,
    unique_violations,
)
from touchline.session import scratch_path
from touchline.sources.tables import LeagueData


def check_primary_keys(data: LeagueData) -> DataFrame:
    """Null or repeated first-column values in each of the ten tables."""
    return union_all([key_violations(data.table(t), t) for t in schema.TABLES])


def _pk_sql(table: str) -> str:
    key = schema.primary_key(table)
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS constraint_name, CAST({key} AS VARCHAR) AS bad_value, "
        f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {table} GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
    )


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(t) for t in schema.TABLES)


def check_unique_stadium(data: LeagueData) -> DataFrame:
    """Stadiums claimed by more than one club."""
    return unique_violations(data.club, "club", "stadium", "unique_stadium")


CHECK_UNIQUE_STADIUM_SQL = """
SELECT 'club' AS table_name, 'unique_stadium' AS constraint_name, stadium AS bad_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM club WHERE stadium IS NOT NULL GROUP BY stadium HAVING COUNT(*) > 1
"""


def check_foreign_keys(data: LeagueData) -> DataFrame:
    """Child values without a parent, for all fifteen references."""
    return union_all([
        reference_violations(data.table(child), child, column, data.table(parent).select(parent_col))
        for child, column, parent, parent_col in schema.FOREIGN_KEYS
    ])


def _fk_sql(child: str, column: str, parent: str, parent_col: str) -> str:
    return (
        f"SELECT '{child}' AS table_name, '{child}.{column}' AS constraint_name, "
        f"CAST({column} AS VARCHAR) AS bad_value, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {child} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL) GROUP BY {column}"
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(*fk) for fk in schema.FOREIGN_KEYS)


def check_enums(data: LeagueData) -> DataFrame:
    """Goal body parts and methods outside their allowed lists."""
    return union_all([enum_violations(data.table(t), t, c, allowed) for (t, c), allowed in schema.ENUMS.items()])


def _enum_sql(table: str, column: str, allowed: list[str]) -> str:
    values = ", ".join(f"'{v}'" for v in allowed)
    return (
        f"SELECT '{table}' AS table_name, '{table}.{column}' AS constraint_name, {column} AS bad_value, "
        f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {table} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN ({values}) GROUP BY {column}"
    )


CHECK_ENUMS_SQL = "\nUNION ALL\n".join(_enum_sql(t, c, a) for (t, c), a in schema.ENUMS.items())


def check_types(data: LeagueData) -> DataFrame:
    """Over-long strings in any table, and goal minutes that are not integers."""
    parts = [type_violations(data.table(t), t) for t in schema.TABLES]
    return union_all([p for p in parts if p is not None])


def _type_sql(table: str) -> list[str]:
    out = [
        f"SELECT '{table}' AS table_name, '{table}.{c}:length' AS constraint_name, {c} AS bad_value, "
        f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {table} WHERE length({c}) > {schema.string_limit(table, c)} "
        f"GROUP BY {c}"
        for c in schema.string_columns(table)
    ]
    if table == "goal":
        out.append(
            "SELECT 'goal' AS table_name, 'goal.minute:integer' AS constraint_name, minute AS bad_value, "
            "CAST(COUNT(*) AS BIGINT) AS n_rows FROM goal WHERE minute IS NOT NULL AND NOT "
            "(regexp_matches(minute, '^\\s*[+-]?[0-9]+\\s*$') AND TRY_CAST(trim(minute) AS INTEGER) IS NOT NULL) "
            "GROUP BY minute"
        )
    return out


CHECK_TYPES_SQL = "\nUNION ALL\n".join(q for t in schema.TABLES for q in _type_sql(t))


def check_natural_keys(data: LeagueData) -> DataFrame:
    """Repeated (match, club) in club_stat and (match, member) in player_stat."""
    def repeated(df, table, entity, id_col):
        return totals_by(
            df.select("match_id", F.col(entity).cast("string").alias("entity"), id_col),
            ["match_id", "entity"],
            n_rows=F.count(F.lit(1)), min_id=F.min(id_col), max_id=F.max(id_col),
        ).where(F.col("n_rows") > 1).select(F.lit(table).alias("table_name"), "match_id", "entity", "n_rows", "min_id", "max_id")

    return repeated(data.club_stat, "club_stat", "club", "club_stat_id").unionByName(
        repeated(data.player_stat, "player_stat", "member_id", "stat_id")
    )


CHECK_NATURAL_KEYS_SQL = """
SELECT 'club_stat' AS table_name, match_id, club AS entity, CAST(COUNT(*) AS BIGINT) AS n_rows,
       MIN(club_stat_id) AS min_id, MAX(club_stat_id) AS max_id
FROM club_stat GROUP BY match_id, club HAVING COUNT(*) > 1
UNION ALL
SELECT 'player_stat', match_id, CAST(member_id AS VARCHAR), CAST(COUNT(*) AS BIGINT),
       MIN(stat_id), MAX(stat_id)
FROM player_stat GROUP BY match_id, member_id HAVING COUNT(*) > 1
"""


def score_consistency_check(data: LeagueData) -> DataFrame:
    """Club scores that differ from the number of goal rows for that club and match."""
    recorded = totals_by(data.club_stat, ["match_id", "club"], recorded=F.min("goals_scored"))
    goals = totals_by(data.goal, ["match_id", "club"], goal_rows=F.count_distinct("goal_id"))
    both = recorded.join(goals, ["match_id", "club"], "left").select(
        "match_id", "club", F.col("recorded").cast("int").alias("recorded"),
        F.coalesce("goal_rows", F.lit(0)).cast("bigint").alias("goal_rows"),
    )
    return both.where(F.col("recorded").isNull() | (F.col("recorded") != F.col("goal_rows")))


SCORE_CONSISTENCY_CHECK_SQL = """
WITH r AS (SELECT match_id, club, MIN(goals_scored) AS recorded FROM club_stat GROUP BY match_id, club),
g AS (SELECT match_id, club, COUNT(DISTINCT goal_id) AS n FROM goal GROUP BY match_id, club)
SELECT r.match_id, r.club, CAST(r.recorded AS INTEGER) AS recorded, CAST(COALESCE(g.n, 0) AS BIGINT) AS goal_rows
FROM r LEFT JOIN g ON g.match_id = r.match_id AND g.club = r.club
WHERE r.recorded IS NULL OR r.recorded <> COALESCE(g.n, 0)
"""


def possession_consistency_check(data: LeagueData) -> DataFrame:
    """Matches without exactly two club rows, or whose possessions do not sum to 100."""
    per_match = totals_by(
        data.club_stat, ["match_id"],
        n_rows=F.count(F.lit(1)), n_clubs=F.count_distinct("club"),
        total_possession=F.sum("possession").cast("decimal(15,2)"),
    )
    hundred = F.lit(100).cast("decimal(15,2)")
    return per_match.where(
        (F.col("n_clubs") != 2) | (F.col("n_rows") != 2)
        | F.col("total_possession").isNull() | (F.col("total_possession") != hundred)
    )


POSSESSION_CONSISTENCY_CHECK_SQL = """
SELECT match_id, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT club) AS BIGINT) AS n_clubs,
       CAST(SUM(possession) AS DECIMAL(15,2)) AS total_possession
FROM club_stat GROUP BY match_id
HAVING COUNT(DISTINCT club) <> 2 OR COUNT(*) <> 2 OR SUM(possession) IS NULL OR SUM(possession) <> 100
"""


def member_integrity_check(data: LeagueData) -> DataFrame:
    """Members in both subtypes or neither, without a contract, or with reversed contract dates."""
    members = data.club_member.select("member_id").distinct()
    flags = members
    for name, df in (("in_player", data.player), ("in_manager", data.manager), ("in_contract", data.contract)):
        flags = flags.join(df.select("member_id").distinct().withColumn(name, F.lit(True)), "member_id", "left")
    f = {c: F.coalesce(c, F.lit(False)) for c in ("in_player", "in_manager", "in_contract")}
    problems = F.array_compact(F.array(
        F.when(f["in_player"] & f["in_manager"], "both"),
        F.when(~f["in_player"] & ~f["in_manager"], "neither"),
        F.when(~f["in_contract"], "no_contract"),
    ))
    member_rows = flags.select("member_id", F.explode(problems).alias("problem"))
    bad_dates = (
        data.contract.where(F.col("end_date") < F.col("start_date"))
        .select("member_id", F.lit("bad_dates").alias("problem"))
    )
    return member_rows.unionByName(bad_dates).distinct()


MEMBER_INTEGRITY_CHECK_SQL = """
SELECT DISTINCT member_id, 'both' AS problem FROM club_member
WHERE member_id IN (SELECT member_id FROM player) AND member_id IN (SELECT member_id FROM manager)
UNION
SELECT DISTINCT member_id, 'neither' FROM club_member
WHERE member_id NOT IN (SELECT member_id FROM player) AND member_id NOT IN (SELECT member_id FROM manager)
UNION
SELECT DISTINCT member_id, 'no_contract' FROM club_member
WHERE member_id NOT IN (SELECT member_id FROM contract)
UNION
SELECT DISTINCT member_id, 'bad_dates' FROM contract WHERE end_date < start_date
"""


def namesake_report(data: LeagueData) -> DataFrame:
    """Names shared by two or more members of one club, and the member name matching picks."""
    return totals_by(
        data.club_member, ["club", "name"],
        n_members=F.count(F.lit(1)), chosen_member_id=F.min("member_id"),
    ).where(F.col("n_members") >= 2)


NAMESAKE_REPORT_SQL = """
SELECT club, name, CAST(COUNT(*) AS BIGINT) AS n_members, MIN(member_id) AS chosen_member_id
FROM club_member GROUP BY club, name HAVING COUNT(*) >= 2
"""

RELOADABLE_TABLES = ["club_stat", "player_stat", "goal"]


def deduplicated(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` with copies removed: rows equal in all but the id keep the smallest id.

    Grouping by every non-id column treats nulls as equal, and the group
    includes ``match_id``, so copies are found within a match only.
    """
    key = schema.primary_key(table)
    others = [c for c in df.columns if c != key]
    kept = df.groupBy(*others).agg(F.min(key).alias(key))
    return kept.select(*df.columns)


def _dedupe_sql(table: str) -> str:
    others = ", ".join(c for c in schema.column_names(table) if c != schema.primary_key(table))
    return (
        f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_before, "
        f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {others} FROM {table})) AS BIGINT) AS rows_removed, "
        f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {others} FROM {table})) AS BIGINT) AS rows_after FROM {table}"
    )


DEDUPE_RELOADED_MATCHES_SQL = "\nUNION ALL\n".join(_dedupe_sql(t) for t in RELOADABLE_TABLES)


def dedupe_reloaded_matches(data: LeagueData, out_path: str | None = None) -> DataFrame:
    """Count (and, given ``out_path``, write) the three match tables without reloaded copies.

    Each table is rewritten as ``<out_path>/<table>``; the counts come from
    the written tables, so the report describes what was stored.
    """
    reports = []
    for table in RELOADABLE_TABLES:
        df = data.table(table)
        kept = deduplicated(df, table)
        if out_path is not None:
            target = f"{out_path}/{table}"
            kept.write.mode("overwrite").parquet(target)
            kept = data.spark.read.parquet(target)
        before = df.agg(F.count(F.lit(1)).alias("rows_before"), F.lit(1).alias("_one"))
        after = kept.agg(F.count(F.lit(1)).alias("rows_after"), F.lit(1).alias("_one"))
        reports.append(before.join(after, "_one").select(
            F.lit(table).alias("table_name"), "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after",
        ))
    return union_all(reports)


def run_check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return check_primary_keys(LeagueData.load(spark, path))


def run_check_unique_stadium(spark: SparkSession, path: str) -> DataFrame:
    return check_unique_stadium(LeagueData.load(spark, path))


def run_check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return check_foreign_keys(LeagueData.load(spark, path))


def run_check_enums(spark: SparkSession, path: str) -> DataFrame:
    return check_enums(LeagueData.load(spark, path))


def run_check_types(spark: SparkSession, path: str) -> DataFrame:
    return check_types(LeagueData.load(spark, path))


def run_check_natural_keys(spark: SparkSession, path: str) -> DataFrame:
    return check_natural_keys(LeagueData.load(spark, path))


def run_score_consistency_check(spark: SparkSession, path: str) -> DataFrame:
    return score_consistency_check(LeagueData.load(spark, path))


def run_possession_consistency_check(spark: SparkSession, path: str) -> DataFrame:
    return possession_consistency_check(LeagueData.load(spark, path))


def run_member_integrity_check(spark: SparkSession, path: str) -> DataFrame:
    return member_integrity_check(LeagueData.load(spark, path))


def run_namesake_report(spark: SparkSession, path: str) -> DataFrame:
    return namesake_report(LeagueData.load(spark, path))


def run_dedupe_reloaded_matches(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicate into a fresh folder under the session's checkpoint location."""
    import uuid

    return dedupe_reloaded_matches(LeagueData.load(spark, path), scratch_path(spark, f"dedupe-{uuid.uuid4().hex}"))
