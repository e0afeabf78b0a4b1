"""Giving every lineup name a club member of its own.

Matching names exactly loses misspelt players and gives namesakes the same
member.  Here the names of one side are assigned together: as many as possible
to a member spelt alike, then as many as possible one edit away, and so on.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.corrections import near_names
from touchline.plans.extraction import LINEUPS, Reports, lineups, side_clubs
from touchline.session import scratch_path
from touchline.sources.tables import LeagueData


def assign_lineup_names(data: LeagueData, max_distance: int = 2) -> DataFrame:
    """One row per named lineup row of a known match, with its ``member_id`` and ``distance``.

    Both are null for a row that gets no member.  Case and spacing of names don't matter.
    """
    named = lineups(Reports(data, fixture=data.fixture, rows_in={LINEUPS})).where(F.col("player_name").isNotNull())
    named = named.join(side_clubs(data.fixture), ["match_id", "side"])
    return assigned_names(named.select("match_id", "side", "row_no", "player_name", "club"), data.club_member, max_distance)


def assigned_names(named: DataFrame, club_member: DataFrame, max_distance: int = 2) -> DataFrame:
    """Assign rows of ``match_id, side, row_no, player_name, club`` as :func:`assign_lineup_names` does."""
    path = scratch_path(named.sparkSession, f"lineup-names-{uuid.uuid4().hex}")
    named.write.parquet(path)
    named = named.sparkSession.read.parquet(path)
    # With n rows on a side, a row never needs more than its n nearest members: one of them is always free.
    largest = named.groupBy("match_id", "side").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    near = near_names(named.select("club", F.col("player_name").alias("name")).distinct(), club_member, max_distance)
    nearest = Window.partitionBy("club", "name").orderBy("distance", "member_id")
    near = near.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= largest)
    near = near.groupBy("club", F.col("name").alias("player_name")).agg(
        F.sort_array(F.collect_list(F.struct("distance", "member_id"))).alias("near"))
    rows = named.join(near, ["club", "player_name"], "left").select(
        "match_id", "side", "row_no", "player_name",
        F.transform("near", lambda c: c["member_id"]).alias("members"), F.transform("near", lambda c: c["distance"]).alias("distances"))

    def assign(side: pd.DataFrame) -> pd.DataFrame:
        options = [{} if m is None else dict(zip(map(int, m), map(int, d))) for m, d in zip(side["members"], side["distances"])]
        chosen = best_assignment(options, max_distance)
        out = side[["match_id", "side", "row_no", "player_name"]].copy()
        out["member_id"] = pd.array(chosen, dtype="Int64")
        out["distance"] = pd.array([None if m is None else o[m] for o, m in zip(options, chosen)], dtype="Int32")
        return out

    return rows.groupBy("match_id", "side").applyInPandas(
        assign, "match_id bigint, side int, row_no int, player_name string, member_id bigint, distance int")


def best_assignment(options: list[dict[int, int]], max_distance: int) -> list[int | None]:
    """A member for each row (or None) from its ``{member: distance}``, none given twice.

    A row at a smaller distance is worth more than all rows at larger ones
    together.  Rows join one by one; each time the most valuable chain of
    changes from the new row is made, which keeps the assignment best.
    """
    worth = [(len(options) + 1) ** (max_distance - d) for d in range(max_distance + 1)]
    chosen: list[int | None] = [None] * len(options)
    holder: dict[int, int] = {}
    for new in range(len(options)):
        # gain[row]: the best change in worth if ``row`` has to find another place.
        gain, came_from = {new: 0}, {}
        changed = [new]
        while changed:
            row = changed.pop(0)
            for member, distance in options[row].items():
                other = holder.get(member)
                if other is None or other == row:
                    continue
                value = gain[row] + worth[distance] - worth[options[other][member]]
                if other != new and value > gain.get(other, -np.inf):
                    gain[other], came_from[other] = value, (row, member)
                    changed.append(other)
        ends = [(gain[row], row, None) for row in gain]
        ends += [(gain[row] + worth[d], row, m) for row in gain for m, d in options[row].items() if m not in holder]
        _, row, member = max(ends, key=lambda e: e[0])
        while True:
            chosen[row], taken = member, member
            if taken is not None:
                holder[taken] = row
            if row == new:
                break
            row, member = came_from[row]
    return chosen


def run_assign_lineup_names(spark: SparkSession, path: str) -> DataFrame:
    return assign_lineup_names(LeagueData.load(spark, path))
