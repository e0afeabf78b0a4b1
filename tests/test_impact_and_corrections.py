"""Ratings, goals while on the pitch, name repairs and score corrections."""

from __future__ import annotations

import random

import pytest

from helpers import duckdb_rows, plan_text, same_rows
from test_pages import data
from touchline.plans import impact as I
from touchline.plans.extraction import side_clubs
from touchline.sources.tables import LeagueData


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (I.player_match_ratings, I.PLAYER_MATCH_RATINGS_SQL),
    (I.on_pitch_goal_difference, I.ON_PITCH_GOAL_DIFFERENCE_SQL),
])
def test_impact_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert same_rows(job(LeagueData.load(spark, path)).collect(), duckdb_rows(path, sql))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_clubs_of_all_matches_are_not_broadcast(spark, data):
    names = spark.createDataFrame([(1, 0, "Ann One")], "match_id bigint, side int, name string")
    assert "Broadcast" not in plan_text(names.join(side_clubs(data.fixture), ["match_id", "side"]))
