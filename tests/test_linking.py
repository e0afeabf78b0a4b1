"""Assigning lineup names, linking venues, ranking assists, and loading tables cleaned or from CSV files."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from helpers import frame
from touchline import schema
from touchline.plans.assignment import assigned_names, best_assignment
from touchline.plans.cleaning import clean_and_load
from touchline.plans.influence import assist_influence
from touchline.plans.venue_links import link_records
from touchline.sources.tables import LeagueData


def test_assignment_equals_trying_everything():
    rng = random.Random(5)
    for _ in range(300):
        members = range(rng.randint(1, 5))
        options = [{m: rng.randint(0, 2) for m in members if rng.random() < 0.6} for _ in range(rng.randint(1, 5))]

        def tally(chosen):
            found = [o[m] for o, m in zip(options, chosen) if m is not None]
            return tuple(found.count(d) for d in range(3))

        every = itertools.product(*[[None, *o] for o in options])
        best = max(tally(c) for c in every if len({m for m in c if m is not None}) == sum(m is not None for m in c))
        chosen = best_assignment(options, 2)
        given = [m for m in chosen if m is not None]
        assert len(set(given)) == len(given) and tally(chosen) == best


def test_namesakes_and_misspelt_names_get_members_of_their_own(spark):
    members = frame(spark, "club_member", [
        (1, "Sam Stone", None, None, "Alpha"), (2, "sam  stone", None, None, "Alpha"), (3, "Sam Stona", None, None, "Alpha"),
        (4, "Sam Stone", None, None, "Beta"), (5, None, None, None, "Alpha")])
    rows = [(10, 0, 0, "Sam Stone", "Alpha"), (10, 0, 1, "SAM STONE ", "Alpha"), (10, 0, 2, "Sam Stonn", "Alpha"),
            (10, 0, 3, "Sam Stone", "Alpha"), (10, 1, 0, "Sam Stone", "Beta"), (10, 1, 1, "Nobody", "Beta")]
    named = spark.createDataFrame(rows, "match_id bigint, side int, row_no int, player_name string, club string")
    got = {(r["side"], r["row_no"]): (r["member_id"], r["distance"]) for r in assigned_names(named, members).collect()}
    assert len(got) == 6 and got[1, 0] == (4, 0) and got[1, 1] == (None, None)
    home = [got[0, i] for i in range(4)]
    assert {m for m, _ in home} == {1, 2, 3, None}
    assert sorted(d for _, d in home if d is not None) == [0, 0, 1]


def test_influence_equals_dense_solution(spark):
    rng = random.Random(3)
    goals = [(rng.randint(0, 9) + 10 * club, rng.choice([None, rng.randint(0, 9) + 10 * club])) for club in range(4) for _ in range(40)]
    goals += [(90, 91), (91, 92), (7, 7)]
    table = frame(spark, "goal", [(i, s, a) for i, (s, a) in enumerate(goals)], ["goal_id", "scorer_id", "assist_id"])
    ids = sorted({m for g in goals for m in g if m is not None})
    at = {m: i for i, m in enumerate(ids)}
    links = np.zeros((len(ids), len(ids)))
    for s, a in goals:
        if a is not None:
            links[at[a], at[s]] += 1
    given = links.sum(axis=0)
    passed = np.where(given > 0, links / np.maximum(given, 1), 1 / len(ids))
    wanted = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15 / len(ids)))
    got = {r["member_id"]: r for r in assist_influence(table).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[m]["influence"] for m in ids], wanted, rtol=0, atol=1e-10)
    assert [got[m]["assists"] for m in ids] == links.sum(axis=1).tolist()
    assert assist_influence(frame(spark, "goal", [])).count() == 0


def test_venues_are_linked_across_spellings(spark):
    """Made-up stadiums: some misspelt, renamed, rounded or incomplete, and some that are no venue."""
    rng = random.Random(8)
    syllables = ["ash", "bel", "cor", "dun", "elm", "fen", "gar", "hol", "ken", "lin", "mor", "nor", "pen", "ros", "wick", "zel"]
    towns = ["".join(rng.sample(syllables, 3)).title() for _ in range(60)]
    kinds = ["Park", "Road", "Stadium", "Lane"]
    places = [(f"{''.join(rng.sample(syllables, 3)).title()} {rng.choice(kinds)}", rng.choice(towns), rng.randint(8000, 80000), rng.randint(1880, 2020))
              for _ in range(260)]
    venues, stadiums, truth = places[:200], [], {}
    for i, (name, city, capacity, year) in enumerate(places[60:]):
        other = name
        if i % 4 == 0:
            other = name[:3] + name[4:]
        elif i % 4 == 1:
            other, capacity = f"The {city} Arena {i}", round(capacity, -2)
        elif i % 4 == 2:
            year, other = None, name.upper()
        stadiums.append((other, city, capacity, year))
        truth[other] = name if i < 140 else None
    columns = "name string, city string, capacity int, year_opened int"
    got = link_records(spark.createDataFrame(stadiums, columns), spark.createDataFrame(venues, columns)).collect()
    assert len(got) == 200
    linked = [r for r in got if r["venue_name"] is not None]
    right = sum(truth[r["stadium_name"]] == r["venue_name"] for r in linked)
    assert right / len(linked) >= 0.97 and right / 140 >= 0.95
    assert link_records(spark.createDataFrame([], columns), spark.createDataFrame(venues, columns)).count() == 0


def test_cleaning_makes_copies_equal_before_they_are_removed(spark, tmp_path):
    goals = [(1, "45+2", 10, 1, "Alpha"), (2, "47", 10, 1, " alpha"), (3, "late", 10, 1, "Alpha"), (4, "12", 10, 1, "Nowhere")]
    tables = {t: frame(spark, t, []) for t in schema.TABLES}
    tables |= {
        "venue": frame(spark, "venue", [("Alpha Park", "Alphaton", 100, 1900)]),
        "club": frame(spark, "club", [("Alpha", 1900, "ALPHA  park"), ("Beta", 1900, None)]),
        "club_member": frame(spark, "club_member", [(1, "Ann One", None, None, "alpha")]),
        "player": frame(spark, "player", [(1,)]),
        "fixture": frame(spark, "fixture", [(10, dt.date(2023, 8, 12), "Alpha", "Beta")]),
        "goal": frame(spark, "goal", [(i, m, 1, x, s, c, "Open Play") for i, m, x, s, c in goals],
                      ["goal_id", "minute", "half", "match_id", "scorer_id", "club", "method"]),
    }
    target = str(tmp_path / "clean")
    got = {r["table_name"]: tuple(r)[1:] for r in clean_and_load(LeagueData.of(spark, **tables), target).collect()}
    assert len(got) == 10 and got["goal"] == (4, 1, 1, 2) and got["club"] == (2, 0, 2, 0) and got["club_member"] == (1, 0, 1, 0)
    assert [(r["goal_id"], r["minute"], r["club"]) for r in spark.read.parquet(f"{target}/goal").collect()] == [(1, "47", "Alpha")]
    again = LeagueData.of(spark, **{t: spark.read.parquet(f"{target}/{t}") for t in schema.TABLES})
    second = clean_and_load(again, str(tmp_path / "again")).agg({"rows_removed": "sum", "rows_quarantined": "sum"}).first()
    assert tuple(second) == (0, 0)
