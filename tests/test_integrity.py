"""Constraint reports, consistency reports and removal of reloaded matches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import duckdb_rows, frame, same_rows
from touchline.plans import integrity as I
from touchline.sources.tables import LeagueData

CASES = [
    (I.check_primary_keys, I.CHECK_PRIMARY_KEYS_SQL),
    (I.check_unique_stadium, I.CHECK_UNIQUE_STADIUM_SQL),
    (I.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    (I.check_enums, I.CHECK_ENUMS_SQL),
    (I.check_types, I.CHECK_TYPES_SQL),
    (I.check_natural_keys, I.CHECK_NATURAL_KEYS_SQL),
    (I.score_consistency_check, I.SCORE_CONSISTENCY_CHECK_SQL),
    (I.possession_consistency_check, I.POSSESSION_CONSISTENCY_CHECK_SQL),
    (I.member_integrity_check, I.MEMBER_INTEGRITY_CHECK_SQL),
    (I.namesake_report, I.NAMESAKE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    got = fn(LeagueData.load(spark, path)).collect()
    want = duckdb_rows(path, sql)
    assert len(got) == len(want)
    assert same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dedupe_counts_match_sql(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    got = I.dedupe_reloaded_matches(LeagueData.load(spark, path), str(tmp_path / "out")).collect()
    assert same_rows(got, duckdb_rows(path, I.DEDUPE_RELOADED_MATCHES_SQL))


def _brute_dedupe(rows, id_index):
    seen = {}
    for r in rows:
        rest = tuple(v for i, v in enumerate(r) if i != id_index)
        if rest not in seen or r[id_index] < seen[rest]:
            seen[rest] = r[id_index]
    return len(rows) - len(seen)


def test_dedupe_matches_brute_force_and_is_idempotent(spark, odd, tmp_path):
    data = LeagueData.load(spark, odd)
    out = str(tmp_path / "first")
    report = {r["table_name"]: r for r in I.dedupe_reloaded_matches(data, out).collect()}
    for table in I.RELOADABLE_TABLES:
        rows = [tuple(r) for r in data.table(table).collect()]
        assert report[table]["rows_before"] == len(rows)
        assert report[table]["rows_removed"] == _brute_dedupe(rows, 0)
        assert report[table]["rows_after"] == report[table]["rows_before"] - report[table]["rows_removed"]
    again = LeagueData.of(spark, **{t: spark.read.parquet(f"{out}/{t}") for t in I.RELOADABLE_TABLES})
    second = I.dedupe_reloaded_matches(again, str(tmp_path / "second")).collect()
    assert all(r["rows_removed"] == 0 for r in second)


def test_dedupe_keeps_smallest_id_and_rows_that_differ(spark):
    cs = frame(spark, "club_stat", [
        (5, 1, "A", 1, Decimal("50.00")), (2, 1, "A", 1, Decimal("50.00")), (9, 1, "A", 2, Decimal("50.00")),
        (3, 2, "A", None, None), (4, 2, "A", None, None),
    ])
    kept = sorted(r["club_stat_id"] for r in I.deduplicated(cs, "club_stat").collect())
    assert kept == [2, 3, 9]


def test_member_integrity_problems(spark):
    cm = frame(spark, "club_member", [(1,), (2,), (3,)])
    p = frame(spark, "player", [(1,), (2,)])
    m = frame(spark, "manager", [(2,)])
    c = frame(spark, "contract", [(1, dt.date(2020, 1, 1), None, dt.date(2019, 1, 1)), (2,), (9, dt.date(2020, 1, 1), None, dt.date(2019, 1, 1))])
    got = {(r["member_id"], r["problem"]) for r in I.member_integrity_check(
        LeagueData.of(spark, club_member=cm, player=p, manager=m, contract=c)).collect()}
    assert got == {(1, "bad_dates"), (2, "both"), (3, "neither"), (3, "no_contract"), (9, "bad_dates")}
