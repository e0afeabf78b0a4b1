"""Streams give the batch results whatever the arrival order and batch split."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, same_rows
from touchline.sources.tables import LeagueData
from touchline.streaming.pages import STREAM_LATEST_PAGES_SQL, stream_club_stats_from_reports, stream_latest_pages


def split_into_files(df, folder, table, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order under ``<folder>/<table>.parquet``."""
    target = os.path.join(folder, f"{table}.parquet")
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    rows = shuffled.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        df.sparkSession.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.mode("append").parquet(target)
    return folder


def test_stream_latest_pages(spark, sf001, tmp_path):
    data = LeagueData.load(spark, sf001)
    source = split_into_files(data.page_store, str(tmp_path / "src"), "page_store", 4, seed=3)
    got = stream_latest_pages(spark, source, str(tmp_path / "sink"), str(tmp_path / "ck"), max_files_per_trigger=1)
    rows = data.page_store.select("page_id", "url", "fetched_at").collect()
    want = {}
    for r in rows:
        cur = want.get(r["url"])
        key = (r["fetched_at"], r["page_id"])
        if cur is None or key > cur[0]:
            want[r["url"]] = (key, (cur[1] if cur else 0) + 1)
        else:
            want[r["url"]] = (cur[0], cur[1] + 1)
    expected = [(u, k[1], k[0], n) for u, (k, n) in want.items()]
    rows = got.collect()
    assert same_rows(rows, expected)
    assert len(rows) == len(duckdb_rows(sf001, STREAM_LATEST_PAGES_SQL))


def test_late_or_broken_fetches_never_replace_newer_ones(spark, tmp_path):
    """Fetches of one report arrive newest-complete first, then older, then newer but broken."""
    import datetime as dt

    from helpers import frame
    from test_pages import HOST, report

    schema = "page_id bigint, url string, fetched_at timestamp, html string"
    url = f"{HOST}/matches/10/Alpha-Beta"
    arrivals = [
        [(3, url, dt.datetime(2023, 8, 20), report("60%", "40%"))],
        [(2, url, dt.datetime(2023, 8, 13), report("55%", "45%"))],
        [(4, url, dt.datetime(2023, 9, 20), report("70%", "30%", with_shots=False))],
    ]
    src = tmp_path / "src"
    target = str(src / "page_store.parquet")
    fixture = frame(spark, "fixture", [(10, dt.date(2023, 8, 12), "Alpha", "Beta")])
    club_stat = frame(spark, "club_stat", [(1, 1, "Alpha", 0)])
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for rows in arrivals:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(target)
        got = {r["club"]: float(r["possession"]) for r in
               stream_club_stats_from_reports(spark, str(src), fixture, club_stat, sink, ck).collect()}
        assert got == {"Alpha": 60.0, "Beta": 40.0}
