"""The league table, maintained while club rows arrive as a stream.

The stream keeps one count per (match, club, goals) in Spark's state store, as
a built-in streaming aggregation, and writes the counts that changed once per
micro-batch.  The table is built from each key's newest count by the same code
as the batch table, so a match whose second row arrives batches later is
paired then, and neither arrival order nor batch boundaries matter.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.rankings import club_goal_counts, standings
from touchline.session import scratch_path
from touchline.sources.tables import LeagueData
from touchline.streaming.sources import EpochSink, run_to_end, stream_table


def stream_league_table(spark: SparkSession, source: str, club: DataFrame, sink: str, checkpoint: str,
                        win: int = 3, draw: int = 1, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over ``<source>/club_stat.parquet`` and return the current standings."""
    counts = club_goal_counts(stream_table(spark, source, "club_stat", max_files_per_trigger))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(EpochSink(sink)), checkpoint)
    return league_table_view(spark, sink, club, win, draw)


def league_table_view(spark: SparkSession, sink: str, club: DataFrame, win: int = 3, draw: int = 1) -> DataFrame:
    """Standings from the newest count of every key; counts only grow, so the newest is the largest."""
    counts = EpochSink(sink).read(spark).groupBy("match_id", "club", "goals_scored").agg(F.max("n").alias("n"))
    return standings(counts, club, win, draw)


def run_stream_league_table(spark: SparkSession, path: str) -> DataFrame:
    run = scratch_path(spark, f"league-stream-{uuid.uuid4().hex}")
    club = LeagueData.load(spark, path).club
    return stream_league_table(spark, path, club, os.path.join(run, "sink"), os.path.join(run, "checkpoint"))
