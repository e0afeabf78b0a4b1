"""Page store streams: the latest fetch of every url, and club rows from match reports.

Fetches can arrive late and in any order.  The latest-fetch stream keeps one
aggregate per url in Spark's state store (greatest ``(fetched_at,
page_id)`` and a count), emitted in update mode.  The report stream parses
each micro-batch with the batch extraction code and records every complete
fetch; the current rows are those of the latest complete fetch per url and
match, so an older or broken fetch that arrives late never replaces a newer
one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.extraction import Reports
from touchline.plans.ingest import report_club_stats
from touchline.session import scratch_path
from touchline.sources.pages import latest_per
from touchline.sources.tables import LeagueData
from touchline.streaming.sources import EpochSink, latest_epoch_rows, run_to_end, stream_table


def stream_latest_pages(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the latest-fetch stream over ``<source>/page_store.parquet`` and return the result.

    ``sink`` holds the per-epoch updates and ``checkpoint`` the stream's
    progress and state; rerunning with the same folders resumes.
    """
    pages = stream_table(spark, source, "page_store", max_files_per_trigger).select("url", "page_id", "fetched_at")
    latest = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("latest"),
        F.count(F.lit(1)).alias("fetches"),
    )
    out = EpochSink(sink)
    run_to_end(latest.writeStream.outputMode("update").foreachBatch(out), checkpoint)
    return latest_pages_view(spark, sink)


def latest_pages_view(spark: SparkSession, sink: str) -> DataFrame:
    rows = latest_epoch_rows(EpochSink(sink).read(spark), ["url"])
    return rows.select(
        "url", F.col("latest.page_id").alias("page_id"), F.col("latest.fetched_at").alias("fetched_at"),
        F.col("fetches").cast("bigint").alias("fetches"),
    )


STREAM_LATEST_PAGES_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, MAX(fetched_at) AS fetched_at,
       CAST(COUNT(*) AS BIGINT) AS fetches
FROM page_store GROUP BY url
"""


def stream_club_stats_from_reports(spark: SparkSession, source: str, fixture: DataFrame, club_stat: DataFrame,
                                   sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Club scores and possession from report pages as they arrive; returns the current rows."""
    pages = stream_table(spark, source, "page_store", max_files_per_trigger)

    def extract(batch: DataFrame, epoch_id: int) -> None:
        data = LeagueData.of(spark, page_store=batch, fixture=fixture, club_stat=club_stat)
        reports = Reports(data, skip_loaded=[club_stat], fixture=fixture, rows_in=set())
        rows = report_club_stats(reports, fixture).join(
            reports.pages.select("match_id", "page_id", "url", "fetched_at"), "match_id"
        )
        EpochSink(sink)(rows, epoch_id)

    run_to_end(pages.writeStream.foreachBatch(extract), checkpoint)
    return club_stats_view(spark, sink)


def club_stats_view(spark: SparkSession, sink: str) -> DataFrame:
    fetches = EpochSink(sink).read(spark)
    pages = fetches.select("page_id", "url", "fetched_at", "match_id").distinct()
    chosen = latest_per(latest_per(pages, ["url"]), ["match_id"]).select("page_id")
    return fetches.join(chosen, "page_id").select(
        "match_id", "club", F.col("goals_scored").cast("int"), F.col("possession").cast("decimal(5,2)")
    )


def _scratch(spark: SparkSession, name: str) -> tuple[str, str]:
    run = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    return os.path.join(run, "sink"), os.path.join(run, "checkpoint")


def run_stream_latest_pages(spark: SparkSession, path: str) -> DataFrame:
    sink, checkpoint = _scratch(spark, "latest-pages")
    return stream_latest_pages(spark, path, sink, checkpoint)


def run_stream_club_stats_from_reports(spark: SparkSession, path: str) -> DataFrame:
    data = LeagueData.load(spark, path)
    sink, checkpoint = _scratch(spark, "report-club-stats")
    return stream_club_stats_from_reports(spark, path, data.fixture, data.club_stat, sink, checkpoint)
