"""Cleaning the staged tables and loading them in one job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.corrections import NAME_REFERENCES, repair_name_references
from touchline.plans.integrity import RELOADABLE_TABLES, dedupe_reloaded_matches
from touchline.plans.loading import load_with_quarantine, normalised_minutes
from touchline.session import scratch_path
from touchline.sources.tables import LeagueData


def clean_and_load(data: LeagueData, target: str) -> DataFrame:
    """Mend names, normalise goal minutes, drop copies of reloaded matches, then load the sound rows.

    The order matters: copies that differ only in a club's spelling or in the
    form of a minute are equal once both are mended.  A goal minute of unknown
    form keeps its text, so its row is set aside.

    Loaded tables lie in ``<target>/<table>``, other rows with their reasons in
    ``<target>/quarantine/<table>``, and every unknown name, mended or not, in
    ``<target>/mended/name_repairs``.  One row per table: ``rows_read``,
    ``rows_removed`` (copies), ``rows_loaded`` and ``rows_quarantined``.
    """
    spark, mended = data.spark, f"{target}/mended"
    repair_name_references(data, mended)
    for table in dict.fromkeys(r[0] for r in NAME_REFERENCES):
        data = data.with_table(table, spark.read.parquet(f"{mended}/{table}.parquet"))
    text = data.goal.withColumn("_text", F.col("minute"))
    minutes = normalised_minutes(text).withColumn("minute", F.coalesce(F.col("minute").cast("string"), "_text")).drop("_text")
    data = data.with_table("goal", minutes)

    single = f"{mended}/single"
    removed = dedupe_reloaded_matches(data, single).select("table_name", "rows_removed")
    for table in RELOADABLE_TABLES:
        data = data.with_table(table, spark.read.parquet(f"{single}/{table}"))
    loaded = load_with_quarantine(data, target).join(F.broadcast(removed), "table_name", "left").fillna(0, ["rows_removed"])
    return loaded.select("table_name", (F.col("rows_read") + F.col("rows_removed")).alias("rows_read"),
                         "rows_removed", "rows_loaded", "rows_quarantined")


def run_clean_and_load(spark: SparkSession, path: str) -> DataFrame:
    return clean_and_load(LeagueData.load(spark, path), scratch_path(spark, f"clean-{uuid.uuid4().hex}"))
