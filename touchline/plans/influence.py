"""Ranking creators by whom they set up: an influential scorer passes influence on.

Each scorer hands a share ``damping`` of their influence to those who assisted
them, in proportion to the goals.  With one row vector ``y`` per member this is
the fixed point of ``y = 1 + damping * (influence received)``; scaled to a total
of 1 it also accounts for members nobody assisted, whose influence spreads evenly.

Plain repetition gains less than one digit in ten steps, as clubs hardly share
links.  Instead, every few steps the solution is extrapolated from the vectors so far.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import scratch_path
from touchline.sources.tables import LeagueData

STEPS = 4
MAX_CYCLES = 40


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, f"influence-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def assist_influence(goal: DataFrame, damping: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """``member_id, assists, influence`` for everyone who scored or assisted; influences add up to 1.

    Stops when a step would move the influences by less than ``tolerance`` in
    total; raises ``RuntimeError`` if that is not reached.
    """
    links = goal.where(F.col("assist_id").isNotNull()).groupBy("scorer_id", "assist_id").agg(F.count(F.lit(1)).alias("n"))
    links = _stored(links)
    given = links.where(F.col("scorer_id").isNotNull()).groupBy("scorer_id").agg(F.sum("n").alias("_all"))
    shares = _stored(links.join(given, "scorer_id").select("scorer_id", "assist_id", (damping * F.col("n") / F.col("_all")).alias("share")))
    members = goal.select(F.col("scorer_id").alias("member_id")).unionByName(goal.select(F.col("assist_id").alias("member_id")))
    assists = links.groupBy(F.col("assist_id").alias("member_id")).agg(F.sum("n").alias("assists"))
    members = members.where(F.col("member_id").isNotNull()).distinct().join(assists, "member_id", "left").fillna(0, ["assists"])
    state = members.withColumn("y", F.array(F.lit(1.0)))

    for _ in range(MAX_CYCLES):
        for _ in range(STEPS):
            last = state.select(F.col("member_id").alias("scorer_id"), F.element_at("y", -1).alias("_last"))
            received = shares.join(last, "scorer_id").groupBy(F.col("assist_id").alias("member_id")).agg(
                F.sum(F.col("share") * F.col("_last")).alias("_received"))
            state = _stored(state.join(received, "member_id", "left").select(
                "member_id", "assists", F.array_append("y", 1 + F.coalesce("_received", F.lit(0.0))).alias("y")))
        moves = [F.col("y")[i + 1] - F.col("y")[i] for i in range(STEPS)]
        sums = state.agg(F.sum(F.abs(moves[-1])), F.sum(F.col("y")[STEPS]), *[F.sum(a * b) for a in moves for b in moves]).first()
        if sums[1] is None or sums[0] <= tolerance * sums[1]:
            total = sums[1] or 1.0
            return state.select("member_id", "assists", (F.col("y")[STEPS] / total).alias("influence"))
        weights = _smallest_combination(np.reshape(sums[2:], (STEPS, STEPS)).astype(float))
        mixed = sum(float(w) * F.col("y")[i + 1] for i, w in enumerate(weights))
        state = state.withColumn("y", F.array(mixed))
    raise RuntimeError(f"influence did not settle within {MAX_CYCLES * STEPS} steps")


def _smallest_combination(products: np.ndarray) -> np.ndarray:
    """Weights adding up to 1 for which the combined move is shortest, from the moves' inner products."""
    size = np.sqrt(np.maximum(np.diag(products), 1e-300))
    scaled = products / np.outer(size, size)
    weights = np.linalg.lstsq(scaled, 1 / size * size.min(), rcond=1e-13)[0] / size
    return weights / weights.sum()


def run_assist_influence(spark: SparkSession, path: str) -> DataFrame:
    return assist_influence(LeagueData.load(spark, path).goal)
