"""Linking stadiums read from league pages to the venues they are.

The two sources spell names differently, round capacities and lack values.  Two
records are compared on name, city, capacity and opening year.  How much each
agreement says is learned from the tables: its rate among random pairs is
counted, its rate among true pairs found by expectation-maximisation.  Random
pairs alike in name and city are the same place and don't count.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import plain_name
from touchline.plans.corrections import near_names
from touchline.plans.extraction import stadiums
from touchline.session import scratch_path
from touchline.sources.tables import LeagueData

#: Compared fields and their number of levels, from "differs" to "equal"; -1 where a value is missing.
LEVELS = {"name": 4, "city": 3, "capacity": 3, "year_opened": 2}
#: Random pairs counted for each record of the larger table.
RANDOM_PAIRS = 20


def _spelling(a: Column, b: Column, near: int) -> Column:
    return F.when(a == b, near + 1).when(F.levenshtein(a, b) <= 2, near)


def _compared(pairs: DataFrame) -> DataFrame:
    """Add the level of agreement of every field to pairs of structs ``a`` and ``b``."""
    a, b = (lambda f: F.col(f"a.{f}")), (lambda f: F.col(f"b.{f}"))
    shared = F.arrays_overlap(F.split(a("plain"), " "), F.split(b("plain"), " "))
    most = F.greatest(a("capacity"), b("capacity"))
    levels = {
        "name": _spelling(a("plain"), b("plain"), 2).when(shared, 1).when(shared.isNotNull(), 0),
        "city": _spelling(a("plain_city"), b("plain_city"), 1).when(a("plain_city") != b("plain_city"), 0),
        "capacity": F.when(a("capacity") == b("capacity"), 2).when(F.abs(a("capacity") - b("capacity")) <= 0.05 * most, 1).when(most.isNotNull(), 0),
        "year_opened": (a("year_opened") == b("year_opened")).cast("int"),
    }
    known = {f: F.when(a(f).isNotNull() & b(f).isNotNull(), level) for f, level in levels.items()}
    return pairs.select("*", *[F.coalesce(level, F.lit(-1)).alias(f"_{f}") for f, level in known.items()])


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The patterns of agreement (240 at most) and how many pairs show each."""
    fields = [f"_{f}" for f in LEVELS]
    rows = _compared(pairs).groupBy(*fields).count().collect()
    return np.array([r[:-1] for r in rows], int).reshape(-1, len(LEVELS)), np.array([r[-1] for r in rows], float)


def _rates(patterns: np.ndarray, weight: np.ndarray, prior: list[np.ndarray]) -> list[np.ndarray]:
    """Per field, the share of each level among weighted patterns, starting from ``prior`` pairs."""
    found = []
    for i, expected in enumerate(prior):
        seen = patterns[:, i] >= 0
        n = np.bincount(patterns[seen, i], weight[seen], len(expected)) + expected
        found.append(n / n.sum())
    return found


def _weights(true: list[np.ndarray], random: list[np.ndarray]) -> list[np.ndarray]:
    return [np.log2(t / r) for t, r in zip(true, random)]


def learn_weights(candidates: DataFrame, random_pairs: DataFrame, prior_weight: float) -> list[np.ndarray]:
    """Per field, the weight (log2 of how much likelier among true pairs) of each level."""
    likely = [2.0 * 4.0 ** np.arange(n) / sum(4.0 ** np.arange(n)) for n in LEVELS.values()]
    random = _rates(*_patterns(random_pairs), [x[::-1] for x in likely])
    patterns, n = _patterns(candidates)
    true = [x / x.sum() for x in likely]
    for _ in range(500):
        total = prior_weight + sum(np.where(patterns[:, i] >= 0, w[patterns[:, i]], 0) for i, w in enumerate(_weights(true, random)))
        updated = _rates(patterns, n / (1 + 2.0 ** -np.clip(total, -500, 500)), likely)
        moved = max(np.abs(u - t).max() for u, t in zip(updated, true))
        true = updated
        if moved < 1e-9:
            break
    return _weights(true, random)


def _records(table: DataFrame, path: str) -> DataFrame:
    table.where(F.col("name").isNotNull()).select("name", "city", "capacity", "year_opened").distinct().select(
        F.struct("*", plain_name("name").alias("plain"), plain_name("city").alias("plain_city")).alias("r"),
    ).write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _candidates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs with names at most two edits apart, the same city, or the same capacity."""
    def named(side: DataFrame) -> DataFrame:
        return side.select(F.lit("").alias("club"), F.col("r.plain").alias("name"), F.monotonically_increasing_id().alias("member_id"))

    near = near_names(named(a).select("club", "name").distinct(), named(b).dropDuplicates(["name"]), 2)
    near = near.select(F.col("name").alias("_a"), F.col("member_name").alias("_b"))
    by_name = a.select(F.col("r").alias("a")).join(near, F.col("a.plain") == F.col("_a")).join(
        b.select(F.col("r").alias("b")), F.col("b.plain") == F.col("_b")).select("a", "b")
    for field in ("plain_city", "capacity"):
        by_name = by_name.unionByName(a.select(F.col("r").alias("a")).join(
            b.select(F.col("r").alias("b")), F.col(f"a.{field}") == F.col(f"b.{field}")))
    return by_name.distinct()


def link_records(stadium: DataFrame, venue: DataFrame, least_probability: float = 0.9) -> DataFrame:
    """Each distinct stadium with the venue it most probably is.

    ``venue_name`` is null if no venue reaches ``least_probability``.  Rows
    without a name take no part.  Equal probabilities go to the closer spelling,
    then to the first name.
    """
    spark = stadium.sparkSession
    folder = scratch_path(spark, f"venue-links-{uuid.uuid4().hex}")
    a, b = _records(stadium, f"{folder}/stadiums"), _records(venue, f"{folder}/venues")
    _candidates(a, b).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    n_a, n_b = a.count(), b.count()
    groups = max(1, min(n_a, n_b) // RANDOM_PAIRS)

    def dealt(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.col("r").alias(name), F.pmod(F.xxhash64("r", F.lit(name)), F.lit(groups)).alias("_group"))

    prior_weight = float(-np.log2(max(n_b, 2)))
    same = F.col("a.plain").eqNullSafe(F.col("b.plain")) & F.col("a.plain_city").eqNullSafe(F.col("b.plain_city"))
    weights = learn_weights(candidates, dealt(a, "a").join(dealt(b, "b"), "_group").where(~same), prior_weight)
    total = F.lit(prior_weight)
    for field, levels in zip(LEVELS, weights):
        total = total + F.coalesce(F.get(F.array(*[F.lit(float(w)) for w in levels]), F.col(f"_{field}")), F.lit(0.0))
    scored = _compared(candidates).select("a", "b", (1 / (1 + F.pow(F.lit(2.0), -total))).alias("probability"))
    best = Window.partitionBy("a").orderBy(F.desc("probability"), F.levenshtein("a.plain", "b.plain"), "b.name")
    linked = scored.where(F.col("probability") >= least_probability).withColumn("_n", F.row_number().over(best)).where("_n = 1")
    return a.select(F.col("r").alias("a")).join(linked.select("a", "b", "probability"), "a", "left").select(
        F.col("a.name").alias("stadium_name"), F.col("a.city").alias("stadium_city"), F.col("b.name").alias("venue_name"), "probability")


def link_venues(data: LeagueData) -> DataFrame:
    """Link the stadiums of the stored league pages to ``venue``."""
    return link_records(stadiums(data), data.venue)


def run_link_venues(spark: SparkSession, path: str) -> DataFrame:
    return link_venues(LeagueData.load(spark, path))
