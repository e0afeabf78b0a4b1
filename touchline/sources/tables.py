"""Opening the league tables of one data folder.

A folder holds one Parquet file (or directory) per table, named after the
table.  Tables are opened lazily with their declared schema, so a job only
scans the tables it uses and Catalyst prunes columns and pushes filters down
to each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline import schema


class LeagueData:
    """The ten league tables plus ``page_store``, opened on first use.

    ``LeagueData.load(spark, path)`` reads ``<path>/<table>.parquet``;
    ``LeagueData.of(spark, club=df, ...)`` wraps DataFrames that are already
    built, which is how tests feed small hand-made tables to the jobs.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeagueData":
        return cls(spark, path=path)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "LeagueData":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> "LeagueData":
        """A copy in which ``name`` is replaced by ``df``."""
        copy = LeagueData(self.spark, self.path, self._frames)
        copy._frames[name] = df
        return copy


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns bound by name)."""
    reader = spark.read
    if name in schema.COLUMNS or name == "page_store":
        reader = reader.schema(schema.struct_type(name))
    return reader.parquet(table_path(path, name))


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the ten league tables (empty, typed, Parquet) in the session catalog.

    Tables live under ``<location>/<table>``; existing tables are kept.
    Returns the qualified table names in load order.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table in schema.LOAD_ORDER:
        name = f"`{database}`.`{table}`"
        if not spark.catalog.tableExists(f"{database}.{table}"):
            spark.catalog.createTable(
                f"{database}.{table}", path=os.path.join(location, table), source="parquet",
                schema=schema.struct_type(table),
            )
        names.append(name)
    return names


def insert_by_name(df: DataFrame, qualified_table: str, table: str) -> None:
    """Append ``df`` to a catalog table, binding columns by name and turning NaN into null.

    Columns missing from ``df`` are inserted as null; values are cast to the
    declared types (``try_cast``, so an unparsable value becomes null).
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    out = []
    for column, kind in schema.COLUMNS[table]:
        if column not in present:
            out.append(F.lit(None).cast(kind).alias(column))
            continue
        c = F.col(column)
        if dict(df.dtypes)[column] in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        out.append(c.try_cast(kind).alias(column))
    df.select(*out).write.insertInto(qualified_table)
