"""Catalog tables, inserts by name, CSV appends, raw HTML files and id allocation."""

from __future__ import annotations
from touchline import schema
from touchline.sources.tables import create_tables, insert_by_name


def test_create_tables_and_insert_by_name(spark, tmp_path):
    names = create_tables(spark, "league_test", str(tmp_path / "warehouse"))
    assert len(names) == 10
    # columns in another order, a NaN and a value that does not parse
    df = spark.createDataFrame([(float("nan"), "Ground", "12"), (1900.0, "Park", "x")],
                               "year_opened double, name string, capacity string")
    insert_by_name(df, "league_test.venue", "venue")
    got = sorted(map(tuple, spark.table("league_test.venue").collect()))
    assert got == [("Ground", None, 12, None), ("Park", None, None, 1900)]
    assert spark.table("league_test.player_stat").schema == schema.struct_type("player_stat")
