"""Positions over whole tables and within groups, checked against a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from filegrain.operators.ranking import global_position, position_within


def _frame(spark):
    # One hot group holding most rows, a few small groups and a null group.
    rows = [(1, f"n{i:04d}", i) for i in range(600)]
    rows += [(g, f"m{i}", 1000 + g * 10 + i) for g in (2, 3, 4) for i in range(3)]
    rows += [(None, None, 5000), (None, "z", 5001)]
    return spark.createDataFrame(rows, "grp int, name string, id long").repartition(7)


def test_position_within_matches_window(spark):
    df = _frame(spark)
    order = [F.asc_nulls_last("name"), F.asc("id")]
    w = Window.partitionBy("grp").orderBy(*order)
    want = {r.id: r.p for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    got = {r.id: r.position for r in position_within(df, ["grp"], order).collect()}
    assert got == want


def test_global_position_matches_window(spark):
    df = _frame(spark)
    order = [F.desc("id")]
    want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    got = global_position(df, order)
    assert got.columns == ["grp", "name", "id", "position"]
    assert {r.id: r.position for r in got.collect()} == want
