"""Shards ordered along a Hilbert curve over several metadata columns.

Neighbours on the curve are close in every column, so each shard, and each file
or row group in it, covers a small range of all of them at once, and readers can
skip by any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filegrain.operators.ranking import global_position


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with one row of ``levels`` (0 to 2**bits - 1) per dimension.

    Works down from the highest bit: each step turns and reflects the half of
    the cube that a point lies in, then the bits are read as a Gray code."""
    x = levels.astype(np.int64).copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[n - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def with_level(rows: DataFrame, column: str, name: str, bits: int) -> DataFrame:
    """``rows`` with ``name``: which of 2**bits steps of about equally many rows ``column`` falls in.

    Numbers are cut at approximate quantiles. Other values are placed by the rows
    that sort before them, over a table of the distinct values. Nulls come first."""
    steps = 1 << bits
    if dict(rows.dtypes)[column] in ("int", "bigint", "double", "float", "smallint", "tinyint"):
        cuts = rows.agg(F.percentile_approx(column, [i / steps for i in range(1, steps)], 10_000)).first()[0] or []
        below = [F.when(F.col(column) > cut, 1).otherwise(0) for cut in sorted(set(cuts))]
        return rows.withColumn(name, sum(below, F.lit(0)))
    values = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_value")) - F.col("_n") / 2
    total = F.sum("_n").over(Window.partitionBy())
    levels = values.select("_value", F.floor(before * steps / total).cast("int").alias(name))
    return rows.join(levels, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def hilbert_shards(rows: DataFrame, dimensions: list[str], ties: list[str | Column], shards: int,
                   bits: int = 5) -> DataFrame:
    """``rows`` with ``curve``, ``shard`` and ``slot``.

    Rows are sorted by their place on the curve over ``dimensions``, then by
    ``ties``, and cut into ``shards`` runs whose row counts differ by at most
    one. ``slot`` numbers the rows of a shard from 0 in that order. Repeated rows
    get slots of their own. Columns with these names are replaced."""
    rows = rows.drop("curve", "shard", "slot")
    names, order = [f"level_{i}" for i in range(len(dimensions))], [f"tie_{i}" for i in range(len(ties))]
    # The caller's columns travel in one, so that none can clash with those made here.
    held = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                       *[F.col(d).alias(f"of_{name}") for d, name in zip(dimensions, names)],
                       *[(F.col(t) if isinstance(t, str) else t).alias(name) for t, name in zip(ties, order)])
    for name in names:
        held = with_level(held, f"of_{name}", name, bits)

    @F.pandas_udf("long")
    def curve(levels: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(levels.to_numpy().T, bits))

    placed = held.select("row", curve(F.struct(*names)).alias("curve"), *order)
    numbered = global_position(placed, ["curve", *order], "position")
    total = max(1, numbered.count())
    return (numbered.withColumn("position", F.col("position").cast("long") - 1)
            .withColumn("shard", F.expr(f"cast(position * {shards} div {total} as int)"))
            .withColumn("slot", F.expr(f"position - (cast(shard as long) * {total} + {shards - 1}) div {shards}"))
            .select("row.*", "curve", "shard", "slot"))
