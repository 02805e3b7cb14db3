"""Positions over a whole table without moving it into one task.

A window with an order but no partition key sends every row to a single task.
:func:`global_position` numbers rows 1, 2, 3, ... in a total order instead by
range-partitioning on that order, numbering rows inside each partition, and
adding the row counts of the partitions before it. The only table that is
combined in one place has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filegrain.session import materialize

# monotonically_increasing_id puts the partition index above bit 33 and the
# record number inside the partition below it.
ROW_BITS = 33


def global_position(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1, 2, 3, ... in ``order``, which must be a total order."""
    return position_within(df, [], order, name)


def position_within(df: DataFrame, keys: list[str], order: list[str | Column],
                    name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1, 2, 3, ... within each group of ``keys`` in ``order``
    (a total order within a group).

    Rows are range-partitioned on keys and order, so a group holding a third
    of all rows spans several partitions instead of filling one task. Inside a
    partition the rows of a group are contiguous; each gets its index there
    plus the group's row count in the partitions before. The tagged rows are
    written once, so the counts and the rows they offset come from the same
    partitioning even if a task is rerun.
    """
    cols = [*keys, *order]
    ordered = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = materialize(ordered.withColumn("_row", F.monotonically_increasing_id()), "position")
    tagged = tagged.withColumns({"_part": F.shiftright("_row", ROW_BITS),
                                 "_local": F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))})
    runs = tagged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_part").alias("_r_part"), *[F.col(k).alias(f"_r_{i}") for i, k in enumerate(keys)],
                       "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not keys:
        runs = F.broadcast(runs)  # one row per partition
    cond = [F.col("_part") == F.col("_r_part")] + [F.col(k).eqNullSafe(F.col(f"_r_{i}")) for i, k in enumerate(keys)]
    out = tagged.join(runs, cond).withColumn(
        name, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
    return out.drop("_row", "_part", "_local", "_r_part", "_first", "_offset",
                    *[f"_r_{i}" for i in range(len(keys))])
