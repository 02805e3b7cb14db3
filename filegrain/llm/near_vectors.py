"""Near-duplicate embeddings by int8 tile products with error bounds.

All vectors are compared with all others, tile against tile. A tile product of
8-bit codes and a bound on what the codes leave out tell most pairs apart: only
pairs whose cosine could lie on either side of the threshold are computed again
in double precision. A task returns link counts and enough links to connect
what belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filegrain.llm.components import connected_components
from filegrain.session import materialize

ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 16
# Covers the rounding of single-precision products of scaled codes.
ROUNDING = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the length of what each code leaves out."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_rows(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a boolean matrix: which unit vectors of ``left`` and ``right`` have cosine >= ``threshold``.

    With x = code + rest, the cosine of x and y differs from the product of
    their codes by at most |rest x| * |code y| + |code x| * |rest y| + |rest x| * |rest y|,
    and a code is no longer than 1 + |rest|."""
    codes_a, scale_a, rest_a = quantise(left)
    codes_b, scale_b, rest_b = quantise(right)
    # Sums of products of int8 codes are whole numbers that these floats hold exactly.
    exact = np.float32 if left.shape[1] * 127**2 < 1 << 24 else np.float64
    columns = np.ascontiguousarray(codes_b.T.astype(exact))
    most_b = float(rest_b.max())
    for at in range(0, len(left), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        product = codes_a[rows].astype(exact) @ columns
        product *= scale_a[rows, None].astype(exact)
        product *= scale_b.astype(exact)
        bound = (rest_a[rows] * (1 + most_b) + most_b * (1 + rest_a[rows]) + rest_a[rows] * most_b + ROUNDING)[:, None]
        near = product >= (threshold + bound).astype(exact)
        a, b = np.nonzero((product >= (threshold - bound).astype(exact)) & ~near)
        for k in range(0, len(a), PAIRS_AT_ONCE):
            i, j = a[k: k + PAIRS_AT_ONCE], b[k: k + PAIRS_AT_ONCE]
            near[i, j] = np.einsum("ij,ij->i", left[at + i], right[j]) >= threshold
        yield at, near


def link_tiles(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the vectors of two tiles, or within one.

    Rows with ``b`` null count links of ``a``, each copy of the other vector
    once. Rows with ``b`` set connect: following them reaches all that is linked."""
    table = table.combine_chunks()
    tile, pair = table.column("tile").to_numpy(), (table.column("i")[0].as_py(), table.column("j")[0].as_py())
    vectors = table.column("vector").chunk(0).flatten().to_numpy().astype(np.float64).reshape(len(tile), -1)
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    number, copies = table.column("number").to_numpy(), table.column("copies").to_numpy().astype(np.float64)
    own, other = np.flatnonzero(tile == pair[0]), np.flatnonzero(tile == pair[1])
    counts, group, links = np.zeros(len(tile)), np.arange(len(tile)), []
    if len(own) and len(other):
        for at, near in linked_rows(vectors[own], vectors[other], threshold):
            if pair[0] == pair[1]:
                near[np.arange(len(near)), at + np.arange(len(near))] = False
            linked = np.flatnonzero(near.any(axis=1))
            for row in linked:
                a, found = own[at + row], other[np.flatnonzero(near[row])]
                counts[a] += copies[found].sum()
                if pair[0] != pair[1]:
                    counts[found] += copies[a]
                apart = np.unique(group[found])
                apart = apart[apart != group[a]]
                if len(apart):
                    links += [(number[a], number[g]) for g in apart]
                    group[np.isin(group, apart)] = group[a]
    some = np.flatnonzero(counts)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array([*number[some].tolist(), *map(int, a)], pa.int64()),
                     "b": pa.array([None] * len(some) + [int(x) for x in b], pa.int64()),
                     "links": pa.array([*counts[some].astype(np.int64).tolist(), *[0] * len(links)], pa.int64())})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, tile_rows: int = 8192,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link if their cosine in double precision is at least
    ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the least id reachable over links, the row's own
    included, and ``kept`` marks the rows that carry it. Vectors that are null,
    empty or zero or hold null, NaN or infinite values link with nothing, nor do
    vectors of different lengths. Equal vectors are compared once for all.
    """
    vector = F.col(vector_col)
    usable = (F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    distinct = materialize(distinct.withColumn("number", F.monotonically_increasing_id()), "vectors")
    tiles = max(1, -(-distinct.count() // tile_rows))
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    paired = (distinct.withColumn("tile", F.pmod(F.xxhash64("number"), F.lit(tiles)).cast("int"))
              .select("number", "copies", "vector", "tile", F.size("vector").alias("width"), other.alias("other"))
              .select("*", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")))
    found = materialize(paired.groupBy("width", "i", "j").applyInArrow(
        lambda table: link_tiles(table, threshold), "a long, b long, links long"), "links")
    counts = found.where("b is null").groupBy(F.col("a").alias("number")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("b is not null").select("a", "b"))
    named = (distinct.join(counts, "number", "left").join(classes.withColumnRenamed("node", "number"), "number", "left")
             .withColumn("class", F.coalesce("component", "number")))
    least = named.groupBy("class").agg(F.min("least").alias("component_id"))
    known = named.join(least, "class").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    component = F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
