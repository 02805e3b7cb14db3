"""A Merkle manifest of a dataset: one root for all rows, and for each row a witness that leads to it.

Rows are leaves. They are appended in order to a list of open subtrees, each with
the witnesses of its leaves as far as they are known. When a subtree gets its
sibling, the witnesses of both grow by one step. This runs in blocks of leaves,
spread over tasks; the roots of the blocks are then appended in the same way, and
so on, until one node is left.

A step of a witness is the text that is hashed next, with a dot for the node that
the witness has reached: ``.`` and a digest, a digest and ``.``, or ``.`` alone for
a last node without sibling. Digests are lowercase hex SHA-256.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from filegrain.operators.ranking import position_within
from filegrain.session import materialize

BLOCK_LEVELS = 10


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@dataclass
class Subtree:
    height: int
    root: str
    witnesses: list[list[str]]


class OpenSubtrees:
    """Complete subtrees of the leaves appended so far, from the first and highest to the last."""

    def __init__(self) -> None:
        self.open: list[Subtree] = []

    def append(self, leaf: str) -> list[str]:
        """Add a leaf and return its witness, which grows as siblings are completed."""
        witness: list[str] = []
        self._complete(Subtree(0, leaf, [witness]))
        return witness

    def close(self, height: int) -> str:
        """Raise last nodes alone until one root of at least ``height`` is left, and return it."""
        while len(self.open) > 1 or self.open[0].height < height:
            last = self.open.pop()
            for witness in last.witnesses:
                witness.append(".")
            self._complete(Subtree(last.height + 1, digest(last.root), last.witnesses))
        return self.open[0].root

    def _complete(self, right: Subtree) -> None:
        while self.open and self.open[-1].height == right.height:
            left = self.open.pop()
            for witness in left.witnesses:
                witness.append("." + right.root)
            for witness in right.witnesses:
                witness.append(left.root + ".")
            right = Subtree(left.height + 1, digest(left.root + right.root), left.witnesses + right.witnesses)
        self.open.append(right)


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Every node with its whole ``witness`` and the root (``top``) of its ``tree``.

    ``nodes`` has tree, place (from 0 within the tree), size (nodes of the tree), node and any other columns.
    A task holds one block of up to 2**levels nodes at a time."""
    def append_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        subtrees = OpenSubtrees()
        witnesses = [subtrees.append(node) for node in block["node"].to_pylist()]
        root = subtrees.close(levels if block["size"][0].as_py() > 1 << levels else 0)
        return block.append_column("witness", pa.array(witnesses, pa.list_(pa.string()))).append_column(
            "top", pa.array([root] * len(witnesses), pa.string()))

    nodes = nodes.withColumn("block", F.shiftright("place", levels))
    schema = StructType([*nodes.schema.fields, StructField("witness", ArrayType(StringType())),
                         StructField("top", StringType())])
    grown = materialize(nodes.groupBy("tree", "block").applyInArrow(append_block, schema), "witnesses")
    tall = grown.where(F.col("size") > 1 << levels)
    if tall.isEmpty():
        return grown.drop("block")
    above = _climb(tall.groupBy("tree", F.col("block").alias("place")).agg(
        F.ceil(F.max("size") / (1 << levels)).cast("long").alias("size"), F.first("top").alias("node")), levels)
    above = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("_rest"), F.col("top").alias("_top"))
    return grown.join(above, ["tree", "block"], "left").withColumns({
        "witness": F.concat("witness", F.coalesce("_rest", F.array().cast("array<string>"))),
        "top": F.coalesce("_top", "top")}).drop("block", "_rest", "_top")


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the value's length in bytes, a colon and the value as text."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def merkle_manifest(rows: DataFrame, leaf: str, part: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``witness``, for rows whose digest is in the column ``leaf``.

    The rows with one value of the text column ``part`` make up a tree, in the
    order of ``order`` (nulls first), equal ones in the order of their leaves. The
    roots of these trees, ordered by the bytes of ``part`` (null first), make up
    the tree of the whole. A witness leads from the leaf through ``subroot`` to
    ``root``. Repeated rows are leaves of their own. An empty table has no root.
    Columns that are called like the new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "witness")
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(leaf).alias("node"),
                        F.coalesce(F.concat(F.lit("="), F.col(part)), F.lit("")).alias("tree"), F.col(order).alias("order"))
    placed = position_within(keyed, ["tree"], ["order", "node"], "place").drop("order").withColumn(
        "place", F.col("place").cast("long") - 1)
    sizes = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    leaves = _climb(placed.join(sizes, "tree"), block_levels)
    subroots = leaves.groupBy("tree").agg(F.first("top").alias("node")).withColumn("whole", F.lit(""))
    subroots = position_within(subroots, ["whole"], ["tree"], "place")
    trees = subroots.count()
    tops = _climb(subroots.select(F.col("whole").alias("tree"), F.col("tree").alias("part"), "node",
                                  (F.col("place").cast("long") - 1).alias("place"), F.lit(trees).cast("long").alias("size")), block_levels)
    tops = tops.select(F.col("part").alias("tree"), F.col("witness").alias("_rest"), F.col("top").alias("root"))
    return leaves.join(tops, "tree").select("row.*", F.col("top").alias("subroot"), "root",
                                            F.concat("witness", "_rest").alias("witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("."), node), 256))


def proof_digest(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up."""
    return F.sha2(F.replace(F.array_join(witness, ""), F.lit("."), F.lit("")), 256)
