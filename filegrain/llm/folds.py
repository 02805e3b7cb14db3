"""Held-out rows for judging trained models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the one in ``folds`` rows that models must not learn from.

    The fold is the CRC-32 of the id written as text, so it depends on nothing
    but the id. A row without id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(True))
