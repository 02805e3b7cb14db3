"""Stored tables and the standard views over them.

Tables are Parquet files named ``<table>.parquet`` under one folder. The views
here are the inputs most jobs share: source files (the newest listing row of
each path outside the organized area), organized files and the cleaned ledger.
They pick the newest row per path with an aggregate (``max_by``) rather than a
window, so a path listed many times is collapsed map-side before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain.functions.names import is_organized_root, trim_ws

LISTING = "share_listing"
CATALOG_SHEETS = "catalog_sheets"
LEDGER = "hash_ledger"
CLIENTS = "client_config"
LANDING_LOADS = "landing_loads"
HEADERS = "client_headers"
FOLDERS = "month_folders"
DETAILS = "file_details"
ACTIVITY = "audit_activity"
DECISIONS = "review_decisions"
SELECTIONS = "review_selections"

LISTING_COLUMNS = ("path", "root", "pinned_system", "dir_segs", "file_name",
                   "size_bytes", "mtime", "listed_at")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table. Month folders, years and inventory times are defined in
    UTC, so the session computes dates in UTC whatever the cluster default is."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written table, or an empty one when nothing was written yet; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_path(rows: DataFrame, order_cols=("listed_at", "mtime"),
                    key: str = "path") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_cols`` (in order).

    Among equally new rows a readable one wins (a ``readable`` flag, else
    non-null ``content`` or ``sha256``, when the rows carry one). ``max_by``
    over a struct keeps the whole winning row; partial aggregation collapses
    repeated paths before the shuffle.
    """
    value_cols = [c for c in rows.columns if c != key]
    order = [F.col(c) for c in order_cols]
    for flag in ("readable", "content", "sha256"):
        if flag in rows.columns:
            order.append(F.col(flag) if flag == "readable" else F.col(flag).isNotNull())
            break
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in value_cols])


def source_rows(listing: DataFrame) -> DataFrame:
    """Listing rows of share roots (not the organized area)."""
    return listing.filter(~is_organized_root("root"))


def organized_rows(listing: DataFrame) -> DataFrame:
    """Listing rows of organized roots."""
    return listing.filter(is_organized_root("root"))


def source_files(listing: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per source path: latest ``listed_at``, then latest ``mtime``.

    Without ``with_content`` the bytes are not carried through the shuffle.
    """
    cols = list(LISTING_COLUMNS) + (["content"] if with_content else [])
    return latest_per_path(source_rows(listing).select(*cols))


def organized_files(listing: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per organized path, latest ``listed_at`` (then ``mtime``)."""
    cols = list(LISTING_COLUMNS) + (["content"] if with_content else [])
    return latest_per_path(organized_rows(listing).select(*cols))


def clean_ledger(ledger: DataFrame, column: str = "sha256") -> DataFrame:
    """Known hashes trimmed and upper-cased, blanks dropped, one row per hash."""
    h = F.upper(trim_ws(F.col(column)))
    return (ledger.select(h.alias("sha256"))
            .filter(F.col("sha256").isNotNull() & (F.col("sha256") != ""))
            .distinct())


def organized_root_of(listing: DataFrame) -> str | None:
    """The organized root named in a listing (the smallest, if several)."""
    row = organized_rows(listing).agg(F.min("root").alias("r")).first()
    return row["r"] if row else None


def latest_listed_paths(listing: DataFrame) -> DataFrame:
    """Every listed path once with its latest size (any root)."""
    return latest_per_path(listing.select("path", "size_bytes", "listed_at", "mtime"))
