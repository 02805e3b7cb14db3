"""Suggestions drawn from what is stored: review decisions from earlier ones, catalog templates from unmatched names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.functions.patterns import template_regex


def name_shape(name: str, sign: str) -> Column:
    """A file name in lower case with ``sign`` in place of each run of digits."""
    return F.regexp_replace(F.lower(name), "[0-9]+", sign)


def suggest_decisions(details: DataFrame, folders: DataFrame) -> DataFrame:
    """Per pending file what reviewers decided on files like it.

    Files with the same bytes in any folder come first (basis CONTENT), then files of the same client whose
    name has the same shape (NAME), else there is no basis (NONE). ``suggestion`` is the more frequent
    decision, null on a tie or without precedents. A file of an unknown folder shares names with nobody; a
    null hash or name is like no other. Precedents are counted per hash and per shape before they meet the
    pending files, so a hash or shape that many files share is one row on that side.
    """
    clients = folders.select("folder_id", F.col("header_id").alias("client"))
    files = details.select("detail_id", "folder_id", "approval_status", F.lower("file_hash").alias("content"),
                           name_shape("original_file_name", "#").alias("shape")).join(clients, "folder_id", "left")
    past = files.filter(F.col("approval_status").isin(S.APPROVED, S.REJECTED))

    def precedents(name: str, *keys: str) -> DataFrame:
        return past.groupBy(*keys).agg(F.struct(
            F.count_if(F.col("approval_status") == S.APPROVED).alias("approved"),
            F.count_if(F.col("approval_status") == S.REJECTED).alias("rejected")).alias(name))

    pending = (files.filter(F.col("approval_status") == S.PENDING)
               .join(precedents("by_content", "content"), "content", "left")
               .join(precedents("by_name", "client", "shape"), ["client", "shape"], "left"))
    found = F.coalesce("by_content", "by_name")
    counted = pending.select(
        "detail_id",
        F.when(F.col("by_content").isNotNull(), "CONTENT").when(F.col("by_name").isNotNull(), "NAME").otherwise("NONE").alias("basis"),
        F.coalesce(found["approved"], F.lit(0)).alias("approved"), F.coalesce(found["rejected"], F.lit(0)).alias("rejected"))
    return counted.withColumn("suggestion", F.when(F.col("approved") > F.col("rejected"), "APPROVE")
                              .when(F.col("approved") < F.col("rejected"), "REJECT"))


def suggest_feeds(unmatched: DataFrame) -> DataFrame:
    """Catalog templates for files that no pattern of their client matches.

    ``unmatched`` has client_key, file_name and mtime, one row per file. Names that differ only in case and
    digits share a template. It is ``usable`` if, read as a catalog pattern, it matches all of their names: a
    name with notes in brackets or a spelled-out date form gives one that does not.
    """
    named = unmatched.select("client_key", name_shape("file_name", "###").alias("template"), "file_name", "mtime")
    fits = F.coalesce(F.regexp_like("file_name", template_regex("template")), F.lit(False))
    return named.withColumn("fits", fits).groupBy("client_key", "template").agg(
        F.count(F.lit(1)).alias("files"), F.min("mtime").alias("first_seen"), F.max("mtime").alias("last_seen"),
        F.bool_and("fits").alias("usable"))
