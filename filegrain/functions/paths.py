"""Path derivations: zone re-rooting, folder identity and stage names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filegrain.functions.names import (clean_stem, col, extension, organized_prefix,
                                       path_segments, trim_ws)
from filegrain.rules import ARCHIVE, QUARANTINE

OUTSIDE_ORGANIZED = "Path outside organized root"


def rerooted(path, old_root: str, new_root: str) -> Column:
    """``path`` with ``old_root`` (tested ignoring case) replaced by ``new_root``;
    null when the path is not under ``old_root``."""
    n = len(old_root)
    under = F.lower(F.substring(col(path), 1, n)) == F.lit(old_root.lower())
    rest = F.substring(col(path), n + 1, 1 << 30)
    return F.when(under, F.concat(F.lit(new_root), rest))


def sibling_zone_path(path, zone: str) -> Column:
    """Re-root a path from its ``organized`` segment to the sibling ``zone``
    folder, separators kept as written; null when there is no such segment."""
    root = organized_prefix(path)
    parent_len = F.length(root) - F.lit(len("organized"))
    rest = F.substring(col(path), F.length(root) + 1, F.lit(1 << 30))
    return F.when(root != F.lit(""),
                  F.concat(F.substring(col(path), F.lit(1), parent_len), F.lit(zone), rest))


def quarantine_path(path) -> Column:
    return sibling_zone_path(path, QUARANTINE)


def archive_path(path) -> Column:
    return sibling_zone_path(path, ARCHIVE)


def zone_error(path) -> Column:
    return F.when(organized_prefix(path) == F.lit(""), F.lit(OUTSIDE_ORGANIZED))


def client_code(client) -> Column:
    """Client folder trimmed, upper-cased, each space turned into ``_``."""
    return F.translate(F.upper(trim_ws(client)), " ", "_")


def folder_hash(folder_path) -> Column:
    """Lower-hex SHA-256 of the trimmed, upper-cased folder path (path only)."""
    return F.sha2(F.encode(F.upper(trim_ws(folder_path)), "UTF-8"), 256)


def content_hash(content) -> Column:
    """Upper-hex SHA-256 of file bytes; null for unreadable (null) content."""
    return F.upper(F.sha2(col(content), 256))


def stage_parts(current_path, file_name, file_date, stage_root: str) -> Column:
    """Canonical stage folder, file name and path of a file under an organized root.

    Folders below the organized root are system, client, month and any deeper
    ones; the client becomes ``<system>_<client>`` with whitespace runs as ``_``.
    The file name is ``<prefix>_<clean stem>_<yyyyMMdd><extension>``.
    """
    root = organized_prefix(current_path)
    rest = F.substring(col(current_path), F.length(root) + 1, F.lit(1 << 30))
    segs = path_segments(rest)
    folders = F.slice(segs, 1, F.greatest(F.size(segs) - 1, F.lit(0)))
    system = F.get(folders, 0)
    client = F.get(folders, 1)
    prefix = F.when(client.isNotNull(),
                    F.concat(system, F.lit("_"),
                             F.regexp_replace(trim_ws(client), r"(?U)\s+", "_")))
    stage_folder = F.array_join(
        F.transform(folders, lambda f, i: F.when(i == 1, prefix).otherwise(f)), "/")
    name_core = F.concat_ws("_", prefix, clean_stem(file_name),
                            F.date_format(col(file_date), "yyyyMMdd"))
    stage_file = F.concat(name_core, extension(file_name))
    stage_path = F.concat(F.lit(stage_root.rstrip("/") + "/"), stage_folder, F.lit("/"), stage_file)
    ok = (root != F.lit("")) & (F.size(folders) >= 1)
    return F.when(ok, F.struct(stage_folder.alias("stage_folder"),
                               stage_file.alias("stage_file"),
                               stage_path.alias("stage_path")))
