"""The catalog: workbook sheets turned into client file patterns, and the
lookups that match files to systems, clients and feeds.

The catalog is a reference table of fixed size per deployment, so its derived
lookups are broadcast after one size check (:class:`CatalogIndex`). Files are
matched through their folder segments (``posexplode``) with equi-joins. The
substring match runs on distinct folder names, never on files: against the
broadcast client keys when the catalog is proven small, else as an exact
equi-join over all substrings of at least four characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filegrain.functions.names import norm_key, trim_ws
from filegrain.functions.patterns import name_shape, template_regex, template_shape
from filegrain.operators.ranking import global_position
from filegrain.operators.joins import MAX_BROADCAST_ROWS, is_small
from filegrain.rules import Rules

MIN_CONTAINS_LEN = 4
HEADER_SCAN_ROWS = 10


def _find_col(cells, phrase: str):
    """1-based index of the leftmost cell whose trimmed lower text holds ``phrase``; 0 if none."""
    return F.array_position(
        F.transform(cells, lambda c: F.coalesce(F.lower(trim_ws(c)).contains(phrase), F.lit(False))),
        True).cast("int")


def _pattern_col(cells):
    by_name = F.array_position(F.transform(cells, lambda c: F.coalesce(
        F.lower(trim_ws(c)).contains("file name")
        & ~F.lower(trim_ws(c)).contains("pre-process")
        & ~F.lower(trim_ws(c)).contains("pre process")
        & ~F.lower(trim_ws(c)).contains("preprocess"), F.lit(False))), True).cast("int")
    by_ini = F.array_position(F.transform(cells, lambda c: F.coalesce(
        F.lower(trim_ws(c)) == F.lit("_ini"), F.lit(False))), True).cast("int")
    return F.when(by_name > 0, by_name).otherwise(by_ini)


def _cell(cells, idx):
    """Cell at a 1-based index, "" when the index is 0 or beyond the row."""
    return F.when(idx > 0, F.coalesce(F.get(cells, idx - 1), F.lit(""))).otherwise(F.lit(""))


def build_catalog(sheet_rows: DataFrame, rules: Rules | None = None) -> DataFrame:
    """One ordered catalog row per client file pattern.

    The header of a sheet is the first of its first ten rows holding both
    ``planner label`` and ``folder name``; sheets without one are skipped.
    Columns are found by header text, so differently laid-out sheets line up.
    Output: ord, system, directory, client_folder, client_key, enable_name,
    client_code, file_pattern (cell text as written).
    """
    rules = rules or Rules()
    sheet = ["workbook", "sheet_idx"]
    rows = sheet_rows.select("workbook", "sheet_idx", "row_idx", "cells").dropDuplicates(
        ["workbook", "sheet_idx", "row_idx"])
    first_rows = rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*sheet).orderBy("row_idx")))
    headers = (first_rows
               .filter((F.col("_rank") <= HEADER_SCAN_ROWS)
                       & (_find_col(F.col("cells"), "planner label") > 0)
                       & (_find_col(F.col("cells"), "folder name") > 0))
               .groupBy(*sheet)
               .agg(F.min_by("cells", "row_idx").alias("h"), F.min("row_idx").alias("header_row")))
    h = F.col("h")
    dir_by_nb = _find_col(h, "new business")
    headers = headers.select(
        *sheet, "header_row",
        _find_col(h, "planner label").alias("c_planner"),
        _find_col(h, "folder name").alias("c_folder"),
        F.when(dir_by_nb > 0, dir_by_nb).otherwise(_find_col(h, "directory")).alias("c_dir"),
        _find_col(h, "enable name").alias("c_enable"),
        _find_col(h, "client code").alias("c_code"),
        _pattern_col(h).alias("c_file"))
    data = rows.join(F.broadcast(headers), sheet).filter(F.col("row_idx") > F.col("header_row"))
    cells = F.col("cells")
    planner = _cell(cells, F.col("c_planner"))
    system = F.regexp_extract(planner, rules.system_pattern, 1)
    system = F.when(system != "", F.regexp_replace(F.upper(system), " ", ""))
    folder_cell = _cell(cells, F.col("c_folder"))
    parts = F.filter(F.split(folder_cell, r"[/\\]"), lambda s: s != F.lit(""))
    client_folder = F.when(F.size(parts) > 0, F.get(parts, F.size(parts) - 1)).otherwise(folder_cell)
    out = data.select(
        "workbook", "sheet_idx", "row_idx",
        system.alias("system"),
        _cell(cells, F.col("c_dir")).alias("directory"),
        client_folder.alias("client_folder"),
        _cell(cells, F.col("c_enable")).alias("enable_name"),
        _cell(cells, F.col("c_code")).alias("client_code"),
        _cell(cells, F.col("c_file")).alias("file_pattern"),
    ).withColumn("client_key", norm_key("client_folder"))
    out = out.filter(F.col("system").isNotNull() & (F.col("client_key") != ""))
    ordered = global_position(out, ["workbook", "sheet_idx", "row_idx"], "ord").withColumn(
        "ord", F.col("ord").cast("long"))
    return ordered.select("ord", "system", "directory", "client_folder", "client_key",
                          "enable_name", "client_code", "file_pattern")


def with_pattern_regex(catalog: DataFrame) -> DataFrame:
    """Adds ``file_regex``: the whole-name, case-insensitive regex of the template."""
    return catalog.withColumn("file_regex", template_regex("file_pattern"))


def directory_lookup(catalog: DataFrame) -> DataFrame:
    """dir_key (trimmed, upper) -> system of its first catalog row."""
    key = F.upper(trim_ws("directory"))
    return (catalog.filter(key != "").groupBy(key.alias("dir_key"))
            .agg(F.min_by("system", "ord").alias("system")))


def client_lookup(catalog: DataFrame) -> DataFrame:
    """client_key -> system and spelling of its first catalog row, and that row's ord."""
    return catalog.groupBy("client_key").agg(
        F.min_by("system", "ord").alias("client_system"),
        F.min_by(trim_ws("client_folder"), "ord").alias("client"),
        F.min("ord").alias("key_ord"))


def catalog_lookups(catalog: DataFrame) -> DataFrame:
    """First-row-wins lookups and counts as (kind, key, value) rows."""
    dirs = directory_lookup(catalog).select(F.lit("directory").alias("kind"),
                                            F.col("dir_key").alias("key"),
                                            F.col("system").alias("value"))
    clients = client_lookup(catalog)
    client_sys = clients.select(F.lit("client_system").alias("kind"), F.col("client_key").alias("key"),
                                F.col("client_system").alias("value"))
    spelling = clients.select(F.lit("client_spelling").alias("kind"), F.col("client_key").alias("key"),
                              F.col("client").alias("value"))
    dir_key = F.upper(trim_ws("directory"))
    counts = catalog.agg(
        F.count_distinct(F.when(dir_key != "", dir_key)).alias("directories"),
        F.count_distinct("client_key").alias("clients"),
        F.count(F.lit(1)).alias("rows"))
    counts = counts.select(F.explode(F.array(*[
        F.struct(F.lit("count").alias("kind"), F.lit(k).alias("key"),
                 F.col(k).cast("string").alias("value"))
        for k in ("directories", "clients", "rows")])).alias("c")).select("c.*")
    return dirs.unionByName(client_sys).unionByName(spelling).unionByName(counts)


def folder_segments(files: DataFrame) -> DataFrame:
    """(path, pos, seg) for every folder segment of every file, pos from 0."""
    return files.select("path", F.posexplode("dir_segs").alias("pos", "seg"))


class CatalogIndex:
    """The lookups of one catalog, with a single size check deciding whether
    they are shipped to every task (they are never larger than the catalog)."""

    def __init__(self, catalog: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
        self.catalog = catalog
        self.small = is_small(catalog, max_rows)

    def ship(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    def directories(self) -> DataFrame:
        return self.ship(directory_lookup(self.catalog))

    def clients(self) -> DataFrame:
        return self.ship(client_lookup(self.catalog))

    def patterns(self) -> DataFrame:
        rows = with_pattern_regex(self.catalog).filter(F.col("file_regex").isNotNull()).select(
            "client_key", template_shape("file_pattern").alias("shape"), "file_regex",
            trim_ws("enable_name").alias("enable"), trim_ws("client_code").alias("code"))
        return self.ship(rows)


def _index(catalog) -> CatalogIndex:
    return catalog if isinstance(catalog, CatalogIndex) else CatalogIndex(catalog)


def match_directory(files: DataFrame, catalog) -> DataFrame:
    """Per file, the outermost segment equal (trimmed, ignoring case) to a
    catalog directory: path, segment, position, system. No row without a match."""
    lookup = _index(catalog).directories()
    segs = folder_segments(files).withColumn("dir_key", F.upper(trim_ws("seg")))
    hits = segs.join(lookup, "dir_key")
    best = hits.groupBy("path").agg(F.min_by(F.struct("seg", "pos", "system"), "pos").alias("m"))
    return best.select("path", F.col("m.seg").alias("segment"),
                       F.col("m.pos").cast("int").alias("position"), F.col("m.system").alias("system"))


def match_client_exact(files: DataFrame, catalog) -> DataFrame:
    """Per file, the outermost segment whose normalized key is a catalog client key:
    path, position, client_key, client (catalog spelling)."""
    lookup = _index(catalog).clients().select("client_key", "client")
    segs = folder_segments(files).withColumn("client_key", norm_key("seg"))
    hits = segs.join(lookup, "client_key")
    best = hits.groupBy("path").agg(F.min_by(F.struct("pos", "client_key", "client"), "pos").alias("m"))
    return best.select("path", F.col("m.pos").cast("int").alias("position"),
                       F.col("m.client_key").alias("client_key"), F.col("m.client").alias("client"))


def contains_pairs(seg_keys: DataFrame, clients: DataFrame) -> DataFrame:
    """(seg_key, client_key) pairs where either contains the other, both at least
    four characters long.

    A text that contains another holds its first four characters, so the sides are
    joined on those and only the pairs found are compared.
    """
    keys = seg_keys.filter(F.length("seg_key") >= MIN_CONTAINS_LEN)
    cks = clients.select("client_key").filter(F.length("client_key") >= MIN_CONTAINS_LEN)

    def holding(outer: DataFrame, long: str, inner: DataFrame, short: str) -> DataFrame:
        starts = F.sequence(F.lit(1), F.length(long) - MIN_CONTAINS_LEN + 1)
        pieces = F.array_distinct(F.transform(starts, lambda i: F.substr(F.col(long), i, F.lit(MIN_CONTAINS_LEN))))
        return (outer.select(long, F.explode(pieces).alias("_piece"))
                .join(inner.select(short, F.substring(short, 1, MIN_CONTAINS_LEN).alias("_piece")), "_piece")
                .filter(F.contains(long, short)).select("seg_key", "client_key"))

    return holding(keys, "seg_key", cks, "client_key").unionByName(holding(cks, "client_key", keys, "seg_key")).distinct()


def match_client_contains(files: DataFrame, catalog, exact: DataFrame | None = None) -> DataFrame:
    """Per file without an exact client match, the best substring match:
    longest catalog key, then outermost segment, then first catalog row."""
    index = _index(catalog)
    clients = index.clients()
    if exact is None:
        exact = match_client_exact(files, index)
    segs = folder_segments(files.join(exact.select("path"), "path", "left_anti")) \
        .withColumn("seg_key", norm_key("seg"))
    pairs = contains_pairs(segs.select("seg_key").distinct(), clients)
    pairs = pairs.join(clients.select("client_key", "client", "key_ord"), "client_key")
    hits = segs.join(pairs, "seg_key")
    order = F.struct(-F.length("client_key"), F.col("pos"), F.col("key_ord"))
    best = hits.groupBy("path").agg(F.min_by(F.struct("pos", "client_key", "client"), order).alias("m"))
    return best.select("path", F.col("m.pos").cast("int").alias("position"),
                       F.col("m.client_key").alias("client_key"), F.col("m.client").alias("client"))


def match_client(files: DataFrame, catalog, rules: Rules) -> DataFrame:
    """Per file with a catalog client: path, client_key, client, matched_by."""
    index = _index(catalog)
    found = match_client_exact(files, index)
    exact = found.select("path", "client_key", "client", F.lit("catalog_exact").alias("matched_by"))
    if not rules.allow_contains:
        return exact
    contains = match_client_contains(files, index, found).select(
        "path", "client_key", "client", F.lit("catalog_contains").alias("matched_by"))
    return exact.unionByName(contains)


def segment_info(names: DataFrame, catalog, allow_contains: bool = True) -> DataFrame:
    """What the catalog says about each distinct folder name ``seg``.

    Columns: dir_system (catalog directory equal to the trimmed, upper-cased
    name), exact_key and exact_client (catalog client whose key is the
    normalized name), and, for names that are no client key, the best substring
    match by longest key, then first catalog row: cont_len, cont_ord, cont_key,
    cont_client. Each client match carries that client's system. Names the
    catalog says nothing about are left out.
    """
    index = _index(catalog)
    clients = index.clients()
    keyed = names.select("seg", F.upper(trim_ws("seg")).alias("dir_key"), norm_key("seg").alias("seg_key"))
    info = (keyed.join(index.directories().withColumnRenamed("system", "dir_system"), "dir_key", "left")
            .join(clients.select(F.col("client_key").alias("seg_key"), F.col("client").alias("exact_client"),
                                 F.col("client_system").alias("exact_system"),
                                 F.col("client_key").alias("exact_key")), "seg_key", "left"))
    if allow_contains:
        loose = info.filter(F.col("exact_key").isNull()).select("seg_key").distinct()
        pairs = contains_pairs(loose, clients).join(
            clients.select("client_key", "client", "client_system", "key_ord"), "client_key")
        best = pairs.groupBy("seg_key").agg(F.min(F.struct(
            (-F.length("client_key")).alias("neg_len"), F.col("key_ord"), F.col("client_key"),
            F.col("client"), F.col("client_system"))).alias("b"))
        info = info.join(best, "seg_key", "left")
    else:
        info = info.withColumn("b", F.lit(None).cast(
            "struct<neg_len:int,key_ord:long,client_key:string,client:string,client_system:string>"))
    info = info.filter(F.col("dir_system").isNotNull() | F.col("exact_key").isNotNull() | F.col("b").isNotNull())
    return info.select("seg", "dir_system", "exact_key", "exact_client", "exact_system",
                       F.col("b.neg_len").alias("cont_neg_len"), F.col("b.key_ord").alias("cont_ord"),
                       F.col("b.client_key").alias("cont_key"), F.col("b.client").alias("cont_client"),
                       F.col("b.client_system").alias("cont_system"))


def segment_matches(files: DataFrame, catalog, allow_contains: bool = True) -> DataFrame:
    """All catalog matches of each file in one pass over its folder segments.

    The segments are exploded once; the catalog is consulted per distinct
    folder name (a name shared by a third of all files is one row after the
    map-side distinct), and one aggregate per path picks the outermost
    directory, the outermost exact client, and, for files with no exact
    client, the substring match with the longest key, then the outermost
    segment, then the first catalog row. Same results as
    :func:`match_directory`, :func:`match_client_exact` and
    :func:`match_client_contains` together.

    Output: path, dir_system, client_key, catalog_client, client_system,
    matched_by (catalog_exact or catalog_contains); only files with a match.
    """
    index = _index(catalog)
    segs = folder_segments(files)
    info = segment_info(segs.select("seg").distinct(), index, allow_contains)
    # The name table grows with the share, so adaptive execution decides at run
    # time whether to broadcast it; a hot name is split by skew-join handling.
    hits = segs.join(info, "seg")
    pos = F.col("pos")
    best = hits.groupBy("path").agg(
        F.min(F.when(F.col("dir_system").isNotNull(), F.struct(pos, F.col("dir_system").alias("v"))))
        .alias("d"),
        F.min(F.when(F.col("exact_key").isNotNull(), F.struct(
            pos, F.col("exact_key").alias("k"), F.col("exact_client").alias("c"),
            F.col("exact_system").alias("s")))).alias("e"),
        F.min(F.when(F.col("cont_key").isNotNull(), F.struct(
            F.col("cont_neg_len"), pos, F.col("cont_ord"), F.col("cont_key").alias("k"),
            F.col("cont_client").alias("c"), F.col("cont_system").alias("s")))).alias("x"))
    exact = F.col("e").isNotNull()
    return best.select(
        "path", F.col("d.v").alias("dir_system"),
        F.when(exact, F.col("e.k")).otherwise(F.col("x.k")).alias("client_key"),
        F.when(exact, F.col("e.c")).otherwise(F.col("x.c")).alias("catalog_client"),
        F.when(exact, F.col("e.s")).otherwise(F.col("x.s")).alias("client_system"),
        F.when(exact, F.lit("catalog_exact")).when(F.col("x").isNotNull(), F.lit("catalog_contains"))
        .alias("matched_by"))


def match_feed(matched: DataFrame, catalog) -> DataFrame:
    """Feed of each file with a catalog client.

    ``matched`` has path, file_name and client_key. Candidates are catalog rows
    of that client whose pattern matches the whole name; the feed (enable name,
    client code) is kept only when exactly one distinct pair matches, else both
    are empty. Output: path, client_key, enable_name, client_code, pairs.

    Names meet only the patterns of their own shape, so a client with many
    patterns costs about one regex per file.
    """
    hits = (matched.select("path", "client_key", "file_name", name_shape("file_name").alias("shape"))
            .join(_index(catalog).patterns(), ["client_key", "shape"], "left"))
    fits = F.expr("regexp_like(file_name, file_regex)")
    feeds = hits.groupBy("path", "client_key").agg(F.collect_set(F.when(fits, F.struct("enable", "code"))).alias("p"))
    one = F.size("p") == 1
    return feeds.select("path", "client_key",
                        F.when(one, F.get("p", 0)["enable"]).otherwise(F.lit("")).alias("enable_name"),
                        F.when(one, F.get("p", 0)["code"]).otherwise(F.lit("")).alias("client_code"),
                        F.size("p").alias("pairs"))
