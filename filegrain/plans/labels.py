"""Jobs that label the source files of a share, one rule at a time.

Each job reads the stored tables of a folder and returns one row per source
file (the newest listing row of each path outside the organized area) with
the columns of that rule. They are the building blocks of a normalization
pass, exposed so that each rule can be inspected and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain.functions.paths import content_hash
from filegrain.operators import catalog as C
from filegrain.operators import classify as K
from filegrain.operators.dedup import dedup_content as dedup_op
from filegrain.operators.labels import with_catalog_labels
from filegrain.plans.normalize import reference_catalog, run_time
from filegrain.rules import Rules, SHIPPED_EXCLUDE_PATTERNS, SHIPPED_OUTPUT_MARKERS
from filegrain.sources import tables as T

MIN_YEAR_2026 = 2026


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.LISTING)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.source_files(_listing(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference_catalog(spark, tables_dir)


def _rules(spark: SparkSession, tables_dir: str, **changes) -> Rules:
    return Rules(now=run_time(_listing(spark, tables_dir)), **changes)


def flag_inflight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files lying in a working folder such as To Process or inflight."""
    return K.flag_inflight(_files(spark, tables_dir), Rules()).select("path", "inflight")


def prune_year_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files left after dropping those below a year folder older than 2026."""
    rules = Rules(min_year=MIN_YEAR_2026, year_from_modified=False)
    return K.prune_year_folders(_files(spark, tables_dir), rules).select("path", "dir_segs")


def classify_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files labelled output, likely input, possible input or unknown."""
    return K.classify_kind(_files(spark, tables_dir), Rules()).select("path", "kind")


def flag_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with their extension and whether it is allowed."""
    return K.flag_extension(_files(spark, tables_dir), Rules()).select("path", "extension", "allowed")


def flag_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files matching an output marker or an exclude pattern of the shipped rules."""
    rules = Rules(output_markers=SHIPPED_OUTPUT_MARKERS, exclude_patterns=SHIPPED_EXCLUDE_PATTERNS)
    return K.flag_excluded(_files(spark, tables_dir), rules).select("path", "excluded")


def flag_old(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files older than 2026 in filename mode."""
    rules = _rules(spark, tables_dir, min_year=MIN_YEAR_2026, year_from_modified=False)
    out = K.flag_old(_files(spark, tables_dir), rules)
    return out.select("path", F.col("year").cast("int").alias("year"), "old")


def with_filename_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with the year and month their names name."""
    rules = _rules(spark, tables_dir)
    return K.with_filename_period(_files(spark, tables_dir), rules).select("path", "period")


def with_month_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with their month folder in modified mode, minimum year 2026."""
    rules = _rules(spark, tables_dir, min_year=MIN_YEAR_2026)
    return K.with_month_bucket(_files(spark, tables_dir), rules).select("path", "bucket")


def resolve_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with their source system."""
    out = with_catalog_labels(_files(spark, tables_dir), _catalog(spark, tables_dir), Rules())
    return out.select("path", "system")


def resolve_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with their path-safe client and how it was found."""
    out = with_catalog_labels(_files(spark, tables_dir), _catalog(spark, tables_dir), Rules())
    return out.select("path", "client", "matched_by")


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered catalog of client file patterns from the workbook sheets."""
    return C.build_catalog(T.read_table(spark, tables_dir, T.CATALOG_SHEETS))


def catalog_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-row-wins catalog lookups and counts."""
    return C.catalog_lookups(_catalog(spark, tables_dir))


def with_pattern_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog templates with their whole-name regex."""
    return C.with_pattern_regex(_catalog(spark, tables_dir)).select("ord", "file_pattern", "file_regex")


def match_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files whose folders name a catalog directory, with its system."""
    return C.match_directory(_files(spark, tables_dir), _catalog(spark, tables_dir))


def match_client_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files whose folders name a catalog client exactly."""
    return C.match_client_exact(_files(spark, tables_dir), _catalog(spark, tables_dir))


def match_client_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files without an exact client whose folders contain, or are contained in, a client key."""
    return C.match_client_contains(_files(spark, tables_dir), _catalog(spark, tables_dir))


def match_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with a catalog client, with the feed their name matches."""
    files = _files(spark, tables_dir)
    catalog = _catalog(spark, tables_dir)
    matched = C.match_client(files, catalog, Rules()).join(files.select("path", "file_name"), "path")
    return C.match_feed(matched, catalog)


def hash_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing row with the SHA-256 of its bytes, flagging unreadable files."""
    listing = _listing(spark, tables_dir)
    return listing.select("path", "listed_at", content_hash("content").alias("sha256"),
                          F.col("content").isNull().alias("read_error"))


def dedup_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable source files marked as in the ledger, the hash winner, or a duplicate."""
    listing = _listing(spark, tables_dir)
    rows = T.source_rows(listing).select(*T.LISTING_COLUMNS, content_hash("content").alias("sha256"))
    files = T.latest_per_path(rows).filter(F.col("sha256").isNotNull()).select("path", "sha256")
    ledger = T.clean_ledger(T.read_table(spark, tables_dir, T.LEDGER))
    return dedup_op(files, ledger).select("path", "sha256", "status", "winner_path")


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over the stored tables, one view per table.

HASH_FILES_SQL = """
SELECT path, listed_at, upper(sha256(content)) AS sha256, content IS NULL AS read_error
FROM share_listing
"""

DEDUP_CONTENT_SQL = """
WITH latest AS (
    SELECT path, content FROM (
        SELECT path, content,
               row_number() OVER (PARTITION BY path
                                  ORDER BY listed_at DESC, mtime DESC, content IS NOT NULL DESC) AS newest
        FROM share_listing
        WHERE NOT regexp_matches(lower(root), '[/\\\\]organized[/\\\\]?$')
    ) WHERE newest = 1 AND content IS NOT NULL
), hashed AS (
    SELECT path, upper(sha256(content)) AS sha256 FROM latest
), ledger AS (
    SELECT DISTINCT upper(trim(sha256)) AS sha256 FROM hash_ledger WHERE trim(sha256) <> ''
), winners AS (
    SELECT sha256, min(path) AS winner FROM hashed WHERE sha256 NOT IN (SELECT sha256 FROM ledger) GROUP BY sha256
)
SELECT h.path, h.sha256,
       CASE WHEN l.sha256 IS NOT NULL THEN 'LEDGER' WHEN h.path = w.winner THEN 'WINNER' ELSE 'DUPLICATE' END
           AS status,
       CASE WHEN l.sha256 IS NULL AND h.path <> w.winner THEN w.winner END AS winner_path
FROM hashed h
LEFT JOIN ledger l ON l.sha256 = h.sha256
LEFT JOIN winners w ON w.sha256 = h.sha256
"""

_SOURCE_FILES = """
source_files AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, mtime DESC) AS newest
        FROM share_listing WHERE NOT regexp_matches(lower(root), '[/\\\\]organized[/\\\\]?$')
    ) WHERE newest = 1
)"""

FLAG_INFLIGHT_SQL = f"""
WITH {_SOURCE_FILES}
SELECT path,
       coalesce(list_has_any(list_transform(dir_segs, lambda s: lower(s)),
                             ['to process', '2 process', 'in process', 'in-process', 'inflight', 'working', 'temp']),
                false) AS inflight
FROM source_files
"""

FLAG_EXTENSION_SQL = f"""
WITH {_SOURCE_FILES}
SELECT path, regexp_extract(file_name, '(\\.[^.]+)$', 1) AS extension,
       lower(regexp_extract(file_name, '(\\.[^.]+)$', 1))
           IN ('.txt', '.csv', '.dat', '.pde', '.prn', '.xlsx', '.xls', '.zip', '.fixed', '.asc') AS allowed
FROM source_files
"""

CLASSIFY_KIND_SQL = f"""
WITH {_SOURCE_FILES}, named AS (
    SELECT path, lower(file_name) AS name, lower(regexp_extract(file_name, '\\.([^.]+)$', 1)) AS ext
    FROM source_files
)
SELECT path,
       CASE WHEN len(list_filter(['ack', 'acknowledg', '_out', 'output', 'reject', 'error', '_err', 'response',
                                  'confirm', 'receipt', 'result'], lambda m: contains(name, m))) > 0
                THEN 'OUTPUT_CANDIDATE'
            WHEN ext IN ('txt', 'csv', 'dat', 'pde', 'prn', 'xlsx', 'xls', 'zip', 'fixed', 'asc')
                 AND len(list_filter(regexp_extract_all(name, '[0-9]+'), lambda r: len(r) IN (6, 8))) > 0
                THEN 'INPUT_CANDIDATE'
            WHEN ext IN ('txt', 'csv', 'dat', 'pde', 'prn', 'xlsx', 'xls', 'zip', 'fixed', 'asc')
                THEN 'INPUT_MAYBE'
            ELSE 'UNKNOWN' END AS kind
FROM named
"""

FLAG_EXCLUDED_SQL = f"""
WITH {_SOURCE_FILES}
SELECT path,
       len(list_filter(['ack', 'acknowledg', '_out', 'output', 'reject', 'error', '_err', 'response', 'confirm',
                        'receipt', 'result', 'import'], lambda m: contains(lower(file_name), m))) > 0
       OR len(list_filter(['ack.txt', '_ack.txt', 'msg', 'zip', 'gz'],
                          lambda p: contains(lower(file_name), p))) > 0 AS excluded
FROM source_files
"""

_CATALOG = """
sheet_rows AS (
    SELECT * FROM (
        SELECT workbook, sheet_idx, row_idx, cells,
               row_number() OVER (PARTITION BY workbook, sheet_idx, row_idx) AS copy,
               row_number() OVER (PARTITION BY workbook, sheet_idx ORDER BY row_idx) AS rank
        FROM catalog_sheets
    ) WHERE copy = 1
), headers AS (
    SELECT workbook, sheet_idx, arg_min(cells, row_idx) AS h, min(row_idx) AS header_row
    FROM sheet_rows
    WHERE rank <= 10
      AND list_position(list_transform(cells, lambda c: coalesce(contains(lower(c), 'planner label'), false)), true)
          IS NOT NULL
      AND list_position(list_transform(cells, lambda c: coalesce(contains(lower(c), 'folder name'), false)), true)
          IS NOT NULL
    GROUP BY workbook, sheet_idx
), columns AS (
    SELECT workbook, sheet_idx, header_row,
           list_position(list_transform(h, lambda c: coalesce(contains(lower(c), 'planner label'), false)), true)
               AS c_planner,
           list_position(list_transform(h, lambda c: coalesce(contains(lower(c), 'folder name'), false)), true)
               AS c_folder,
           coalesce(
               list_position(list_transform(h, lambda c: coalesce(contains(lower(c), 'new business'), false)), true),
               list_position(list_transform(h, lambda c: coalesce(contains(lower(c), 'directory'), false)), true))
               AS c_dir,
           list_position(list_transform(h, lambda c: coalesce(contains(lower(c), 'enable name'), false)), true)
               AS c_enable,
           list_position(list_transform(h, lambda c: coalesce(contains(lower(c), 'client code'), false)), true)
               AS c_code,
           coalesce(
               list_position(list_transform(h, lambda c: coalesce(
                   contains(lower(c), 'file name') AND NOT contains(lower(c), 'pre-process')
                   AND NOT contains(lower(c), 'pre process') AND NOT contains(lower(c), 'preprocess'), false)), true),
               list_position(list_transform(h, lambda c: coalesce(lower(trim(c)) = '_ini', false)), true)) AS c_file
    FROM headers
), cells AS (
    SELECT r.workbook, r.sheet_idx, r.row_idx,
           coalesce(r.cells[c.c_planner], '') AS planner, coalesce(r.cells[c.c_folder], '') AS folder,
           coalesce(r.cells[c.c_dir], '') AS directory, coalesce(r.cells[c.c_enable], '') AS enable_name,
           coalesce(r.cells[c.c_code], '') AS client_code, coalesce(r.cells[c.c_file], '') AS file_pattern
    FROM sheet_rows r JOIN columns c ON c.workbook = r.workbook AND c.sheet_idx = r.sheet_idx
    WHERE r.row_idx > c.header_row
), labelled AS (
    SELECT *,
           nullif(replace(upper(regexp_extract(planner, '(?i)(MCD\\s*\\d|BOPC)', 1)), ' ', ''), '') AS system,
           CASE WHEN len(list_filter(regexp_split_to_array(folder, '[/\\\\]'), lambda s: s <> '')) > 0
                THEN list_filter(regexp_split_to_array(folder, '[/\\\\]'), lambda s: s <> '')[-1]
                ELSE folder END AS client_folder
    FROM cells
), keyed AS (
    SELECT *, regexp_replace(upper(regexp_replace(client_folder, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g')
               AS client_key
    FROM labelled
), catalog AS (
    SELECT row_number() OVER (ORDER BY workbook, sheet_idx, row_idx) AS ord, system, directory, client_folder,
           client_key, enable_name, client_code, file_pattern
    FROM keyed WHERE system IS NOT NULL AND client_key <> ''
)"""

BUILD_CATALOG_SQL = f"""
WITH {_CATALOG}
SELECT * FROM catalog
"""

CATALOG_LOOKUPS_SQL = f"""
WITH {_CATALOG}, dirs AS (
    SELECT upper(trim(directory)) AS dir_key, system, ord FROM catalog WHERE trim(directory) <> ''
)
SELECT 'directory' AS kind, dir_key AS key, arg_min(system, ord) AS value FROM dirs GROUP BY dir_key
UNION ALL
SELECT 'client_system', client_key, arg_min(system, ord) FROM catalog GROUP BY client_key
UNION ALL
SELECT 'client_spelling', client_key, trim(arg_min(client_folder, ord)) FROM catalog GROUP BY client_key
UNION ALL
SELECT 'count', 'directories', CAST((SELECT count(DISTINCT dir_key) FROM dirs) AS VARCHAR)
UNION ALL
SELECT 'count', 'clients', CAST((SELECT count(DISTINCT client_key) FROM catalog) AS VARCHAR)
UNION ALL
SELECT 'count', 'rows', CAST((SELECT count(*) FROM catalog) AS VARCHAR)
"""

MATCH_DIRECTORY_SQL = f"""
WITH {_CATALOG}, {_SOURCE_FILES.strip()}, dirs AS (
    SELECT upper(trim(directory)) AS dir_key, arg_min(system, ord) AS system
    FROM catalog WHERE trim(directory) <> '' GROUP BY dir_key
), segments AS (
    SELECT path, unnest(dir_segs) AS seg, generate_subscripts(dir_segs, 1) - 1 AS position FROM source_files
)
SELECT path, arg_min(seg, position) AS segment, CAST(min(position) AS INTEGER) AS position,
       arg_min(d.system, position) AS system
FROM segments s JOIN dirs d ON d.dir_key = upper(trim(s.seg))
GROUP BY path
"""

_CLIENT_SEGMENTS = """
clients AS (
    SELECT client_key, arg_min(system, ord) AS client_system, trim(arg_min(client_folder, ord)) AS client,
           min(ord) AS key_ord
    FROM catalog GROUP BY client_key
), segments AS (
    SELECT path, seg, position,
           regexp_replace(upper(regexp_replace(seg, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g') AS seg_key
    FROM (SELECT path, unnest(dir_segs) AS seg, generate_subscripts(dir_segs, 1) - 1 AS position
          FROM source_files)
), exact AS (
    SELECT * FROM (
        SELECT s.path, s.position, c.client_key, c.client,
               row_number() OVER (PARTITION BY s.path ORDER BY s.position) AS pick
        FROM segments s JOIN clients c ON c.client_key = s.seg_key
    ) WHERE pick = 1
), loose AS (
    SELECT * FROM (
        SELECT s.path, s.position, c.client_key, c.client,
               row_number() OVER (PARTITION BY s.path ORDER BY length(c.client_key) DESC, s.position, c.key_ord)
                   AS pick
        FROM segments s JOIN clients c
          ON length(s.seg_key) >= 4 AND length(c.client_key) >= 4
         AND (contains(s.seg_key, c.client_key) OR contains(c.client_key, s.seg_key))
        WHERE s.path NOT IN (SELECT path FROM exact)
    ) WHERE pick = 1
)"""

MATCH_CLIENT_EXACT_SQL = f"""
WITH {_CATALOG}, {_SOURCE_FILES.strip()}, {_CLIENT_SEGMENTS.strip()}
SELECT path, CAST(position AS INTEGER) AS position, client_key, client FROM exact
"""

MATCH_CLIENT_CONTAINS_SQL = f"""
WITH {_CATALOG}, {_SOURCE_FILES.strip()}, {_CLIENT_SEGMENTS.strip()}
SELECT path, CAST(position AS INTEGER) AS position, client_key, client FROM loose
"""

_LABELS = """
directories AS (
    SELECT upper(trim(directory)) AS dir_key, arg_min(system, ord) AS system
    FROM catalog WHERE trim(directory) <> '' GROUP BY dir_key
), directory_match AS (
    SELECT path, arg_min(d.system, position) AS system
    FROM segments s JOIN directories d ON d.dir_key = upper(trim(s.seg)) GROUP BY path
), client_match AS (
    SELECT path, client_key, client, 'catalog_exact' AS matched_by FROM exact
    UNION ALL SELECT path, client_key, client, 'catalog_contains' FROM loose
), token_match AS (
    SELECT path, arg_min(token, position) AS token FROM (
        SELECT path, position,
               CASE
                    WHEN regexp_matches(seg, '(?i)(^|[^\\p{L}\\p{M}\\p{Nd}\\p{Pc}])MCD1([^\\p{L}\\p{M}\\p{Nd}\\p{Pc}]|$)') THEN 'MCD1'
                    WHEN regexp_matches(seg, '(?i)(^|[^\\p{L}\\p{M}\\p{Nd}\\p{Pc}])MCD2([^\\p{L}\\p{M}\\p{Nd}\\p{Pc}]|$)') THEN 'MCD2'
                    WHEN regexp_matches(seg, '(?i)(^|[^\\p{L}\\p{M}\\p{Nd}\\p{Pc}])MCD3([^\\p{L}\\p{M}\\p{Nd}\\p{Pc}]|$)') THEN 'MCD3'
                    WHEN regexp_matches(seg, '(?i)(^|[^\\p{L}\\p{M}\\p{Nd}\\p{Pc}])BOPC([^\\p{L}\\p{M}\\p{Nd}\\p{Pc}]|$)') THEN 'BOPC'
               END AS token
        FROM segments
    ) WHERE token IS NOT NULL GROUP BY path
), processed AS (
    SELECT path, min(position) AS position FROM segments
    WHERE position >= 1 AND lower(seg) = 'processed' GROUP BY path
), file_labels AS (
    SELECT f.path,
           coalesce(f.pinned_system, dm.system, c.client_system, tm.token, 'UNKNOWN') AS system,
           coalesce(cm.client, f.dir_segs[p.position], f.dir_segs[1]) AS raw_client,
           CASE WHEN cm.client IS NOT NULL THEN cm.matched_by
                WHEN p.position IS NOT NULL THEN 'processed_parent'
                WHEN f.dir_segs[1] IS NOT NULL THEN 'first_segment'
                ELSE 'none' END AS matched_by
    FROM source_files f
    LEFT JOIN directory_match dm ON dm.path = f.path
    LEFT JOIN client_match cm ON cm.path = f.path
    LEFT JOIN clients c ON c.client_key = cm.client_key
    LEFT JOIN token_match tm ON tm.path = f.path
    LEFT JOIN processed p ON p.path = f.path
), safe AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(raw_client, '["<>|:*?\\\\/\\x00-\\x1f]', '_', 'g'),
                                            '^\\s+|\\s+$', '', 'g'), '^\\.+|\\.+$', '', 'g') AS cleaned
    FROM file_labels
)"""

RESOLVE_SYSTEM_SQL = f"""
WITH {_CATALOG}, {_SOURCE_FILES.strip()}, {_CLIENT_SEGMENTS.strip()}, {_LABELS.strip()}
SELECT path, system FROM file_labels
"""

RESOLVE_CLIENT_SQL = f"""
WITH {_CATALOG}, {_SOURCE_FILES.strip()}, {_CLIENT_SEGMENTS.strip()}, {_LABELS.strip()}
SELECT path, CASE WHEN coalesce(trim(cleaned), '') = '' THEN 'UNKNOWN' ELSE cleaned END AS client, matched_by
FROM safe
"""

_SHARE_FILES = """
source_files AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY path
                                     ORDER BY listed_at DESC, mtime DESC, content IS NOT NULL DESC) AS newest
        FROM share_listing WHERE NOT regexp_matches(lower(root), '[/\\\\]organized[/\\\\]?$')
    ) WHERE newest = 1
)"""

_NORMALIZE = r"""
ledger AS (
    SELECT DISTINCT upper(trim(sha256)) AS sha256 FROM hash_ledger WHERE trim(sha256) <> ''
), organized AS (
    SELECT * FROM share_listing WHERE regexp_matches(lower(root), '[/\\]organized[/\\]?$')
), organized_root AS (
    SELECT rtrim(min(root), '/\') AS root FROM organized
), facts AS (
    SELECT f.path, f.file_name, l.system,
           CASE WHEN coalesce(trim(l.cleaned), '') = '' THEN 'UNKNOWN' ELSE l.cleaned END AS client,
           f.content IS NOT NULL AS readable,
           CASE WHEN f.content IS NOT NULL THEN upper(sha256(f.content)) END AS hash,
           coalesce(list_has_any(list_transform(f.dir_segs, lambda s: lower(s)),
                                 ['to process', '2 process', 'in process', 'in-process', 'inflight', 'working',
                                  'temp']), false) AS inflight,
           lower(regexp_extract(f.file_name, '(\.[^.]+)$', 1))
               IN ('.txt', '.csv', '.dat', '.pde', '.prn', '.xlsx', '.xls', '.zip', '.fixed', '.asc') AS allowed,
           len(list_filter(['ack', 'acknowledg', '_out', 'output', 'reject', 'error', '_err', 'response', 'confirm',
                            'receipt', 'result'], lambda m: contains(lower(f.file_name), m))) > 0 AS excluded,
           strftime(timezone('UTC', f.mtime), '%Y_%m') AS bucket
    FROM source_files f JOIN safe l ON l.path = f.path
), kinds AS (
    SELECT k.path, k.kind FROM (
        SELECT path,
               CASE WHEN len(list_filter(['ack', 'acknowledg', '_out', 'output', 'reject', 'error', '_err',
                                          'response', 'confirm', 'receipt', 'result'],
                                         lambda m: contains(lower(file_name), m))) > 0 THEN 'OUTPUT_CANDIDATE'
                    WHEN lower(regexp_extract(file_name, '\.([^.]+)$', 1))
                             IN ('txt', 'csv', 'dat', 'pde', 'prn', 'xlsx', 'xls', 'zip', 'fixed', 'asc')
                         AND len(list_filter(regexp_extract_all(lower(file_name), '[0-9]+'),
                                             lambda r: len(r) IN (6, 8))) > 0 THEN 'INPUT_CANDIDATE'
                    WHEN lower(regexp_extract(file_name, '\.([^.]+)$', 1))
                             IN ('txt', 'csv', 'dat', 'pde', 'prn', 'xlsx', 'xls', 'zip', 'fixed', 'asc')
                         THEN 'INPUT_MAYBE'
                    ELSE 'UNKNOWN' END AS kind
        FROM source_files) k
), staged AS (
    SELECT *, CASE WHEN inflight THEN 'SKIPPED_INFLIGHT' WHEN NOT allowed THEN 'SKIPPED_EXTENSION'
                   WHEN excluded THEN 'SKIPPED_EXCLUDED' WHEN NOT readable THEN 'ERROR_READ' END AS early
    FROM facts
), owners AS (
    SELECT hash, min(path) AS winner FROM staged WHERE early IS NULL GROUP BY hash
), placed AS (
    SELECT s.*,
           CASE WHEN s.early IS NOT NULL THEN s.early
                WHEN s.hash IN (SELECT sha256 FROM ledger) OR s.path <> o.winner THEN 'SKIPPED_DUP' END AS mid,
           (SELECT root FROM organized_root) || '/' || s.system || '/' || s.client || '/' || s.bucket || '/'
               || s.file_name AS dest
    FROM staged s LEFT JOIN owners o ON o.hash = s.hash
), claims AS (
    SELECT lower(dest) AS k, min(path) AS first FROM placed WHERE mid IS NULL GROUP BY lower(dest)
), decided AS (
    SELECT p.*,
           CASE WHEN p.mid IS NOT NULL THEN p.mid
                WHEN lower(p.dest) IN (SELECT lower(path) FROM organized) OR p.path <> c.first THEN 'SKIPPED_EXISTS'
                ELSE 'COPIED' END AS action
    FROM placed p LEFT JOIN claims c ON c.k = lower(p.dest)
)
SELECT d.path, d.system, d.client, k.kind, d.action,
       CASE WHEN d.action IN ('SKIPPED_EXISTS', 'COPIED') THEN d.hash END AS sha256,
       CASE WHEN d.action IN ('SKIPPED_EXISTS', 'COPIED') THEN d.dest END AS destination
FROM decided d JOIN kinds k ON k.path = d.path
WHERE d.action NOT IN ('SKIPPED_INFLIGHT', 'SKIPPED_DUP')
"""

# Every column but the feed, which test_catalog.py checks on worked examples.
NORMALIZE_SHARE_SQL = ("WITH " + ",\n".join(part.strip() for part in (
    _CATALOG, _SHARE_FILES, _CLIENT_SEGMENTS, _LABELS, _NORMALIZE.split("\nSELECT d.path", 1)[0]))
    + "\nSELECT d.path" + _NORMALIZE.split("\nSELECT d.path", 1)[1])

_NORMALIZE_CTES = "WITH " + ",\n".join(part.strip() for part in (
    _CATALOG, _SHARE_FILES, _CLIENT_SEGMENTS, _LABELS, _NORMALIZE.split("\nSELECT d.path", 1)[0]))

SCAN_SUMMARY_SQL = _NORMALIZE_CTES + """
SELECT count(*) FILTER (WHERE action <> 'SKIPPED_INFLIGHT') AS scanned,
       count(*) FILTER (WHERE action IN ('COPIED', 'WOULD_COPY')) AS copied,
       count(*) FILTER (WHERE action = 'SKIPPED_DUP') AS dup,
       count(*) FILTER (WHERE action = 'SKIPPED_EXISTS') AS existed,
       count(*) FILTER (WHERE action = 'SKIPPED_INFLIGHT') AS inflight,
       count(*) FILTER (WHERE action = 'SKIPPED_OLD') AS old,
       count(*) FILTER (WHERE action IN ('SKIPPED_EXTENSION', 'SKIPPED_EXCLUDED')) AS excluded,
       count(*) FILTER (WHERE action = 'SKIPPED_NONINPUT') AS non_input,
       count(*) FILTER (WHERE action = 'ERROR_READ') AS errors
FROM decided
"""

CLAIM_DESTINATIONS_SQL = _NORMALIZE_CTES + """
SELECT path, dest AS destination, action = 'COPIED' AS claimed FROM decided WHERE mid IS NULL
"""

UPDATE_LEDGER_SQL = _NORMALIZE_CTES + """
SELECT sha256 FROM ledger UNION SELECT hash FROM decided WHERE action = 'COPIED'
"""

WRITE_INVENTORY_SQL = _NORMALIZE_CTES + """
, scan AS (SELECT date_trunc('day', max(listed_at)) + INTERVAL 1 DAY AS t FROM share_listing)
SELECT strftime(timezone('UTC', scan.t), '%Y-%m-%dT%H:%M:%SZ') AS ScanTimeUtc,
       coalesce(d.system, '') AS System, coalesce(d.client, '') AS Client,
       coalesce(f.file_name, '') AS FileName, lower(regexp_extract(f.file_name, '(\\.[^.]+)$', 1)) AS Extension,
       coalesce(CAST(f.size_bytes AS VARCHAR), '') AS SizeBytes,
       coalesce(strftime(timezone('UTC', f.mtime), '%Y-%m-%dT%H:%M:%SZ'), '') AS LastWriteUtc,
       k.kind AS Kind, d.action AS Action,
       CASE WHEN d.action IN ('SKIPPED_EXISTS', 'COPIED') THEN d.hash ELSE '' END AS Sha256,
       d.path AS SourceFullPath,
       CASE WHEN d.action IN ('SKIPPED_EXISTS', 'COPIED') THEN d.dest ELSE '' END AS NormalizedPath
FROM decided d
JOIN source_files f ON f.path = d.path
JOIN kinds k ON k.path = d.path
CROSS JOIN scan
WHERE d.action NOT IN ('SKIPPED_INFLIGHT', 'SKIPPED_DUP')
"""
