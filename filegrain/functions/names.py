"""Column expressions over file names, folder segments and paths.

All are built from native Spark functions so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a file name may not hold: quote, angle brackets, pipe, colon,
# asterisk, question mark, both slashes and the control codes 0-31.
UNSAFE_NAME_CHARS = r'["<>|:*?\\/\x00-\x1f]'

# Word characters of a cleaned stem: Unicode letters, non-spacing marks,
# decimal digits and connector punctuation.
STEM_NON_WORD = r"[^\p{L}\p{Mn}\p{Nd}\p{Pc}]+"

SEPARATORS = r"[/\\]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim Unicode whitespace from both ends (``trim`` strips spaces only)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c) -> Column:
    """Null, empty or whitespace only."""
    return col(c).isNull() | (trim_ws(c) == F.lit(""))


def extension(name) -> Column:
    """From the last dot with the dot; empty when there is no dot or it ends the name."""
    return F.regexp_extract(col(name), r"(\.[^.]+)$", 1)


def stem(name) -> Column:
    """The name before its last dot (the whole name when it has no dot)."""
    return F.regexp_replace(col(name), r"\.[^.]*$", "")


def norm_key(c) -> Column:
    """Trimmed, upper-cased, whitespace runs collapsed to one space."""
    return F.regexp_replace(F.upper(trim_ws(c)), r"(?U)\s+", " ")


def safe_name(c) -> Column:
    """A name usable as one path segment; blank gives UNKNOWN."""
    cleaned = F.regexp_replace(col(c), UNSAFE_NAME_CHARS, "_")
    cleaned = F.regexp_replace(trim_ws(cleaned), r"^\.+|\.+$", "")
    return F.when(is_blank(cleaned), F.lit("UNKNOWN")).otherwise(cleaned)


def path_segments(path) -> Column:
    """Segments of a path split on either separator, empty ones dropped."""
    return F.filter(F.split(col(path), SEPARATORS), lambda s: s != F.lit(""))


def parent_folder(path) -> Column:
    """The path up to (not including) its last separator; the whole path when it has none."""
    name = F.length(last_segment(path))
    return F.when(name == F.length(col(path)), col(path)).otherwise(F.substr(col(path), F.lit(1), F.length(col(path)) - name - 1))


def last_segment(path) -> Column:
    """The path after its last separator. A pattern anchored at the end would be tried from every character."""
    return F.substring_index(F.translate(col(path), "\\", "/"), "/", -1)


def is_organized_root(root) -> Column:
    """Whether a share root is an organized area (its last segment is ``organized``)."""
    return F.lower(col(root)).rlike(r"[/\\]organized[/\\]?$")


def organized_prefix(path) -> Column:
    """The path up to and including its first segment named ``organized``
    (ignoring case); empty when there is none."""
    return F.regexp_extract(col(path), r"(?i)^(.*?[/\\]organized)(?=[/\\]|$)", 1)


def clean_stem(name) -> Column:
    """Stem with non-word runs turned into ``_``, repeats collapsed, outer ``_`` trimmed."""
    s = F.regexp_replace(stem(name), STEM_NON_WORD, "_")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")
