"""Rule sets: the lists and switches that decide how a file is labelled.

Users extend the engine through these lists and through catalog rows only;
there are no user-defined functions. A :class:`Rules` value is frozen and is
turned into Spark literals by the operators, so one rule set gives one plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Folder names that mark work in progress; files below them are not scanned.
DEFAULT_WORKING_FOLDERS = ("to process", "2 process", "in process", "in-process",
                           "inflight", "working", "temp")

# Name fragments that mark acknowledgement and output files.
DEFAULT_OUTPUT_MARKERS = ("ack", "acknowledg", "_out", "output", "reject", "error",
                          "_err", "response", "confirm", "receipt", "result")

# Extensions of data files, each with its leading dot.
DEFAULT_DATA_EXTENSIONS = (".txt", ".csv", ".dat", ".pde", ".prn", ".xlsx", ".xls",
                           ".zip", ".fixed", ".asc")

# Whole-word folder tokens that name a source system.
DEFAULT_SYSTEM_TOKENS = ("MCD1", "MCD2", "MCD3", "BOPC")

# Planner labels name a system as MCD plus a digit (spaces allowed) or BOPC.
DEFAULT_SYSTEM_PATTERN = r"(?i)(MCD\s*\d|BOPC)"

# The shipped rule file: one more output marker, a longer extension list without
# .zip, exclude patterns for acknowledgement, message and archive files, and a
# minimum year.
SHIPPED_OUTPUT_MARKERS = DEFAULT_OUTPUT_MARKERS + ("import",)
SHIPPED_DATA_EXTENSIONS = (".txt", ".csv", ".dat", ".pde", ".prn", ".xlsx", ".xls",
                           ".fixed", ".asc", ".cnb", ".clm", ".xlsm", ".fore", ".hill",
                           ".hl7", ".MTRO", ".xml", ".r1", ".r3", ".r19", ".tsv", ".dlm")
SHIPPED_EXCLUDE_PATTERNS = (".ack.txt", "_ack.txt", ".msg", ".zip", ".gz")
SHIPPED_MIN_YEAR = 2026

ORGANIZED = "organized"
QUARANTINE = "quarantine"
ARCHIVE = "archive"
DEFAULT_STAGE_ROOT = "stage://intake_stage"


@dataclass(frozen=True)
class Rules:
    """Scan and labelling rules.

    ``year_from_modified`` True is "modified" mode (the write time decides the
    year); False is "filename" mode (year folders and dates in names decide).
    ``now`` bounds the sane years (2000 to now.year + 1); it is an argument so
    that a replayed run labels files the same way.
    """

    working_folders: tuple[str, ...] = DEFAULT_WORKING_FOLDERS
    output_markers: tuple[str, ...] = DEFAULT_OUTPUT_MARKERS
    data_extensions: tuple[str, ...] = DEFAULT_DATA_EXTENSIONS
    system_tokens: tuple[str, ...] = DEFAULT_SYSTEM_TOKENS
    exclude_patterns: tuple[str, ...] = ()
    system_pattern: str = DEFAULT_SYSTEM_PATTERN
    min_year: int = 0
    year_from_modified: bool = True
    allow_contains: bool = True
    dry_run: bool = False
    input_only: bool = False
    now: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    @property
    def max_sane_year(self) -> int:
        return self.now.year + 1

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


def shipped_rules(now: dt.datetime | None = None) -> Rules:
    """The rule set of the shipped configuration file."""
    rules = Rules(output_markers=SHIPPED_OUTPUT_MARKERS,
                  data_extensions=SHIPPED_DATA_EXTENSIONS,
                  exclude_patterns=SHIPPED_EXCLUDE_PATTERNS,
                  min_year=SHIPPED_MIN_YEAR)
    return rules if now is None else rules.with_(now=now)


@dataclass(frozen=True)
class Zones:
    """Roots of the file zones. The quarantine and archive roots are siblings
    of the organized root unless given; the stage root is a directory URI."""

    organized_root: str
    quarantine_root: str | None = None
    archive_root: str | None = None
    stage_root: str = DEFAULT_STAGE_ROOT

    @staticmethod
    def siblings(organized_root: str, stage_root: str = DEFAULT_STAGE_ROOT) -> "Zones":
        root = organized_root.rstrip("/\\")
        cut = max(root.rfind("/"), root.rfind("\\"))
        parent, sep = (root[:cut], root[cut]) if cut >= 0 else ("", "/")
        return Zones(root, parent + sep + QUARANTINE, parent + sep + ARCHIVE, stage_root)
