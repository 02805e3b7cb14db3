"""Catalog workbooks (xlsx) read as one table of ragged sheet rows.

Workbook files are read with ``binaryFile`` and parsed on the executors with
the standard library (an xlsx file is a zip of XML parts), one task per file.
A cell is its shared string (rich-text runs joined), its inline string or its
raw value; gaps inside a row read as "".
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS_SCHEMA = "workbook string, sheet_idx int, sheet_name string, row_idx int, cells array<string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _text(node) -> str:
    """Concatenated text of all <t> elements under a node (rich-text runs joined)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_workbook(name: str, data: bytes) -> list[tuple]:
    """Rows (workbook, sheet_idx, sheet_name, row_idx, cells) of one xlsx file."""
    out = []
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", _NS):
                target = rel.get("Target")
                target = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
                rels[rel.get("Id")] = posixpath.normpath(target)
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        sheets = book.find("m:sheets", _NS)
        for idx, sheet in enumerate(sheets.findall("m:sheet", _NS) if sheets is not None else []):
            part = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
            if not part or part not in names:
                continue
            data_root = ET.fromstring(zf.read(part))
            for row_pos, row in enumerate(data_root.iter(f"{{{_NS['m']}}}row")):
                r_attr = row.get("r")
                row_idx = int(r_attr) - 1 if r_attr and r_attr.isdigit() else row_pos
                cells: dict[int, str] = {}
                for col_pos, c in enumerate(row.findall("m:c", _NS)):
                    ci = _column_index(c.get("r")) if c.get("r") else col_pos
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None and v.text is not None:
                        text = shared[int(v.text)] if int(v.text) < len(shared) else ""
                    elif kind == "inlineStr":
                        is_node = c.find("m:is", _NS)
                        text = _text(is_node) if is_node is not None else ""
                    else:
                        text = v.text if v is not None and v.text is not None else ""
                    cells[ci] = text
                width = max(cells) + 1 if cells else 0
                out.append((name, idx, sheet.get("name"), row_idx, [cells.get(i, "") for i in range(width)]))
    return out


def _parse_batches(batches):
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            rows.extend(parse_workbook(posixpath.basename(r.path), bytes(r.content)))
        yield pd.DataFrame(rows, columns=["workbook", "sheet_idx", "sheet_name", "row_idx", "cells"])


def read_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every sheet row of every workbook under ``paths`` (files or folders)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(paths))
    return files.select("path", "content").repartition("path").mapInPandas(_parse_batches, SHEET_ROWS_SCHEMA)
