"""Catalog building and matching on an invented three-sheet workbook."""

import pytest

from filegrain.operators import catalog as C
from filegrain.rules import Rules

HEADER = ["Planner Label", "New Business", "Folder Name", "Enable Name", "Client Code", "File Name"]
ROWS = [
    ["mcd 1 - north", "NORTH", "north\\Alder", "ALD_NB", "A1", "NB_MMDDYY.txt ( daily )"],
    ["MCD2", "NORTH", "Alder  Clinic", "ALC_NB", "A2", "INV ###.csv - monthly"],
    ["MCD2", "SOUTH", "Birch", "BIR_A", "B1", "B_YYYYMMDD.dat"],
    ["MCD2", "SOUTH", "BIRCH", "BIR_B", "B2", "B_MMDDYY.dat"],
    ["BOPC", "WEST", "Elm", "ELM", "E1", "see other tab"],
    ["none", "WEST", "Fir", "FIR", "F1", "F.txt"],
]


@pytest.fixture(scope="module")
def catalog(spark):
    sheet = [("book.xlsx", 0, "Files", 0, ["File list"]), ("book.xlsx", 0, "Files", 1, HEADER)]
    sheet += [("book.xlsx", 0, "Files", i + 2, r) for i, r in enumerate(ROWS)]
    reordered = ["Folder Name", "Planner Label", "_Ini", "Enable Name"]
    sheet += [("book.xlsx", 1, "Other", 0, reordered), ("book.xlsx", 1, "Other", 1, ["Oak", "MCD3", "O_###.csv", "OAK"])]
    sheet += [("book.xlsx", 2, "Notes", 0, ["owner", "x"])]
    rows = spark.createDataFrame(sheet, "workbook string, sheet_idx int, sheet_name string, row_idx int, cells array<string>")
    return C.build_catalog(rows).cache()


def test_catalog_rows(catalog):
    rows = catalog.orderBy("ord").collect()
    assert [r["ord"] for r in rows] == list(range(1, 7))
    assert [r["system"] for r in rows] == ["MCD1", "MCD2", "MCD2", "MCD2", "BOPC", "MCD3"]
    assert rows[0]["client_folder"] == "Alder" and rows[-1]["client_folder"] == "Oak"
    assert rows[-1]["file_pattern"] == "O_###.csv" and rows[-1]["directory"] == ""


def test_lookups(catalog):
    look = {(r["kind"], r["key"]): r["value"] for r in C.catalog_lookups(catalog).collect()}
    assert look[("directory", "NORTH")] == "MCD1"
    assert look[("client_spelling", "BIRCH")] == "Birch"
    assert look[("count", "rows")] == "6"
    assert look[("count", "clients")] == "5"
    assert look[("count", "directories")] == "3"


def files(spark, *segs_and_names):
    return spark.createDataFrame([(f"/s/{'/'.join(s)}/{n}", list(s), n) for s, n in segs_and_names],
                                 "path string, dir_segs array<string>, file_name string")


def test_exact_and_contains(spark, catalog):
    f = files(spark, (["x", "alder"], "a.txt"), (["Alder Clinic East"], "b.txt"), (["Elm Street"], "c.txt"))
    exact = {r["path"]: r for r in C.match_client_exact(f, catalog).collect()}
    assert exact["/s/x/alder/a.txt"]["client"] == "Alder" and exact["/s/x/alder/a.txt"]["position"] == 1
    contains = {r["path"]: r for r in C.match_client_contains(f, catalog).collect()}
    assert contains["/s/Alder Clinic East/b.txt"]["client_key"] == "ALDER CLINIC"
    assert "/s/Elm Street/c.txt" not in contains and "/s/x/alder/a.txt" not in contains


def test_contains_pairs_are_all_containments(spark):
    folders = ["ALDER CLINIC EAST", "ELM STREET", "ALD", "ELM ELM ELM", "CLIN", "ELMS", ""]
    clients = ["ALDER CLINIC", "ELM STREET NORTH", "ELM", "ELM ELM", "CLINIC", "AAAA"]
    got = C.contains_pairs(spark.createDataFrame([(f,) for f in folders], "seg_key string"),
                           spark.createDataFrame([(c,) for c in clients], "client_key string")).collect()
    want = {(f, c) for f in folders for c in clients if min(len(f), len(c)) >= 4 and (f in c or c in f)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_feed_needs_exactly_one_pair(spark, catalog):
    f = files(spark, (["Birch"], "B_010226.dat"), (["Birch"], "B_20260102.dat"), (["Alder Clinic"], "inv42.CSV"))
    matched = C.match_client(f, catalog, Rules()).join(f.select("path", "file_name"), "path")
    got = {r["path"].rsplit("/", 1)[1]: r for r in C.match_feed(matched, catalog).collect()}
    assert (got["B_010226.dat"]["enable_name"], got["B_010226.dat"]["pairs"]) == ("BIR_B", 1)
    assert (got["B_20260102.dat"]["enable_name"], got["B_20260102.dat"]["pairs"]) == ("", 2)
    assert got["inv42.CSV"]["client_code"] == "A2"


def test_directory_match(spark, catalog):
    f = files(spark, (["south", "Birch"], "x.dat"), (["nowhere"], "y.dat"))
    got = C.match_directory(f, catalog).collect()
    assert [(r["segment"], r["system"]) for r in got] == [("south", "MCD2")]


def test_segment_matches_agree_with_single_matches(spark, catalog):
    f = files(spark, (["x", "alder"], "a.txt"), (["Alder Clinic East"], "b.txt"), (["Elm Street"], "c.txt"),
              (["south", "Birch"], "x.dat"), (["nowhere"], "y.dat"), (["north", "Alder Clinic West", "Birch"], "z"),
              (["Alder Clinic Birch East"], "t.txt"), ([], "root.txt"))
    got = {r["path"]: r for r in C.segment_matches(f, catalog).collect()}
    dirs = {r["path"]: r["system"] for r in C.match_directory(f, catalog).collect()}
    clients = {r["path"]: (r["client_key"], r["client"], r["matched_by"])
               for r in C.match_client(f, catalog, Rules()).collect()}
    assert {p for p, r in got.items() if r["dir_system"]} == set(dirs)
    assert all(got[p]["dir_system"] == s for p, s in dirs.items())
    assert {p for p, r in got.items() if r["client_key"]} == set(clients)
    assert all((got[p]["client_key"], got[p]["catalog_client"], got[p]["matched_by"]) == c
               for p, c in clients.items())
    assert got["/s/north/Alder Clinic West/Birch/z"]["client_key"] == "BIRCH"
    assert got["/s/Alder Clinic Birch East/t.txt"]["client_key"] == "ALDER CLINIC"
    assert "/s/nowhere/y.dat" not in got and "/s//root.txt" not in got
