"""The listing follows file moves: into the organized area it gets folder
segments there, elsewhere its folder becomes its root."""

import datetime as dt

from filegrain.plans.steps import move_listed

SCHEMA = ("path string, root string, pinned_system string, dir_segs array<string>, file_name string, "
          "size_bytes long, mtime timestamp, content binary, listed_at timestamp, sha256 string")


def test_moves_update_paths_roots_and_segments(spark):
    t = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    org = "//h/curated/organized"
    rows = [(f"{org}/S1/Acme/2026_01/a.txt", org, None, ["S1", "Acme", "2026_01"], "a.txt", 3, t, None, t, "AA"),
            (f"{org}/S1/Acme/2026_01/b.txt", org, None, ["S1", "Acme", "2026_01"], "b.txt", 4, t, None, t, "BB"),
            ("//h/curated/quarantine/S1/Acme/2026_01/c.txt", "//h/curated/quarantine", None, [], "c.txt", 5, t,
             None, t, "CC")]
    listing = spark.createDataFrame(rows, SCHEMA)
    moves = spark.createDataFrame(
        [(f"{org}/S1/Acme/2026_01/a.txt", "//h/curated/archive/S1/Acme/2026_01/a.txt"),
         ("//h/curated/quarantine/S1/Acme/2026_01/c.txt", f"{org}/S1/Acme/2026_01/c_1.txt")],
        "from_path string, to_path string")
    got = {r.path: r for r in move_listed(listing, moves).collect()}
    assert set(got) == {f"{org}/S1/Acme/2026_01/b.txt", "//h/curated/archive/S1/Acme/2026_01/a.txt",
                        f"{org}/S1/Acme/2026_01/c_1.txt"}
    archived = got["//h/curated/archive/S1/Acme/2026_01/a.txt"]
    assert archived.root == "//h/curated/archive/S1/Acme/2026_01" and archived.dir_segs == []
    assert (archived.file_name, archived.size_bytes, archived.sha256) == ("a.txt", 3, "AA")
    restored = got[f"{org}/S1/Acme/2026_01/c_1.txt"]
    assert restored.root == org and restored.dir_segs == ["S1", "Acme", "2026_01"]
    assert (restored.file_name, restored.sha256) == ("c_1.txt", "CC")
