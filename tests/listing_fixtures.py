"""Listing rows built from small invented file trees for the tests."""

import datetime as dt


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


LISTING_SCHEMA = ("path string, root string, pinned_system string, dir_segs array<string>, file_name string, "
                  "size_bytes long, mtime timestamp, content binary, listed_at timestamp")


def listing_rows(spark, rows, root="/share"):
    """Listing rows from (relative path, bytes or None, mtime) triples under one root."""
    out = []
    for rel, content, mtime in rows:
        parts = rel.split("/")
        out.append((root + "/" + rel, root, None, parts[:-1], parts[-1],
                    len(content) if content is not None else 0, mtime,
                    bytearray(content) if content is not None else None, mtime))
    return spark.createDataFrame(out, LISTING_SCHEMA)
