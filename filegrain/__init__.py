"""filegrain: a Spark engine for file intake and curation.

Every file on a share is one row. The package plans where each file belongs
(``plans.normalize``), registers organized files in control tables
(``plans.registration``), applies review decisions in bulk (``plans.review``),
renames and promotes approved files (``plans.promote``), chains all of it into
one incremental pass (``plans.cycle``), and runs intake and review continuously
with Structured Streaming (``streaming``).

Layout:

* ``functions``  column expressions: names, dates, paths, catalog templates
* ``operators``  DataFrame -> DataFrame steps (classify, catalog joins, dedup,
  registration, review, promotion, file transfers)
* ``sources``    readers and writers: tables, listings, workbooks, inventory CSV,
  ledger, control tables
* ``plans``      jobs of (spark, tables_dir) that read stored tables and return
  a DataFrame
* ``streaming``  continuous intake and continuous review
"""

__all__ = ["rules", "session", "status"]
