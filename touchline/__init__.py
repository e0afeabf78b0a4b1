"""Football league analytics on Spark.

The package turns staged league tables and stored web pages into typed
tables, checks their keys and values, and answers questions about them:
standings, rankings of players and clubs, wage bills, and performance
against expected goals.

Layout:

* ``schema``     -- the ten league tables, their keys, references and limits.
* ``sources``    -- reading staged tables, CSV files and the page store.
* ``functions``  -- column expressions shared by the jobs.
* ``operators``  -- reusable DataFrame building blocks (ids, checks, HTML).
* ``plans``      -- the queries and batch jobs, one module per subject.
* ``streaming``  -- Structured Streaming versions of the page and table jobs.
"""

__version__ = "0.1.0"
