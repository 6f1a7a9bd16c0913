"""skillstat: skilled-migration statistics as Spark DataFrame jobs.

The package turns landed data (monthly EOI snapshot extracts, zipped
employment releases, state portal fetches and government pages) into clean,
queryable tables.  Every job is a plain function over DataFrames so it
composes with ``df.transform`` and runs unchanged from a laptop to a cluster.

Sub-packages:

* ``sources``   -- table readers, ZIP/CSV archive reader, HTML extraction.
* ``functions`` -- Column-level helpers (month parsing, text cleaning, names).
* ``operators`` -- reusable DataFrame operators (selection, cube, windows...).
* ``sinks``     -- CSV, one-file-per-key and workbook writers, versioned tables.
* ``plans``     -- the end-to-end jobs, one function per report or table.
* ``streaming`` -- Structured Streaming landing and monitoring jobs.
"""

__version__ = "0.1.0"
